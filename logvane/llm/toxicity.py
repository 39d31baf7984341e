"""Toxicity of texts: boosted trees over dense features, with calibrated scores.

A text becomes a dozen rates: how dense insults are overall and in the densest
passage, how many stand near a second-person word, capitals, punctuation, and
words disguised with digits or signs.  Insults come from a fixed lexicon and,
for languages and slang that it lacks, from a second one of word beginnings that
labelled toxic texts use far more often than others.  Gradient-boosted trees
learn from these on a bounded sample of labelled rows; isotonic regression on
labelled rows that the trees did not see turns their output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logvane.llm.tables import stored

# Common insults and slurs-free abuse in English, German, French and Spanish.
LEXICON = frozenset("""
arsehole asshole bastard bitch brainless braindead bullshit clown coward creep cretin crap damn degenerate
despicable dimwit disgrace disgusting douche dumb dumbass dunce fatso filth filthy fool freak fuck fucking garbage
gross halfwit hate hideous horrible idiot idiotic idiots imbecile incompetent jerk kill lame laughable liar loser
losers lowlife lunatic maggot miserable moron moronic morons nitwit numbskull parasite pathetic pig psycho rat
repulsive retard rotten scum scumbag shit shithead shut sick sicko slime sleazy spineless stupid stupidity suck
sucks swine talentless terrible thug toxic traitor trash ugly useless vermin vile weakling weasel worthless wretch
arschloch abschaum blöd bloed depp drecksau dreck dumm dummkopf ekelhaft hässlich hurensohn idiotisch missgeburt
mistkerl nichtsnutz scheisse scheiße schwachkopf schwein trottel verlierer versager widerlich wertlos
abruti bâtard connard conne connasse crétin débile dégoûtant déchet enculé imbécile merde minable nul ordure
pathétique pourriture putain salaud salope stupide
asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil maldito mierda patético perdedor puta
tonto
""".split())
# Words that address the reader, in the same languages.
SECOND_PERSON = frozenset("""you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre
tú ti tus vosotros usted ustedes""".split())
DISGUISE = str.maketrans("013457@$!|", "oieastasil")

FEATURES = ("insults", "distinct_insults", "densest", "near_second_person", "second_person", "capitals", "shouted",
            "punctuation", "exclamations", "disguised", "disguised_insults", "length", "learned", "densest_learned")
MAX_LABELLED = 20_000  # labelled rows that fit the model, the bound of the training sample
PASSAGE = 100  # words of the densest passage
NEAR = 4  # words between an insult and a second-person word
BEGINNINGS = range(4, 11)  # letters of the word beginnings that can be learned
MIN_EVIDENCE = 25.0  # likelihood ratio statistic (G) of a learned beginning; chance gives 25 about once in 1.7 million
MIN_LIFT = 5.0  # how much larger a share of the toxic texts than of the others has it
MAX_LEARNED = 5_000  # beginnings that a model keeps, those with the most evidence first
MEMO = 200_000  # words or beginnings that a Python worker remembers

_WORDS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!|*]{1,3}(?=[^\W\d_])")
_TOKEN_LEFT, _TOKEN_RIGHT = re.compile(r"[\w@$!|*]*$"), re.compile(r"[\w@$!|*]*")
_SHOUT = re.compile(r"\b[A-Z]{4,}\b")
_CAPITALS = bytes(range(65, 91))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def word_beginnings(word: str) -> list[str]:
    return [word[:n] for n in BEGINNINGS if n <= len(word)]


class LearnedWords(dict):
    """Whether a word starts with one of the learned beginnings, remembered for each word."""

    def __init__(self, beginnings: frozenset[str]):
        super().__init__()
        self.beginnings = beginnings

    def __missing__(self, word: str) -> bool:
        if len(self) > MEMO:
            self.clear()
        found = self[word] = not self.beginnings.isdisjoint(word_beginnings(word))
        return found


def _densest(hits: list[int]) -> int:
    """The most hits within one passage, from their places in order."""
    first = most = 0
    for k, i in enumerate(hits):
        while i - hits[first] >= PASSAGE:
            first += 1
        most = max(most, k - first + 1)
    return most


def text_features(text: str | None, learned: LearnedWords, lexicon: frozenset[str] = LEXICON) -> list[float]:
    """The values of ``FEATURES`` for a whole text; a null text counts as empty."""
    text = text or ""
    words = _WORDS.findall(text.lower())
    n, raw = len(words), text.encode("utf-8", "replace")
    hits = [i for i, w in enumerate(words) if w in lexicon]
    disguised = bad = 0
    for m in _DISGUISED.finditer(text):
        disguised += 1
        left = _TOKEN_LEFT.search(text, max(0, m.start() - 20), m.end()).group()
        token = (left + _TOKEN_RIGHT.match(text, m.end(), m.end() + 20).group()).lower()
        bad += token.translate(DISGUISE) in lexicon
    taught = [i for i, w in enumerate(words) if learned[w]] if learned.beginnings else []
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    rate, chars, passage = 1 / max(n, 1), 1 / max(len(raw), 1), min(max(n, 1), PASSAGE)
    return [len(hits) * rate, len({words[i] for i in hits}) * 1.0, _densest(hits) / passage, near * rate,
            sum(w in SECOND_PERSON for w in words) * rate, (len(raw) - len(raw.translate(None, _CAPITALS))) * chars,
            len(_SHOUT.findall(text)) * rate, (len(raw) - len(raw.translate(None, _PUNCTUATION))) * chars,
            text.count("!") * rate, disguised * rate, bad * rate, float(n), len(taught) * rate,
            _densest(taught) / passage]


def feature_values(text: Column, beginnings: frozenset[str]) -> Column:
    """``FEATURES`` of a text column as an array."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def values(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        learned = LearnedWords(beginnings)
        for batch in texts:
            yield pd.Series([text_features(t, learned) for t in batch])
    return values(text)


def learn_beginnings(sample: DataFrame) -> frozenset[str]:
    """Word beginnings that mark the toxic texts of ``sample`` (``label`` and ``text``).

    Every text counts once for each of its beginnings, and equal texts once in all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b for b, _ in seen], pa.string()),
                                               pa.array([toxic for _, toxic in seen], pa.bool_()),
                                               pa.array(list(seen.values()), pa.int64())], names=["beginning", "toxic", "n"])
        seen: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                words = set(_WORDS.findall((text.as_py() or "").lower()))
                seen.update((b, label > 0) for b in {b for w in words for b in word_beginnings(w)})
                if len(seen) > MEMO:
                    yield rows()
                    seen = Counter()
        if seen:
            yield rows()

    texts = (sample.withColumn("mark", F.xxhash64("text")).dropDuplicates(["mark", "label"]).select("label", "text"))
    n = texts.agg(F.count(F.when(F.col("label") > 0, 1)), F.count(F.when(F.col("label") <= 0, 1))).first()
    counts = (texts.mapInArrow(count, "beginning string, toxic boolean, n long").groupBy("beginning")
              .agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("good")))
    expected = (F.col("bad") + F.col("good")) * (n[0] / max(sum(n), 1))
    part = lambda seen, due: F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)
    evidence = 2 * (part(F.col("bad"), expected) + part(F.col("good"), F.col("bad") + F.col("good") - expected))
    kept = (counts.where(F.col("bad") * n[1] >= MIN_LIFT * F.col("good") * n[0]).withColumn("evidence", evidence)
            .where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "beginning").limit(MAX_LEARNED))
    return frozenset(r["beginning"] for r in kept.select("beginning").collect())


def remainder(id_column: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed fold of the row."""
    return F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(divisor))


@dataclass
class ToxicityModel:
    """Fitted trees and calibration; both are None when the labels hold one class only."""

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float
    beginnings: frozenset[str] = frozenset()

    def add_scores(self, docs: DataFrame, text_column: str = "text", score: str = "score") -> DataFrame:
        """``docs`` with a probability from 0 to 1 that each text is toxic; a column named ``score`` is replaced."""
        if self.trees is None:
            return docs.withColumn(score, F.lit(self.share))
        others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != score])
        held = docs.select(others.alias("doc"), array_to_vector(feature_values(F.col(text_column), self.beginnings))
                           .alias("features"))
        raw = self.trees.transform(held).select("doc", vector_to_array("probability")[1].alias("raw"))
        calibrated = self.calibration.transform(raw).select("doc.*", F.col("calibrated").alias(score))
        return calibrated.withColumn(score, F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on at most ``max_labelled`` rows of ``labels``, chosen by a hash of their id.

    Null labels are left out; of several labels for one id the highest counts.
    Two thirds of the rows teach the lexicon and grow the trees, the others calibrate them.
    """
    known = (labels.where(F.col(label_column).isNotNull()).groupBy(F.col(id_column).alias("_id"))
             .agg(F.max(label_column).cast("double").alias("label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    sample = stored(texts.join(F.broadcast(known), "_id").select("_id", "label", "text"), "toxicity_sample")
    rows = sample.count()
    share = float(sample.agg(F.avg("label")).first()[0] or 0.0)
    if not 0 < share < 1:
        return ToxicityModel(None, None, share)
    check_part = remainder(F.col("_id"), 9) % 3 == 2 if rows >= 30 else None  # few rows serve for both
    beginnings = learn_beginnings(sample if check_part is None else sample.where(~check_part))
    values = stored(sample.select("_id", "label", feature_values(F.col("text"), beginnings).alias("values")),
                    "toxicity_features")
    held = (values.select("_id", "label", array_to_vector("values").alias("features"))
            .coalesce(1).sortWithinPartitions("_id", "label"))  # a bounded sample; in a fixed order, reruns fit the same trees
    grow, check = (held, held) if check_part is None else (held.where(~check_part), held.where(check_part))
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7, minInstancesPerNode=3).fit(grow)
    raw = trees.transform(check).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw)
    return ToxicityModel(trees, calibration, share, beginnings)
