"""Language-model scores from a hashed maximum-entropy model.

A word's probability is that of its class given the words before it, times that
of the word within its class.  The class is found in two steps, first its group
and then its place in the group, each by a softmax over hashed features: the
previous word, the pair of previous words, and the words two and three places
back on their own.  A token so costs two short softmaxes instead of one over all
classes.  Words within a class follow their frequency.
Very frequent words are classes of their own; the others are classed by their
ending, which also gives unseen words a class.

Training is distributed: tasks sum the gradient over their texts, the sums are
combined in blocks, and the weights move once per pass.  Every kind of feature
has its own range of hash buckets, whose number follows the tokens of the
corpus, up to a size that tasks can hold.  Each task sends sums as large as the
weights, so few tasks share a small corpus and the sums stay smaller than it.  Counts of frequent words (a
bounded number) travel to the tasks; the rest are joined.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.llm.tables import stored

OWN_CLASSES, ENDING_CLASSES = 24, 40
CLASSES = OWN_CLASSES + ENDING_CLASSES
WIDTH = 8  # groups, and classes in a group
STEPS = 1 + WIDTH  # choosing the group, and choosing within each group
KINDS = 4  # of context features
FEWEST, MOST = 1 << 12, 1 << 16  # hash buckets for one kind; at the most, weights take 75 MB
TOKENS_PER_BUCKET = 1 << 13
TASKS, MOST_TASKS = 8, 1 << 12  # that sum gradients
TOKENS_PER_TASK = 1 << 25  # from which a corpus gets more than the fewest tasks
PASSES = 3
FREQUENT = 1 << 20  # words that hold over one in so many tokens; there can be no more of them than that
MEMO = 500_000  # words that a Python worker remembers
SLICE = 1 << 18  # tokens whose probabilities are held at a time
BLOCKS = 32  # parts that a gradient travels in
_END = b"\n"  # no word contains white space
_SALTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint64)


class _Words(dict):
    """Hash and ending class of every word seen, kept as growing arrays."""

    def __init__(self):
        super().__init__()
        self.hashes, self.endings = array("Q"), array("i")

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        self.endings.append(xxhash.xxh32_intdigest(word[-2:]) % ENDING_CLASSES)
        return place

    def tokens(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and ending classes of all tokens of ``texts``, and the tokens per text."""
        if len(self) > MEMO:
            self.clear()
            self.__init__()
        at, sizes = [], []
        for text in texts:
            words = (text or b"").lower().split()
            words.append(_END)
            sizes.append(len(words))
            at.extend(map(self.__getitem__, words))
        at = np.array(at, np.int64)
        return (np.frombuffer(self.hashes, np.uint64)[at], np.frombuffer(self.endings, np.int32)[at],
                np.array(sizes, np.int64))


def context_features(hashes: np.ndarray, sizes: np.ndarray, buckets: int = FEWEST) -> np.ndarray:
    """Hashed features of every token, one row for each kind; nothing crosses the start of a text."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    back = []
    for n in (1, 2, 3):
        shifted = np.concatenate([np.zeros(min(n, len(hashes)), np.uint64), hashes[:-n]])
        back.append(np.where(place >= n, shifted, np.uint64(7)))
    kinds = (back[0], back[1], back[2], back[0] * np.uint64(31) + back[1] * np.uint64(1_000_003))
    return np.stack([(((k + np.uint64(i)) * _SALTS[i] >> np.uint64(15)) & np.uint64(buckets - 1)) + np.uint64(i * buckets)
                     for i, k in enumerate(kinds)]).astype(np.int64)


@dataclass
class MaxentModel:
    """Weights of the softmaxes and the counts of the training tokens."""

    own: np.ndarray  # sorted hashes of the words that are classes of their own
    bias: np.ndarray  # per step and choice
    buckets: int  # of each kind of feature
    weights: np.ndarray  # per feature, step and choice
    frequent: np.ndarray  # sorted hashes of frequent words
    frequent_counts: np.ndarray
    within: np.ndarray  # log10 of each class's tokens, smoothed

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        return np.where(self.own[at] == hashes, at, OWN_CLASSES + endings)

    def choices(self, features: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both steps towards the classes ``target``, all groups first and then all places within them.

        Returns the weight rows for each feature, the choices made, and the
        probability of every choice.
        """
        group, member = np.divmod(target, WIDTH)
        rows = np.concatenate([features * STEPS, features * STEPS + 1 + group], axis=1)
        logits = self.bias[np.concatenate([np.zeros_like(group), 1 + group])]
        for row in rows:
            logits += self.weights[row]
        np.exp(logits, out=logits)  # weights are clipped, so this cannot overflow
        logits /= logits.sum(axis=1, keepdims=True)
        return rows, np.concatenate([group, member]), logits


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes | None]]]:
    """Texts of a batch in runs of about a megabyte, with the place of the first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(batch.column("text").cast(pa.binary())):
        held.append(text.as_py())
        size += len(held[-1] or b"")
        if size > 1 << 20:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (64-bit hash), ``ending`` (class) and ``n`` over all tokens; one end token for each text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(seen: Counter) -> pa.RecordBatch:
            words = list(seen)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)),
                 pa.array([xxhash.xxh32_intdigest(w[-2:]) % ENDING_CLASSES for w in words], pa.int32()),
                 pa.array(list(seen.values()), pa.int64())], names=["word", "ending", "n"])
        seen: Counter = Counter()
        for batch in batches:
            for _, group in _groups(batch):
                for text in group:
                    seen.update((text or b"").lower().split())
                seen[_END] += len(group)
                if len(seen) > MEMO:
                    yield rows(seen)
                    seen = Counter()
        if seen:
            yield rows(seen)
    return (texts.select("text").mapInArrow(count, "word long, ending int, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def _gradient(shared):
    """Sum over one task of (observed - expected) per choice and weight row, with the row's count last."""
    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = shared.value, _Words()
        size = len(model.weights)
        total = np.zeros((WIDTH + 1, size), np.float32)
        for batch in batches:
            for _, group in _groups(batch):
                hashes, endings, sizes = words.tokens(group)
                target, features = model.classes(hashes, endings), context_features(hashes, sizes, model.buckets)
                for at in range(0, len(target), SLICE):
                    rows, chosen, p = model.choices(features[:, at:at + SLICE], target[at:at + SLICE])
                    error = -p.T.astype(np.float64, order="C")
                    error[chosen, np.arange(len(chosen))] += 1
                    for kind, row in enumerate(rows):  # each kind has its own stretch of rows
                        part = slice(kind * size // KINDS, (kind + 1) * size // KINDS)
                        row, width = row - part.start, size // KINDS
                        for place, values in enumerate(error):
                            total[place, part] += np.bincount(row, values, width)
                        total[-1, part] += np.bincount(row, minlength=width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()),
             pa.array([part.tobytes() for part in np.split(total.ravel(), BLOCKS)], pa.binary())],
            names=["block", "sums"])
    return gradient


def _add_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(b, np.float32) for b in rows["sums"]], axis=0, dtype=np.float32)
    return rows.iloc[:1].assign(sums=[total.tobytes()])


def _combined(parts: DataFrame, size: int) -> np.ndarray:
    """The gradient of all tasks for ``size`` rows of weights, added up in groups of tasks first."""
    grouped = parts.withColumn("task", F.floor(F.spark_partition_id() / 64).cast("int"))
    summed = (grouped.groupBy("block", "task").applyInPandas(_add_blocks, grouped.schema)
              .groupBy("block").applyInPandas(_add_blocks, grouped.schema))
    blocks = sorted((r["block"], r["sums"]) for r in summed.collect())  # as large as the weights
    if not blocks:
        return np.zeros((WIDTH + 1, size), np.float32)
    return np.frombuffer(b"".join(b for _, b in blocks), np.float32).reshape(WIDTH + 1, size)


def fit_maxent(texts: DataFrame, passes: int = PASSES) -> tuple[MaxentModel, DataFrame, int, int]:
    """Learn from all ``texts`` (``fold`` and ``text``); ``fold`` deals them to the passes.

    Each text is in one pass: repeating all of them in every pass brings the
    model nearer to the training texts but not to others.

    Returns the model, the stored word counts, and the numbers of tokens and
    of distinct tokens.
    """
    context = texts.sparkSession.sparkContext
    counts = stored(count_words(texts), "word_counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    buckets = min(MOST, max(FEWEST, 1 << (tokens // TOKENS_PER_BUCKET).bit_length()))
    tasks = min(MOST_TASKS, max(TASKS, tokens // TOKENS_PER_TASK))
    size = KINDS * buckets * STEPS
    own = counts.orderBy(F.col("n").desc(), "word").limit(OWN_CLASSES).select("word").toPandas()["word"]
    own = np.sort(own.to_numpy(np.int64).view(np.uint64)) if len(own) else np.zeros(1, np.uint64)
    held = np.zeros((CLASSES, 2))
    place = F.create_map(*[x for i, w in enumerate(own.view(np.int64).tolist()) for x in (F.lit(w), F.lit(i))])
    for r in (counts.groupBy(F.coalesce(place[F.col("word")], F.col("ending") + OWN_CLASSES).alias("class"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()):
        held[r["class"]] = r["n"], r["words"]
    frequent = counts.where(F.col("n") > max(1, tokens // FREQUENT)).select("word", "n").toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = words.argsort()
    members = (held[:, 0] + 0.5).reshape(WIDTH, WIDTH)
    share = np.vstack([members.sum(axis=1), members])
    share = (share / share.sum(axis=1, keepdims=True)).astype(np.float32)
    model = MaxentModel(own, np.log(share), buckets, np.zeros((size, WIDTH), np.float32), words[order],
                        frequent["n"].to_numpy()[order], np.log10(held[:, 0] + 0.5 * (held[:, 1] + 1)))
    for turn in range(passes):
        shared = context.broadcast(model)
        part = texts.where(F.pmod(F.col("fold"), F.lit(passes)) == turn).select("text").coalesce(tasks)
        found = _combined(part.mapInArrow(_gradient(shared), "block int, sums binary"), size)
        expected = found[-1][:, None] * np.tile(share, (KINDS * buckets, 1))
        model.weights += np.clip(found[:-1].T / (expected + 2) / 2, -1, 1)
    return model, counts, tokens, distinct


def _score(shared):
    """Per text: its tokens, the part of its score that needs no join, and the words that do."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = shared.value, _Words()
        for batch in batches:
            for first, group in _groups(batch):
                hashes, endings, sizes = words.tokens(group)
                target, features = model.classes(hashes, endings), context_features(hashes, sizes, model.buckets)
                value = np.empty(len(target))
                for at in range(0, len(target), SLICE):
                    _, chosen, p = model.choices(features[:, at:at + SLICE], target[at:at + SLICE])
                    steps = np.log10(np.maximum(p[np.arange(len(p)), chosen], 1e-30))
                    value[at:at + SLICE] = steps.reshape(2, -1).sum(axis=0)
                value -= model.within[target]
                known = np.zeros(len(hashes), bool)
                count = np.zeros(len(hashes))
                if len(model.frequent):
                    at = np.minimum(np.searchsorted(model.frequent, hashes), len(model.frequent) - 1)
                    known = model.frequent[at] == hashes
                    count[known] = np.log10(model.frequent_counts[at[known]] + 0.5)
                starts = np.cumsum(sizes) - sizes
                rare = np.add.reduceat(~known, starts, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, len(group)), batch.column("id").slice(first, len(group)),
                     pa.array(sizes), pa.array(sizes - rare),
                     pa.array(np.add.reduceat(count, starts)), pa.array(np.add.reduceat(value, starts)),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)].astype(np.int32)),
                                              pa.array(hashes[~known].view(np.int64)))],
                    names=["row", "id", "n_tokens", "known", "counts", "classes", "rare"])
    return score


def score_texts(rows: DataFrame, held_out: str = "held_out", passes: int = PASSES) -> DataFrame:
    """Log10 probabilities of every text in ``rows`` (``id``, ``fold``, ``text`` and a boolean ``held_out``).

    The model learns from the rows that are not held out.  Returns ``id``,
    ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (word
    frequencies alone) and ``score``.  A null text counts as empty and has the
    end token only.  Without training rows all tokens are unknown.
    """
    model, counts, tokens, distinct = fit_maxent(rows.where(~F.col(held_out)), passes)
    shared = rows.sparkSession.sparkContext.broadcast(model)
    texts = rows.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    schema = texts.selectExpr("row", "id", "0L n_tokens", "0L known", "0D counts", "0D classes",
                              "CAST(NULL AS array<long>) rare").schema
    scored = stored(texts.mapInArrow(_score(shared), schema), "token_scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counts")))
    total = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * F.lit(float(np.log10(tokens + 0.5 * (distinct + 1))))).alias("base_score"),
        (total + F.col("classes")).alias("score"))
