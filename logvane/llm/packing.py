"""Packing tokenized documents into sequences of a fixed length, best fit first.

Documents are tokenized where they are read and leave only their lengths for
the packing.  Documents and gaps are sorted by size.  Equal sizes are
interchangeable, so each size is one run with a count, and there are never more
runs than a sequence has tokens, however many documents there are.  From long
to short, every run of documents finds its successor: the smallest gap that it
fits.  Conflicts are resolved by rank (the first documents of the run take the
first gaps), the gaps shrink, and the sweep goes on until all are placed.
Documents then look up their place by their rank among those of equal length,
which is counted per task and needs no sort of the rows.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from logvane.llm.tables import stored

CAPACITY = 2048
END_ID = 0
MEMO = 200_000  # words whose ids a Python worker remembers

# Letters that lower-casing maps one to one, then signs that the tokenizer always splits off.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class WordIds:
    """Token ids of texts, looked up word by word.

    For byte-level BPE tokenizers that lower-case and drop white space: they
    never join text across it, so a text's ids are those of its words in turn,
    and each distinct word is tokenized once.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = (chr(i) for i in range(0xDF, 0x100) if chr(i).isalpha())
        self._spelling = str.maketrans({c: spell.pre_tokenize_str(c)[0][0] for c in letters})
        self._words: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _part(self, text: str) -> bytes:
        ids = self._parts.get(text)
        if ids is None:
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            self._parts[text] = ids
        return ids

    def _letters(self, text: str) -> bytes:
        """Ids of lower-case Latin letters, which need no normalizing or splitting before the model."""
        ids = self._parts.get(text)
        if ids is None:
            spelled = text if text.isascii() else text.translate(self._spelling)
            ids = self._parts[text] = np.array([t.id for t in self._model.tokenize(spelled)], "<u4").tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        plain = _PLAIN.fullmatch(text)
        if not plain:
            return self._part(text)
        return self._letters(plain[1].lower()) + (self._part(plain[2]) if plain[2] else b"")

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        known, out = self._words, []
        for word in text.split():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._word(word)
            out.append(ids)
        if len(known) > MEMO:
            known.clear()
        if len(self._parts) > MEMO:
            self._parts.clear()
        return b"".join(out)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                  capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: its ids, then the end id, cut every ``capacity`` tokens.

    Returns ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and
    ``task`` and ``place``: the piece's rank among those of its length that
    one task made.  A null text counts as empty.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_ids(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                ids = encoder.encode(text.as_py() or b"") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    n = len(part) // 4
                    at.append(i)
                    rows.append((piece, start // 4, n, zlib.crc32(part), seen[n]))
                    seen[n] += 1
            columns = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int64())), pa.array(columns[:, 0], pa.int32()),
                 *(pa.array(columns[:, k]) for k in range(1, 4)), pa.array(np.full(len(at), task), pa.int32()),
                 pa.array(columns[:, 4])],
                names=["id", "piece", "start", "length", "ids_crc32", "task", "place"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = rows.selectExpr("id", "0 piece", "0L start", "0L length", "0L ids_crc32", "0 task", "0L place").schema
    return rows.mapInArrow(cut, schema)


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Place ``counts`` documents of each length into as few sequences as best fit needs.

    Returns rows of length, first rank, number, first sequence and offset:
    ranks from the first on go to sequences from the first on, one each.
    """
    sizes: list[int] = []  # gap sizes with open sequences, sorted
    gaps: dict[int, list[tuple[int, int]]] = {}  # runs of sequences (first, number) per gap size
    placed, opened = [], 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)  # the successor among the gaps
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = min(gap // length, left)
            full = min(number, left // each)
            for k in range(each):
                placed.append((length, rank, full, first, capacity - gap + k * length))
                rank += full
            left -= each * full
            add(gap - each * length, first, full)
            add(gap, first + full, number - full)
    return np.array(placed, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the stored result of ``cut_documents``."""
    spark = pieces.sparkSession
    by_task = pieces.groupBy("task", "length").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(by_task.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "length_ranks")
    counts = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit(counts, capacity)  # one count per length, at most `capacity` of them
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        shift = np.int64(1) << 50
        starts = plan[:, 0] * shift + plan[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            row = np.searchsorted(starts, batch.column("length").to_numpy() * shift + rank, "right") - 1
            found = [pa.array(plan[row, 3] + rank - plan[row, 1]), pa.array(plan[row, 4])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = (pieces.join(offsets, ["task", "length"])
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank")))
    schema = ranked.drop("rank").selectExpr("*", "0L sequence_id", "0L offset").schema
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Only documents longer than ``capacity`` are cut.  Repeated rows are packed
    each; an empty table gives no pieces.
    """
    return pack_pieces(stored(cut_documents(docs, tokenizer, id_column, text_column, capacity), "pieces"), capacity)
