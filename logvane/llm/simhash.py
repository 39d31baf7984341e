"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A text's fingerprint has one bit per bit position of its shingle hashes: 1 when
over half of them have it.  Texts link when their fingerprints differ in few
bits.  Distinct fingerprints are grouped so that every linked pair meets: of
``max_bits + 3`` bit blocks, a linked pair shares at least three, so each
fingerprint goes to one group per choice of three blocks.  In a group, the
Hamming distances of all members to a set of reference fingerprints (pivots)
are tabled first.  By the triangle inequality a pair whose distances to any
pivot differ by more than ``max_bits`` cannot link, which discards most pairs;
the survivors are compared bit by bit.  A group passes on a spanning forest of
its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.llm.components import components
from logvane.llm.tables import row_keys, rows_as_often, small_enough, stored

SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
GROUP = 20_000  # fingerprints compared in one place; larger groups are cut into tiles


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = SEED) -> int:
    """64-bit SimHash of the ``shingle``-word sequences of a UTF-8 text, A-Z lower-cased.

    Repeated shingles count each time.  A text of fewer words has one shingle,
    all its words; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.array([digest(joined[a:b - 1], seed) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(rows: DataFrame, shingle: int = 3) -> DataFrame:
    """Replace ``text`` by ``print``, the fingerprint's bits as a long; other columns stay."""
    others = [c for c in rows.columns if c != "text"]

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle)
                                  for t in batch.column("text").cast(pa.binary())), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(values.view(np.int64))],
                                             names=[*others, "print"])
    return rows.mapInArrow(prints, rows.select(*others, F.lit(0).cast("long").alias("print")).schema)


def block_masks(max_bits: int, width: int = 64) -> list[int]:
    """Masks of every choice of three out of ``max_bits + 3`` nearly equal bit blocks."""
    cuts = [round(i * width / (max_bits + 3)) for i in range(max_bits + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def links_in_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links inside each group, as two arrays of fingerprints."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], group))
    group, prints, table = group[order], prints[order], table[order]
    root = np.arange(len(prints))
    left, right = [], []
    at, step = np.arange(len(prints)), 1
    while True:
        at = at[at + step < len(prints)]
        # members are sorted by distance to the first pivot, so a pair too far apart ends the row's search
        at = at[(group[at] == group[at + step]) & (table[at + step, 0] - table[at, 0] <= max_bits)]
        if not len(at):
            break
        a = at[root[at] != root[at + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        for i in a.tolist():
            x, y = i, i + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                left.append(i)
                right.append(i + step)
        if len(a):
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
        step += 1
    return prints[left], prints[right]


def fingerprint_links(prints: DataFrame, max_bits: int = 3, group_size: int = GROUP) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in column ``print`` as all pairs within ``max_bits`` would.

    All groups are counted.  Those of more than ``group_size`` members are cut
    into tiles, and each pair of tiles is compared in a place of its own, so
    none is left out.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
                     for i, m in enumerate(block_masks(max_bits))])
    keyed = prints.select("print", F.explode(keys).alias("key"))
    large = stored(keyed.groupBy("key").count().where(F.col("count") > group_size)
                   .select("key", F.ceil(F.col("count") / group_size).cast("int").alias("tiles")), "large_groups")
    large = small_enough(large)
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda t: F.xxhash64("key", F.least(own, t), F.greatest(own, t)))
    dealt = (keyed.join(large, "key", "left")
             .select("print", F.explode(F.when(F.col("tiles").isNull(), F.array("key")).otherwise(pairs)).alias("key")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        a, b = links_in_groups(table["key"].to_numpy(), table["print"].to_numpy().view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return dealt.repartition("key").mapInArrow(compare, "a long, b long")


def link_near_copies(rows: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group ``rows`` (``row``, ``id``, ``text``) whose fingerprints are linked, directly or through others.

    Returns ``row``, ``id``, ``print``, ``component`` (smallest id of the
    group) and ``kept`` (true for one row of each group, that with the
    smallest id and row).  Null texts count as empty, and all texts without
    words form one group.  Null ids rank last.  Other columns of ``rows`` stay.
    """
    prints = stored(add_fingerprints(rows, shingle), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    distinct = stored(prints.groupBy("print").agg(first.alias("first")), "distinct_fingerprints")
    found = components(fingerprint_links(distinct.select("print"), max_bits))
    linked = distinct.join(found, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    groups = stored(linked.groupBy("root").agg(F.min("first").alias("keep")), "near_copy_groups")
    classes = stored(linked.join(groups, "root").select("print", "keep"), "near_copy_classes")
    return prints.join(classes, "print").select(
        "row", "id", "print", F.col("keep.id").alias("component"), (F.col("keep.row") == F.col("row")).alias("kept"),
        *[c for c in prints.columns if c not in ("row", "id", "print")])


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns as they were."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       F.col(text_column).alias("text"), *row_keys(docs))
    kept = link_near_copies(rows, shingle, max_bits).select("key1", "key2", F.col("kept").cast("int").alias("times"))
    return rows_as_often(docs, kept, "near_copies")
