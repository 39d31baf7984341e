"""Equi-joins whose keys may be very hot.

A key with many rows on the right side, or with many matches, is split into
chunks by a hash of the right row's item; its left rows are copied once
per chunk.  Every (left, right) match still meets exactly once, but the
work of a hot key is spread over many tasks instead of one.  Keys below
the chunk size keep one chunk, so ordinary keys are not copied at all.
The number of tasks follows the matches, not the bytes that are read: short
rows can have very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 10_000  # most keys that travel to the rows
MATCHES = 1_000_000  # matches that one task makes


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, count: str, total: int,
                      group: str | None = None) -> DataFrame:
    """Inner join with ``table``, which has one row per key and in ``count`` how many of the ``total`` rows hold it.

    Keys that hold over 1 in 10,000 rows are at most 10,000; they are
    broadcast.  Only the others are shuffled, and none of them is hot.
    ``table`` is read three times and should be stored.  Shuffled rows are
    dealt so that a task has about ``MATCHES`` of them at most; those of a
    ``group`` then come together again, for a step that works on groups.
    """
    frequent = F.col(count) * FREQUENT > total
    often = rows.join(F.broadcast(table.where(frequent)), key)
    others = rows.join(F.broadcast(table.where(frequent).select(key)), key, "left_anti")
    rare = table.where(~frequent)
    tasks = -(-total // MATCHES)
    if tasks > 1:
        others, rare = (side.repartition(tasks, key) for side in (others, rare))
    seldom = others.join(rare, key)
    if tasks > 1 and group:
        seldom = seldom.repartition(tasks, group)
    return often.unionByName(seldom)


_PARTS = "_hot_parts"
_CHUNK = "_hot_chunk"


def split_hot_join(left: DataFrame, right: DataFrame, key: str, right_item: str,
                   chunk_rows: int = 4096, matches: int = MATCHES) -> DataFrame:
    """Inner join on ``key`` with hot keys split into chunks of about ``chunk_rows`` right rows.

    All matches are counted first, and about ``matches`` of them go to each task.
    No chunk has over about a quarter of that, so a task's memory does not follow the
    square of a key's rows.
    """
    right_rows = right.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    sizes = left.groupBy(key).agg(F.count(F.lit(1)).alias("_m")).join(right_rows, key)
    found = sizes.agg(F.sum(F.col("_m") * F.col("_n"))).first()[0]
    tasks = -(-(found or 0) // matches)
    wanted = F.greatest(F.ceil(F.col("_n") / chunk_rows), F.ceil(4 * F.col("_m") * F.col("_n") / matches))
    parts = sizes.select(key, F.least(wanted, F.col("_n")).cast("int").alias(_PARTS))
    r = right.join(parts, key).withColumn(_CHUNK, F.pmod(F.xxhash64(right_item), F.col(_PARTS)).cast("int"))
    copies = F.explode(F.sequence(F.lit(0), F.col(_PARTS) - 1))
    lt = left.join(parts, key).withColumn(_CHUNK, copies)
    if tasks > 1:
        lt, r = (side.repartition(tasks, key, _CHUNK) for side in (lt, r))
    return lt.join(r.drop(_PARTS), [key, _CHUNK]).drop(_CHUNK, _PARTS)
