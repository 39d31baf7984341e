"""Positions, top-n and ranks that stay distributed.

``with_global_position`` numbers the rows of a large table in a total order
without a window over a single partition: the table is range-partitioned by
the sort, each row gets its partition index and its place inside the
partition, and a tiny table of partition sizes (one row per partition) gives
each partition its offset.  Hot keys are spread by the range partitioner
like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvane.session import materialize

_ID = "_pos_id"
_PART = "_pos_part"
_OFFSET = "_pos_offset"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position column following ``order`` (which must be total)."""
    ordered = materialize(df.orderBy(*order).withColumn(_ID, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ID), _ROW_BITS)
    sizes = ordered.groupBy(part.alias(_PART)).count()
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(_OFFSET))
    row_in_part = F.col(_ID).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ordered.join(F.broadcast(offsets), part == F.col(_PART))
            .withColumn(name, F.col(_OFFSET) + row_in_part + 1)
            .drop(_ID, _PART, _OFFSET))


def with_group_position(df: DataFrame, group: str, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position inside each ``group`` following ``order`` (total within a group).

    A place in the group is the place in the whole table less the first one
    of the group, so a group of any size is sorted by many tasks.
    """
    placed = materialize(with_global_position(df, [F.col(group), *order], "_place"))
    firsts = placed.groupBy(group).agg(F.min("_place").alias("_first"))
    return placed.join(firsts, group).withColumn(name, F.col("_place") - F.col("_first") + 1).drop("_place", "_first")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    name: str = "rank", method: str = "row_number") -> DataFrame:
    """Keep the first ``n`` rows per group by ``order``.

    ``method`` is 'row_number' (exactly n), 'rank' (ties at the cut stay,
    with gaps) or 'dense_rank'.  Filtering directly on the rank lets Spark
    plan a WindowGroupLimit, which trims each group before the shuffle, so a
    hot group sends only n rows per map task.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, fn().over(w)).where(F.col(name) <= n)


def first_n(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with 1-based positions (top-k report)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
