"""Joining points to the closed interval that holds them.

Spark plans a bare ``start <= x AND x <= end`` condition as a nested-loop
join.  Here every range is spread over the fixed-width buckets it touches
(``value >> bits``) so the join becomes an equi-join on the bucket, with the
interval test as a residual condition.  A point lies in exactly one bucket,
so no match is produced twice.  For non-overlapping ranges the bucketed
table has at most ``ranges + 2**(domain_bits - bits)`` rows; it is
broadcast only when its counted size is under ``broadcast_rows``, otherwise
both sides shuffle on the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_COL = "_range_bucket"


def bucket_ranges(ranges: DataFrame, start_col: str, end_col: str, bits: int = 16) -> DataFrame:
    """One row per (range, bucket) the range touches."""
    return ranges.withColumn(
        BUCKET_COL,
        F.explode(F.sequence(F.shiftright(F.col(start_col), bits), F.shiftright(F.col(end_col), bits))))


def join_range(points: DataFrame, ranges: DataFrame, point_col: str, start_col: str, end_col: str,
               range_cols: list[str], how: str = "left", bits: int = 16,
               broadcast_rows: int = 2_000_000) -> DataFrame:
    """Attach ``range_cols`` of the range with ``start <= point <= end``.

    ``how`` is 'left' (points without a range keep NULLs) or 'inner'.
    Ranges must not overlap if each point is to match at most once.
    """
    wanted = list(dict.fromkeys([start_col, end_col, *range_cols]))
    renamed = ranges.select(*[F.col(c).alias(f"_r_{c}") for c in wanted])
    bucketed = bucket_ranges(renamed, f"_r_{start_col}", f"_r_{end_col}", bits)
    if bucketed.count() <= broadcast_rows:
        bucketed = F.broadcast(bucketed)
    pts = points.withColumn(BUCKET_COL, F.shiftright(F.col(point_col), bits))
    cond = ((pts[BUCKET_COL] == bucketed[BUCKET_COL])
            & (pts[point_col] >= bucketed[f"_r_{start_col}"])
            & (pts[point_col] <= bucketed[f"_r_{end_col}"]))
    joined = pts.join(bucketed, cond, how)
    return joined.select(*[pts[c] for c in points.columns],
                         *[bucketed[f"_r_{c}"].alias(c) for c in range_cols])
