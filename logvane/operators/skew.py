"""Counting a key that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_count(df: DataFrame, key: str, row_id: list[str], salts: int = 32,
                 name: str = "count") -> DataFrame:
    """Rows per key, counted in two steps over (key, salt) then key.

    The salt is a hash of the row id, so the first shuffle spreads a hot key
    over ``salts`` tasks and the second adds at most ``salts`` partial
    counts per key.  Partial aggregation already combines map-side; the
    salt bounds the work of the reduce task of the hot key as well.
    """
    salt = F.pmod(F.xxhash64(*row_id), F.lit(salts))
    partial = df.groupBy(key, salt.alias("_salt")).agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(key).agg(F.sum("_n").cast("bigint").alias(name))
