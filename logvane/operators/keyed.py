"""Latest row per key and upserts into keyed snapshot tables.

Parquet has no MERGE, so a keyed table is a series of snapshot folders
``v=<n>``.  An upsert reads the newest complete snapshot, keeps the newest
row per key among it and the updates, and writes the next snapshot.  It
never overwrites the folder it reads, and a rerun with the same input
writes an identical snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.sources.fs import list_complete_subdirs


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (the last one wins)."""
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col("_best")[c].alias(c) for c in payload])


def _version_of(name: str) -> int | None:
    if name.startswith("v="):
        try:
            return int(name[2:])
        except ValueError:
            return None
    return None


def latest_snapshot_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = [v for v in (_version_of(n) for n in list_complete_subdirs(spark, table_dir)) if v is not None]
    return f"{table_dir}/v={max(versions):08d}" if versions else None


def read_keyed_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_snapshot_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def upsert_by_key(spark: SparkSession, table_dir: str, updates: DataFrame, keys: list[str],
                  order: list[str] | None = None) -> str:
    """Write the next snapshot of a keyed table and return its folder.

    ``order`` decides which row wins for a key (greatest wins); without it
    an update replaces the stored row, and updates must be unique per key.
    """
    current = read_keyed_table(spark, table_dir)
    if order is None:
        tagged = updates.withColumn("_upd", F.lit(1))
        if current is not None:
            tagged = current.select(*updates.columns).withColumn("_upd", F.lit(0)).unionByName(tagged)
        merged = latest_per_key(tagged, keys, ["_upd"]).drop("_upd")
    else:
        merged_input = updates if current is None else current.select(*updates.columns).unionByName(updates)
        merged = latest_per_key(merged_input, keys, order)
    path = latest_snapshot_path(spark, table_dir)
    nxt = 1 if path is None else _version_of(path.rsplit("/", 1)[1]) + 1
    out = f"{table_dir}/v={nxt:08d}"
    merged.write.mode("errorifexists").parquet(out)
    return out
