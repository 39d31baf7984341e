"""Idempotent stream sinks: keyed change logs and append-once tables.

Layout of a sink folder: ``<dir>/batch_id=<n>/attempt=<id>/part-*.parquet``.
Each write goes to a fresh attempt folder and is complete once it holds a
``_SUCCESS`` marker.  A replayed batch whose attempt is already complete is
skipped (a replay carries the same rows); readers take one complete attempt
per batch, so an attempt cut short by a lost executor or driver is ignored.
Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logvane.operators.keyed import latest_per_key, upsert_by_key
from logvane.sources import fs


def _batch_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/batch_id={batch_id:012d}"


def complete_attempt(spark: SparkSession, out_dir: str, batch_id: int) -> str | None:
    """The first complete attempt folder of a batch, or None when the batch is not stored yet."""
    attempts = [d for d in fs.list_complete_subdirs(spark, _batch_path(out_dir, batch_id)) if d.startswith("attempt=")]
    return f"{_batch_path(out_dir, batch_id)}/{attempts[0]}" if attempts else None


def stored_batches(spark: SparkSession, out_dir: str) -> list[str]:
    """One complete attempt folder per stored batch."""
    paths = []
    for d in fs.list_subdirs(spark, out_dir):
        if d.startswith("batch_id="):
            done = complete_attempt(spark, out_dir, int(d.split("=", 1)[1]))
            if done:
                paths.append(done)
    return paths


def read_batches(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame | None:
    """All stored batches of a sink as one table with a batch_id column.

    Pass the ``schema`` of a partitioned sink: batches without rows leave no file to take it from.
    """
    paths = stored_batches(spark, out_dir)
    if not paths:
        return None
    reader = spark.read.option("basePath", out_dir)
    if schema:
        reader = reader.schema(StructType([*schema, StructField("batch_id", LongType())]))
    return reader.parquet(*paths).drop("attempt")


def new_attempt(out_dir: str, batch_id: int) -> str:
    return f"{_batch_path(out_dir, batch_id)}/attempt={uuid.uuid4().hex}"


def write_batch(df: DataFrame, out_dir: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one batch unless a complete attempt of it is already stored."""
    if complete_attempt(df.sparkSession, out_dir, batch_id):
        return
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(new_attempt(out_dir, batch_id))


def changelog_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer storing each batch's changed rows (absolute values)."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out_dir, batch_id)
    return write


def latest_from_changelog(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current value per key: the row from the greatest batch that changed it."""
    batches = read_batches(spark, out_dir)
    if batches is None:
        return spark.createDataFrame([], schema)
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    latest = latest_per_key(batches.select(*cols, "batch_id"), keys, ["batch_id"])
    return latest.select(*cols)


DAY_COL = "_day"


def unseen(df: DataFrame, out_dir: str, batch_id: int, key: str, time_col: str | None = None) -> DataFrame:
    """Rows of a batch, one per ``key``, whose key no earlier batch in ``out_dir`` has.

    A replay of batch n compares only with batches before n.  With
    ``time_col`` the rows get a day column, and the batch is compared only
    with stored rows of the days it touches.
    """
    new = df.dropDuplicates([key])
    if time_col:
        new = new.withColumn(DAY_COL, F.date_format(time_col, "yyyy-MM-dd"))
    stored = read_batches(df.sparkSession, out_dir, new.schema)
    if stored is None:
        return new
    earlier = stored.where(F.col("batch_id") < batch_id)
    if time_col:
        days = [r[0] for r in new.select(DAY_COL).distinct().collect()]
        earlier = earlier.where(F.col(DAY_COL).isin(days))
    return new.join(earlier.select(key), key, "left_anti")


def append_once_writer(spark: SparkSession, out_dir: str, key: str, partition_by: list[str] | None = None,
                       time_col: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer appending rows whose ``key`` is not stored yet.

    With ``time_col`` (equal on all copies of a key) the stored rows are
    partitioned by its day, so that ``unseen`` reads a few partitions instead
    of the whole table.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if complete_attempt(spark, out_dir, batch_id):
            return
        new = unseen(df, out_dir, batch_id, key, time_col)
        write_batch(new, out_dir, batch_id, [*(partition_by or []), *([DAY_COL] if time_col else [])])
    return write


def upsert_writer(spark: SparkSession, table_dir: str, keys: list[str],
                  order: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer upserting each batch into a keyed snapshot table."""
    def write(df: DataFrame, batch_id: int) -> None:
        upsert_by_key(spark, table_dir, df, keys, order)
    return write


def run_available(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update", processing_time: str | None = None, every: str | None = None) -> None:
    """Run a stream over everything available now and wait for it.

    With ``processing_time`` it runs on that timer until someone stops it;
    with ``every`` it runs on a timer and stops once it has read what is there.
    """
    w = stream.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if every:
        query = w.trigger(processingTime=every).start()
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    w.start().awaitTermination()
