"""The landed tables of the media service and the web shop.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers select
only the columns a job needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvane.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Scan one table, keeping only ``columns`` when given."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of its files.

    A table stored as a folder ``<name>.parquet`` is streamed from there;
    otherwise new files under ``root`` named ``<name>*.parquet`` are.  Each
    file is picked up once, in arrival order.  The schema is taken from the
    files present.
    """
    use_utc(spark)
    from logvane.sources.fs import glob, is_folder

    folder = table_path(root, name)
    if is_folder(spark, folder):
        reader = spark.readStream.schema(spark.read.parquet(folder).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    pattern = f"{name}*.parquet"
    files = glob(spark, f"{root.rstrip('/')}/{pattern}")
    if not files:
        raise FileNotFoundError(f"no {pattern} under {root}")
    schema = spark.read.parquet(files[0]).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)
