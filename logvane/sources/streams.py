"""Streaming sources: landed files, Kafka topics and the rate generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_files(spark: SparkSession, path: str, glob: str = "*", headers: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Each new complete text file under ``path`` is read once: line, file path and static headers."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.text(path).select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file"))
    if headers:
        df = df.withColumn("headers", F.create_map(*[x for k, v in headers.items() for x in (F.lit(k), F.lit(v))]))
    return df


def read_kafka(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to topics and decode keys and values as strings.

    ``starting_offsets`` is 'earliest', 'latest' or a JSON offset map; after
    the first run the checkpoint decides where to resume.  Needs the Kafka
    connector on the classpath.
    """
    df = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return df.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                     "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                     F.col("timestamp").alias("kafka_ts"))


def stream_rate(spark: SparkSession, rows_per_second: int = 100, partitions: int = 3,
                ramp_up_seconds: int = 0) -> DataFrame:
    """A partitioned (timestamp, value) stream generated at a fixed rate."""
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
            .option("numPartitions", partitions).option("rampUpTime", f"{ramp_up_seconds}s").load())
