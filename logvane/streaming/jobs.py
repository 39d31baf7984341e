"""Streaming jobs over landed tables read as streams.

Every job takes a streaming DataFrame, so the same code runs on a folder of
landed files, on Kafka (see ``logvane.sources.streams``) or on a test
folder.  Each ``*_job`` function drains the available input into its sink
and returns the sink's current content as a batch DataFrame; running it
again with the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvane.functions.fields import words_on_single_space
from logvane.functions.ip import ipv4_to_num
from logvane.operators.keyed import read_keyed_table
from logvane.operators.range_join import join_range
from logvane.plans.common import UNKNOWN_PROVINCE, purchase_rejects, purchases, flow_records
from logvane.plans.service import WINDOW_MINUTES
from logvane.plans.traffic import totals
from logvane.sources import fs
from logvane.sources.sinks import write_lines
from logvane.streaming import sinks


def _out(run_dir: str) -> tuple[str, str]:
    return f"{run_dir}/out", f"{run_dir}/checkpoint"


# ----------------------------------------------------------------------------- ingestion

def ingest_once(stream: DataFrame, run_dir: str, key: str, columns: list[str],
                partition_by: list[str] | None = None, time_col: str | None = None) -> DataFrame:
    """Append each ``key`` once to the sink, whatever the redeliveries.

    ``time_col`` names a column equal on all copies of a key (a landing
    time); the duplicate check then reads only the days a batch touches.
    """
    spark = stream.sparkSession
    out, ck = _out(run_dir)
    sinks.run_available(stream.select(*columns),
                        sinks.append_once_writer(spark, out, key, partition_by, time_col), ck, output_mode="append")
    stored = sinks.read_batches(spark, out, stream.select(*columns).schema)
    return stored.select(*columns) if stored is not None else spark.createDataFrame([], stream.select(*columns).schema)


def ingest_records(stream: DataFrame, run_dir: str, columns: list[str]) -> DataFrame:
    """Store decoded records unchanged; a replayed batch rewrites its own folder."""
    spark = stream.sparkSession
    out, ck = _out(run_dir)
    sinks.run_available(stream.select(*columns), sinks.changelog_writer(out), ck, output_mode="append")
    stored = sinks.read_batches(spark, out)
    return stored.select(*columns) if stored is not None else spark.createDataFrame([], stream.select(*columns).schema)


# ----------------------------------------------------------------------------- service log windows

def online_users_stream(records: DataFrame, delay: str = "1 minute", minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Distinct users per event-time window, emitted when the window closes.

    One record per (window, user) is kept by a de-duplication whose state
    is dropped once the watermark passes the window; the count per window
    is chained after it in append mode.
    """
    w = (records.withWatermark("event_time", delay)
         .select(F.window("event_time", f"{minutes} minutes").alias("w"), "user"))
    per_user = w.dropDuplicates(["w", "user"])
    counts = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("users"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.date_format("w.start", "yyyyMMddHHmm").alias("window_key"), "users")


def online_users_job(records: DataFrame, run_dir: str, delay: str = "1 minute") -> DataFrame:
    """One wide row per closed window, keyed by window_key.

    Append mode emits each window once, so every batch stores only its newly
    closed windows (a keyed change log); the table view takes the latest row
    per window_key, which also absorbs a replayed batch.
    """
    spark = records.sparkSession
    out, ck = _out(run_dir)
    sinks.run_available(online_users_stream(records, delay), sinks.changelog_writer(out), ck, output_mode="append")
    return sinks.latest_from_changelog(spark, out, ["window_key"],
                                       "window_start timestamp, window_key string, users bigint")


def first_events(records: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """First event per (window, user)."""
    w = records.select(F.window("event_time", f"{minutes} minutes").start.alias("window_start"), "user", "event_time")
    return w.groupBy("window_start", "user").agg(F.min("event_time").alias("first_event"))


def window_dedup_job(records: DataFrame, run_dir: str) -> DataFrame:
    """First event per (window, user), however late it arrives.

    Each batch stores its own first events, and the earliest of them is found
    when reading.  The stream so keeps no state, though no window ever closes.
    """
    spark = records.sparkSession
    out, ck = _out(run_dir)

    def write(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(first_events(df), out, batch_id)

    sinks.run_available(records.select("event_time", "user"), write, ck, output_mode="append")
    stored = sinks.read_batches(spark, out)
    if stored is None:
        return spark.createDataFrame([], "window_start timestamp, user string, first_event timestamp")
    return stored.groupBy("window_start", "user").agg(F.min("first_event").alias("first_event"))


def drop_late_stream(records: DataFrame, delay: str = "1 minute", minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Records whose window had not closed under the watermark when they arrived.

    A de-duplication keyed by (window, record_id) carries the watermark:
    rows of windows that ended at or before it are dropped as late.
    """
    cols = [c for c in records.columns if c != "event_time"]
    w = (records.withWatermark("event_time", delay)
         .select(*cols, F.unix_micros("event_time").alias("_event_us"),
                 F.window("event_time", f"{minutes} minutes").alias("_w")))
    kept = w.dropDuplicates(["_w", "record_id"])
    return kept.select(*cols, F.timestamp_micros("_event_us").alias("event_time"))


def drop_late_job(records: DataFrame, run_dir: str, delay: str = "1 minute") -> DataFrame:
    spark = records.sparkSession
    out, ck = _out(run_dir)
    cols = ["record_id", "server", "event_time", "user"]
    sinks.run_available(drop_late_stream(records.select(*cols), delay), sinks.changelog_writer(out), ck,
                        output_mode="append")
    stored = sinks.read_batches(spark, out)
    return stored.select(*cols) if stored is not None else spark.createDataFrame(
        [], "record_id bigint, server string, event_time timestamp, user string")


def upsert_latest_job(records: DataFrame, run_dir: str) -> DataFrame:
    """Latest record per server (greatest event_time, then record_id) in a keyed table."""
    spark = records.sparkSession
    out, ck = _out(run_dir)
    cols = ["server", "event_time", "record_id", "level", "action"]
    sinks.run_available(records.select(*cols), sinks.upsert_writer(spark, out, ["server"], ["event_time", "record_id"]),
                        ck, output_mode="append")
    table = read_keyed_table(spark, out)
    return table.select(*cols) if table is not None else spark.createDataFrame([], records.select(*cols).schema)


# ----------------------------------------------------------------------------- running totals

def running_totals_job(stream: DataFrame, run_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Drain an update-mode aggregation into a keyed change log and read the totals.

    Each batch stores absolute values for the keys it changed, so replays
    never double count; the current total of a key is its latest row.
    """
    spark = stream.sparkSession
    out, ck = _out(run_dir)
    sinks.run_available(stream, sinks.changelog_writer(out), ck, output_mode="update")
    return sinks.latest_from_changelog(spark, out, keys, schema)


def revenue_total_stream(raw: DataFrame) -> DataFrame:
    """Running revenue and order count over valid purchase records."""
    p = purchases(raw)
    return p.groupBy(F.lit("all").alias("_k")).agg(F.sum("price").cast("decimal(38,2)").alias("revenue"),
                                                  F.count(F.lit(1)).alias("orders"))


def revenue_by_category_stream(raw: DataFrame) -> DataFrame:
    p = purchases(raw)
    return p.groupBy("category").agg(F.sum("price").cast("decimal(38,2)").alias("revenue"),
                                     F.count(F.lit(1)).alias("orders"))


def revenue_by_region_stream(raw: DataFrame, ranges: DataFrame) -> DataFrame:
    """Running revenue per province of the buyer's IP (stream-static range join)."""
    p = purchases(raw).withColumn("ip_num", ipv4_to_num(F.col("ip")))
    located = join_range(p, ranges, "ip_num", "start_num", "end_num", ["province"], how="left")
    return (located.groupBy(F.coalesce("province", F.lit(UNKNOWN_PROVINCE)).alias("province"))
            .agg(F.sum("price").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def first_seen_stream(raw: DataFrame) -> DataFrame:
    """Per product: arrival time of its first valid order and the running count."""
    p = purchases(raw)
    return p.groupBy("product").agg(F.min("kafka_ts").alias("first_seen"), F.count(F.lit(1)).alias("orders"))


def purchase_rejects_job(raw: DataFrame, run_dir: str) -> DataFrame:
    """Malformed purchase records, stored as they are skipped."""
    spark = raw.sparkSession
    out, ck = _out(run_dir)
    sinks.run_available(purchase_rejects(raw), sinks.changelog_writer(out), ck, output_mode="append")
    stored = sinks.read_batches(spark, out)
    return stored if stored is not None else spark.createDataFrame([], "record_id bigint, value string, reason string")


def traffic_totals_stream(raw: DataFrame) -> DataFrame:
    return totals(flow_records(raw))


def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """Stateful word counts since the start (state is kept for every word)."""
    words = lines.select(F.explode(words_on_single_space(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count_job(lines: DataFrame, run_dir: str) -> DataFrame:
    """Word counts within each micro-batch, no carry-over; rows tagged by batch."""
    spark = lines.sparkSession
    out, ck = _out(run_dir)

    def write(df: DataFrame, batch_id: int) -> None:
        words = df.select(F.explode(words_on_single_space(F.col("line"))).alias("word"))
        sinks.write_batch(words.groupBy("word").agg(F.count(F.lit(1)).alias("count")), out, batch_id)

    sinks.run_available(lines.select("line"), write, ck, output_mode="append")
    stored = sinks.read_batches(spark, out)
    return stored.select("batch_id", "word", "count") if stored is not None else spark.createDataFrame(
        [], "batch_id int, word string, count bigint")


def window_word_count_stream(lines: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Word counts per processing-time window (time of arrival), update mode.

    Windows keep state until the query stops; use it with a bounded run or
    a state store sized for the open windows.
    """
    words = lines.select(F.current_timestamp().alias("arrival"),
                         F.explode(words_on_single_space(F.col("line"))).alias("word"))
    return (words.groupBy(F.window("arrival", width).start.alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


# ----------------------------------------------------------------------------- event routing and landing

def route_of(body):
    """'letter' for an ASCII letter first, 'number' for a digit, else 'other'."""
    first = F.substring(body, 1, 1)
    return (F.when(first.rlike("^[A-Za-z]$"), "letter").when(first.rlike("^[0-9]$"), "number").otherwise("other"))


def clean_body(body, pattern: str = ","):
    """Remove every match of ``pattern`` from the body."""
    return F.regexp_replace(body, pattern, "")


def landing_folder(ts, minutes: int = 10):
    """'yyyy-MM-dd/HHmm' of ``ts`` in UTC with the minute rounded down to ``minutes``."""
    minute = F.floor(F.minute(ts) / minutes) * minutes
    return F.concat(F.date_format(ts, "yyyy-MM-dd/HH"), F.lpad(minute.cast("string"), 2, "0"))


def header_path(template: str, headers):
    """Fill '%{name}' placeholders from a header map; a missing value is empty."""
    import re

    parts, pos = [], 0
    for m in re.finditer(r"%\{([^}]*)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(headers[m.group(1)], F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def source_headers(source_file):
    """Headers of a landed line: host (before '/') and fileName (after it)."""
    return F.create_map(F.lit("host"), F.substring_index(source_file, "/", 1),
                        F.lit("fileName"), F.regexp_extract(source_file, r"(?s)^[^/]*/(.*)$", 1))


def rolled_lines(lines: DataFrame, folder_col: str, prefix: str, max_lines: int, max_bytes: int,
                 max_seconds: float) -> DataFrame:
    """``line`` and the ``file`` it goes to: its folder and a name from ``prefix``, the task and a number.

    A file is full when the next line would take it over ``max_bytes`` (a
    longer line has a file of its own), when it holds ``max_lines``, or when it
    has been open for ``max_seconds``.  Large folders are spread over several tasks.
    """
    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, number, held, size, opened = None, 0, 0, 0, 0.0
        task = TaskContext.get().partitionId()
        for batch in batches:
            names, now = [], time.monotonic()
            lengths = pc.fill_null(pc.binary_length(batch.column("line")), 0).to_pylist()
            for name, length in zip(batch.column(folder_col).to_pylist(), lengths):
                if name != folder:
                    folder, number, held, size, opened = name, 0, 0, 0, now
                elif held == max_lines or size + length + 1 > max_bytes or now - opened >= max_seconds:
                    number, held, size, opened = number + 1, 0, 0, now
                held, size = held + 1, size + length + 1
                names.append(f"{name or ''}/{prefix}-{task:05d}-{number}.txt")
            yield pa.RecordBatch.from_arrays([batch.column("line"), pa.array(names, pa.string())], names=["line", "file"])
    spread = lines.select(folder_col, "line").hint("rebalance", folder_col).sortWithinPartitions(folder_col)
    return spread.mapInArrow(roll, "line string, file string")


def land_text_job(stream: DataFrame, run_dir: str, folder_col: str, max_lines_per_file: int = 1_000_000,
                  max_bytes_per_file: int = 512_000, max_seconds_per_file: float = 60,
                  processing_time: str | None = None, time_col: str = "received_at") -> DataFrame:
    """Land each log_id's line once as text under its folder; return (log_id, folder) landed.

    The files lie under ``<run_dir>/out/<folder>/`` and roll by size, by
    line count and by age (see ``rolled_lines``); every trigger closes its
    files.  Which line goes to which file is stored first, then tasks write the
    files, so a replay after a failure writes the same ones again.  Copies are
    looked for among the lines landed on the same days (``time_col``).
    """
    spark = stream.sparkSession
    out, ck = _out(run_dir)
    staging, manifest = f"{run_dir}/staging", f"{run_dir}/manifest"

    def write(df: DataFrame, batch_id: int) -> None:
        if sinks.complete_attempt(spark, manifest, batch_id):
            return
        new = sinks.unseen(df, manifest, batch_id, "log_id", time_col).persist()
        planned, made = sinks.complete_attempt(spark, staging, batch_id), None
        if not planned:
            planned = made = sinks.new_attempt(staging, batch_id)
            rolled_lines(new, folder_col, f"part-{batch_id:06d}", max_lines_per_file, max_bytes_per_file,
                         max_seconds_per_file).write.parquet(made)
        write_lines(spark.read.schema("line string, file string").parquet(planned), out)
        sinks.write_batch(new.select("log_id", folder_col, sinks.DAY_COL), manifest, batch_id, [sinks.DAY_COL])
        new.unpersist()
        if made:
            fs.remove_folder(spark, made)

    sinks.run_available(stream, write, ck, output_mode="append", processing_time=processing_time)
    stored = sinks.read_batches(spark, manifest)
    return stored.select("log_id", folder_col) if stored is not None else spark.createDataFrame(
        [], f"log_id bigint, {folder_col} string")


def append_jdbc_job(counts: DataFrame, run_dir: str, url: str, table: str) -> DataFrame:
    """Append the changed rows of each batch, tagged by batch id, to a JDBC table.

    A replayed batch first deletes its own rows, so the change log holds each
    batch once.
    """
    spark = counts.sparkSession
    _, ck = _out(run_dir)
    from logvane.sources.jdbc import execute, table_exists

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if table_exists(spark, url, table):  # not before the first batch
            execute(spark, url, f"DELETE FROM {table} WHERE batch_id = {int(batch_id)}")
        rows.write.mode("append").jdbc(url, table)

    sinks.run_available(counts, write, ck, output_mode="update")
    return spark.read.jdbc(url, table)


CSV_FIELDS = "number string, name string, type string, contentKey string, contentNum string, num string"
# A field in double quotes may hold commas, and a doubled quote stands for one; spaces belong to the text.
CSV_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_NUMBER = r"^[ \"]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \"]*$"


def csv_totals_stream(lines: DataFrame, key: str = "name", value: str = "num", fields: str = CSV_FIELDS) -> DataFrame:
    """Running sum of ``value`` per ``key`` over CSV lines without headers (column ``line``).

    Blank lines are skipped, missing fields and empty keys are null, and so is
    a value that is no decimal number.
    """
    row = lines.where(F.trim("line") != "").select(F.from_csv("line", F.lit(fields), CSV_TEXT).alias("r"))
    number = F.regexp_extract(F.col(f"r.{value}"), CSV_NUMBER, 1).try_cast("double")
    name = F.when(F.col(f"r.{key}") != "", F.col(f"r.{key}"))
    return row.groupBy(name.alias(key)).agg(F.sum(number).alias("total"))


def csv_totals_job(lines: DataFrame, run_dir: str, every: str = "1 second") -> DataFrame:
    """Store the totals that changed, on a timer, until all that has arrived is read; returns the current totals."""
    out, ck = _out(run_dir)
    sinks.run_available(csv_totals_stream(lines), sinks.changelog_writer(out), ck, output_mode="update", every=every)
    return sinks.latest_from_changelog(lines.sparkSession, out, ["name"], "name string, total double")
