"""Stream jobs over the landed tables, drained with availableNow triggers.

Each function reads one landed table as a file stream, runs the streaming
job into a sink under a fresh folder of the shared work area, and returns
what the sink holds once the stream is drained.  Pass ``run_dir`` to reuse
a checkpoint and resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.functions.fields import field
from logvane.functions.times import parse_log_time
from logvane.functions.urls import url_param
from logvane.plans import sql_parts as q
from logvane.plans.common import DETAIL_PATH, UNKNOWN_PROVINCE, access_fields, parse_service
from logvane.session import work_path
from logvane.sources.tables import read_table, stream_table
from logvane.streaming import charts, jobs


def _dir(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir or work_path(spark, name)


def ingest_access_log(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Landed access lines, stored once per log_id in arrival order."""
    s = stream_table(spark, root, "access_log")
    return jobs.ingest_once(s, _dir(spark, "ingest_access_log", run_dir), "log_id",
                            ["log_id", "source_file", "received_at", "line"], time_col="received_at")


def ingest_service_log(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Service-log records stored decoded and unchanged, once each."""
    s = stream_table(spark, root, "service_log")
    return jobs.ingest_records(s, _dir(spark, "ingest_service_log", run_dir),
                               ["record_id", "kafka_partition", "kafka_offset", "kafka_ts",
                                F.col("value").cast("string").alias("value")])


def _service_stream(spark: SparkSession, root: str) -> DataFrame:
    return parse_service(stream_table(spark, root, "service_log"))


def stream_online_users(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Distinct users per closed 5-minute window, 1-minute watermark."""
    return jobs.online_users_job(_service_stream(spark, root), _dir(spark, "stream_online_users", run_dir))


def stream_window_dedup(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """One row per user per 5-minute window with the user's first event."""
    return jobs.window_dedup_job(_service_stream(spark, root), _dir(spark, "stream_window_dedup", run_dir))


def stream_drop_late(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Service records kept by a 1-minute watermark on 5-minute windows."""
    return jobs.drop_late_job(_service_stream(spark, root), _dir(spark, "stream_drop_late", run_dir))


def stream_csv_totals(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Running sum per name over the lines of CSV usage files."""
    lines = stream_table(spark, root, "csv_files").select("line")
    return jobs.csv_totals_job(lines, _dir(spark, "stream_csv_totals", run_dir))


def stream_upsert_latest(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Latest service record per server, kept in a keyed table."""
    return jobs.upsert_latest_job(_service_stream(spark, root), _dir(spark, "stream_upsert_latest", run_dir))


def stream_revenue_total(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Exactly-once running revenue over the purchase stream; rejects stored apart."""
    d = _dir(spark, "stream_revenue_total", run_dir)
    raw = stream_table(spark, root, "purchase_log")
    jobs.purchase_rejects_job(raw, f"{d}/rejects")
    totals = jobs.running_totals_job(jobs.revenue_total_stream(raw), f"{d}/totals", ["_k"],
                                     "_k string, revenue decimal(38,2), orders bigint")
    return totals.select("revenue", "orders")


def stream_revenue_by_category(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Exactly-once running revenue per category."""
    raw = stream_table(spark, root, "purchase_log")
    return jobs.running_totals_job(jobs.revenue_by_category_stream(raw),
                                   _dir(spark, "stream_revenue_by_category", run_dir), ["category"],
                                   "category string, revenue decimal(38,2), orders bigint")


def stream_revenue_by_region(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Exactly-once running revenue per province of the buyer's IP."""
    raw = stream_table(spark, root, "purchase_log")
    ranges = read_table(spark, root, "ip_ranges", "start_num", "end_num", "province")
    return jobs.running_totals_job(jobs.revenue_by_region_stream(raw, ranges),
                                   _dir(spark, "stream_revenue_by_region", run_dir), ["province"],
                                   "province string, revenue decimal(38,2), orders bigint")


def stream_first_seen(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Per product, the arrival time of its first order and its order count."""
    raw = stream_table(spark, root, "purchase_log")
    return jobs.running_totals_job(jobs.first_seen_stream(raw), _dir(spark, "stream_first_seen", run_dir),
                                   ["product"], "product string, first_seen timestamp, orders bigint")


def stream_traffic_totals(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Running byte totals per phone over the traffic stream (update mode)."""
    raw = stream_table(spark, root, "flow_log")
    return jobs.running_totals_job(jobs.traffic_totals_stream(raw), _dir(spark, "stream_traffic_totals", run_dir),
                                   ["phone"], "phone string, up_bytes bigint, down_bytes bigint, total_bytes bigint")


def stream_running_word_count(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Word counts since the start over the text-line stream."""
    raw = stream_table(spark, root, "text_files")
    return jobs.running_totals_job(jobs.running_word_count_stream(raw),
                                   _dir(spark, "stream_running_word_count", run_dir), ["word"],
                                   "word string, count bigint")


def stream_batch_word_count(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Word counts within each micro-batch of the text-line stream."""
    raw = stream_table(spark, root, "text_files", max_files_per_trigger=1)
    return jobs.batch_word_count_job(raw, _dir(spark, "stream_batch_word_count", run_dir))


def stream_window_word_count(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Comma-split word counts per 5-minute processing-time window."""
    raw = stream_table(spark, root, "text_files")
    return jobs.running_totals_job(jobs.window_word_count_stream(raw),
                                   _dir(spark, "stream_window_word_count", run_dir), ["window_start", "word"],
                                   "window_start timestamp, word string, count bigint")


def _access_once(spark: SparkSession, root: str, name: str, run_dir: str | None, columns: list,
                 partition_by: list[str] | None = None) -> DataFrame:
    s = stream_table(spark, root, "access_log")
    rows = s.select("received_at", *columns)
    return jobs.ingest_once(rows, _dir(spark, name, run_dir), "log_id", rows.columns, partition_by, "received_at")


def stream_route_events(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Events tagged by their first character, each route in its own folder."""
    out = _access_once(spark, root, "stream_route_events", run_dir,
                       ["log_id", jobs.route_of(F.col("line")).alias("route"), F.col("line").alias("body")], ["route"])
    return out.select("log_id", "route")


def stream_clean_body(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Event bodies with every comma removed, stored once per log_id."""
    out = _access_once(spark, root, "stream_clean_body", run_dir,
                       ["log_id", jobs.clean_body(F.col("line")).alias("body")])
    return out.select("log_id", "body")


def stream_land_by_time(spark: SparkSession, root: str, run_dir: str | None = None,
                        max_lines_per_file: int = 1_000_000, max_bytes_per_file: int = 512_000) -> DataFrame:
    """Lines landed as text in 'yyyy-MM-dd/HHmm' folders of landing time (10-minute rounding).

    Files roll at ``max_bytes_per_file`` bytes, ``max_lines_per_file`` lines or
    after being open for a minute.
    """
    d = _dir(spark, "stream_land_by_time", run_dir)
    s = stream_table(spark, root, "access_log").select(
        "log_id", "line", "received_at", jobs.landing_folder(F.col("received_at")).alias("folder"))
    return jobs.land_text_job(s, d, "folder", max_lines_per_file, max_bytes_per_file).select("log_id", "folder")


def stream_land_by_header(spark: SparkSession, root: str, run_dir: str | None = None,
                          template: str = "%{host}/%{fileName}") -> DataFrame:
    """Lines landed under paths built from the host and file name headers."""
    d = _dir(spark, "stream_land_by_header", run_dir)
    s = stream_table(spark, root, "access_log")
    headers = jobs.source_headers(F.col("source_file"))
    return jobs.land_text_job(s.select("log_id", "line", "received_at", jobs.header_path(template, headers).alias("path")),
                              d, "path").select("log_id", "path")


def stream_append_changelog(spark: SparkSession, root: str, url: str | None = None,
                            table: str = "CATEGORY_COUNTS", run_dir: str | None = None) -> DataFrame:
    """Every changed running order count per category, appended per batch to a database table.

    Without ``url`` an in-process Derby database is used, visible only to
    this Spark driver process.
    """
    import uuid

    url = url or f"jdbc:derby:memory:logvane_{uuid.uuid4().hex};create=true"
    raw = stream_table(spark, root, "purchase_log")
    counts = jobs.revenue_by_category_stream(raw).select("category", "orders")
    return jobs.append_jdbc_job(counts, _dir(spark, "stream_append_changelog", run_dir), url, table)


def stream_silent_servers(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Times of over an hour in which a server logged nothing, those that still last included.

    Records that arrive more than two days after their event are left out.
    """
    records = parse_service(stream_table(spark, root, "service_log"), "kafka_ts")
    too_late = F.col("kafka_ts") > F.col("event_time") + F.expr("INTERVAL 2 DAYS")
    return charts.silent_servers_job(records.where(~F.coalesce(too_late, F.lit(False))),
                                     _dir(spark, "stream_silent_servers", run_dir))


def stream_trending_content(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """The ten most viewed content ids of the last 24 hours, for every full hour.

    Views that arrive more than seven days after their time are left out.
    """
    f = access_fields(F.col("line"))
    views = (stream_table(spark, root, "access_log").where((F.size(f) >= 5) & field(f, 4).contains(DETAIL_PATH))
             .select("log_id", F.coalesce("received_at", F.timestamp_seconds(F.lit(0))).alias("received_at"),
                     parse_log_time(F.trim(field(f, 0))).alias("time"), url_param(field(f, 4), "contentid").alias("content_id"))
             .where((F.col("content_id") != "") & (F.col("received_at") <= F.col("time") + F.expr("INTERVAL 7 DAYS"))))
    return charts.trending_job(views, _dir(spark, "stream_trending_content", run_dir))


# ----------------------------------------------------------------------------- equivalent SQL
# The drained result of each stream equals a batch statement over the landed table.


INGEST_ACCESS_LOG_SQL = """
SELECT log_id, any_value(source_file) AS source_file, any_value(received_at) AT TIME ZONE 'UTC' AS received_at,
       any_value(line) AS line
FROM access_log GROUP BY log_id"""

INGEST_SERVICE_LOG_SQL = """
SELECT record_id, kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, value FROM service_log"""

STREAM_WINDOW_DEDUP_SQL = f"""
WITH {q.SERVICE_CTE}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, "user", min(event_time) AS first_event
FROM svc GROUP BY 1, 2"""

STREAM_REVENUE_TOTAL_SQL = f"""
WITH {q.PURCHASES_CTE}
SELECT CAST(sum(price) AS DECIMAL(38,2)) AS revenue, count(*) AS orders FROM pur"""

STREAM_REVENUE_BY_CATEGORY_SQL = f"""
WITH {q.PURCHASES_CTE}
SELECT category, CAST(sum(price) AS DECIMAL(38,2)) AS revenue, count(*) AS orders FROM pur GROUP BY category"""

STREAM_REVENUE_BY_REGION_SQL = f"""
WITH {q.PURCHASES_CTE},
l AS (SELECT price, {q.ipv4_num('ip')} AS ip_num FROM pur)
SELECT coalesce(r.province, '{UNKNOWN_PROVINCE}') AS province, CAST(sum(l.price) AS DECIMAL(38,2)) AS revenue,
       count(*) AS orders
FROM l LEFT JOIN ip_ranges r ON l.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1"""

STREAM_UPSERT_LATEST_SQL = f"""
WITH {q.SERVICE_CTE}
SELECT server, max(event_time) AS event_time, arg_max(record_id, (event_time, record_id)) AS record_id,
       arg_max(level, (event_time, record_id)) AS level, arg_max(action, (event_time, record_id)) AS action
FROM svc GROUP BY server"""

STREAM_TRAFFIC_TOTALS_SQL = f"""
WITH {q.FLOW_CTE}
SELECT phone, CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes,
       CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total_bytes
FROM flow GROUP BY phone"""

STREAM_CSV_TOTALS_SQL = r"""
WITH l AS (SELECT regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM csv_files WHERE trim(line) <> ''),
u AS (SELECT CASE WHEN starts_with(f[2], '"') THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END AS name,
             TRY_CAST(regexp_extract(f[6], '^[ "]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ "]*$', 1) AS DOUBLE) AS num
      FROM l)
SELECT nullif(name, '') AS name, sum(num) AS total FROM u GROUP BY 1"""

STREAM_RUNNING_WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS w FROM text_files)
WHERE w <> '' GROUP BY w"""

STREAM_FIRST_SEEN_SQL = f"""
WITH {q.PURCHASES_CTE}
SELECT product, min(kafka_ts) AT TIME ZONE 'UTC' AS first_seen, count(*) AS orders FROM pur GROUP BY product"""

STREAM_ROUTE_EVENTS_SQL = """
SELECT log_id, CASE WHEN regexp_matches(left(line, 1), '^[A-Za-z]$') THEN 'letter'
                    WHEN regexp_matches(left(line, 1), '^[0-9]$') THEN 'number' ELSE 'other' END AS route
FROM (SELECT log_id, any_value(line) AS line FROM access_log GROUP BY log_id)"""

STREAM_CLEAN_BODY_SQL = """
SELECT log_id, replace(any_value(line), ',', '') AS body FROM access_log GROUP BY log_id"""

STREAM_LAND_BY_TIME_SQL = """
WITH a AS (SELECT log_id, any_value(received_at) AT TIME ZONE 'UTC' AS t FROM access_log GROUP BY log_id)
SELECT log_id, strftime(t, '%Y-%m-%d/%H') || lpad(CAST(CAST(floor(minute(t) / 10) * 10 AS INTEGER) AS VARCHAR), 2, '0')
       AS folder
FROM a"""

STREAM_LAND_BY_HEADER_SQL = """
WITH a AS (SELECT log_id, any_value(source_file) AS s FROM access_log GROUP BY log_id)
SELECT log_id, split_part(s, '/', 1) || '/' ||
       CASE WHEN contains(s, '/') THEN substr(s, strpos(s, '/') + 1) ELSE '' END AS path
FROM a"""

STREAM_SILENT_SERVERS_SQL = f"""
WITH {q.SERVICE_CTE},
k AS (SELECT server, event_time FROM svc
      WHERE coalesce(kafka_ts AT TIME ZONE 'UTC' <= event_time + INTERVAL 2 DAY, true)),
g AS (SELECT server, event_time AS silent_from, lead(event_time) OVER (PARTITION BY server ORDER BY event_time) AS silent_until,
             max(event_time) OVER () AS latest
      FROM k)
SELECT server, silent_from, silent_until FROM g WHERE coalesce(silent_until, latest) > silent_from + INTERVAL 1 HOUR"""

STREAM_TRENDING_CONTENT_SQL = f"""
WITH {q.DETAIL_CTE},
a AS (SELECT log_id, any_value(received_at) AT TIME ZONE 'UTC' AS received_at FROM access_log GROUP BY log_id),
v AS (SELECT date_trunc('hour', time) AS hour, content_id FROM det JOIN a USING (log_id)
      WHERE content_id <> '' AND time IS NOT NULL AND coalesce(received_at <= time + INTERVAL 7 DAY, true)),
c AS (SELECT hour + to_hours(h) AS chart_end, content_id, count(*) AS views
      FROM (SELECT hour, content_id, unnest(range(1, 25)) AS h FROM v) GROUP BY ALL)
SELECT chart_end, CAST(row_number() OVER (PARTITION BY chart_end ORDER BY views DESC, content_id) AS INTEGER) AS rank,
       content_id, views
FROM c QUALIFY rank <= 10"""
