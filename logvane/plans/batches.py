"""Landed request and batch jobs: signature checks, batch unpacking, session-log export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.functions.cleaning import STRICT_JSON, only_json_object
from logvane.functions.fields import field
from logvane.functions.ip import ipv4_to_num, ipv6_groups
from logvane.functions.times import parse_log_time
from logvane.plans.common import access_fields, distinct_logs
from logvane.session import work_path
from logvane.sources.tables import read_table

# Parameters of the upload endpoint.
REPORT_PATH = "/daas/v1/log/report"
SECRET = "lantern-73"
CHARSETS = ["utf-8", "utf-16", "utf-32"]  # accepted request charsets, in any case


def request_status(df: DataFrame, secret: str = SECRET, path: str = REPORT_PATH) -> DataFrame:
    """Add the ``status`` of each upload: 'bad path', 'invalid', 'bad charset', 'unsigned' or 'valid'.

    The first that applies.  A request is signed with the md5 digest of the
    UTC day of its receipt, the user and the secret; without a user or
    signature it is 'unsigned'.  Empty texts count as given.
    """
    expected = F.md5(F.concat(F.date_format("received_at", "yyyyMMdd"), F.col("user"), F.lit(secret)))
    status = (F.when(~F.coalesce(F.col("path").startswith(path), F.lit(False)), "bad path")
              .when(F.lower("sign") != expected, "invalid")
              .when(~F.lower("charset").isin(CHARSETS), "bad charset")
              .when(F.col("sign").isNull() | F.col("user").isNull(), "unsigned")
              .otherwise("valid"))
    return df.withColumn("status", status)


def verify_signed_requests(spark: SparkSession, root: str) -> DataFrame:
    """The status of every upload to the log endpoint."""
    uploads = read_table(spark, root, "signed_requests", "request_id", "received_at", "path", "charset", "user", "sign")
    return request_status(uploads).select("request_id", "status")


VERIFY_SIGNED_REQUESTS_SQL = f"""
SELECT request_id, CASE
  WHEN path IS NULL OR NOT starts_with(path, '{REPORT_PATH}') THEN 'bad path'
  WHEN lower(sign) <> md5(strftime(received_at AT TIME ZONE 'UTC', '%Y%m%d') || "user" || '{SECRET}') THEN 'invalid'
  WHEN lower(charset) NOT IN ('utf-8', 'utf-16', 'utf-32') THEN 'bad charset'
  WHEN sign IS NULL OR "user" IS NULL THEN 'unsigned'
  ELSE 'valid' END AS status
FROM signed_requests"""


def check_log_batches(uploads: DataFrame) -> DataFrame:
    """Requests with their parsed log batch ``b``, or the ``reason`` why request or body is rejected.

    A body must be one JSON object whose logMsg is a list of texts, numbers,
    booleans and nulls.
    """
    body = only_json_object(F.col("body"), "logType string, logVersion string, logMsg array<string>")
    kinds = F.from_json("body", "logMsg variant", STRICT_JSON)["logMsg"]
    flat = F.forall(F.try_variant_get(kinds, "$", "array<variant>"),
                    lambda e: ~F.schema_of_variant(e).rlike("^(OBJECT|ARRAY)"))
    checked = request_status(uploads).select("request_id", "status", "body", body.alias("b"), flat.alias("flat"))
    reason = (F.when(~F.col("status").isin("valid", "unsigned"), F.col("status"))
              .when(F.col("body").isNull(), "no body")
              .when(F.col("b").isNull(), "not one JSON object")
              .when(~F.coalesce("flat", F.lit(False)) | F.col("b.logMsg").isNull(), "no list of messages"))
    return checked.select("request_id", "status", "b", reason.alias("reason"))


def batch_messages(checked: DataFrame) -> DataFrame:
    """One row per message of the batches that ``check_log_batches`` accepts; null messages only count as places."""
    kept = checked.where(F.col("reason").isNull()).select(
        "request_id", "status", "b.logType", "b.logVersion", F.posexplode("b.logMsg").alias("pos", "message"))
    return kept.where(F.col("message").isNotNull()).select(
        "request_id", (F.col("pos") + 1).alias("position"), "message", F.col("logType").alias("log_type"),
        F.col("logVersion").alias("log_version"), F.when(F.col("logType") == "epg", "epg").alias("model"),
        (F.col("status") == "valid").alias("signed"))


def signed_uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signed_requests", "request_id", "received_at", "path", "charset", "user", "sign", "body")


def accept_log_batches(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Check all uploads once and store their messages and the rejects; returns the stored messages.

    ``path`` receives ``checked``, ``messages`` and ``rejects`` (one row per
    rejected request or body with its reason).
    """
    path = path or work_path(spark, "log_batches")
    check_log_batches(signed_uploads(spark, root)).write.parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where(F.col("reason").isNotNull()).select("request_id", "reason").write.parquet(f"{path}/rejects")
    batch_messages(checked).write.parquet(f"{path}/messages")
    return spark.read.parquet(f"{path}/messages")


ACCEPT_LOG_BATCHES_SQL = f"""
WITH s AS ({VERIFY_SIGNED_REQUESTS_SQL}),
b AS (SELECT request_id, status, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.logMsg') = 'ARRAY' THEN body::JSON END AS j
      FROM s JOIN signed_requests USING (request_id) WHERE status IN ('valid', 'unsigned')),
l AS (SELECT request_id, status, j, json_extract(j, '$.logMsg[*]') AS m FROM b WHERE j IS NOT NULL),
f AS (SELECT * FROM l WHERE len(list_filter(m, lambda e: json_type(e) IN ('OBJECT', 'ARRAY'))) = 0),
e AS (SELECT *, unnest(m) AS e, unnest(range(1, len(m) + 1)) AS position FROM f)
SELECT request_id, CAST(position AS INTEGER) AS position, e->>'$' AS message, j->>'$.logType' AS log_type,
       j->>'$.logVersion' AS log_version, CASE WHEN j->>'$.logType' = 'epg' THEN 'epg' END AS model,
       status = 'valid' AS signed
FROM e WHERE json_type(e) <> 'NULL'"""


def log_batch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected uploads counted per reason."""
    checked = check_log_batches(signed_uploads(spark, root)).where(F.col("reason").isNotNull())
    return checked.groupBy("reason").agg(F.count("*").alias("requests"))


def unpack_events(df: DataFrame, id_col: str, body_col: str = "body") -> DataFrame:
    """One row per entry of the ``events`` list of a JSON upload, with its ``headers``.

    Bodies that are not JSON objects yield no rows.
    """
    batch = F.from_json(body_col, "header map<string, string>, events array<string>")
    return df.select(id_col, batch.alias("b")).select(
        id_col, F.coalesce("b.header", F.create_map().cast("map<string,string>")).alias("headers"),
        F.posexplode("b.events").alias("pos", "event"))


def unpack_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of the SDK uploads, one row each, with app, device and event type and time."""
    events = unpack_events(read_table(spark, root, "app_logs", "msg_id", "body"), "msg_id")
    e = F.from_json("event", "type string, ts long")
    return events.select("msg_id", F.col("pos").cast("int").alias("pos"),
                         F.col("headers")["app_id"].alias("app_id"), F.col("headers")["device_id"].alias("device_id"),
                         e["type"].alias("event_type"), F.timestamp_millis(e["ts"]).alias("event_time"))


# Session-log layout: 14 pipe-separated fields and the defaults for missing values.
SESSION_FIELDS = ["srcIpv4", "srcIpv6", "srcPort", "dstIpv4", "dstIpv6", "dstPort", "accessStartTime",
                  "accessEndTime", "protocolType", "serviceTypeId", "virtualUserName", "httpRequestType",
                  "userAgent", "url"]
SESSION_DEFAULTS = {"srcPort": "80", "dstPort": "80", "srcIpv6": "0", "dstIpv6": "0", "serviceTypeId": "0",
                    "virtualUserName": "0"}
MISSING_TEXT = "NULL"


def session_line(df: DataFrame) -> DataFrame:
    """Join session fields into one pipe line, filling defaults so positions never shift."""
    cols = [F.coalesce(F.col(f).cast("string"), F.lit(SESSION_DEFAULTS.get(f, MISSING_TEXT)))
            if f in df.columns else F.lit(SESSION_DEFAULTS.get(f, MISSING_TEXT)) for f in SESSION_FIELDS]
    return df.withColumn("session_line", F.concat_ws("|", *cols))


def export_session_log(spark: SparkSession, root: str) -> DataFrame:
    """Access lines exported as 14-field session-log records (one per log_id)."""
    logs = read_table(spark, root, "access_log", "log_id", "line")
    f = access_fields(F.col("line"))
    ip = F.trim(field(f, 1))
    user = field(f, 2)
    t = parse_log_time(F.trim(field(f, 0)))
    rows = logs.where(F.size(f) >= 5).select(
        "log_id",
        F.when(ipv4_to_num(ip).isNotNull(), ip).alias("srcIpv4"),
        F.when(ipv6_groups(ip).isNotNull(), ip).alias("srcIpv6"),
        F.date_format(t, "yyyy-MM-dd HH:mm:ss").alias("accessStartTime"),
        F.lit("HTTP").alias("protocolType"),
        F.when(user != "-", user).alias("virtualUserName"),
        field(f, 3).alias("httpRequestType"),
        field(f, 7).alias("userAgent"),
        field(f, 4).alias("url"))
    return session_line(distinct_logs(rows)).select("log_id", "session_line")
