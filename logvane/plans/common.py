"""Parsing shared by the access-log, service-log, purchase and traffic jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.functions.fields import field, field_from_end, is_whole_number, split_fields
from logvane.functions.ip import ipv4_to_num
from logvane.functions.times import parse_log_time, parse_millis_time
from logvane.functions.urls import url_host, url_param
from logvane.operators.range_join import join_range
from logvane.sources.tables import read_table

UNKNOWN_PROVINCE = "未知"  # label for addresses outside every range ("unknown")
DETAIL_PATH = "/epg/rest/SPM/api/v1/media/detail"


# ----------------------------------------------------------------------------- access log

def access_fields(line: Column, strip_trailing: bool = True) -> Column:
    """Fields of an access-log line: time|ip|user|method|url|status|bytes|agent."""
    return split_fields(line, "|", strip_trailing=strip_trailing)


def distinct_logs(df: DataFrame) -> DataFrame:
    """One row per log_id.

    Redelivered batches repeat whole rows, so the copies are equal in every
    derived column: a distinct over the projected columns keeps one row per
    log_id.  It plans as a hash aggregation with map-side combining, and the
    shuffle carries only the columns the caller projected.
    """
    return df.distinct()


def request_columns(spark: SparkSession, root: str, columns: dict, where=None) -> DataFrame:
    """Distinct access lines with at least 5 fields (one trailing '|' ignored), as derived columns.

    ``columns`` maps output names to functions of the field array; ``where``
    is an optional function of the field array that keeps lines.  Only
    log_id and the derived columns reach the de-duplication shuffle.
    """
    logs = read_table(spark, root, "access_log", "log_id", "line")
    f = access_fields(F.col("line"))
    rows = logs.where(F.size(f) >= 5)
    if where is not None:
        rows = rows.where(where(f))
    return distinct_logs(rows.select("log_id", *[fn(f).alias(name) for name, fn in columns.items()]))


def access_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct access lines with at least 5 fields (one trailing '|' ignored).

    Columns: log_id, time (parsed, UTC, may be NULL), ip (trimmed), user, url.
    """
    return request_columns(spark, root, {
        "time": lambda f: parse_log_time(F.trim(field(f, 0))),
        "ip": lambda f: F.trim(field(f, 1)),
        "user": lambda f: field(f, 2),
        "url": lambda f: field(f, 4),
    })


def channel_of(url: Column) -> Column:
    """Channel: first label of the URL host, lower-cased."""
    return F.substring_index(url_host(url), ".", 1)


def detail_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct media-detail requests with time, user, content id and channel.

    content_id is the first 'contentid' query value, '' when absent or empty.
    The URL itself is not carried past the parse.
    """
    return request_columns(spark, root, {
        "time": lambda f: parse_log_time(F.trim(field(f, 0))),
        "user": lambda f: field(f, 2),
        "content_id": lambda f: F.coalesce(url_param(field(f, 4), "contentid"), F.lit("")),
        "channel": lambda f: channel_of(field(f, 4)),
    }, where=lambda f: field(f, 4).contains(DETAIL_PATH))


def client_ipv4(spark: SparkSession, root: str) -> DataFrame:
    """Distinct access lines with at least 2 raw '|' fields: log_id, ip, ip_num."""
    logs = read_table(spark, root, "access_log", "log_id", "line")
    f = access_fields(F.col("line"), strip_trailing=False)
    ip = F.trim(field(f, 1))
    rows = (logs.where(F.size(f) >= 2)
            .select("log_id", ip.alias("ip"))
            .withColumn("ip_num", ipv4_to_num(F.col("ip"))))
    return distinct_logs(rows)


def locate(points: DataFrame, spark: SparkSession, root: str, point_col: str,
           cols: list[str], how: str = "left") -> DataFrame:
    """Attach ip_ranges columns to points by inclusive [start_num, end_num]."""
    ranges = read_table(spark, root, "ip_ranges", "range_id", "start_num", "end_num", "province", "city")
    return join_range(points, ranges, point_col, "start_num", "end_num", cols, how=how)


def province_or_unknown(province: Column) -> Column:
    return F.coalesce(province, F.lit(UNKNOWN_PROVINCE))


# ----------------------------------------------------------------------------- service log

def service_records(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Kept service-log records of the landed table (see ``parse_service``)."""
    return parse_service(read_table(spark, root, "service_log", "record_id", "value", *extra), *extra)


def parse_service(df: DataFrame, *extra: str) -> DataFrame:
    """Kept service-log records: record_id, server, event_time, user (+ extra).

    Kept when the value has at least 5 '|' fields, a non-blank server and a
    'yyyy-MM-dd HH:mm:ss.SSS' time; the time is cut to the second and an
    anonymous user '-' becomes the string 'NULL'.
    """
    f = split_fields(F.col("value"), "|")
    ts = parse_millis_time(field(f, 1))
    user = field(f, 3)
    return (df.select("record_id", *extra,
                      F.size(f).alias("_n"), field(f, 0).alias("server"),
                      F.date_trunc("second", ts).alias("event_time"),
                      F.when(user == "-", F.lit("NULL")).otherwise(user).alias("user"),
                      field(f, 2).alias("level"), field(f, 4).alias("action"), field(f, 5).alias("detail"))
            .where((F.col("_n") >= 5) & (F.trim(F.col("server")) != "") & F.col("event_time").isNotNull())
            .drop("_n"))


# ----------------------------------------------------------------------------- purchase log

PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?$"


def purchase_fields(value: Column) -> Column:
    """Space-separated fields of a trimmed purchase record (runs of spaces split once)."""
    return F.split(F.trim(value), " +", -1)


def purchases(df: DataFrame) -> DataFrame:
    """Valid purchase records: exactly 5 fields and a plain decimal price.

    Columns: record_id, kafka_ts, order_code, ip, category, product, price
    (decimal(18,2)).  Works on batch and streaming frames alike.
    """
    f = purchase_fields(F.col("value"))
    price_text = field(f, 4)
    return (df.select("record_id", "kafka_ts", F.size(f).alias("_n"),
                      field(f, 0).alias("order_code"), field(f, 1).alias("ip"),
                      field(f, 2).alias("category"), field(f, 3).alias("product"),
                      price_text.alias("_price"))
            .where((F.col("_n") == 5) & is_price(F.col("_price")))
            .select("record_id", "kafka_ts", "order_code", "ip", "category", "product",
                    F.col("_price").try_cast("decimal(18,2)").alias("price")))


def is_price(text: Column) -> Column:
    """Whether a text is a price that fits decimal(18,2)."""
    return text.rlike(PRICE_PATTERN) & text.try_cast("decimal(18,2)").isNotNull()


def purchase_rejects(df: DataFrame) -> DataFrame:
    """Malformed purchase records with the reason they were skipped."""
    f = purchase_fields(F.col("value"))
    reason = (F.when(F.size(f) != 5, F.lit("field_count"))
              .when(~is_price(field(f, 4)), F.lit("price")))
    return df.select("record_id", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


# ----------------------------------------------------------------------------- flow log

def flow_fields(line: Column) -> Column:
    """Tab fields of a traffic record, one trailing tab ignored."""
    return split_fields(line, "\t", strip_trailing=True)


def flow_records(df: DataFrame) -> DataFrame:
    """Valid traffic records: phone, up and down bytes (counted from the end)."""
    f = flow_fields(F.col("line"))
    up = field_from_end(f, 3)
    down = field_from_end(f, 2)
    return (df.select("record_id", F.size(f).alias("_n"), field(f, 1).alias("phone"),
                      up.alias("_up"), down.alias("_down"))
            .where((F.col("_n") >= 4) & is_whole_number(F.col("_up")) & is_whole_number(F.col("_down")))
            .select("record_id", "phone",
                    F.col("_up").try_cast("bigint").alias("up_bytes"),
                    F.col("_down").try_cast("bigint").alias("down_bytes"))
            .where(F.col("up_bytes").isNotNull() & F.col("down_bytes").isNotNull()))
