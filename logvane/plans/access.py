"""Access-log reports: geolocation, URL rankings, page and content popularity.

Every job counts each log_id once (redelivered batches repeat whole rows).
Derived columns are projected before the de-duplication so its shuffle
carries a few short columns instead of whole lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.functions.fields import field
from logvane.functions.ip import ip_sort_key, ip_version
from logvane.functions.times import parse_mixed_time, whole_seconds_between
from logvane.functions.urls import url_host, url_page, url_param, url_site
from logvane.operators.ranking import first_n, top_n_per_group, with_global_position, with_group_position
from logvane.operators.skew import salted_count
from logvane.plans import sql_parts as q
from logvane.plans.common import (UNKNOWN_PROVINCE, access_fields, access_requests, channel_of,
                                  client_ipv4, detail_requests, distinct_logs, locate,
                                  province_or_unknown, request_columns)
from logvane.session import materialize
from logvane.sources.tables import read_table

DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# ----------------------------------------------------------------------------- geolocation

def visits_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Visits per province of the client IPv4 address; misses under '未知'.

    Plan: de-duplicate (log_id, ip_num), bucketed range join against the
    broadcast ip_ranges, then a partial/final count per province.
    """
    located = locate(client_ipv4(spark, root), spark, root, "ip_num", ["province"])
    return (located.groupBy(province_or_unknown(F.col("province")).alias("province"))
            .agg(F.count(F.lit(1)).alias("visits")))


VISITS_BY_REGION_SQL = f"""
WITH {q.CLIENT_IPV4_CTE}
SELECT coalesce(r.province, '{UNKNOWN_PROVINCE}') AS province, count(*) AS visits
FROM ipn LEFT JOIN ip_ranges r ON ipn.ip_num BETWEEN r.start_num AND r.end_num
GROUP BY 1"""


def save_visits_by_region(spark: SparkSession, root: str, url: str, table: str = "VISITS_BY_REGION",
                          mode: str = "append") -> DataFrame:
    """Write the province counts to a database table and read the table back."""
    from logvane.sources.jdbc import read_jdbc, write_jdbc

    write_jdbc(visits_by_region(spark, root), url, table, mode=mode)
    return read_jdbc(spark, url, table)


def geolocate_ips(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct access line with its IPv4 number and containing range."""
    located = locate(client_ipv4(spark, root), spark, root, "ip_num", ["range_id", "province", "city"])
    return located.select("log_id", "ip", "ip_num", "range_id", "province", "city")


GEOLOCATE_IPS_SQL = f"""
WITH {q.CLIENT_IPV4_CTE}
SELECT ipn.log_id, ipn.ip, ipn.ip_num, r.range_id, r.province, r.city
FROM ipn LEFT JOIN ip_ranges r ON ipn.ip_num BETWEEN r.start_num AND r.end_num"""


def normalize_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """IP version (4, 6 or NULL) and a sortable hex key for each access line."""
    logs = read_table(spark, root, "access_log", "log_id", "line")
    f = access_fields(F.col("line"), strip_trailing=False)
    rows = logs.select("log_id", F.trim(field(f, 1)).alias("ip"))
    return (distinct_logs(rows)
            .select("log_id", "ip", ip_version(F.col("ip")).alias("version"),
                    ip_sort_key(F.col("ip")).alias("ip_key")))


def normalize_log_times(spark: SparkSession, root: str) -> DataFrame:
    """Event time from mixed time text (UTC) and landing lag in whole seconds."""
    logs = read_table(spark, root, "access_log", "log_id", "line", "received_at")
    f = access_fields(F.col("line"), strip_trailing=False)
    rows = logs.select("log_id", "received_at", parse_mixed_time(F.trim(field(f, 0))).alias("event_time"))
    return (distinct_logs(rows)
            .select("log_id", "event_time",
                    whole_seconds_between(F.col("received_at"), F.col("event_time")).alias("lag_seconds")))


NORMALIZE_LOG_TIMES_SQL = f"""
WITH acc AS (SELECT log_id, any_value(line) AS line, any_value(received_at) AS received_at
             FROM access_log GROUP BY log_id),
t AS (SELECT log_id, received_at, trim(string_split(line, '|')[1]) AS x FROM acc),
e AS (SELECT log_id, received_at,
             coalesce({q.log_time('x')},
                      CASE WHEN regexp_matches(x, '^[0-9]{{13}}$') THEN make_timestamp(CAST(x AS BIGINT) * 1000) END)
             AS event_time FROM t)
SELECT log_id, event_time,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM e"""


# ----------------------------------------------------------------------------- URLs

def parse_request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, site, page and content id of every requested URL."""
    return request_columns(spark, root, {
        "host": lambda f: url_host(field(f, 4)),
        "site": lambda f: url_site(field(f, 4)),
        "page": lambda f: url_page(field(f, 4)),
        "content_id": lambda f: url_param(field(f, 4), "contentid"),
    })


PARSE_REQUEST_URLS_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE},
h AS (SELECT log_id, url, u, {q.host('u')} AS host FROM req)
SELECT log_id, host, split_part(host, '.', 1) AS site, {q.page('u')} AS page,
       {q.param('url', 'contentid')} AS content_id
FROM h"""


def daily_page_report(spark: SparkSession, root: str, after: str = "2026-03-20",
                      url: str | None = None) -> DataFrame:
    """Visits and greatest client IP per day and URL, for days after ``after`` (one URL if given)."""
    req = access_requests(spark, root)
    if url is not None:
        req = req.where(F.col("url") == url)
    day = F.to_date(F.col("time"))
    return (req.where(day > F.lit(dt.date.fromisoformat(after)))
            .groupBy(day.alias("day"), "url")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.max(F.when(F.col("ip") != "", F.col("ip"))).alias("max_ip")))


DAILY_PAGE_REPORT_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE}
SELECT CAST(time AS DATE) AS day, url, count(*) AS visits,
       max(CASE WHEN ip <> '' THEN ip END) AS max_ip
FROM req WHERE CAST(time AS DATE) > DATE '2026-03-20'
GROUP BY 1, 2"""


def _url_counts(spark: SparkSession, root: str) -> DataFrame:
    urls = request_columns(spark, root, {"url": lambda f: field(f, 4)})
    return urls.groupBy("url").agg(F.count(F.lit(1)).alias("requests"))


def url_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every URL by request count (descending, then URL), with its position."""
    ranked = with_global_position(_url_counts(spark, root), [F.desc("requests"), F.asc("url")])
    return ranked.select("position", "url", "requests")


URL_RANKING_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE},
c AS (SELECT url, count(*) AS requests FROM req GROUP BY url)
SELECT row_number() OVER (ORDER BY requests DESC, url) AS position, url, requests FROM c"""


def top_urls(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs (a bounded top-k, no full sort)."""
    top = first_n(_url_counts(spark, root), [F.desc("requests"), F.asc("url")], n)
    return top.select("position", "url", "requests")


TOP_URLS_SQL = URL_RANKING_SQL + "\nORDER BY position LIMIT 5"


def _page_counts(spark: SparkSession, root: str) -> DataFrame:
    pages = request_columns(spark, root, {"site": lambda f: url_site(field(f, 4)),
                                          "page": lambda f: url_page(field(f, 4))})
    return pages.where(F.col("page") != "").select("site", "page")


def page_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Visits per page name (last path segment), most visited first."""
    counts = _page_counts(spark, root).groupBy("page").agg(F.count(F.lit(1)).alias("visits"))
    ranked = with_global_position(counts, [F.desc("visits"), F.asc("page")])
    return ranked.select("position", "page", "visits")


PAGE_POPULARITY_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE},
p AS (SELECT {q.page('u')} AS page FROM req),
c AS (SELECT page, count(*) AS visits FROM p WHERE page <> '' GROUP BY page)
SELECT row_number() OVER (ORDER BY visits DESC, page) AS position, page, visits FROM c"""


def top_pages_per_site(spark: SparkSession, root: str, n: int = 3, sites: list[str] | None = None) -> DataFrame:
    """The ``n`` most visited pages of each site (first host label), or of the given ``sites``.

    Counts are aggregated first, then a per-site row_number with a limit
    that Spark trims map-side (WindowGroupLimit); sites are few and skewed.
    """
    pages = _page_counts(spark, root)
    if sites is not None:
        pages = pages.where(F.col("site").isin(sites))
    counts = pages.groupBy("site", "page").agg(F.count(F.lit(1)).alias("visits"))
    top = top_n_per_group(counts, ["site"], [F.desc("visits"), F.asc("page")], n)
    return top.select("site", "rank", "page", "visits")


TOP_PAGES_PER_SITE_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE},
p AS (SELECT split_part({q.host('u')}, '.', 1) AS site, {q.page('u')} AS page FROM req),
c AS (SELECT site, page, count(*) AS visits FROM p WHERE page <> '' GROUP BY site, page),
r AS (SELECT site, CAST(row_number() OVER (PARTITION BY site ORDER BY visits DESC, page) AS INTEGER) AS rank,
             page, visits FROM c)
SELECT * FROM r WHERE rank <= 3"""


# ----------------------------------------------------------------------------- media detail pages

def content_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Media-detail requests per content id ('' when the id is missing)."""
    return detail_requests(spark, root).groupBy("content_id").agg(F.count(F.lit(1)).alias("views"))


CONTENT_POPULARITY_SQL = f"""
WITH {q.DETAIL_CTE}
SELECT content_id, count(*) AS views FROM det GROUP BY content_id"""


def user_watch_list(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the sorted distinct content ids of their detail requests."""
    det = detail_requests(spark, root).where((F.col("user") != "-") & (F.col("content_id") != ""))
    pairs = det.select("user", "content_id").distinct()
    return (pairs.groupBy("user")
            .agg(F.sort_array(F.collect_list("content_id")).alias("content_ids"))
            .withColumn("n_contents", F.size("content_ids").cast("bigint")))


USER_WATCH_LIST_SQL = f"""
WITH {q.DETAIL_CTE},
d AS (SELECT DISTINCT "user", content_id FROM det WHERE "user" <> '-' AND content_id <> '')
SELECT "user", list_sort(list(content_id)) AS content_ids, CAST(count(*) AS BIGINT) AS n_contents
FROM d GROUP BY "user\""""


def top_series_rank_per_channel(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Most viewed content ids per channel by rank with gaps; ties at the cut stay."""
    det = detail_requests(spark, root).where(F.col("content_id") != "")
    counts = det.groupBy("channel", "content_id").agg(F.count(F.lit(1)).alias("views"))
    top = top_n_per_group(counts, ["channel"], [F.desc("views")], n, method="rank")
    return top.select("channel", "content_id", "views", "rank")


TOP_SERIES_RANK_PER_CHANNEL_SQL = f"""
WITH {q.DETAIL_CTE},
c AS (SELECT channel, content_id, count(*) AS views FROM det WHERE content_id <> '' GROUP BY 1, 2),
r AS (SELECT channel, content_id, views,
             CAST(rank() OVER (PARTITION BY channel ORDER BY views DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""


def busy_users_per_day(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    """Users with more than ``threshold`` media-detail requests on a day."""
    det = detail_requests(spark, root).where(F.col("time").isNotNull() & (F.col("user") != "-"))
    counts = det.groupBy(F.to_date("time").alias("day"), "user").agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") > threshold)


BUSY_USERS_PER_DAY_SQL = f"""
WITH {q.DETAIL_CTE}
SELECT CAST(time AS DATE) AS day, "user", count(*) AS requests
FROM det WHERE time IS NOT NULL AND "user" <> '-'
GROUP BY 1, 2 HAVING count(*) > 20"""


def requests_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Access requests per user ('-' is its own key).

    One test box makes about a tenth of all lines, so the count is salted:
    the hot user is counted in many tasks and the partial counts summed.
    """
    logs = read_table(spark, root, "access_log", "log_id", "line")
    f = access_fields(F.col("line"), strip_trailing=False)
    rows = distinct_logs(logs.where(F.size(f) >= 3).select("log_id", field(f, 2).alias("user")))
    return salted_count(rows, "user", ["log_id"], name="requests")


REQUESTS_PER_USER_SQL = """
WITH acc AS (SELECT log_id, any_value(line) AS line FROM access_log GROUP BY log_id)
SELECT string_split(line, '|')[3] AS "user", count(*) AS requests
FROM acc WHERE len(string_split(line, '|')) >= 3 GROUP BY 1"""


def request_lines(lines: DataFrame) -> DataFrame:
    """Day and URL of plain request lines; lines without a real day or a URL are skipped."""
    f = F.split(F.trim("line"), " +", -1)
    day = F.when(field(f, 0).rlike(DAY_PATTERN), field(f, 0).try_cast("date"))
    return lines.select(day.alias("day"), field(f, 1).alias("url")).where("day IS NOT NULL AND url IS NOT NULL")


def url_requests_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests per day and URL with the URL's position in its day, the most requested first."""
    counts = (request_lines(read_table(spark, root, "request_lines", "line"))
              .groupBy("day", "url").agg(F.count("*").alias("requests")))
    return with_group_position(counts, "day", [F.desc("requests"), F.asc("url")])


URL_REQUESTS_BY_DAY_SQL = f"""
WITH f AS (SELECT regexp_split_to_array(trim(line), ' +') AS f FROM request_lines),
r AS (SELECT CASE WHEN regexp_matches(f[1], '{DAY_PATTERN}') THEN TRY_CAST(f[1] AS DATE) END AS day, f[2] AS url FROM f),
c AS (SELECT day, url, count(*) AS requests FROM r WHERE day IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
SELECT day, url, requests, row_number() OVER (PARTITION BY day ORDER BY requests DESC, url) AS position FROM c"""


# ----------------------------------------------------------------------------- provinces x channels

def _channel_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = request_columns(spark, root, {"ip": lambda f: F.trim(field(f, 1)),
                                          "channel": lambda f: channel_of(field(f, 4))})
    return lines.where(F.col("channel") != "")


def province_channel_grid(spark: SparkSession, root: str) -> DataFrame:
    """Visits for every (province, channel) pair, 0 for pairs without visits.

    Visits are counted per pair first.  The province list comes from the
    fixed-size ip_ranges table (plus '未知') and is small enough to expand
    each seen channel over it; channels stay distributed.
    """
    from logvane.functions.ip import ipv4_to_num

    lines = _channel_lines(spark, root).withColumn("ip_num", ipv4_to_num(F.col("ip")))
    located = locate(lines, spark, root, "ip_num", ["province"])
    counts = materialize(located.groupBy(province_or_unknown(F.col("province")).alias("province"), "channel")
                         .agg(F.count(F.lit(1)).alias("visits")))  # read twice below
    names = read_table(spark, root, "ip_ranges", "province").distinct().collect()
    provinces = sorted({r["province"] for r in names} | {UNKNOWN_PROVINCE})
    grid = (counts.select("channel").distinct()
            .select(F.explode(F.array(*[F.lit(p) for p in provinces])).alias("province"), "channel"))
    return (grid.join(counts, ["province", "channel"], "left")
            .select("province", "channel", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits")))


PROVINCE_CHANNEL_GRID_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE},
c AS (SELECT ip, split_part({q.host('u')}, '.', 1) AS channel FROM req),
l AS (SELECT channel, {q.ipv4_num('ip')} AS ip_num FROM c WHERE channel <> ''),
v AS (SELECT coalesce(r.province, '{UNKNOWN_PROVINCE}') AS province, l.channel, count(*) AS visits
      FROM l LEFT JOIN ip_ranges r ON l.ip_num BETWEEN r.start_num AND r.end_num GROUP BY 1, 2),
p AS (SELECT DISTINCT province FROM ip_ranges UNION SELECT '{UNKNOWN_PROVINCE}'),
ch AS (SELECT DISTINCT channel FROM l)
SELECT p.province, ch.channel, coalesce(v.visits, 0) AS visits
FROM p CROSS JOIN ch LEFT JOIN v ON v.province = p.province AND v.channel = ch.channel"""


def channel_uniformity_test(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square goodness of fit of requests per channel against uniform."""
    from logvane.operators.stats import chi_square_uniform

    counts = _channel_lines(spark, root).groupBy("channel").agg(F.count(F.lit(1)).alias("observed"))
    return chi_square_uniform(counts, "observed")


CHANNEL_UNIFORMITY_STATISTIC_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE},
c AS (SELECT split_part({q.host('u')}, '.', 1) AS channel FROM req),
o AS (SELECT channel, count(*) AS observed FROM c WHERE channel <> '' GROUP BY 1),
e AS (SELECT sum(observed) / count(*) AS expected, count(*) AS k FROM o)
SELECT sum((observed - expected) ^ 2 / expected) AS statistic, CAST(any_value(k) - 1 AS INTEGER) AS dof
FROM o, e"""


# ----------------------------------------------------------------------------- samples

def sample_access_lines(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct access lines drawn without replacement, by seed.

    The draw runs over distinct log_ids only (a bounded top-n of seeded
    hashes); the chosen lines are then fetched with a semi join against the
    ``n`` chosen ids, so whole lines are never shuffled for the draw.
    """
    from logvane.operators.sampling import sample_exact

    logs = read_table(spark, root, "access_log", "log_id", "line")
    chosen = sample_exact(logs.select("log_id").distinct(), n, seed, ["log_id"])
    picked = logs.join(F.broadcast(chosen), "log_id", "left_semi")
    return distinct_logs(picked)


CHANNEL_FRACTIONS = {"vod": 0.1, "live": 0.2}
OTHER_CHANNEL_FRACTION = 0.5


def sample_by_channel(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Bernoulli sample of access requests: vod 10%, live 20%, other channels 50%."""
    from logvane.operators.sampling import sample_bernoulli_by_key

    lines = _channel_lines(spark, root).select("log_id", "channel")
    return sample_bernoulli_by_key(lines, "channel", CHANNEL_FRACTIONS, OTHER_CHANNEL_FRACTION, seed, ["log_id"])


def sample_by_channel_exact(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction * count) access requests per channel, chosen by seed."""
    from logvane.operators.sampling import sample_exact_by_key

    lines = _channel_lines(spark, root).select("log_id", "channel")
    return sample_exact_by_key(lines, "channel", CHANNEL_FRACTIONS, OTHER_CHANNEL_FRACTION, seed, ["log_id"])


# ----------------------------------------------------------------------------- subscribers seen in the log

def active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with at least one access request, each once (a semi join)."""
    logs = read_table(spark, root, "access_log", "line")
    f = access_fields(F.col("line"), strip_trailing=False)
    users = logs.where(F.size(f) >= 3).select(field(f, 2).alias("user_code")).distinct()
    subs = read_table(spark, root, "subscribers", "uid", "user_code")
    return subs.join(users, "user_code", "left_semi").select("uid", "user_code")


ACTIVE_SUBSCRIBERS_SQL = """
SELECT uid, user_code FROM subscribers s
WHERE EXISTS (SELECT 1 FROM access_log a
              WHERE len(string_split(a.line, '|')) >= 3 AND string_split(a.line, '|')[3] = s.user_code)"""


NORMALIZE_CLIENT_IPS_SQL = f"""
WITH acc AS (SELECT log_id, any_value(line) AS line FROM access_log GROUP BY log_id),
ips AS (SELECT log_id, trim(string_split(line, '|')[2]) AS ip FROM acc),
x AS (SELECT log_id, ip, {q.ipv4_num('ip')} AS v4, string_split(ip, '::') AS h, string_split(ip, ':') AS fl FROM ips),
y AS (SELECT *, CASE WHEN h[1] = '' THEN []::VARCHAR[] ELSE string_split(h[1], ':') END AS l,
             CASE WHEN h[2] = '' THEN []::VARCHAR[] ELSE string_split(h[2], ':') END AS r FROM x),
g AS (SELECT *, CASE
        WHEN len(h) = 2 AND len(l) + len(r) <= 7
             AND coalesce(list_bool_and(list_transform(l, lambda s: regexp_matches(s, '^[0-9A-Fa-f]{{1,4}}$'))), true)
             AND coalesce(list_bool_and(list_transform(r, lambda s: regexp_matches(s, '^[0-9A-Fa-f]{{1,4}}$'))), true)
          THEN list_concat(l, list_transform(range(8 - len(l) - len(r)), lambda i: '0'), r)
        WHEN len(h) = 1 AND len(fl) = 8
             AND list_bool_and(list_transform(fl, lambda s: regexp_matches(s, '^[0-9A-Fa-f]{{1,4}}$')))
          THEN fl END AS v6 FROM y)
SELECT log_id, ip,
       CAST(CASE WHEN v4 IS NOT NULL THEN 4 WHEN v6 IS NOT NULL THEN 6 END AS INTEGER) AS version,
       CASE WHEN v4 IS NOT NULL THEN lpad(lower(hex(v4)), 8, '0')
            WHEN v6 IS NOT NULL THEN array_to_string(list_transform(v6, lambda s: lpad(lower(s), 4, '0')), '') END
       AS ip_key
FROM g"""


# ----------------------------------------------------------------------------- warehouse load

def daily_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed access rows for the warehouse: ip, url, access_time and day partition dt."""
    req = access_requests(spark, root).where(F.col("time").isNotNull())
    return req.select("ip", "url", F.col("time").alias("access_time"),
                      F.date_format("time", "yyyy-MM-dd").alias("dt"))


def load_partition(spark: SparkSession, table: str, rows: DataFrame, dt_value: str) -> None:
    """Load one day into a table partitioned by dt, replacing only that partition."""
    view = f"_load_{table}"
    rows.select("ip", "url", "access_time").createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{dt_value}') "
              f"SELECT ip, url, access_time FROM {view}")
    spark.catalog.dropTempView(view)


def load_daily_partitions(spark: SparkSession, root: str, run_dir: str | None = None,
                          table: str | None = None) -> DataFrame:
    """Load parsed access rows one day at a time into a dt-partitioned table.

    Rows are parsed once and staged partitioned by dt; each day is then
    loaded from its staged folder (partition pruning reads only that day).
    Returns the table's partitions with their row counts.  ``table`` names
    the new table (a fresh name by default).
    """
    import uuid

    from logvane.session import work_path
    from logvane.sources import fs

    run_dir = run_dir or work_path(spark, "load_daily_partitions")
    daily_rows(spark, root).write.mode("errorifexists").partitionBy("dt").parquet(f"{run_dir}/staging")
    table = table or f"access_daily_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {table} (ip STRING, url STRING, access_time TIMESTAMP, dt STRING) "
              f"USING parquet PARTITIONED BY (dt) LOCATION '{run_dir}/warehouse'")
    staged = spark.read.parquet(f"{run_dir}/staging")
    days = [d.split("=", 1)[1] for d in fs.list_subdirs(spark, f"{run_dir}/staging") if d.startswith("dt=")]
    for day in sorted(days):
        load_partition(spark, table, staged.where(F.col("dt") == day), day)
    listed = spark.sql(f"SHOW PARTITIONS {table}").select(F.regexp_extract("partition", "^dt=(.*)$", 1).alias("dt"))
    counts = spark.table(table).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))
    return listed.join(counts, "dt", "left").select("dt", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


LOAD_DAILY_PARTITIONS_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE}
SELECT strftime(time, '%Y-%m-%d') AS dt, count(*) AS rows FROM req WHERE time IS NOT NULL GROUP BY 1"""
