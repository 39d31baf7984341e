"""What viewers do on the portal: sessions, plays after openings, requests before orders, searches, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvane.functions.fields import field
from logvane.functions.urls import url_param
from logvane.operators.timeline import latest_before, with_session_start
from logvane.plans import sql_parts as q
from logvane.plans.common import DETAIL_PATH, access_requests, request_columns
from logvane.sources.tables import read_table

PLAY_PATH = "/epg/rest/SPM/api/v1/media/play"
SEARCH_PATH = "/epg/rest/SPM/api/v1/search"


def viewer_requests(spark: SparkSession, root: str) -> DataFrame:
    """Timed requests of named users: log_id, time, user, url."""
    return (access_requests(spark, root).where(F.col("time").isNotNull() & (F.col("user") != "-"))
            .select("log_id", "time", "user", "url"))


VIEWER_CTE = f"""{q.ACCESS_REQUESTS_CTE},
v AS (SELECT log_id, time, "user", url FROM req WHERE time IS NOT NULL AND "user" <> '-')"""


def viewer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's requests in sessions that end after 30 minutes without a request."""
    sessions = with_session_start(viewer_requests(spark, root), "user", "time", "30 MINUTES")
    return sessions.groupBy("user", "session_start").agg(
        F.max("time").alias("session_end"), F.count("*").alias("requests"), F.countDistinct("url").alias("urls"))


VIEWER_SESSIONS_SQL = f"""
WITH {VIEWER_CTE},
b AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY "user" ORDER BY time) > INTERVAL 30 MINUTES, true) AS begins FROM v),
s AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY "user" ORDER BY time) AS n FROM b)
SELECT "user", min(time) AS session_start, max(time) AS session_end, count(*) AS requests, count(DISTINCT url) AS urls
FROM s GROUP BY "user", n"""


def play_conversion(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Per content id, the openings of its detail page that lead the same user to play it within ``minutes``.

    Events meet in stretches of that length, each play also in the stretch
    before its own, so that a busy user's events are spread over time.
    """
    kind = F.when(F.col("url").contains(PLAY_PATH), True).when(F.col("url").contains(DETAIL_PATH), False)
    both = F.col("url").contains(PLAY_PATH) & F.col("url").contains(DETAIL_PATH)
    kinds = F.when(both, F.array(F.lit(True), F.lit(False))).when(kind.isNotNull(), F.array(kind))
    events = (viewer_requests(spark, root)
              .select("user", "time", url_param(F.col("url"), "contentid").alias("content_id"), F.explode(kinds).alias("play"))
              .where(F.col("content_id") != ""))
    stretch = F.floor(F.unix_micros("time") / (minutes * 60_000_000))
    placed = events.withColumn("stretch", F.explode(F.when(F.col("play"), F.array(stretch, stretch - 1))
                                                    .otherwise(F.array(stretch))))
    later = (Window.partitionBy("user", "content_id", "stretch").orderBy(F.desc("time"), F.desc("play"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    played = F.last(F.when(F.col("play"), F.col("time")), ignorenulls=True).over(later)
    openings = placed.withColumn("wait", (F.unix_micros(played) - F.unix_micros("time")) / 1e6).where(~F.col("play"))
    wait = F.when(F.col("wait") <= minutes * 60, F.col("wait"))
    return openings.groupBy("content_id").agg(
        F.count("*").alias("openings"), F.count(wait).alias("converted"), (F.count(wait) / F.count("*")).alias("rate"),
        F.avg(wait).alias("mean_seconds"))


PLAY_CONVERSION_SQL = f"""
WITH {VIEWER_CTE},
c AS (SELECT *, {q.param('url', 'contentid')} AS content_id FROM v),
o AS (SELECT log_id, "user", time, content_id FROM c WHERE content_id <> '' AND contains(url, '{DETAIL_PATH}')),
p AS (SELECT "user", time, content_id FROM c WHERE content_id <> '' AND contains(url, '{PLAY_PATH}')),
w AS (SELECT o.log_id, o.content_id, min(epoch_us(p.time) - epoch_us(o.time)) / 1e6 AS wait
      FROM o LEFT JOIN p ON p."user" = o."user" AND p.content_id = o.content_id
                        AND p.time BETWEEN o.time AND o.time + INTERVAL 30 MINUTES GROUP BY 1, 2)
SELECT content_id, count(*) AS openings, count(wait) AS converted, count(wait) / count(*) AS rate, avg(wait) AS mean_seconds
FROM w GROUP BY 1"""


def order_last_request(spark: SparkSession, root: str) -> DataFrame:
    """For each shop order, the last request that its user made before it."""
    orders = (read_table(spark, root, "order_lines", "order_code", "user_code", "created_at")
              .where(F.col("user_code").isNotNull()).distinct())
    requests = viewer_requests(spark, root).withColumnRenamed("user", "user_code")
    return latest_before(orders, requests, "user_code", "created_at", "time", "log_id").select(
        "order_code", "user_code", "created_at", "latest.log_id", F.col("latest.time").alias("request_time"), "latest.url")


ORDER_LAST_REQUEST_SQL = f"""
WITH {VIEWER_CTE},
o AS (SELECT DISTINCT order_code, user_code, created_at AT TIME ZONE 'UTC' AS created_at FROM order_lines
      WHERE user_code IS NOT NULL),
m AS (SELECT order_code, user_code, created_at, arg_max(v, (v.time, v.log_id)) AS r
      FROM o LEFT JOIN v ON v."user" = o.user_code AND v.time <= o.created_at GROUP BY 1, 2, 3)
SELECT order_code, user_code, created_at, r.log_id AS log_id, r.time AS request_time, r.url AS url FROM m"""


def search_keyword(url: Column) -> Column:
    """The decoded 'keyword' of a search URL in lower case, with single spaces; null when it has none."""
    escaped = F.regexp_replace(url_param(url, "keyword"), "%(?![0-9A-Fa-f]{2})", "%25")
    words = F.trim(F.regexp_replace(F.lower(F.url_decode(escaped)), " +", " "))
    return F.when(words != "", words)


def search_demand(spark: SparkSession, root: str) -> DataFrame:
    """What users search for, how often, and how many catalog titles hold all its words.

    A keyword is looked up by its rarest title word only, and the titles found are checked for the others.
    """
    searches = request_columns(
        spark, root, {"user": lambda f: field(f, 2), "keyword": lambda f: search_keyword(field(f, 4))},
        where=lambda f: field(f, 4).contains(SEARCH_PATH)).where(F.col("keyword").isNotNull())
    asked = searches.groupBy("keyword").agg(
        F.count("*").alias("searches"), F.countDistinct(F.when(F.col("user") != "-", F.col("user"))).alias("users"))
    titles = read_table(spark, root, "media_catalog", "series_id", "title").select(
        "series_id", F.array_distinct(F.split(F.lower("title"), " ")).alias("title_words"))
    by_word = titles.select("series_id", "title_words", F.explode("title_words").alias("word"))
    held = by_word.groupBy("word").agg(F.count("*").alias("held"))
    words = asked.select("keyword", F.explode(F.array_distinct(F.split("keyword", " "))).alias("word"))
    rarest = (words.join(held, "word", "left").groupBy("keyword")
              .agg(F.min(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "word"))["word"].alias("word")))
    matches = (rarest.join(by_word, "word")
               .where(F.size(F.array_except(F.split("keyword", " "), "title_words")) == 0)
               .groupBy("keyword").agg(F.countDistinct("series_id").alias("titles")))
    return asked.join(matches, "keyword", "left").select("keyword", "searches", "users",
                                                         F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"))


SEARCH_DEMAND_SQL = f"""
WITH {q.ACCESS_REQUESTS_CTE},
p AS (SELECT "user", {q.param('url', 'keyword')} AS k FROM req WHERE contains(url, '{SEARCH_PATH}')),
d AS (SELECT "user", trim(regexp_replace(lower(url_decode(replace(k, '+', ' '))), ' +', ' ', 'g')) AS keyword FROM p),
s AS (SELECT keyword, count(*) AS searches, count(DISTINCT CASE WHEN "user" <> '-' THEN "user" END) AS users
      FROM d WHERE keyword <> '' GROUP BY 1),
t AS (SELECT series_id, string_split(lower(title), ' ') AS words FROM media_catalog)
SELECT keyword, searches, users, (SELECT count(*) FROM t WHERE list_has_all(t.words, string_split(s.keyword, ' '))) AS titles
FROM s"""


def subscriber_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the subscribers who signed up in a month that used the portal, week by week."""
    people = read_table(spark, root, "subscribers", "uid", "user_code", "signup_at").select(
        "uid", "user_code", F.date_format("signup_at", "yyyy-MM").alias("cohort"))
    members = people.groupBy("cohort").agg(F.countDistinct("uid").alias("members"))
    weeks = (viewer_requests(spark, root)
             .select(F.col("user").alias("user_code"), F.date_trunc("week", "time").cast("date").alias("week")).distinct())
    active = people.join(weeks, "user_code").groupBy("cohort", "week").agg(F.countDistinct("uid").alias("active"))
    return active.join(members, "cohort").select("cohort", "week", "members", "active",
                                                 (F.col("active") / F.col("members")).alias("share"))


SUBSCRIBER_RETENTION_SQL = f"""
WITH {VIEWER_CTE},
p AS (SELECT uid, user_code, strftime(signup_at AT TIME ZONE 'UTC', '%Y-%m') AS cohort FROM subscribers),
m AS (SELECT cohort, count(DISTINCT uid) AS members FROM p GROUP BY 1),
a AS (SELECT cohort, CAST(date_trunc('week', time) AS DATE) AS week, count(DISTINCT uid) AS active
      FROM p JOIN v ON v."user" = p.user_code GROUP BY 1, 2)
SELECT cohort, week, members, active, active / members AS share FROM a JOIN m USING (cohort)"""
