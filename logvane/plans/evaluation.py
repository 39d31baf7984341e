"""Do recommendations name the series that users go on to watch?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvane.operators.ranking import top_n_per_group, with_global_position
from logvane.plans import sql_parts as q
from logvane.plans.common import detail_requests
from logvane.plans.models import als_implicit_fit, recommend_top_n, with_int_ids
from logvane.plans.recommend import USER_CODE_PATTERN
from logvane.session import materialize, work_path
from logvane.sources.tables import read_table

SPLIT_AT = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)
LIST_SIZE = 30


def views_around(spark: SparkSession, root: str, moment: dt.datetime) -> DataFrame:
    """Views of each series by each user before ``moment`` and from then on; views without a time are left out."""
    views = detail_requests(spark, root).where(
        F.col("user").rlike(USER_CODE_PATTERN) & (F.col("content_id") != "") & F.col("time").isNotNull())
    counts = (views.select(F.regexp_extract("user", USER_CODE_PATTERN, 1).try_cast("bigint").alias("uid"), "content_id",
                           (F.col("time") < F.lit(moment)).alias("early"))
              .where(F.col("uid").isNotNull()).groupBy("uid", "content_id")
              .agg(F.count_if("early").alias("past"), F.count_if(~F.col("early")).alias("future")))
    catalog = (read_table(spark, root, "media_catalog", "content_id", "series_id")
               .groupBy("content_id").agg(F.min("series_id").alias("series_id")))
    return (counts.join(catalog, "content_id").groupBy("uid", "series_id")
            .agg(F.sum("past").alias("past"), F.sum("future").alias("future")))


def popular_hits(views: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """New series per ``uid`` among the ``size`` most viewed ones that the user had not seen.

    A new series is in that list if its place among all series, less the seen
    ones before it, is at most ``size``; no list is built.
    """
    totals = views.where("past > 0").groupBy("series_id").agg(F.sum("past").alias("views"))
    places = with_global_position(totals, [F.desc("views"), F.asc("series_id")], "place").select("series_id", "place")
    seen = F.count_if(F.col("past") > 0).over(Window.partitionBy("uid").orderBy("place"))
    placed = views.join(places, "series_id").withColumn("seen", seen)
    return (placed.where((F.col("past") == 0) & (F.col("place") - F.col("seen") <= size))
            .groupBy("uid").agg(F.count("*").alias("popular_hits")))


def model_hits(views: DataFrame, users: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """New series per ``uid`` among the ``size`` unseen ones that a factorization of the past views prefers.

    A list must be longer by the series that the user has seen, so users are
    scored in groups whose lists double in length.
    """
    past = views.where("past > 0").select("uid", "series_id", F.col("past").alias("views"))
    rows, ids = with_int_ids(past)
    model = als_implicit_fit(rows)
    lengths = materialize(past.join(users, "uid", "left_semi").groupBy("uid").agg(
        F.greatest(F.lit(1), F.ceil(F.log2((F.count("*") + size) / size))).cast("int").alias("doublings")))
    hits = None
    for doublings in sorted(r[0] for r in lengths.select("doublings").distinct().collect()):
        listed = recommend_top_n(model, size << doublings, lengths.where(F.col("doublings") == doublings), ids)
        unseen = listed.join(past, ["uid", "series_id"], "left_anti")
        best = top_n_per_group(unseen.withColumnRenamed("rank", "place"), ["uid"], [F.asc("place")], size)
        found = best.join(views.where("past = 0"), ["uid", "series_id"]).groupBy("uid").agg(F.count("*").alias("model_hits"))
        hits = found if hits is None else hits.unionByName(found)
    return hits if hits is not None else past.sparkSession.createDataFrame([], "uid bigint, model_hits bigint")


def recommendation_quality(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Per user, how many series first watched after the split each list of 30 had named.

    The shares over all users are written beside the rows, in ``shares``.
    """
    run_dir = run_dir or work_path(spark, "recommendation_quality")
    views = materialize(views_around(spark, root, SPLIT_AT))
    users = (views.groupBy("uid").agg(F.count_if(F.col("past") > 0).alias("seen"), F.count_if(F.col("past") == 0).alias("new_series"))
             .where("seen > 0 AND new_series > 0").drop("seen"))
    found = users.select("uid")
    hits = [popular_hits(views), model_hits(views, found)] if not users.isEmpty() else [
        spark.createDataFrame([], f"uid bigint, {name} bigint") for name in ("popular_hits", "model_hits")]
    rows = users
    for part in hits:
        rows = rows.join(part, "uid", "left")
    rows.na.fill(0, ["popular_hits", "model_hits"]).write.mode("errorifexists").parquet(f"{run_dir}/users")
    stored = spark.read.parquet(f"{run_dir}/users")
    stored.agg(*[(F.sum(c) / F.sum("new_series")).alias(c.replace("hits", "share")) for c in ("popular_hits", "model_hits")]) \
        .write.mode("errorifexists").parquet(f"{run_dir}/shares")
    return stored


POPULAR_HITS_SQL = f"""
WITH {q.DETAIL_CTE},
c AS (SELECT content_id, min(series_id) AS series_id FROM media_catalog GROUP BY content_id),
d AS (SELECT CAST(regexp_extract("user", '^U00([0-9]+)$', 1) AS BIGINT) AS uid, series_id, time < TIMESTAMP '2026-03-24' AS early
      FROM det JOIN c USING (content_id)
      WHERE regexp_matches("user", '^U00([0-9]+)$') AND content_id <> '' AND time IS NOT NULL),
p AS (SELECT uid, series_id, count(*) AS views FROM d WHERE early GROUP BY ALL),
n AS (SELECT DISTINCT uid, series_id FROM d WHERE NOT early AND uid IN (SELECT uid FROM p)
      EXCEPT SELECT uid, series_id FROM p),
t AS (SELECT series_id, sum(views) AS views FROM p GROUP BY ALL),
l AS (SELECT u.uid, t.series_id FROM (SELECT DISTINCT uid FROM n) u CROSS JOIN t ANTI JOIN p ON p.uid = u.uid AND p.series_id = t.series_id
      QUALIFY row_number() OVER (PARTITION BY u.uid ORDER BY views DESC, t.series_id) <= 30)
SELECT n.uid, count(*) AS new_series, count(l.uid) AS popular_hits
FROM n LEFT JOIN l ON l.uid = n.uid AND l.series_id = n.series_id GROUP BY n.uid"""
