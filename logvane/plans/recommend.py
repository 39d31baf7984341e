"""Recommendation data jobs: interactions, item similarity, item-based CF,
content profiles and neighbours, rating splits and keyed rating snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvane.operators.hot_join import split_hot_join
from logvane.operators.keyed import latest_per_key, upsert_by_key
from logvane.operators.sampling import split_by_order, split_random
from logvane.plans import sql_parts as q
from logvane.plans.common import detail_requests
from logvane.session import materialize, work_path
from logvane.sources.tables import read_table

USER_CODE_PATTERN = r"^U00([0-9]+)$"


# ----------------------------------------------------------------------------- interactions

def media_detail_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Views per (uid, series_id) with the earliest view time.

    Detail requests of users 'U00<digits>' whose 'contentid' maps to a
    catalog series (the smallest series_id when an id is listed twice).
    The catalog is a per-size dimension; it is joined after the requests
    are reduced to (uid, content_id) counts.
    """
    det = detail_requests(spark, root).where(F.col("user").rlike(USER_CODE_PATTERN) & (F.col("content_id") != ""))
    per_content = (det.select(F.regexp_extract("user", USER_CODE_PATTERN, 1).try_cast("bigint").alias("uid"),
                              "content_id", "time").where(F.col("uid").isNotNull())
                   .groupBy("uid", "content_id")
                   .agg(F.count(F.lit(1)).alias("views"), F.min("time").alias("first_view")))
    catalog = (read_table(spark, root, "media_catalog", "content_id", "series_id")
               .groupBy("content_id").agg(F.min("series_id").alias("series_id")))
    joined = per_content.join(catalog, "content_id")
    return (joined.groupBy("uid", "series_id")
            .agg(F.sum("views").cast("bigint").alias("views"), F.min("first_view").alias("first_view")))


MEDIA_DETAIL_INTERACTIONS_SQL = f"""
WITH {q.DETAIL_CTE},
c AS (SELECT content_id, min(series_id) AS series_id FROM media_catalog GROUP BY content_id),
d AS (SELECT CAST(regexp_extract("user", '^U00([0-9]+)$', 1) AS BIGINT) AS uid, content_id, time FROM det
      WHERE regexp_matches("user", '^U00([0-9]+)$') AND content_id <> '')
SELECT d.uid, c.series_id, count(*) AS views, min(d.time) AS first_view
FROM d JOIN c USING (content_id) GROUP BY 1, 2"""


def short_access_lines(spark: SparkSession, root: str) -> DataFrame:
    """Access lines rejected for having fewer than 5 fields (counted once per log_id)."""
    from logvane.plans.common import access_fields

    logs = read_table(spark, root, "access_log", "log_id", "line")
    short = logs.where(F.size(access_fields(F.col("line"))) < 5).select("log_id").distinct()
    return short.agg(F.count(F.lit(1)).alias("short_lines"))


def store_interactions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the interactions table, and the number of short lines beside it; returns the stored table."""
    path = path or work_path(spark, "interactions")
    media_detail_interactions(spark, root).write.mode("errorifexists").parquet(path)
    short_access_lines(spark, root).write.mode("errorifexists").parquet(f"{path}_short_lines")
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------- ratings

def latest_ratings_of(ratings: DataFrame) -> DataFrame:
    """Non-null ratings, the latest per (uid, series_id) (ties: largest rating_id)."""
    rated = ratings.where(F.col("rating").isNotNull()).select("uid", "series_id", "rating", "rated_at", "rating_id")
    return latest_per_key(rated, ["uid", "series_id"], ["rated_at", "rating_id"])


LATEST_RATED_CTE = """
lr AS (SELECT uid, series_id, arg_max(rating, (rated_at, rating_id)) AS rating,
              arg_max(rated_at, (rated_at, rating_id)) AS rated_at
       FROM ratings WHERE rating IS NOT NULL GROUP BY uid, series_id)"""


def item_cosine(ratings: DataFrame) -> DataFrame:
    """Cosine similarity, where above zero, of every ordered pair of items sharing a user."""
    return item_pairs(ratings).where(F.col("similarity") > 0)


def item_pairs(ratings: DataFrame) -> DataFrame:
    """Cosine similarity of every ordered pair of items sharing a user (null for an item whose ratings are all zero)."""
    both = F.inline(F.array(F.struct(F.col("low").alias("series_a"), F.col("high").alias("series_b")),
                            F.struct(F.col("high").alias("series_a"), F.col("low").alias("series_b"))))
    return unordered_pairs(ratings).select(both, "similarity")


def unordered_pairs(ratings: DataFrame) -> DataFrame:
    """Cosine similarity of the items ``low`` < ``high``, for each two that share a user.

    ``ratings`` holds one (uid, series_id, rating) per pair.  Norms are
    over all users of a series; they travel with the ratings, which are far
    fewer than the pairs.  The dot products come from a self-join on uid
    whose output is combined by a partial aggregation in the same stage, so
    only distinct pairs per task are shuffled, once.  A user with a very
    long history is split into chunks so its pairs spread over many tasks.
    """
    r = ratings.select("uid", "series_id", F.col("rating").cast("double").alias("r"))
    norms = r.groupBy("series_id").agg(F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"))
    rated = materialize(r.join(norms, "series_id"))
    a = rated.select("uid", F.col("series_id").alias("low"), F.col("r").alias("ra"), F.col("norm").alias("na"))
    b = rated.select("uid", F.col("series_id").alias("high"), F.col("r").alias("rb"), F.col("norm").alias("nb"))
    return (split_hot_join(a, b, "uid", "high").where(F.col("low") < F.col("high")).groupBy("low", "high")
            .agg(F.sum(F.col("ra") * F.col("rb")).alias("dot"), F.max(F.col("na") * F.col("nb")).alias("norms"))
            .select("low", "high", F.try_divide("dot", "norms").alias("similarity")))


def item_cf_with_hot_users(spark: SparkSession, root: str) -> DataFrame:
    """Similarity of every pair of series with a common user, where single users rated a large part of the catalog.

    The pairs of such a user are dealt to many tasks and added up there; none is left out.
    """
    ratings = read_table(spark, root, "hot_ratings", "uid", "series_id", "rating", "rated_at", "rating_id")
    return item_pairs(materialize(latest_ratings_of(ratings)))


def item_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity between series that share at least one rating user."""
    ratings = read_table(spark, root, "ratings", "uid", "series_id", "rating", "rated_at", "rating_id")
    return item_cosine(materialize(latest_ratings_of(ratings)))


ITEM_SIMILARITY_SQL = f"""
WITH {LATEST_RATED_CTE},
n AS (SELECT series_id, sqrt(sum(rating * rating)) AS norm FROM lr GROUP BY series_id),
d AS (SELECT a.series_id AS series_a, b.series_id AS series_b, sum(a.rating * b.rating) AS dot
      FROM lr a JOIN lr b ON a.uid = b.uid AND a.series_id <> b.series_id GROUP BY 1, 2)
SELECT series_a, series_b, dot / (na.norm * nb.norm) AS similarity
FROM d JOIN n na ON na.series_id = d.series_a JOIN n nb ON nb.series_id = d.series_b
WHERE dot / (na.norm * nb.norm) > 0"""


ITEM_CF_WITH_HOT_USERS_SQL = f"""
WITH {LATEST_RATED_CTE.replace("FROM ratings", "FROM hot_ratings")},
n AS (SELECT series_id, sqrt(sum(rating * rating)) AS norm FROM lr GROUP BY series_id),
d AS (SELECT a.series_id AS series_a, b.series_id AS series_b, sum(a.rating * b.rating) AS dot
      FROM lr a JOIN lr b ON a.uid = b.uid AND a.series_id <> b.series_id GROUP BY 1, 2)
SELECT series_a, series_b, dot / (na.norm * nb.norm) AS similarity
FROM d JOIN n na ON na.series_id = d.series_a JOIN n nb ON nb.series_id = d.series_b"""


CF_SPLIT = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)


def item_cf_predict(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Predict test ratings from the user's ``k`` most similar train series.

    Train is rated before 2026-03-24 UTC.  Candidates ranked with gaps
    (ties at the cut stay); prediction = sum(r * sim) / sum(|sim|), or 0.
    """
    ratings = read_table(spark, root, "ratings", "uid", "series_id", "rating", "rated_at", "rating_id")
    latest = materialize(latest_ratings_of(ratings))
    split_at = F.lit(CF_SPLIT)
    train = latest.where(F.col("rated_at") < split_at)
    test = latest.where(F.col("rated_at") >= split_at).select("uid", "series_id", "rating")
    sims = unordered_pairs(train).where(F.col("similarity") > 0)
    history = train.select("uid", F.col("series_id").alias("s"), F.col("rating").alias("rs"))
    cand = (split_hot_join(test.select("uid", F.col("series_id").alias("t")), history, "uid", "s")
            .withColumns({"low": F.least("s", "t"), "high": F.greatest("s", "t")}).join(sims, ["low", "high"]))
    w = Window.partitionBy("uid", "t").orderBy(F.desc("similarity"))
    kept = cand.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= k)
    pred = (kept.groupBy("uid", "t")
            .agg((F.sum(F.col("rs") * F.col("similarity")) / F.sum(F.abs("similarity"))).alias("prediction"))
            .withColumnRenamed("t", "series_id"))
    return (test.join(pred, ["uid", "series_id"], "left")
            .select("uid", "series_id", F.col("rating").cast("double").alias("rating"),
                    F.coalesce("prediction", F.lit(0.0)).alias("prediction")))


ITEM_CF_PREDICT_SQL = f"""
WITH {LATEST_RATED_CTE},
tr AS (SELECT * FROM lr WHERE rated_at < TIMESTAMPTZ '2026-03-24 00:00:00+00'),
te AS (SELECT * FROM lr WHERE rated_at >= TIMESTAMPTZ '2026-03-24 00:00:00+00'),
n AS (SELECT series_id, sqrt(sum(rating * rating)) AS norm FROM tr GROUP BY series_id),
d AS (SELECT a.series_id AS sa, b.series_id AS sb, sum(a.rating * b.rating) AS dot
      FROM tr a JOIN tr b ON a.uid = b.uid AND a.series_id <> b.series_id GROUP BY 1, 2),
sim AS (SELECT sa, sb, dot / (na.norm * nb.norm) AS s FROM d JOIN n na ON na.series_id = sa JOIN n nb ON nb.series_id = sb
        WHERE dot / (na.norm * nb.norm) > 0),
c AS (SELECT te.uid, te.series_id AS t, h.rating AS rs, sim.s,
             rank() OVER (PARTITION BY te.uid, te.series_id ORDER BY sim.s DESC) AS rk
      FROM te JOIN tr h ON h.uid = te.uid JOIN sim ON sim.sa = h.series_id AND sim.sb = te.series_id),
p AS (SELECT uid, t, sum(rs * s) / sum(abs(s)) AS prediction FROM c WHERE rk <= 5 GROUP BY 1, 2)
SELECT te.uid, te.series_id, CAST(te.rating AS DOUBLE) AS rating, coalesce(p.prediction, 0.0) AS prediction
FROM te LEFT JOIN p ON p.uid = te.uid AND p.t = te.series_id"""


def split_ratings_random(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Every rating row tagged 'train' (80%) or 'test' by a seeded hash."""
    ratings = read_table(spark, root, "ratings", "rating_id")
    return split_random(ratings, 0.8, seed, ["rating_id"]).select("rating_id", "set")


def split_ratings_by_time(spark: SparkSession, root: str, train_fraction: float = 0.7) -> DataFrame:
    """Earliest floor(0.7n) ratings 'train', latest floor(0.3n) 'test'."""
    ratings = read_table(spark, root, "ratings", "rating_id", "rated_at")
    split = split_by_order(ratings, [F.col("rated_at"), F.col("rating_id")], train_fraction)
    return split.select("rating_id", "set")


SPLIT_RATINGS_BY_TIME_SQL = """
WITH r AS (SELECT rating_id, row_number() OVER (ORDER BY rated_at, rating_id) AS pos, count(*) OVER () AS n FROM ratings)
SELECT rating_id, CASE WHEN pos <= floor(0.7 * n) THEN 'train' ELSE 'test' END AS set
FROM r WHERE pos <= floor(0.7 * n) OR pos > n - floor(0.3 * n)"""


def latest_ratings(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Upsert ratings into a table keyed by (uid, series_id), newest row winning.

    Rows are ordered by rated_at then rating_id; the last wins even when
    its rating is NULL.  Returns the new snapshot of the keyed table.
    """
    table_dir = table_dir or work_path(spark, "latest_ratings")
    ratings = read_table(spark, root, "ratings", "uid", "series_id", "rating", "rated_at", "rating_id")
    snapshot = upsert_by_key(spark, table_dir, ratings, ["uid", "series_id"], ["rated_at", "rating_id"])
    return spark.read.parquet(snapshot).select("uid", "series_id", "rating", "rated_at", "rating_id")


LATEST_RATINGS_SQL = """
WITH w AS (SELECT uid, series_id, arg_max(struct_pack(rating := rating), (rated_at, rating_id)) AS last,
                  max(rated_at) AS rated_at, arg_max(rating_id, (rated_at, rating_id)) AS rating_id
           FROM ratings GROUP BY uid, series_id)
SELECT uid, series_id, last.rating AS rating, rated_at AT TIME ZONE 'UTC' AS rated_at, rating_id FROM w"""


# ----------------------------------------------------------------------------- content profiles

def genre_terms(spark: SparkSession, root: str) -> DataFrame:
    """(series_id, term, tf) from lower-cased, pipe-split, trimmed genres."""
    cat = read_table(spark, root, "media_catalog", "series_id", "genres") \
        .where(F.col("genres").isNotNull() & (F.trim("genres") != ""))
    terms = cat.select("series_id", F.explode(F.split(F.lower("genres"), r"\|", -1)).alias("term")) \
        .select("series_id", F.trim("term").alias("term")).where(F.col("term") != "")
    return terms.groupBy("series_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def content_profiles(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF genre weight per (series, term): tf * ln((N + 1) / (df + 1))."""
    tf = genre_terms(spark, root)
    n_series = tf.select("series_id").distinct().count()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(float(n_series + 1)) / (F.col("df") + 1))
    return tf.join(df, "term").select("series_id", "term", (F.col("tf") * idf).alias("weight"))


CONTENT_PROFILES_SQL = """
WITH t AS (SELECT series_id, trim(unnest(string_split(lower(genres), '|'))) AS term FROM media_catalog
           WHERE genres IS NOT NULL AND trim(genres) <> ''),
tf AS (SELECT series_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY 1, 2),
n AS (SELECT count(DISTINCT series_id) AS n FROM tf),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT series_id, term, tf * ln((n.n + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (term), n"""


def store_profiles(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the profiles table and return it as stored."""
    path = path or work_path(spark, "content_profiles")
    content_profiles(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def content_neighbors(spark: SparkSession, root: str, k: int = 99) -> DataFrame:
    """Each series' ``k`` most similar other series by TF-IDF cosine.

    Series with identical genre profiles have identical similarities, so
    the similarity is computed between distinct profiles only (a short
    list of genre combinations), never between all pairs of series.  Any
    neighbour list needs at most k + 1 members of one profile (ties go to
    smaller ids), so each profile contributes its k + 1 smallest ids, and
    each series then picks its top k from at most (k + 1) candidates per
    similar profile.
    """
    prof = content_profiles(spark, root)
    per_series = prof.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("_vec"))
    keyed = materialize(per_series.withColumn("profile", F.sha2(F.to_json("_vec"), 256)))
    profiles = keyed.groupBy("profile").agg(F.first("_vec").alias("_vec"))
    terms = profiles.select("profile", F.explode("_vec").alias("e")).select("profile", "e.term", "e.weight")
    norms = terms.groupBy("profile").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")) \
        .where(F.col("norm") > 0)
    a = terms.select(F.col("profile").alias("pa"), "term", F.col("weight").alias("wa"))
    b = terms.select(F.col("profile").alias("pb"), "term", F.col("weight").alias("wb"))
    dots = split_hot_join(a, b, "term", "pb").groupBy("pa", "pb").agg(F.sum(F.col("wa") * F.col("wb")).alias("dot"))
    sims = (dots.join(norms.select(F.col("profile").alias("pa"), F.col("norm").alias("na")), "pa")
            .join(norms.select(F.col("profile").alias("pb"), F.col("norm").alias("nb")), "pb")
            .select("pa", "pb", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("similarity"))
            .where(F.col("similarity") > 0))
    members = keyed.select("profile", "series_id")
    head = (members.withColumn("_m", F.row_number().over(Window.partitionBy("profile").orderBy("series_id")))
            .where(F.col("_m") <= k + 1).select(F.col("profile").alias("pb"), F.col("series_id").alias("neighbor_id")))
    cand = sims.join(head, "pb").withColumn("_r", F.round("similarity", 9))
    best = (cand.withColumn("_c", F.row_number().over(
        Window.partitionBy("pa").orderBy(F.desc("_r"), F.asc("neighbor_id")))).where(F.col("_c") <= k + 1))
    per = (members.select(F.col("profile").alias("pa"), "series_id").join(best, "pa")
           .where(F.col("neighbor_id") != F.col("series_id")))
    ranked = per.withColumn("rank", F.row_number().over(
        Window.partitionBy("series_id").orderBy(F.desc("_r"), F.asc("neighbor_id")))).where(F.col("rank") <= k)
    return ranked.select("series_id", "rank", "neighbor_id", "similarity")


def store_neighbors(spark: SparkSession, root: str, path: str | None = None, k: int = 99) -> DataFrame:
    """Write the neighbour table and return it as stored."""
    path = path or work_path(spark, "content_neighbors")
    content_neighbors(spark, root, k).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


CONTENT_NEIGHBORS_SQL = f"""
WITH p AS ({CONTENT_PROFILES_SQL}),
n AS (SELECT series_id, sqrt(sum(weight * weight)) AS norm FROM p GROUP BY series_id HAVING sqrt(sum(weight * weight)) > 0),
d AS (SELECT a.series_id AS sa, b.series_id AS sb, sum(a.weight * b.weight) AS dot
      FROM p a JOIN p b ON a.term = b.term AND a.series_id <> b.series_id GROUP BY 1, 2),
s AS (SELECT sa, sb, dot / (na.norm * nb.norm) AS similarity FROM d JOIN n na ON na.series_id = sa
      JOIN n nb ON nb.series_id = sb WHERE dot / (na.norm * nb.norm) > 0),
r AS (SELECT sa AS series_id,
             CAST(row_number() OVER (PARTITION BY sa ORDER BY round(similarity, 9) DESC, sb) AS INTEGER) AS rank,
             sb AS neighbor_id, similarity FROM s)
SELECT * FROM r WHERE rank <= 99"""
