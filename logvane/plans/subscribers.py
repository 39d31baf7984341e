"""Subscriber table jobs: cleaning, validation, bands, JSON export and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.operators.influence import influence
from logvane.operators.ranking import top_n_per_group, with_global_position
from logvane.plans.access import REQUESTS_PER_USER_SQL, requests_per_user
from logvane.session import work_path
from logvane.sources.tables import read_table

# Field values that mean "no value" in landed text, compared case-insensitively.
NULL_WORDS = ["null", "undefined"]
MIN_AGE, MAX_AGE = 1, 120


def subscribers(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_table(spark, root, "subscribers", *cols)


def blank_to_null(c: Column) -> Column:
    """Trimmed text; blank, 'null' and 'undefined' (any case) become NULL."""
    t = F.trim(c)
    return F.when((t == "") | F.lower(t).isin(NULL_WORDS), F.lit(None).cast("string")).otherwise(t)


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers below 30, 30 to 39, and the rest (NULL age in the rest)."""
    age = F.col("age")
    band = F.when(age < 30, "under30").when((age >= 30) & (age <= 39), "30to39").otherwise("other")
    return subscribers(spark, root, "age").groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("subscribers"))


AGE_BANDS_SQL = """
SELECT CASE WHEN age < 30 THEN 'under30' WHEN age BETWEEN 30 AND 39 THEN '30to39' ELSE 'other' END AS band,
       count(*) AS subscribers
FROM subscribers GROUP BY 1"""


def subscriber_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON object per subscriber, null fields left out."""
    cols = ["uid", "user_code", "name", "sex", "age", "city", "friend_code"]
    return subscribers(spark, root, *cols).select("uid", F.to_json(F.struct(*cols)).alias("json"))


SUBSCRIBER_JSON_SQL = """
SELECT uid, '{' || concat_ws(',',
    CASE WHEN uid IS NOT NULL THEN '"uid":' || CAST(uid AS VARCHAR) END,
    CASE WHEN user_code IS NOT NULL THEN '"user_code":' || to_json(user_code) END,
    CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
    CASE WHEN sex IS NOT NULL THEN '"sex":' || to_json(sex) END,
    CASE WHEN age IS NOT NULL THEN '"age":' || CAST(age AS VARCHAR) END,
    CASE WHEN city IS NOT NULL THEN '"city":' || to_json(city) END,
    CASE WHEN friend_code IS NOT NULL THEN '"friend_code":' || to_json(friend_code) END) || '}' AS json
FROM subscribers"""


def clean_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed fields, unified sex codes, blanks to NULL, implausible ages to NULL."""
    s = subscribers(spark, root, "uid", "name", "sex", "age", "city", "friend_code")
    name = F.trim("name")
    sex = F.upper(F.trim("sex"))
    return s.select(
        "uid",
        F.when(name == "", None).otherwise(name).alias("name"),
        F.when(sex.isin("M", "F"), sex).alias("sex"),
        F.when(F.col("age").between(MIN_AGE, MAX_AGE), F.col("age")).alias("age"),
        blank_to_null(F.col("city")).alias("city"),
        blank_to_null(F.col("friend_code")).alias("friend_code"))


CLEAN_SUBSCRIBERS_SQL = """
SELECT uid, CASE WHEN trim(name) = '' THEN NULL ELSE trim(name) END AS name,
       CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sex,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       CASE WHEN trim(city) = '' OR lower(trim(city)) IN ('null', 'undefined') THEN NULL ELSE trim(city) END AS city,
       CASE WHEN trim(friend_code) = '' OR lower(trim(friend_code)) IN ('null', 'undefined') THEN NULL
            ELSE trim(friend_code) END AS friend_code
FROM subscribers"""


def rule_failures(spark: SparkSession, root: str) -> DataFrame:
    """One row per (subscriber, failed rule) for the data-quality rules."""
    s = subscribers(spark, root, "uid", "user_code", "name", "sex", "age", "friend_code")
    known = subscribers(spark, root, "user_code").distinct().withColumnRenamed("user_code", "_known")
    flagged = s.join(known, s["friend_code"] == known["_known"], "left")
    sex = F.upper(F.trim("sex"))
    rules = {
        "name_blank": F.col("name").isNull() | (F.trim("name") == ""),
        "sex_invalid": F.coalesce(~sex.isin("M", "F"), F.lit(True)),
        "age_missing": F.col("age").isNull(),
        "age_out_of_range": F.col("age").isNotNull() & ~F.col("age").between(MIN_AGE, MAX_AGE),
        "friend_unknown": F.col("friend_code").isNotNull() & F.col("_known").isNull(),
    }
    failed = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]), lambda r: r.isNotNull())
    return flagged.select("uid", "user_code", "name", "sex", "age", "friend_code",
                          F.explode(failed).alias("rule"))


def validate_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each rule (a row can fail several); every rule listed."""
    return failures_per_rule(rule_failures(spark, root))


def failures_per_rule(failed: DataFrame) -> DataFrame:
    """Failures of every rule, 0 included."""
    spark = failed.sparkSession
    counts = failed.groupBy("rule").agg(F.count(F.lit(1)).alias("failures"))
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    return rules.join(counts, "rule", "left").select("rule", F.coalesce("failures", F.lit(0)).alias("failures"))


RULES = ["name_blank", "sex_invalid", "age_missing", "age_out_of_range", "friend_unknown"]


def quarantine_subscribers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write failing rows with their rule to a quarantine table and return its failures per rule."""
    path = path or work_path(spark, "subscriber_quarantine")
    rule_failures(spark, root).write.mode("errorifexists").parquet(path)
    return failures_per_rule(spark.read.parquet(path))


VALIDATE_SUBSCRIBERS_SQL = """
WITH k AS (SELECT DISTINCT user_code FROM subscribers)
SELECT 'name_blank' AS rule, count(*) FILTER (WHERE name IS NULL OR trim(name) = '') AS failures FROM subscribers
UNION ALL SELECT 'sex_invalid', count(*) FILTER (WHERE sex IS NULL OR upper(trim(sex)) NOT IN ('M', 'F')) FROM subscribers
UNION ALL SELECT 'age_missing', count(*) FILTER (WHERE age IS NULL) FROM subscribers
UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE age IS NOT NULL AND (age < 1 OR age > 120)) FROM subscribers
UNION ALL SELECT 'friend_unknown', count(*) FILTER (WHERE friend_code IS NOT NULL
                                                    AND friend_code NOT IN (SELECT user_code FROM k)) FROM subscribers"""


def oldest_subscribers_per_city(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` oldest subscribers of each city (ties by uid)."""
    s = subscribers(spark, root, "city", "uid", "age").where(F.col("age").isNotNull())
    top = top_n_per_group(s, ["city"], [F.desc("age"), F.asc("uid")], n, name="rn")
    return top.select("city", "rn", "uid", "age")


OLDEST_SUBSCRIBERS_PER_CITY_SQL = """
WITH r AS (SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY age DESC, uid) AS INTEGER) AS rn, uid, age
           FROM subscribers WHERE age IS NOT NULL)
SELECT * FROM r WHERE rn <= 2"""


def subscriber_sort(spark: SparkSession, root: str) -> DataFrame:
    """All subscribers by ratings count (desc), age (asc, NULLs last), uid, with positions."""
    n = read_table(spark, root, "ratings", "uid").groupBy("uid").agg(F.count(F.lit(1)).alias("n_ratings"))
    s = subscribers(spark, root, "uid", "age").join(n, "uid", "left") \
        .withColumn("n_ratings", F.coalesce("n_ratings", F.lit(0)).cast("bigint"))
    ranked = with_global_position(s, [F.desc("n_ratings"), F.asc_nulls_last("age"), F.asc("uid")])
    return ranked.select("position", "uid", "n_ratings", "age")


SUBSCRIBER_SORT_SQL = """
WITH n AS (SELECT uid, count(*) AS c FROM ratings GROUP BY uid),
s AS (SELECT s.uid, coalesce(n.c, 0) AS n_ratings, s.age FROM subscribers s LEFT JOIN n USING (uid))
SELECT row_number() OVER (ORDER BY n_ratings DESC, age ASC NULLS LAST, uid) AS position, uid, n_ratings, age FROM s"""


MEASURES = ["orders", "spend", "ratings", "requests"]


def subscriber_measures(spark: SparkSession, root: str) -> DataFrame:
    """What each subscriber ordered, spent, rated and requested; 0 where there is nothing to count."""
    people = subscribers(spark, root, "uid", "user_code")
    lines = read_table(spark, root, "order_lines", "order_code", "user_code", "price", "quantity")
    orders = (lines.groupBy("user_code", "order_code").agg(F.sum(F.col("price") * F.col("quantity")).alias("spend"))
              .groupBy("user_code").agg(F.count("*").alias("orders"), F.sum("spend").alias("spend")))
    ratings = read_table(spark, root, "ratings", "uid").groupBy("uid").agg(F.count("*").alias("ratings"))
    requests = requests_per_user(spark, root).withColumnRenamed("user", "user_code")
    return (people.join(orders, "user_code", "left").join(requests, "user_code", "left").join(ratings, "uid", "left")
            .select("uid", *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in MEASURES]))


def subscriber_features(spark: SparkSession, root: str, chosen: tuple[str, ...] = ("requests", "spend")) -> DataFrame:
    """One feature vector per subscriber, and the part of it that ``chosen`` names, in that order."""
    from pyspark.ml.feature import VectorAssembler, VectorSlicer
    from pyspark.ml.functions import vector_to_array

    vectors = VectorAssembler(inputCols=MEASURES, outputCol="all").transform(subscriber_measures(spark, root))
    part = VectorSlicer(inputCol="all", outputCol="part", names=list(chosen)).transform(vectors)
    return part.select("uid", vector_to_array("all").alias("features"), vector_to_array("part").alias("chosen"))


SUBSCRIBER_FEATURES_SQL = f"""
WITH o AS (SELECT user_code, count(DISTINCT order_code) AS orders, sum(price * quantity) AS spend FROM order_lines GROUP BY 1),
r AS (SELECT uid, count(*) AS ratings FROM ratings GROUP BY 1),
q AS ({REQUESTS_PER_USER_SQL}),
m AS (SELECT s.uid, coalesce(CAST(orders AS DOUBLE), 0) AS o, coalesce(CAST(spend AS DOUBLE), 0) AS s,
             coalesce(CAST(ratings AS DOUBLE), 0) AS r, coalesce(CAST(requests AS DOUBLE), 0) AS q
      FROM subscribers s LEFT JOIN o USING (user_code) LEFT JOIN r ON r.uid = s.uid LEFT JOIN q ON q."user" = s.user_code)
SELECT uid, [o, s, r, q] AS features, [q, s] AS chosen FROM m"""


def subscriber_influence(spark: SparkSession, root: str) -> DataFrame:
    """Followers and influence of every user code in the network that ``friend_code`` spans.

    A subscriber follows the friend that the row names; unknown codes and the own one don't count.
    """
    rows = subscribers(spark, root, "user_code", "friend_code").where(F.col("user_code").isNotNull())
    members = rows.select(F.col("user_code").alias("member")).distinct()
    links = (rows.where(F.col("friend_code") != F.col("user_code"))
             .select(F.col("user_code").alias("src"), F.col("friend_code").alias("dst")).distinct()
             .join(members.withColumnRenamed("member", "dst"), "dst", "left_semi"))
    followers = links.groupBy(F.col("dst").alias("member")).agg(F.count("*").alias("followers"))
    return influence(members, links).join(followers, "member", "left").select(
        F.col("member").alias("user_code"), F.coalesce("followers", F.lit(0).cast("bigint")).alias("followers"), "influence")
