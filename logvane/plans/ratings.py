"""Reports on how series are watched and rated, and what ratings depend on."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.plans.recommend import (LATEST_RATED_CTE, MEDIA_DETAIL_INTERACTIONS_SQL, latest_ratings_of,
                                     media_detail_interactions)
from logvane.session import materialize
from logvane.sources.tables import read_table


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_ratings_of(read_table(spark, root, "ratings", "uid", "series_id", "rating", "rated_at", "rating_id"))


def series_report(spark: SparkSession, root: str) -> DataFrame:
    """Views, viewers, raters and mean rating of every catalog series, watched or not.

    Both measures are reduced to one row per series before they meet the
    catalog, which keeps all its rows on the right side of each join.
    """
    watched = (media_detail_interactions(spark, root).groupBy("series_id")
               .agg(F.sum("views").alias("views"), F.count("*").alias("viewers")))
    rated = (_latest(spark, root).groupBy("series_id")
             .agg(F.count("*").alias("raters"), F.avg(F.col("rating").cast("double")).alias("mean_rating")))
    catalog = read_table(spark, root, "media_catalog", "series_id", "title")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (watched.join(rated.join(catalog, "series_id", "right"), "series_id", "right")
            .select("series_id", "title", number("views"), number("viewers"), number("raters"), "mean_rating"))


SERIES_REPORT_SQL = f"""
WITH w AS (SELECT series_id, sum(views) AS views, count(*) AS viewers FROM ({MEDIA_DETAIL_INTERACTIONS_SQL}) GROUP BY 1),
{LATEST_RATED_CTE},
r AS (SELECT series_id, count(*) AS raters, avg(CAST(rating AS DOUBLE)) AS mean_rating FROM lr GROUP BY 1)
SELECT c.series_id, c.title, CAST(coalesce(w.views, 0) AS BIGINT) AS views, coalesce(w.viewers, 0) AS viewers,
       coalesce(r.raters, 0) AS raters, r.mean_rating
FROM media_catalog c LEFT JOIN w USING (series_id) LEFT JOIN r USING (series_id)"""


DRIVERS = ["age", "release_year", "episodes"]
OLDEST = 120  # greatest age taken for real


def regression_report(rows: DataFrame, label: str, terms: list[str]) -> DataFrame:
    """Least-squares fit of ``label`` on ``terms`` with the usual tests, one row per term and the intercept.

    The values are null when there are too few rows to test the terms or
    when a term is constant or follows from the others.
    """
    data = materialize(VectorAssembler(inputCols=terms, outputCol="features").transform(rows).select("features", label))
    n = data.count()
    names = ["intercept", *terms]
    schema = ("term string, estimate double, std_error double, t_value double, p_value double, n bigint, "
              "deviance double, null_deviance double, dispersion double, aic double")
    apart = n > len(names) + 1
    if apart:
        related = Correlation.corr(data, "features").first()[0].toArray()
        apart = bool(np.isfinite(related).all()) and np.linalg.matrix_rank(related) == len(terms)
    if not apart:
        return data.sparkSession.createDataFrame([(t, *[None] * 4, n, *[None] * 4) for t in names], schema)
    model = GeneralizedLinearRegression(labelCol=label, family="gaussian", link="identity").fit(data)
    s = model.summary
    last_first = lambda values: [float(v) for v in [values[-1], *values[:-1]]]  # the summary puts the intercept last
    columns = zip(names, [model.intercept, *model.coefficients], last_first(s.coefficientStandardErrors),
                  last_first(s.tValues), last_first(s.pValues))
    overall = [float(v) for v in (s.deviance, s.nullDeviance, s.dispersion, s.aic)]
    return data.sparkSession.createDataFrame([(t, float(e), *tests, n, *overall) for t, e, *tests in columns], schema)


def rated_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Latest ratings with the subscriber's age and the series' release year and episode count, where all are known."""
    people = read_table(spark, root, "subscribers", "uid", "age").where(F.col("age").between(1, OLDEST))
    series = (read_table(spark, root, "media_catalog", "series_id", "release_year", "episodes")
              .where((F.col("release_year") > 0) & F.col("episodes").isNotNull()))
    return (_latest(spark, root).join(people, "uid").join(series, "series_id")
            .select(F.col("rating").cast("double").alias("rating"), *[F.col(c).cast("double").alias(c) for c in DRIVERS]))


def rating_drivers_report(spark: SparkSession, root: str) -> DataFrame:
    """How subscriber age, release year and episode count relate to ratings."""
    return regression_report(rated_drivers(spark, root), "rating", DRIVERS)


def rising_curve(points: DataFrame, x: str, y: str, weight: str) -> DataFrame:
    """Add ``fitted``: the non-decreasing function of ``x`` with the least weighted squared distance from ``y``."""
    model = IsotonicRegression(featuresCol="_x", labelCol=y, weightCol="_w", predictionCol="fitted")
    data = materialize(points.withColumns({"_x": F.col(x).cast("double"), "_w": F.col(weight).cast("double")}))
    if data.isEmpty():
        return points.withColumn("fitted", F.lit(None).cast("double"))
    return model.fit(data).transform(data).drop("_x", "_w")


def popularity_rating_curve(spark: SparkSession, root: str) -> DataFrame:
    """Ratings against how many users rated the series, as means and as a curve that never falls.

    Ratings of series with equally many raters are one weighted point, which
    leaves the curve as it is and few points to fit.
    """
    per_series = (_latest(spark, root).groupBy("series_id")
                  .agg(F.count("*").alias("raters"), F.sum(F.col("rating").cast("double")).alias("total")))
    points = (per_series.groupBy("raters").agg(F.sum("raters").alias("n"), F.sum("total").alias("total"))
              .select("raters", "n", (F.col("total") / F.col("n")).alias("mean_rating")))
    return rising_curve(points, "raters", "mean_rating", "n")
