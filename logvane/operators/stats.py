"""Statistical tests and summaries computed as aggregations.

Counts, sums and margins are Spark aggregations; only the final p-value of
a one-row result is evaluated in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from logvane.session import materialize


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series / continued fraction)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_upper_tail(statistic: float, dof: int) -> float | None:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or dof <= 0 or math.isnan(statistic):
        return None
    return _gamma_q(dof / 2.0, statistic / 2.0)


@pandas_udf(DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_upper_tail(s, d) for s, d in zip(statistic, dof)], dtype="float64")


def chi_square_uniform(counts: DataFrame, observed: str) -> DataFrame:
    """Goodness of fit of category counts against equal shares.

    With k categories, n observations and e = n / k the statistic
    sum((o - e)^2 / e) equals k * sum(o^2) / n - n, one aggregation.
    """
    o = F.col(observed).cast("double")
    agg = counts.agg(F.count(F.lit(1)).alias("k"), F.sum(o).alias("n"), F.sum(o * o).alias("s2"))
    stat = agg.select((F.col("k") * F.col("s2") / F.col("n") - F.col("n")).alias("statistic"),
                      (F.col("k") - 1).cast("int").alias("dof"))
    return stat.select("statistic", "dof", chi2_p_value("statistic", "dof").alias("p_value"))


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Independence of two categorical columns, empty cells included.

    statistic = n * (sum over observed cells of o^2 / (row * col) - 1),
    which accounts for the expected counts of empty cells without building
    the full grid; dof = (rows - 1) * (columns - 1).
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).cast("double").alias("o"))
    rows = cells.groupBy(a).agg(F.sum("o").alias("r"))
    cols = cells.groupBy(b).agg(F.sum("o").alias("c"))
    joined = cells.join(rows, a).join(cols, b)
    agg = joined.agg(F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"),
                     F.sum("o").alias("n"),
                     F.count_distinct(a).alias("nr"), F.count_distinct(b).alias("nc"))
    stat = agg.select((F.col("n") * (F.col("s") - 1)).alias("statistic"),
                      ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("int").alias("dof"))
    return stat.select("statistic", "dof", chi2_p_value("statistic", "dof").alias("p_value"))


def gaussian_kde(df: DataFrame, col: str, points: list[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density at fixed points, all points in one scan."""
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    x = F.col(col).cast("double")
    aggs = [F.avg(F.exp(-F.pow((F.lit(float(p)) - x) / bandwidth, 2) / 2) * norm).alias(f"d{i}")
            for i, p in enumerate(points)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("point"), F.col(f"d{i}").alias("density"))
                                  for i, p in enumerate(points)]))
    return wide.select(stacked.alias("r")).select("r.point", "r.density")


def weighted_correlation(df: DataFrame, x: str, y: str, weight: str) -> DataFrame:
    """Pearson correlation ``r`` of two columns whose rows each stand for ``weight`` rows."""
    known = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    means = known.agg(*[F.try_divide(F.sum(F.col(weight) * F.col(c)), F.sum(weight)) for c in (x, y)]).first()
    dx, dy = (F.col(c) - F.lit(m) for c, m in zip((x, y), means))
    total = lambda c: F.sum(F.col(weight) * c)
    return known.agg(F.try_divide(total(dx * dy), F.sqrt(total(dx * dx) * total(dy * dy))).alias("r"))


def average_ranks(df: DataFrame, col: str, name: str, weight: str | None = None) -> DataFrame:
    """Add the 1-based rank of ``col`` with ties taking their average rank.

    With ``weight`` each row stands for that many.

    The distinct values are sorted once and numbered with running counts
    over range partitions, so a column with many distinct values never
    needs a single-partition window.
    """
    hist = df.groupBy(col).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_cnt"))
    cum = with_running_total(hist, [F.col(col)], "_cnt", "_upto")
    ranks = cum.select(col, (F.col("_upto") - F.col("_cnt") + (F.col("_cnt") + 1) / 2.0).alias(name))
    return df.join(ranks, col)


def with_running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Running sum of ``value`` in ``order`` (inclusive), computed per range partition plus offsets."""
    ordered = materialize(df.orderBy(*order).withColumn("_rt_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rt_id"), 33)
    ordered = ordered.withColumn("_rt_part", part)
    sums = ordered.groupBy("_rt_part").agg(F.sum(value).alias("_rt_sum"))
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_rt_part", F.coalesce(F.sum("_rt_sum").over(before), F.lit(0)).alias("_rt_off"))
    inside = Window.partitionBy("_rt_part").orderBy("_rt_id").rowsBetween(Window.unboundedPreceding, 0)
    return (ordered.join(F.broadcast(offsets), "_rt_part")
            .withColumn(name, F.col("_rt_off") + F.sum(value).over(inside))
            .drop("_rt_id", "_rt_part", "_rt_off"))


def random_normal(spark, n: int, mean: float = 1.0, sd: float = 2.0, seed: int | None = None,
                  partitions: int | None = None) -> DataFrame:
    """A distributed column ``value`` of ``n`` normal draws with the given mean and deviation."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    draw = F.randn(seed) if seed is not None else F.randn()
    return ids.select((draw * sd + mean).alias("value"))
