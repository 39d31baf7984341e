"""Rating reports against numpy and plain Python, on made-up rows and on the smallest tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from logvane.plans import ratings


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _least_squares(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    inverse = np.linalg.inv(x.T @ x)
    estimate = inverse @ x.T @ y
    deviance = ((y - x @ estimate) ** 2).sum()
    error = np.sqrt(np.diag(inverse) * deviance / (len(y) - x.shape[1]))
    return estimate, error, deviance


def test_drivers_report_equals_least_squares(spark, small):
    rows = np.array([tuple(r) for r in ratings.rated_drivers(spark, small).select("rating", *ratings.DRIVERS).collect()])
    y, x = rows[:, 0], rows[:, 1:]
    centre = x.mean(0)
    estimate, error, deviance = _least_squares(x - centre, y)
    got = {r.term: r for r in ratings.rating_drivers_report(spark, small).collect()}
    assert list(got) == ["intercept", *ratings.DRIVERS]
    n = len(y)
    for k, term in enumerate(ratings.DRIVERS, 1):
        r = got[term]
        assert np.allclose([r.estimate, r.std_error, r.t_value], [estimate[k], error[k], estimate[k] / error[k]], rtol=1e-6)
        assert 0 <= r.p_value <= 1 and (abs(r.t_value) > 3) <= (r.p_value < 0.01)
    assert np.isclose(got["intercept"].estimate, estimate[0] - centre @ estimate[1:], rtol=1e-6)
    r = got["age"]
    assert r.n == n and np.allclose([r.deviance, r.null_deviance, r.dispersion],
                                    [deviance, ((y - y.mean()) ** 2).sum(), deviance / (n - 4)])
    assert np.isclose(r.aic, n * (np.log(2 * np.pi * deviance / n) + 1) + 10)


def test_no_test_values_for_too_few_or_related_terms(spark):
    rows = [(float(i), float(i), 2.0 * i, float(i * i)) for i in range(9)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    for part in (df, df.limit(3), df.limit(0), df.withColumn("b", F.lit(1.0))):
        got = ratings.regression_report(part, "y", ["a", "b", "c"]).collect()
        assert [r.term for r in got] == ["intercept", "a", "b", "c"] and all(r.estimate is None for r in got)


def _pool(points):
    """Merge neighbours that fall until none does."""
    blocks = []
    for _, y, w in sorted(points):
        blocks.append([y, w, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            (y1, w1, n1), (y2, w2, n2) = blocks[-2:]
            blocks[-2:] = [[(y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2, n1 + n2]]
    return [y for y, _, n in blocks for _ in range(n)]


def test_rising_curve_equals_pooled_neighbours(spark, small):
    points = [(1, 3.0, 5), (2, 2.0, 1), (3, 4.0, 2), (5, 1.0, 2), (8, 4.5, 9), (9, 5.0, 1)]
    got = ratings.rising_curve(spark.createDataFrame(points, "x int, y double, n int"), "x", "y", "n").orderBy("x")
    assert np.allclose([r.fitted for r in got.collect()], _pool(points))
    curve = ratings.popularity_rating_curve(spark, small).orderBy("raters").collect()
    assert np.allclose([r.fitted for r in curve], _pool([(r.raters, r.mean_rating, r.n) for r in curve]))
    total = ratings._latest(spark, small).agg(F.sum("rating")).first()[0]
    assert np.isclose(sum(r.n * r.fitted for r in curve), total)
