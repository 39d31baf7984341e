"""Lists of recommended series against what users watched later, and influence in a network against NumPy."""

import os
import random

import numpy as np
import pytest

from conftest import duck
from helpers import assert_same
from logvane.operators.influence import influence
from logvane.plans import evaluation, subscribers


def test_popular_list_equals_sql_and_model_list_keeps_its_laws(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    got = evaluation.recommendation_quality(spark, folder, scratch + "/run").collect()
    assert_same([(r["uid"], r["new_series"], r["popular_hits"]) for r in got],
                duck(folder).execute(evaluation.POPULAR_HITS_SQL).fetchall())
    assert got and all(0 <= r["model_hits"] <= min(30, r["new_series"]) for r in got)
    shares = spark.read.parquet(scratch + "/run/shares").first()
    new = sum(r["new_series"] for r in got)
    assert shares["model_share"] == pytest.approx(sum(r["model_hits"] for r in got) / new)
    assert shares["popular_share"] == pytest.approx(sum(r["popular_hits"] for r in got) / new)


def test_model_finds_the_series_of_like_minded_users(spark):
    """Two made-up tastes of 12 series; each user skipped one series of the own taste and watches it later."""
    rows = [(uid, 100 * (uid % 2) + s, 0 if s == uid // 2 % 12 else 5, int(s == uid // 2 % 12)) for uid in range(48) for s in range(12)]
    views = spark.createDataFrame(rows, "uid bigint, series_id bigint, past bigint, future bigint")
    hits = evaluation.model_hits(views, views.select("uid").distinct(), size=2).collect()
    assert len(hits) == 48 and all(r["model_hits"] == 1 for r in hits)


def _ranks(n, links):
    m = np.zeros((n, n))
    out = np.bincount([a for a, _ in links], minlength=n)
    for a, b in links:
        m[b, a] = 1 / out[a]
    m[:, out == 0] = 1 / n
    return np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))


@pytest.mark.parametrize("degree", [0, 1, 4], ids=["nobody links", "one friend each", "many friends"])
def test_influence_equals_the_solved_equations(spark, degree):
    rng = random.Random(degree)
    n = 60
    links = sorted({(a, b) for a in range(n - 5) for b in (min(rng.randrange(n), rng.randrange(n)) for _ in range(degree)) if a != b})
    got = influence(spark.range(n).withColumnRenamed("id", "member"), spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    want = _ranks(n, links)
    assert len(got) == n
    assert all(r["influence"] == pytest.approx(want[r["member"]], rel=1e-6) for r in got)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_subscriber_influence(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    if not os.path.isdir(folder):
        pytest.skip(f"no {size} folder")
    rows = duck(folder).execute("SELECT user_code, friend_code FROM subscribers WHERE user_code IS NOT NULL").fetchall()
    place = {code: i for i, code in enumerate(sorted({a for a, _ in rows}))}
    links = sorted({(place[a], place[b]) for a, b in rows if b in place and a != b})
    want = _ranks(len(place), links)
    got = subscribers.subscriber_influence(spark, folder).collect()
    assert {r["user_code"] for r in got} == place.keys() and len(got) == len(place)
    for r in got:
        assert r["followers"] == sum(b == place[r["user_code"]] for _, b in links)
        assert r["influence"] == pytest.approx(want[place[r["user_code"]]], rel=1e-6)
