"""Operators against brute-force versions on small rows built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logvane.operators.keyed import latest_per_key, read_keyed_table, upsert_by_key
from logvane.operators.range_join import join_range
from logvane.operators.ranking import first_n, top_n_per_group, with_global_position
from logvane.operators.skew import salted_count
from logvane.operators.stats import (average_ranks, chi2_upper_tail, chi_square_independence, chi_square_uniform,
                                     gaussian_kde)


def _ranges(seed=1, n=40):
    rnd = random.Random(seed)
    out, start = [], 0
    for i in range(n):
        start += rnd.randint(0, 70000)  # gaps, some of width zero
        end = start + rnd.randint(0, 200000)
        out.append((i, start, end, f"p{i % 7}"))
        start = end + 1
    return out


def test_range_join_matches_brute_force(spark):
    ranges = _ranges()
    rnd = random.Random(2)
    hi = ranges[-1][2] + 100000
    points = [(k, rnd.randint(0, hi)) for k in range(3000)]
    points += [(5000 + i, r[1]) for i, r in enumerate(ranges)] + [(6000 + i, r[2]) for i, r in enumerate(ranges)]
    points += [(9000, None)]
    pdf = spark.createDataFrame(points, "id long, x long")
    rdf = spark.createDataFrame(ranges, "range_id long, start_num long, end_num long, province string")
    joined = join_range(pdf, rdf, "x", "start_num", "end_num", ["range_id", "province"])
    got = {r["id"]: r["range_id"] for r in joined.collect()}
    for pid, x in points:
        match = [r[0] for r in ranges if x is not None and r[1] <= x <= r[2]]
        assert got[pid] == (match[0] if match else None), (pid, x)
    assert len(got) == len(points) and joined.count() == len(points)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Cartesian" not in plan


def test_range_join_inner_and_shuffled(spark):
    ranges = _ranges(3, 20)
    pdf = spark.createDataFrame([(i, r[1] + 1) for i, r in enumerate(ranges)], "id long, x long")
    rdf = spark.createDataFrame(ranges, "range_id long, start_num long, end_num long, province string")
    joined = join_range(pdf, rdf, "x", "start_num", "end_num", ["range_id"], how="inner", broadcast_rows=0)
    assert sorted(r["range_id"] for r in joined.collect()) == list(range(20))


def test_global_position_is_a_total_order(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 50), f"u{rnd.randint(0, 9999):05d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, c long, url string").repartition(7)
    ranked = with_global_position(df, [F.desc("c"), F.asc("url"), F.asc("id")]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    by_pos = sorted(ranked, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, len(rows) + 1))
    assert [r["id"] for r in by_pos] == [r[0] for r in expected]


def test_top_n_per_group_methods(spark):
    df = spark.createDataFrame([("a", 5), ("a", 5), ("a", 4), ("a", 3), ("b", 1)], "g string, v long")
    rn = top_n_per_group(df, ["g"], [F.desc("v")], 2).collect()
    assert sorted((r["g"], r["v"]) for r in rn) == [("a", 5), ("a", 5), ("b", 1)]
    rk = top_n_per_group(df, ["g"], [F.desc("v")], 2, method="rank").collect()
    assert len(rk) == 3
    rk3 = top_n_per_group(df, ["g"], [F.desc("v")], 3, method="rank").collect()
    assert sorted(r["v"] for r in rk3 if r["g"] == "a") == [4, 5, 5]
    top = first_n(df, [F.desc("v"), F.asc("g")], 2).collect()
    assert [r["position"] for r in top] == [1, 2]


def test_salted_count_equals_plain_count(spark):
    # one key holds a third of the rows
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 17}") for i in range(9000)]
    df = spark.createDataFrame(rows, "id long, key string")
    salted = {r["key"]: r["count"] for r in salted_count(df, "key", ["id"], salts=8).collect()}
    plain = {r["key"]: r["count"] for r in df.groupBy("key").count().collect()}
    assert salted == plain


def test_latest_per_key_and_upserts(spark, scratch):
    rows = [(1, 1, 4.0, 10, 100), (1, 1, None, 20, 101), (1, 2, 3.0, 5, 102), (1, 2, 2.0, 5, 103)]
    df = spark.createDataFrame(rows, "uid long, series_id long, rating double, t long, rid long")
    latest = {(r["uid"], r["series_id"]): (r["rating"], r["rid"])
              for r in latest_per_key(df, ["uid", "series_id"], ["t", "rid"]).collect()}
    assert latest == {(1, 1): (None, 101), (1, 2): (2.0, 103)}
    table = f"{scratch}/keyed"
    upsert_by_key(spark, table, df, ["uid", "series_id"], ["t", "rid"])
    first = sorted(read_keyed_table(spark, table).collect())
    upsert_by_key(spark, table, df, ["uid", "series_id"], ["t", "rid"])
    assert sorted(read_keyed_table(spark, table).collect()) == first
    older = spark.createDataFrame([(1, 1, 5.0, 1, 1)], df.schema)
    upsert_by_key(spark, table, older, ["uid", "series_id"], ["t", "rid"])
    assert sorted(read_keyed_table(spark, table).collect()) == first


def test_chi_square_and_kde(spark):
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(0.0, 3) == pytest.approx(1.0)
    assert chi2_upper_tail(100.0, 4) < 1e-15
    counts = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "c string, observed long")
    r = chi_square_uniform(counts, "observed").first()
    assert r["statistic"] == pytest.approx(10.0) and r["dof"] == 2
    assert r["p_value"] == pytest.approx(math.exp(-5.0))
    pairs = [("x", "p")] * 10 + [("x", "q")] * 5 + [("y", "q")] * 7 + [("z", "p")] * 2
    ind = chi_square_independence(spark.createDataFrame(pairs, "a string, b string"), "a", "b").first()
    table = np.array([[10, 5], [0, 7], [2, 0]], dtype=float)
    expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
    assert ind["statistic"] == pytest.approx(((table - expected) ** 2 / expected).sum())
    assert ind["dof"] == 2
    xs = [1.0, 2.0, 2.5, 10.0]
    kde = {r["point"]: r["density"] for r in gaussian_kde(
        spark.createDataFrame([(x,) for x in xs], "x double"), "x", [0.0, 2.0], 3.0).collect()}
    for p, d in kde.items():
        ref = np.mean([math.exp(-((p - x) / 3) ** 2 / 2) / (3 * math.sqrt(2 * math.pi)) for x in xs])
        assert d == pytest.approx(ref)


def test_average_ranks(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10, 20, 20, 30, 10, 10])], "id long, v long")
    got = {r["id"]: r["rk"] for r in average_ranks(df, "v", "rk").collect()}
    assert got == {0: 2.0, 4: 2.0, 5: 2.0, 1: 4.5, 2: 4.5, 3: 6.0}


def test_split_hot_join_equals_plain_join(spark):
    from logvane.operators.hot_join import split_hot_join

    rnd = random.Random(9)
    # user 0 holds a third of the rows
    right = [(0 if i % 3 == 0 else rnd.randint(1, 40), i) for i in range(600)]
    left = [(u, f"t{j}") for u in range(0, 45) for j in range(rnd.randint(0, 3))]
    rdf = spark.createDataFrame(right, "uid long, item long")
    ldf = spark.createDataFrame(left, "uid long, t string")
    got = sorted(tuple(r) for r in split_hot_join(ldf, rdf, "uid", "item", chunk_rows=7)
                 .select("uid", "t", "item").collect())
    plain = sorted(tuple(r) for r in ldf.join(rdf, "uid").select("uid", "t", "item").collect())
    assert got == plain
