"""Sessions, latest-before lookups and bought-together rules against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from logvane.operators.timeline import latest_before, with_session_start
from logvane.plans import shop

START = dt.datetime(2024, 5, 1, 22, 0)


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["busy", "busy", "busy", "calm", None]), START + dt.timedelta(minutes=rng.randrange(4000)), i)
            for i in range(600)]
    return rows, spark.createDataFrame(rows, "k string, t timestamp, id int")


def test_sessions_equal_a_walk_through_the_events(events):
    rows, df = events
    got = {r["id"]: r["session_start"] for r in with_session_start(df.where("k IS NOT NULL"), "k", "t", "25 MINUTES").collect()}
    want = {}
    for k in ("busy", "calm"):
        start = last = None
        for _, t, i in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            if last is None or t - last > dt.timedelta(minutes=25):
                start = t
            last = t
            want[i] = start
    assert got == want


def test_latest_event_before_each_row(spark, events):
    rows, df = events
    asked = [(k, START + dt.timedelta(minutes=m)) for k in ("busy", "calm", "unknown", None) for m in range(-10, 6000, 97)]
    got = latest_before(spark.createDataFrame(asked, "k string, at timestamp"), df.where("k IS NOT NULL"), "k", "at", "t", "id")
    got = {(r["k"], r["at"]): r["latest"] and r["latest"]["id"] for r in got.collect()}
    assert len(got) == len(asked)
    for k, at in asked:
        past = [(t, i) for key, t, i in rows if key is not None and key == k and t <= at]
        assert got[k, at] == (max(past)[1] if past else None)


def test_rules_hold_every_frequent_set(spark, tmp_path):
    rng = random.Random(5)
    lines = [(f"o{o}", rng.choice([" Tea", "tea", "Milk", "bread ", "jam", "salt", "Oil"])) for o in range(30) for _ in range(5)]
    spark.createDataFrame(lines, "order_code string, product string").write.parquet(str(tmp_path / "order_lines.parquet"))
    baskets = {}
    for order, product in lines:
        baskets.setdefault(order, set()).add(product.strip().lower())

    def holding(items):
        return sum(set(items) <= basket for basket in baskets.values())

    want = {}
    products = sorted(set().union(*baskets.values()))
    for size in range(2, len(products) + 1):
        for items in itertools.combinations(products, size):
            if holding(items) >= 3:
                for last in items:
                    rest = tuple(i for i in items if i != last)
                    confidence = holding(items) / holding(rest)
                    want[rest, last] = (holding(items), confidence, confidence / (holding([last]) / len(baskets)))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["orders"], r["confidence"], r["lift"])
           for r in shop.products_bought_together(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    for rule, values in want.items():
        assert got[rule] == pytest.approx(values)
