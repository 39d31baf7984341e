"""Jobs without a single right answer: laws, round trips and written outputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import duck
from logvane.plans import access, recommend, shop, subscribers, text, traffic


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_samples_are_exact_and_repeatable(spark, small):
    a = access.sample_access_lines(spark, small, n=50).collect()
    b = access.sample_access_lines(spark, small, n=50).collect()
    assert len(a) == 50 and len({r["log_id"] for r in a}) == 50
    assert sorted(r["log_id"] for r in a) == sorted(r["log_id"] for r in b)
    exact = access.sample_by_channel_exact(spark, small).groupBy("channel").count().collect()
    lines = duck(small).execute(f"""
        WITH {access.q.ACCESS_REQUESTS_CTE}
        SELECT split_part({access.q.host('u')}, '.', 1), count(*) FROM req GROUP BY 1""").fetchall()
    totals = {c: n for c, n in lines if c != ""}
    fractions = {"vod": 0.1, "live": 0.2}
    assert {r["channel"]: r["count"] for r in exact} == {
        c: math.ceil(fractions.get(c, 0.5) * n) for c, n in totals.items()}


def test_quantile_bins_are_balanced_and_monotone(spark, data_dir):
    rows = shop.spend_quantile_bins(spark, os.path.join(data_dir, "sf0.01")).collect()
    n = len(rows)
    for b in range(3):
        share = sum(1 for r in rows if r["bin"] == b) / n
        assert 0.28 <= share <= 0.39
    hi = {b: max(r["spend"] for r in rows if r["bin"] == b) for b in range(3)}
    lo = {b: min(r["spend"] for r in rows if r["bin"] == b) for b in range(3)}
    assert hi[0] < lo[1] and hi[1] < lo[2]


def test_random_split_is_disjoint_and_repeatable(spark, small):
    a = {r["rating_id"]: r["set"] for r in recommend.split_ratings_random(spark, small).collect()}
    b = {r["rating_id"]: r["set"] for r in recommend.split_ratings_random(spark, small).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}
    total = duck(small).execute("SELECT count(*) FROM ratings").fetchone()[0]
    assert len(a) == total


def test_daily_partitions_reload_one_day(spark, small, scratch):
    import uuid

    table = f"daily_{uuid.uuid4().hex[:8]}"
    loaded = access.load_daily_partitions(spark, small, run_dir=scratch, table=table)
    listed = {r["dt"]: r["rows"] for r in loaded.collect()}
    expected = dict(duck(small).execute(access.LOAD_DAILY_PARTITIONS_SQL).fetchall())
    assert listed == expected
    day = sorted(listed)[0]
    one = access.daily_rows(spark, small).where(F.col("dt") == day).limit(3)
    access.load_partition(spark, table, one, day)
    after = {r["dt"]: r["count"] for r in spark.table(table).groupBy("dt").count().collect()}
    assert after[day] == 3 and all(after[d] == listed[d] for d in listed if d != day)


def test_written_tables(spark, small, scratch):
    index = text.build_inverted_index(spark, small, f"{scratch}/index")
    assert index.count() == text.inverted_index(spark, small).count()
    assert spark.read.parquet(f"{scratch}/index/term_counts").count() == text.term_document_counts(spark, small).count()
    counts = text.word_count(spark, small)
    text.write_word_counts(counts, f"{scratch}/wc")
    first = spark.read.text(f"{scratch}/wc").first()["value"]
    assert "," in first
    traffic.write_by_prefix(traffic.traffic_by_prefix(spark, small), f"{scratch}/prefix")
    assert all(d.startswith("bucket=") for d in os.listdir(f"{scratch}/prefix") if not d.startswith(("_", ".")))
    quarantine = {r["rule"]: r["failures"] for r in
                  subscribers.quarantine_subscribers(spark, small, f"{scratch}/q").collect()}
    checked = {r["rule"]: r["failures"] for r in subscribers.validate_subscribers(spark, small).collect()}
    assert all(checked[k] == v for k, v in quarantine.items())
