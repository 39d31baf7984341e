"""Property tests: operators agree with brute force for generated inputs and any partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logvane.operators.range_join import join_range
from logvane.operators.ranking import with_global_position
from logvane.operators.skew import salted_count

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def ranges_and_points(draw):
    widths = draw(st.lists(st.tuples(st.integers(0, 300000), st.integers(0, 400000)), min_size=1, max_size=12))
    ranges, start = [], draw(st.integers(0, 1000))
    for i, (gap, width) in enumerate(widths):
        start += gap
        ranges.append((i, start, start + width))
        start += width + 1
    points = draw(st.lists(st.integers(0, start + 100000), max_size=40))
    return ranges, points


@SETTINGS
@given(ranges_and_points(), st.sampled_from([8, 12, 16]))
def test_bucketed_range_join_equals_naive(spark, data, bits):
    ranges, points = data
    rdf = spark.createDataFrame(ranges, "range_id long, start_num long, end_num long")
    pdf = spark.createDataFrame(list(enumerate(points)), "id long, x long")
    got = {r["id"]: r["range_id"] for r in
           join_range(pdf, rdf, "x", "start_num", "end_num", ["range_id"], bits=bits).collect()}
    for i, x in enumerate(points):
        match = [rid for rid, s, e in ranges if s <= x <= e]
        assert got[i] == (match[0] if match else None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.text("ab", max_size=3)), max_size=60), st.integers(1, 6))
def test_positions_do_not_depend_on_partitioning(spark, rows, parts):
    data = [(i, c, s) for i, (c, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, c long, s string").repartition(parts)
    ranked = with_global_position(df, [F.desc("c"), F.asc("s"), F.asc("id")]).collect()
    expected = [r[0] for r in sorted(data, key=lambda r: (-r[1], r[2], r[0]))]
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["position"])] == expected


@SETTINGS
@given(st.lists(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]), max_size=80), st.integers(1, 9))
def test_salted_count_equals_plain(spark, keys, salts):
    df = spark.createDataFrame(list(enumerate(keys)), "id long, k string")
    got = {r["k"]: r["n"] for r in salted_count(df, "k", ["id"], salts=salts, name="n").collect()}
    expected = {}
    for k in keys:
        expected[k] = expected.get(k, 0) + 1
    assert got == expected
