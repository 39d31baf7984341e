"""Physical plan shapes: pruned scans, no Python in relational jobs, bounded top-n, no nested loops."""

import os

import pytest

from logvane.plans import access, recommend, shop, text


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(access.visits_by_region(spark, small))
    assert "ReadSchema: struct<log_id:bigint,line:string>" in plan
    plan = _plan(shop.top_order_lines(spark, small))
    assert "created_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, small):
    from pyspark.sql import functions as F

    from logvane.sources.tables import read_table

    df = read_table(spark, small, "order_lines", "order_code", "price").where(F.col("price") > 100)
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100" in _plan(df)
    cat = _plan(recommend.media_detail_interactions(spark, small))
    assert "IsNotNull(content_id)" in cat


def test_top_n_is_limited_before_the_shuffle(spark, small):
    plan = _plan(shop.top_order_lines(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_range_join_is_an_equi_join(spark, small):
    plan = _plan(access.visits_by_region(spark, small))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
