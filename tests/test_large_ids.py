"""Factorizations of tables whose ids are beyond the int range; the ids are made up by shifting those of the smallest tables."""

import os

import pytest

from logvane.plans import evaluation

SHIFT = 10**11


def test_model_finds_series_of_large_ids(spark):
    """Two made-up tastes of 12 series, as for small ids."""
    rows = [(SHIFT + uid, SHIFT + 100 * (uid % 2) + s, 0 if s == uid // 2 % 12 else 5, int(s == uid // 2 % 12))
            for uid in range(48) for s in range(12)]
    views = spark.createDataFrame(rows, "uid bigint, series_id bigint, past bigint, future bigint")
    hits = evaluation.model_hits(views, views.select("uid").distinct(), size=2).collect()
    assert len(hits) == 48 and all(r["model_hits"] == 1 for r in hits)
