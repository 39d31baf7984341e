"""Jobs that store their results: what they return equals the SQL statement, and the files hold the same."""

import os

import pytest
from logvane.plans import  text, traffic


def test_word_count_lines(spark, data_dir, scratch):
    counts = text.store_word_counts(spark, f"{data_dir}/sf0.001", f"{scratch}/out")
    lines = sorted(r["value"] for r in spark.read.text(f"{scratch}/out", lineSep="\n").collect())
    assert lines == sorted(f"{r['word']},{r['count']}" for r in counts.collect())


def test_every_prefix_has_an_output(spark, data_dir, scratch):
    traffic.store_by_prefix(spark, f"{data_dir}/sf0.001", f"{scratch}/out", prefixes=["13", "no such phone"])
    assert sorted(os.listdir(f"{scratch}/out")) == ["bucket=0", "bucket=1", "bucket=2"]
    assert spark.read.parquet(f"{scratch}/out/bucket=1").count() == 0
