"""Work is dealt by what it costs: matches of a join, parsed bodies, rows of a tree."""

import math
import os

import pytest
from pyspark.sql import functions as F

from logvane.operators import hot_join
from logvane.operators.hot_join import join_by_frequency, split_hot_join
from logvane.plans import  text


def test_join_has_tasks_for_its_matches(spark):
    rows = spark.range(300).selectExpr("id % 3 AS uid", "id AS a")
    joined = split_hot_join(rows, rows.withColumnRenamed("a", "b"), "uid", "b", matches=1_500)
    assert joined.rdd.getNumPartitions() == 20
    assert joined.distinct().count() == joined.count() == 3 * 100 * 100


def test_matches_of_one_key_spread_over_tasks(spark):
    rows = spark.range(300).selectExpr("1 AS uid", "id AS a")
    joined = split_hot_join(rows, rows.withColumnRenamed("a", "b"), "uid", "b", matches=9_000)
    in_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 300 * 300 and max(in_task) < 45_000


def test_rare_keys_are_joined_in_tasks_for_their_rows(spark, monkeypatch):
    monkeypatch.setattr(hot_join, "MATCHES", 100)
    rows = spark.range(0, 1000, 1, 2).selectExpr("id % 10 AS doc", "cast(id DIV 2 AS string) AS word")
    table = rows.select("word").distinct().selectExpr("word", "0 AS n")
    joined = join_by_frequency(rows, table, "word", "n", 1000, group="doc")
    in_task = joined.select("doc", F.spark_partition_id().alias("task")).groupBy("doc", "task").count().collect()
    assert sorted((r["doc"], r["count"]) for r in in_task) == [(doc, 100) for doc in range(10)]
    assert len({r["task"] for r in in_task}) > 1


def test_texts_are_dealt_before_they_are_split_into_words(spark, monkeypatch):
    monkeypatch.setattr(text, "TEXT_PER_TASK", 100)
    docs = spark.range(50).selectExpr("id AS doc_id", "'one two two' AS text")
    counts = text.words_per_document(docs, 50 * 11)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert counts.rdd.getNumPartitions() == 6
    assert counts.groupBy("word", "tf").count().orderBy("word").collect() == [("one", 1, 50), ("two", 2, 50)]


def test_keywords_of_repeated_and_missing_ids(spark, scratch):
    # made-up documents: an id that comes twice, one that is missing twice, texts that are missing or have no words
    rows = [(1, "Red red blue"), (1, "red green"), (None, "blue sky"), (None, "sky"), (2, None), (3, ""), (4, "?!"), (5, "blue")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {(r["doc_id"], r["rank"], r["word"]): round(r["weight"], 6) for r in text.document_keywords(spark, scratch).collect()}
    rare, common = math.log(9 / 2), math.log(9 / 4)
    assert found == {(1, 1, "red"): round(3 * rare, 6), (1, 2, "green"): round(rare, 6), (1, 3, "blue"): round(common, 6),
                     (None, 1, "sky"): round(2 * rare, 6), (None, 2, "blue"): round(common, 6), (5, 1, "blue"): round(common, 6)}
