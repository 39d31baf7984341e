"""Readers, writers, cleaning rules, grouped operators and log-batch jobs on rows built here."""

import datetime as dt
import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from logvane.functions.cleaning import clean_fields, columns_to_json, json_to_columns, validate_fields
from logvane.operators.grouped import (aggregate_by_key, aggregate_two_level, cluster_by_key, cogroup,
                                       combine_by_key, dictionary_lookup, fold_ordered, group_values,
                                       partition_profile)
from logvane.plans.batches import (batch_messages, check_log_batches, export_session_log, request_status, session_line,
                                   unpack_events)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_cleaning_and_validation(spark):
    # made-up dirty rows
    df = spark.createDataFrame([(" ann ", " 12 ", "a, b,,c", "2026-02-30", "24:00"),
                                ("NULL", "x", None, "2026-03-01", "09:30"),
                                ("undefined", "-3", "", "", "9:30")],
                               "name string, n string, tags string, d string, hm string")
    cleaned = clean_fields(df, text=["name"], numbers={"n": 0.0}, lists={"tags": ","}).collect()
    assert [r["name"] for r in cleaned] == ["ann", None, None]
    assert [r["n"] for r in cleaned] == [12.0, 0.0, -3.0]
    assert [r["tags"] for r in cleaned] == [["a", "b", "c"], None, []]
    fails = {r["rule"]: r["failures"] for r in validate_fields(df, {
        "name_blank": ("non_blank", "name"), "n_numeric": ("numeric", "n"), "n_positive": ("positive", "n"),
        "d_date": ("date", "d"), "hm_time": ("hour_minute", "hm")}).collect()}
    assert fails == {"name_blank": 0, "n_numeric": 1, "n_positive": 2, "d_date": 2, "hm_time": 2}
    j = columns_to_json(spark.createDataFrame([(1, None)], "a int, b string"), ["a", "b"]).first()["json"]
    assert json.loads(j) == {"a": 1}
    back = json_to_columns(spark.createDataFrame([('{"movie":"m","rate":"4","x":1}',)], "p string"), "p",
                           {"movie": "string", "rate": "int"}).first()
    assert (back["movie"], back["rate"]) == ("m", 4)


def test_grouped_operators(spark):
    a = spark.createDataFrame([("k1", 2), ("k1", 1), ("k2", 5)], "k string, v int")
    b = spark.createDataFrame([("k1", "x"), ("k3", "y")], "k string, w string")
    got = {r["k"]: (r["left"], r["right"]) for r in cogroup(a, b, "k", "v", "w").collect()}
    assert got == {"k1": ([1, 2], ["x"]), "k2": ([5], []), "k3": ([], ["y"])}
    assert {r["k"]: r["values"] for r in group_values(a, ["k"], "v", sep="|").collect()} == {"k1": "1|2", "k2": "5"}
    lines = spark.createDataFrame([("o1", 2, "b"), ("o1", 1, "a")], "o string, line int, p string")
    assert fold_ordered(lines, ["o"], "p", "line", "#", "|").first()["folded"] == "#|a|b"
    buckets = spark.createDataFrame([(0, 5), (1, 4), (1, 3), (2, 2), (2, 1)], "b int, v int")
    assert aggregate_two_level(buckets, "b", "v", 3).first()["result"] == 15
    keyed = spark.createDataFrame([("x", 0, 1), ("x", 1, 7), ("y", 0, 2)], "k string, b int, v int")
    assert {r["k"]: r["result"] for r in aggregate_by_key(keyed, ["k"], "b", "v", 3).collect()} == {"x": 10, "y": 3}
    avg = combine_by_key(a, ["k"], {"s": F.sum("v"), "n": F.count("v")}, {"s": F.sum("s"), "n": F.sum("n")},
                         {"result": F.col("s") / F.col("n")}, ["v"])
    assert {r["k"]: r["result"] for r in avg.collect()} == {"k1": 1.5, "k2": 5.0}
    prof = partition_profile(a.repartition(2), "v").collect()
    assert sum(r["rows"] for r in prof) == 3 and sum(r["total"] for r in prof) == 8
    clustered = cluster_by_key(a, ["k"], ["v"], 2)
    per_key = (clustered.withColumn("pid", F.spark_partition_id())
               .groupBy("k").agg(F.countDistinct("pid").alias("n")).collect())
    assert all(r["n"] == 1 for r in per_key)
    looked = dictionary_lookup(a, "k", {"k1": "first"}, "other").collect()
    assert sorted(r["label"] for r in looked) == ["first", "first", "other"]


def test_signed_requests(spark):
    secret = "not-a-real-secret"  # made up for the test
    day, path = dt.datetime(2026, 3, 5, 10, 0, tzinfo=dt.timezone.utc), "/daas/v1/log/report"
    good = hashlib.md5(f"20260305U001{secret}".encode()).hexdigest()
    rows = [(path + "/x", "utf-8", "U001", good.upper(), day, "valid"), (path, None, "U001", good, day, "valid"),
            (path, "UTF-8", "U001", "0" * 32, day, "invalid"), (path, "latin1", "U001", "", day, "invalid"),
            (path, "UTF-8", "U001", " " + good, day, "invalid"), (path, "latin1", "U001", good, day, "bad charset"),
            (path, "latin1", None, None, day, "bad charset"), (path, "", "U001", good, day, "bad charset"),
            (path, "Utf-16", None, good, day, "unsigned"), (path, "UTF-8", "", good, day, "invalid"),
            ("/DAAS/v1/log/report", "UTF-8", "U001", good, day, "bad path"), (None, None, None, None, day, "bad path")]
    df = spark.createDataFrame(rows, "path string, charset string, user string, sign string, received_at timestamp, want string")
    assert [r for r in request_status(df, secret).collect() if r["status"] != r["want"]] == []


def test_log_batches_keep_messages_and_reasons(spark):
    bodies = ['{"logType": "epg", "logVersion": 2, "logMsg": ["a", null, " \\u00e9\\t", "", 15, true, "{x}"]}',
              '{"logMsg": ["a"]}] tail', '{"logMsg": ["a"]} tail', '{"logMsg": ["a"]}, {}', '{"logMsg": ["a"]}, "x": 1',
              '{"logMsg": ["a", {"b": 1}]}', '{"logMsg": [[]]}', '{"logMsg": "[1]"}', '{"logMsg": null}', "{}", '["a"]', "",
              "{'logMsg': ['a']}", '{"logMsg": ["a"', None, '{"logType": "EPG", "logMsg": ["a", "a"]}', '{"logMsg": []}']
    df = spark.createDataFrame([(i, "/daas/v1/log/report", None, None, None, None, b) for i, b in enumerate(bodies)],
                               "request_id int, path string, charset string, user string, sign string, "
                               "received_at timestamp, body string")
    checked = check_log_batches(df)
    got = [tuple(r) for r in batch_messages(checked).orderBy("request_id", "position").collect()]
    first = [(0, k, m, "epg", "2", "epg", False) for k, m in [(1, "a"), (3, " é\t"), (4, ""), (5, "15"), (6, "true"), (7, "{x}")]]
    assert got == first + [(15, 1, "a", "EPG", None, None, False), (15, 2, "a", "EPG", None, None, False)]
    reasons = {r.request_id: r.reason for r in checked.collect()}
    assert [i for i, r in reasons.items() if r is None] == [0, 15, 16]
    assert {i for i, r in reasons.items() if r == "not one JSON object"} == {1, 2, 3, 4, 10, 11, 12, 13}
    assert {i for i, r in reasons.items() if r == "no list of messages"} == {5, 6, 7, 8, 9} and reasons[14] == "no body"


def test_unpack_batches_and_session_lines(spark, data_dir):
    bodies = [(1, '{"header": {"app": "a"}, "events": [{"t": 1}, {"t": 2}]}'),
              (2, '{"events": ["m1"]}'), (3, '{"header": '), (4, "[1, 2]")]
    df = spark.createDataFrame(bodies, "id long, body string")
    rows = unpack_events(df, "id").collect()
    assert sorted((r["id"], r["pos"]) for r in rows) == [(1, 0), (1, 1), (2, 0)]
    assert [r["headers"] for r in rows if r["id"] == 2] == [{}]
    line = session_line(spark.createDataFrame([("1.2.3.4", "/x")], "srcIpv4 string, url string")).first()
    assert line["session_line"].split("|") == ["1.2.3.4", "0", "80", "NULL", "0", "80", "NULL", "NULL", "NULL",
                                               "0", "0", "NULL", "NULL", "/x"]
    exported = export_session_log(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert exported and all(len(r["session_line"].split("|")) >= 14 for r in exported)
