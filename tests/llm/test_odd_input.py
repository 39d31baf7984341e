"""Unusual tables: clashing and nested columns, broken pages, text ids, crowded groups.  All rows are made up."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from logvane.llm import exact_dedup, licenses, maxent_lm, mixing, simhash, site_lines, toxicity, warc
from logvane.llm.tables import row_keys

PAGES = "page_id long, url string, html string"


def test_rows_that_differ_in_where_nulls_are(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "x", None), (1, "x", None)], "doc_id long, text string, lang string")
    left = exact_dedup.drop_document_copies(df).collect()
    assert sorted(map(tuple, left), key=str) == [(1, "x", None), (1, None, "x")]


def test_nested_columns_have_keys(spark):
    rows = [({"a": None}, [None, "x"], (None, "y")), ({}, ["x", None], (None, "y")), ({}, ["x", None], ("y", None)),
            (None, None, None)]
    df = spark.createDataFrame(rows, "m map<string,string>, l array<string>, s struct<a:string,b:string>")
    assert df.select(*row_keys(df)).distinct().count() == 4
    docs = spark.createDataFrame([(1, "a b", "s", {"k": 1}), (2, "A b", None, None)],
                                 "doc_id long, text string, source string, `odd``name` map<string,int>")
    assert [r.doc_id for r in exact_dedup.drop_document_copies(docs).collect()] == [2]
    assert mixing.take_mix(docs).columns == docs.columns


def test_columns_named_like_results(spark):
    rows = [(i, f"idiot {i}" if i % 2 else f"friend {i}", i % 2, "own", 1.5) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, licenses string, score double")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", F.col("label").alias("toxic")))
    scored = model.add_scores(docs)
    assert sorted(scored.columns) == sorted(docs.columns) and scored.where("score = 1.5").isEmpty()
    assert sorted(licenses.add_licenses(docs).columns) == sorted(docs.columns)


def test_licence_templates_from_a_table(spark):
    own = spark.createDataFrame([("House-1", "You may read this text aloud on Sundays only")], "license string, text string")
    docs = spark.createDataFrame([(1, "x y. You may read this text aloud on Sundays only!"), (2, "MIT")], "doc_id long, text string")
    got = {r.doc_id: [x.license for x in r.licenses] for r in licenses.add_licenses(docs, templates=own).collect()}
    assert got == {1: ["House-1"], 2: []}


def test_a_menu_on_all_pages_of_a_small_host_goes(spark):
    rows = [(i, f"http://four.example/{i}", f"<nav>Menu</nav><p>own {i}</p>") for i in range(4)]
    got = site_lines.clean_pages(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted(r.text for r in got) == [f"own {i}" for i in range(4)]


@pytest.mark.parametrize("mark", ["<!--", "<script>", "<p ", "<b ", "<!DOCTYPE ", "</style", "<"])
def test_broken_pages_take_time_in_proportion(spark, mark):
    page = "<p>seen</p>" + mark * (1_000_000 // len(mark))
    began = time.monotonic()
    lines = spark.createDataFrame([(page,)], "html string").select(site_lines.html_lines(F.col("html"))).first()[0]
    assert lines[0] == "seen" and time.monotonic() - began < 10


def test_archives_keep_text_ids(spark):
    ids = ["é1", "a b>", "50%", "<urn:record:x>", "日本\n"]
    pages = spark.createDataFrame([(i, None, "same") for i in ids], "page_id string, url string, html string")
    files, folder = warc.archive_pages(pages)
    rows = warc.read_archives(files, folder).collect()
    assert sorted(r.record_id for r in rows) == sorted(ids)
    assert {r.refers_to for r in rows} == {None, min(ids)}


def test_every_large_group_of_fingerprints_is_cut(spark, monkeypatch):
    links, most = simhash.links_in_groups, 50

    def bounded(group, prints, max_bits):
        if np.unique(group, return_counts=True)[1].max() > 4 * most:
            raise ValueError("an uncut group")
        return links(group, prints, max_bits)

    monkeypatch.setattr(simhash, "links_in_groups", bounded)
    rng = random.Random(3)
    prints = {(rng.choice(range(40)) << 32) * 0x3FFF + rng.getrandbits(30) for _ in range(12_000)}  # many groups share half their bits
    df = spark.createDataFrame([(p & (2**63 - 1),) for p in prints], "print long").distinct()
    assert simhash.fingerprint_links(df, group_size=most).count() >= 0


def test_every_kind_of_context_has_its_own_buckets():
    hashes = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    features = maxent_lm.context_features(hashes, np.array([5000]), 4096)
    assert [(f // 4096).tolist() == [k] * 5000 for k, f in enumerate(features)] == [True] * 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.add_licenses(docs).count() == site_lines.clean_pages(spark.createDataFrame([], PAGES)).count() == 0
    files, folder = warc.archive_pages(spark.createDataFrame([], PAGES))
    assert warc.read_archives(files, folder).count() == 0
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.add_scores(docs).count() == 0
    rows = docs.selectExpr("doc_id id", "doc_id fold", "true held_out", "text")
    assert maxent_lm.score_texts(rows).count() == 0
