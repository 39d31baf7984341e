"""Round trips through file formats, catalog tables, JDBC and stream sources; extra samplers."""

import math
import os

import pytest
from logvane.sources.streams import stream_files, stream_rate
from logvane.streaming.sinks import read_batches, run_available, changelog_writer


def test_file_and_rate_streams(spark, scratch):
    os.makedirs(f"{scratch}/land")
    for i in range(2):
        with open(f"{scratch}/land/events-{i}.log", "w") as fh:
            fh.write(f"a{i},b\nc{i}\n")
    with open(f"{scratch}/land/skip.tmp", "w") as fh:
        fh.write("ignored\n")
    s = stream_files(spark, f"{scratch}/land", glob="*.log", headers={"topic": "epg"}, max_files_per_trigger=1)
    run_available(s, changelog_writer(f"{scratch}/out"), f"{scratch}/ck", output_mode="append")
    stored = read_batches(spark, f"{scratch}/out")
    assert sorted(r["body"] for r in stored.collect()) == ["a0,b", "a1,b", "c0", "c1"]
    assert {r["headers"]["topic"] for r in stored.collect()} == {"epg"}
    assert stored.select("batch_id").distinct().count() == 2
    rate = stream_rate(spark, rows_per_second=10, partitions=3)
    assert rate.isStreaming and set(rate.columns) == {"timestamp", "value"}


def test_command_line_runs_a_job(spark, scratch, data_dir):
    from logvane.__main__ import main

    main(["text.word_count", os.path.join(data_dir, "sf0.001"), f"{scratch}/wc"])
    assert spark.read.parquet(f"{scratch}/wc").count() > 0
