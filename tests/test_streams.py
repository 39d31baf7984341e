"""Streams over small landing folders: restarts, late rows and replayed batches."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logvane.plans import streams
from logvane.plans.common import parse_service
from logvane.sources.tables import stream_table
from logvane.streaming import jobs, sinks

UTC = dt.timezone.utc


_LANDED = [0]


def _land(folder, name, table):
    """Write one landed file; each gets a later modification time, so streams read them in order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    _LANDED[0] += 1
    stamp = 1_700_000_000 + 10 * _LANDED[0]
    os.utime(path, (stamp, stamp))


def _service(folder, name, rows, first_id):
    # made-up service records: (kafka minute offset, event text)
    ids = list(range(first_id, first_id + len(rows)))
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    _land(folder, name, pa.table({
        "record_id": pa.array(ids, pa.int64()),
        "kafka_partition": pa.array([0] * len(rows), pa.int32()),
        "kafka_offset": pa.array(ids, pa.int64()),
        "kafka_ts": pa.array([t0 + dt.timedelta(minutes=m) for m, _ in rows], pa.timestamp("us", tz="UTC")),
        "value": pa.array([v for _, v in rows], pa.string()),
    }))


def _event(minute, user, second=0):
    return f"node-1|2026-03-01 00:{minute:02d}:{second:02d}.000|INFO|{user}|play|latency=5ms"


def _purchases(folder, name, values, first_id):
    t0 = dt.datetime(2026, 3, 1, tzinfo=UTC)
    _land(folder, name, pa.table({
        "record_id": pa.array(range(first_id, first_id + len(values)), pa.int64()),
        "kafka_ts": pa.array([t0 + dt.timedelta(seconds=i) for i in range(len(values))],
                             pa.timestamp("us", tz="UTC")),
        "value": pa.array(values, pa.string()),
    }))


def test_drop_late_keeps_open_windows(spark, scratch):
    land = f"{scratch}/land"
    _service(land, "service_log_1", [(0, _event(1, "U001")), (1, _event(20, "U002"))], 1)
    _service(land, "service_log_2", [(2, _event(21, "U005"))], 5)
    # the watermark (00:19) has passed the window [00:00, 00:05) of record 10 -> late;
    # Spark checks late rows against the watermark of the previous batch
    _service(land, "service_log_3", [(30, _event(2, "U003")), (31, _event(18, "U004"))], 10)
    s = parse_service(stream_table(spark, land, "service_log", max_files_per_trigger=1))
    kept = {r["record_id"] for r in jobs.drop_late_job(s, f"{scratch}/run").collect()}
    assert kept == {1, 2, 5, 11}


def test_online_users_counts_closed_windows_once(spark, scratch):
    land = f"{scratch}/land"
    _service(land, "service_log_1", [(0, _event(1, "U001")), (0, _event(2, "U001")), (0, _event(3, "-")),
                                     (0, _event(4, "-")), (0, _event(6, "U002"))], 1)
    _service(land, "service_log_2", [(20, _event(21, "U003"))], 20)
    _service(land, "service_log_3", [(30, _event(2, "U009")), (31, _event(22, "U004"))], 30)
    s = parse_service(stream_table(spark, land, "service_log", max_files_per_trigger=1))
    got = {r["window_key"]: r["users"] for r in jobs.online_users_job(s, f"{scratch}/run").collect()}
    # 00:00 window: U001 and the anonymous user; the late U009 is dropped; 00:20 is still open
    assert got == {"202603010000": 2, "202603010005": 1}


def test_revenue_is_exact_across_restarts(spark, scratch):
    land = f"{scratch}/land"
    run = f"{scratch}/run"
    _purchases(land, "purchase_log_1", ["PO1 1.2.3.4 phone a 10.50", "PO2 1.2.3.4 books b n/a",
                                        "  PO3  5.6.7.8  phone  c  2  "], 1)
    first = streams.stream_revenue_total(spark, land, run).collect()
    assert [(r["revenue"], r["orders"]) for r in first] == [(Decimal("12.50"), 2)]
    _purchases(land, "purchase_log_2", ["PO4 1.2.3.4 toys d 0.05", "PO5 x y z", "PO6 9.9.9.9 toys e 1.234"], 10)
    second = streams.stream_revenue_total(spark, land, run).collect()
    assert [(r["revenue"], r["orders"]) for r in second] == [(Decimal("12.55"), 3)]
    by_cat = {r["category"]: (r["revenue"], r["orders"])
              for r in streams.stream_revenue_by_category(spark, land, f"{scratch}/cat").collect()}
    assert by_cat == {"phone": (Decimal("12.50"), 2), "toys": (Decimal("0.05"), 1)}
    rejects = sinks.read_batches(spark, f"{run}/rejects/out").select("record_id").collect()
    assert sorted(r["record_id"] for r in rejects) == [2, 11, 12]


def test_replayed_batches_do_not_double_count(spark, scratch):
    out = f"{scratch}/changes"
    w = sinks.changelog_writer(out)
    batch = spark.createDataFrame([("a", 3), ("b", 1)], "k string, n long")
    w(batch, 0)
    w(batch, 0)
    w(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    got = {r["k"]: r["n"] for r in sinks.latest_from_changelog(spark, out, ["k"], "k string, n long").collect()}
    assert got == {"a": 5, "b": 1}
    once = f"{scratch}/once"
    a = sinks.append_once_writer(spark, once, "id")
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id long, v string")
    a(rows, 0)
    a(rows, 1)
    a(rows, 1)
    assert sorted(r["id"] for r in sinks.read_batches(spark, once).collect()) == [1, 2]


def test_ingest_and_word_counts_resume(spark, scratch):
    land = f"{scratch}/land"
    run = f"{scratch}/run"
    lines = pa.table({"line_id": pa.array([1, 2], pa.int64()), "file_name": ["f", "f"],
                      "line_no": pa.array([1, 2], pa.int32()), "line": ["a b  a", ""]})
    _land(land, "text_files_1", lines)
    first = {r["word"]: r["count"] for r in streams.stream_running_word_count(spark, land, run).collect()}
    assert first == {"a": 2, "b": 1}
    more = pa.table({"line_id": pa.array([3], pa.int64()), "file_name": ["g"],
                     "line_no": pa.array([1], pa.int32()), "line": ["b c"]})
    _land(land, "text_files_2", more)
    second = {r["word"]: r["count"] for r in streams.stream_running_word_count(spark, land, run).collect()}
    assert second == {"a": 2, "b": 2, "c": 1}


def test_access_landing_and_routes(spark, scratch):
    land = f"{scratch}/land"
    t = dt.datetime(2026, 3, 1, 10, 17, 5, tzinfo=UTC)
    # made-up landed lines, one redelivered copy
    table = pa.table({
        "log_id": pa.array([1, 1, 2, 3], pa.int64()),
        "source_file": ["epg-a01/access.2026-03-01.log"] * 2 + ["epg-a02/x.log", "nohost"],
        "received_at": pa.array([t, t, t + dt.timedelta(minutes=3), t], pa.timestamp("us", tz="UTC")),
        "line": ["2026-03-01 10:17:00|1.2.3.4|U001|GET|/a,b", "2026-03-01 10:17:00|1.2.3.4|U001|GET|/a,b",
                 "x,y", ""],
    })
    _land(land, "access_log", table)
    routes = {r["log_id"]: r["route"] for r in streams.stream_route_events(spark, land).collect()}
    assert routes == {1: "number", 2: "letter", 3: "other"}
    bodies = {r["log_id"]: r["body"] for r in streams.stream_clean_body(spark, land).collect()}
    assert bodies == {1: "2026-03-01 10:17:00|1.2.3.4|U001|GET|/ab", 2: "xy", 3: ""}
    run = f"{scratch}/time"
    folders = {r["log_id"]: r["folder"] for r in streams.stream_land_by_time(spark, land, run).collect()}
    assert folders == {1: "2026-03-01/1010", 2: "2026-03-01/1020", 3: "2026-03-01/1010"}
    assert spark.read.text(f"{run}/out/2026-03-01/1010").count() == 2
    assert [r["value"] for r in spark.read.text(f"{run}/out/2026-03-01/1020").collect()] == ["x,y"]
    by_header = f"{scratch}/header"
    paths = {r["log_id"]: r["path"] for r in streams.stream_land_by_header(spark, land, by_header).collect()}
    assert [r["value"] for r in spark.read.text(f"{by_header}/out/epg-a02/x.log").collect()] == ["x,y"]
    assert paths == {1: "epg-a01/access.2026-03-01.log", 2: "epg-a02/x.log", 3: "nohost/"}
    ingested = streams.ingest_access_log(spark, land).collect()
    assert sorted(r["log_id"] for r in ingested) == [1, 2, 3]


def test_csv_totals_resume(spark, scratch):
    land = f"{scratch}/csv"
    os.makedirs(land)

    def totals():
        lines = spark.readStream.text(land).withColumnRenamed("value", "line")
        return {r["name"]: r["total"] for r in jobs.csv_totals_job(lines, f"{scratch}/run").collect()}

    with open(f"{land}/a.csv", "w") as fh:  # made-up lines with every kind of dirt
        fh.write('1,x,t,k,1,1.5\n2,"x",t,k,1, 2 \n3,"a, ""b""",t,k,1,"1e1"\n4, x,t,k,1,n/a\n5,"",t,k,1,-3\n6,,t,k,1,4,9\n'
                 '   \n\n7,y\n8,Y,t,k,1,0x10\n')
    first = {"x": 3.5, 'a, "b"': 10.0, " x": None, None: 1.0, "y": None, "Y": None}
    assert totals() == first
    with open(f"{land}/b.csv", "w") as fh:
        fh.write("1,y,t,k,1,3\n")
    assert totals() == first | {"y": 3.0}
    changed = sinks.read_batches(spark, f"{scratch}/run/out").where("batch_id = 1").collect()
    assert [(r["name"], r["total"]) for r in changed] == [("y", 3.0)]


def test_ingest_checks_only_touched_days(spark, scratch):
    land = f"{scratch}/land"
    t1 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)
    t2 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)

    def lines(ids, times):
        # made-up landed lines
        return pa.table({"log_id": pa.array(ids, pa.int64()), "source_file": ["h/a.log"] * len(ids),
                         "received_at": pa.array(times, pa.timestamp("us", tz="UTC")),
                         "line": [f"line {i}" for i in ids]})

    _land(land, "access_log_1", lines([1, 2, 2], [t1, t1, t1]))
    run = f"{scratch}/run"
    assert sorted(r["log_id"] for r in streams.ingest_access_log(spark, land, run).collect()) == [1, 2]
    # a redelivered copy of log 1 and a new log on the next day
    _land(land, "access_log_2", lines([1, 3], [t1, t2]))
    got = streams.ingest_access_log(spark, land, run).collect()
    assert sorted(r["log_id"] for r in got) == [1, 2, 3]
    batch_dir = f"{run}/out/batch_id=000000000001"
    attempt = os.listdir(batch_dir)[0]
    assert any(d.startswith("_day=") for d in os.listdir(f"{batch_dir}/{attempt}"))


def test_landed_files_respect_the_byte_limit(spark, scratch):
    land = f"{scratch}/land"
    t = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)
    n = 60
    # made-up lines of varying length, all in one ten-minute folder
    table = pa.table({"log_id": pa.array(range(n), pa.int64()), "source_file": ["h/a.log"] * n,
                      "received_at": pa.array([t] * n, pa.timestamp("us", tz="UTC")),
                      "line": ["x" * (10 + 7 * (i % 9)) for i in range(n)]})
    _land(land, "access_log", table)
    run = f"{scratch}/run"
    jobs_out = streams.stream_land_by_time(spark, land, run, max_bytes_per_file=300)
    assert jobs_out.count() == n
    sizes = []
    for dirpath, _, files in os.walk(f"{run}/out"):
        sizes += [os.path.getsize(os.path.join(dirpath, f)) for f in files if f.startswith("part-")]
    assert len(sizes) > 1 and max(sizes) <= 300
    assert sum(sizes) == sum(len(x) + 1 for x in table.column("line").to_pylist())


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir, scratch):
    source = spark.read.parquet(f"{data_dir}/sf0.001/service_log.parquet")
    source.repartition(3).write.parquet(f"{scratch}/service_log.parquet")
    got = streams.ingest_service_log(spark, scratch, run_dir=f"{scratch}/run")
    assert got.count() == streams.ingest_service_log(spark, f"{data_dir}/sf0.001", run_dir=f"{scratch}/whole").count()


def test_late_record_ends_a_silence_after_a_restart(spark, scratch):
    land, run = f"{scratch}/land", f"{scratch}/run"
    day = "2026-03-01"
    at = lambda server, time: f"{server}|{day} {time}.000|INFO|U001|play|latency=5ms"  # made-up service records
    _service(land, "service_log_1", [(0, at("a", "00:10:00")), (0, at("a", "01:10:01")), (0, at("a", "05:00:00")),
                                     (0, at("b", "01:00:00")), (0, at("c", "04:30:00"))], 0)
    found = lambda: {(r["server"], f"{r['silent_from']:%H:%M}", r["silent_until"] and f"{r['silent_until']:%H:%M}")
                     for r in streams.stream_silent_servers(spark, land, run).collect()}
    assert found() == {("a", "00:10", "01:10"), ("a", "01:10", "05:00"), ("b", "01:00", None)}
    # within the day a record splits one silence and ends another; more than two days late it is left out
    _service(land, "service_log_2", [(600, at("a", "00:40:00")), (600, at("a", "03:00:00")), (3200, at("b", "04:10:00"))], 5)
    assert found() == {("a", "01:10", "03:00"), ("a", "03:00", "05:00"), ("b", "01:00", None)}


def _views(folder, name, rows):
    url = "http://epg.example.com/epg/rest/SPM/api/v1/media/detail?contentid="
    _land(folder, name, pa.table({
        "log_id": pa.array([i for i, *_ in rows], pa.int64()),
        "received_at": pa.array([dt.datetime(2026, 3, 2, h, tzinfo=UTC) for _, h, *_ in rows], pa.timestamp("us", tz="UTC")),
        "line": pa.array([f"{time}|10.0.0.1|U001|GET|{url}{content}|200|1|tv" for *_, time, content in rows], pa.string())}))


def test_charts_take_late_views_and_count_copies_once(spark, scratch):
    land, run = f"{scratch}/land", f"{scratch}/run"
    _views(land, "access_log_0", [(9, 1, "2026-02-01 00:00:00", "old")])  # a batch of which nothing counts
    assert streams.stream_trending_content(spark, land, run).count() == 0
    _views(land, "access_log_1", [(1, 1, "2026-03-02 00:30:00", "x"), (1, 1, "2026-03-02 00:30:00", "x"), (2, 1, "2026-03-02 00:59:59", "y")])
    first = {(r["chart_end"], r["rank"]): (r["content_id"], r["views"])
             for r in streams.stream_trending_content(spark, land, run).collect()}
    ends = [dt.datetime(2026, 3, 2, 1) + dt.timedelta(hours=h) for h in range(24)]
    assert first == {(e, rank): (c, 1) for e in ends for rank, c in ((1, "x"), (2, "y"))}
    _views(land, "access_log_2", [(1, 1, "2026-03-02 00:30:00", "x"), (3, 5, "2026-03-01 23:00:00", "y")])  # one copy, one late view
    second = {(r["chart_end"], r["rank"]): (r["content_id"], r["views"])
              for r in streams.stream_trending_content(spark, land, run).collect()}
    midnight = dt.datetime(2026, 3, 2)
    assert second == {(midnight, 1): ("y", 1), **{(e, 1): ("y", 2) for e in ends[:-1]}, **{(e, 2): ("x", 1) for e in ends[:-1]},
                      (ends[-1], 1): ("x", 1), (ends[-1], 2): ("y", 1)}
