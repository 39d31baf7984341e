"""Edge cases of the log parsers on hand-made rows (all values are made up for the tests)."""

import json

from pyspark.sql import functions as F
from logvane.plans.common import flow_records, parse_service, purchases


def _bodies(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "msg_id long, body string")


def test_service_records(spark):
    values = ["n1|2026-03-01 00:00:01.250|INFO|U001|play|latency=5ms",
              "n1|2026-03-01 00:00:01.250|INFO|-|play",
              "  |2026-03-01 00:00:01.250|INFO|U001|play",
              "n1|2026/03/01 00:00:01.250|INFO|U001|play",
              "n1|2026-03-01 00:00:01|INFO|U001|play",
              "n1|2026-03-01 00:00:01.250|INFO|U001"]
    df = spark.createDataFrame(list(enumerate(values)), "record_id long, value string")
    got = {r["record_id"]: (r["user"], r["event_time"].isoformat()) for r in parse_service(df).collect()}
    assert got == {0: ("U001", "2026-03-01T00:00:01"), 1: ("NULL", "2026-03-01T00:00:01")}


def test_purchase_records(spark):
    values = ["PO1 1.2.3.4 phone a 10.50", " PO2  1.2.3.4   books b 3 ", "PO3 1.2.3.4 toys c n/a",
              "PO4 1.2.3.4 toys", "PO5 1.2.3.4 toys d 1.234", "PO6 1.2.3.4 toys e -1", "PO7 1.2.3.4 toys f 7."]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)],
                               "record_id long, kafka_ts timestamp, value string")
    got = {r["record_id"]: (r["category"], str(r["price"])) for r in purchases(df).collect()}
    assert got == {0: ("phone", "10.50"), 1: ("books", "3.00")}


def test_flow_records(spark):
    lines = ["1\t139\tm\t10.0.0.1\th\tc\t1\t2\t100\t200\t200",
             "1\t139\tm\t10.0.0.1\t1\t2\t30\t40\t200\t",
             "1\t138\tm\t10.0.0.1\th\tc\t1\t2\t-\t200\t200",
             "1\t137\t5\t200",
             "short\tline"]
    df = spark.createDataFrame(list(enumerate(lines)), "record_id long, line string")
    got = sorted((r["phone"], r["up_bytes"], r["down_bytes"]) for r in flow_records(df).collect())
    assert got == [("137", 137, 5), ("139", 30, 40), ("139", 100, 200)]
    assert flow_records(df).where(F.col("phone") == "138").count() == 0


def test_addresses_with_an_ipv4_tail_and_oversized_prices(spark):
    from pyspark.sql import functions as F

    from logvane.functions.ip import ip_sort_key, ip_version
    from logvane.plans.common import purchases, purchase_rejects

    ips = spark.createDataFrame([("::ffff:10.0.0.1",), ("::ffff:10.0.0.999",), ("10.0.0.1",)], "ip string")
    got = ips.select(ip_version(F.col("ip")), ip_sort_key(F.col("ip"))).collect()
    assert [tuple(r) for r in got] == [(6, "0" * 20 + "ffff0a000001"), (None, None), (4, "0a000001")]
    rows = spark.createDataFrame([(1, None, "o1 1.2.3.4 phone x 9.50"), (2, None, "o2 1.2.3.4 phone x " + "9" * 21)],
                                 "record_id long, kafka_ts timestamp, value string")
    assert [r.record_id for r in purchases(rows).collect()] == [1]
    assert [(r.record_id, r.reason) for r in purchase_rejects(rows).collect()] == [(2, "price")]
