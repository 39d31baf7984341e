"""Column helpers on small hand-written rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from logvane.functions.fields import field_from_end, split_fields, words_lower_whitespace, words_on_single_space
from logvane.functions.ip import ip_sort_key, ip_version, ipv4_to_num
from logvane.functions.times import parse_log_time, parse_mixed_time
from logvane.functions.urls import url_host, url_page, url_param, url_site


def _one(spark, value, expr, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_ipv4_numbers(spark):
    cases = {"1.2.3.4": 16909060, "0.0.0.0": 0, "255.255.255.255": 4294967295, "256.1.1.1": None,
             "1.2.3": None, "1.2.3.4.5": None, " 1.2.3.4": None, "": None, "a.b.c.d": None, None: None,
             "::1": None, "001.002.003.004": 16909060}
    for ip, expected in cases.items():
        assert _one(spark, ip, ipv4_to_num) == expected, ip


def test_ip_versions_and_keys(spark):
    cases = {
        "1.2.3.4": (4, "01020304"),
        "::1": (6, "0" * 31 + "1"),
        "::": (6, "0" * 32),
        "2001:DB8::8a2e:370:7334": (6, "20010db8000000000000" + "8a2e03707334"),
        "2001:db8:0:0:0:0:0:1": (6, "20010db8" + "0" * 23 + "1"),
        "1::2::3": (None, None),
        "12345::1": (None, None),
        "1:2:3:4:5:6:7": (None, None),
        "1:2:3:4:5:6:7:8:9": (None, None),
        "fe80::1::": (None, None),
        "": (None, None),
        "300.1.1.1": (None, None),
    }
    for ip, (version, key) in cases.items():
        assert _one(spark, ip, ip_version) == version, ip
        assert _one(spark, ip, ip_sort_key) == key, ip


def test_log_times(spark):
    utc = dt.timezone.utc
    assert _one(spark, "2026-03-01 10:11:12", parse_log_time) == dt.datetime(2026, 3, 1, 10, 11, 12)
    assert _one(spark, "2026-03-01 10:11:12.345", parse_log_time) == dt.datetime(2026, 3, 1, 10, 11, 12, 345000)
    for bad in ["2026-02-30 00:00:00", "2026-03-01 24:00:00", "2026-3-1 10:11:12", "2026-03-01 10:11:12.5",
                "2026/03/01 10:11:12", "", None]:
        assert _one(spark, bad, parse_log_time) is None, bad
    millis = int(dt.datetime(2026, 3, 2, 0, 0, tzinfo=utc).timestamp() * 1000)
    assert _one(spark, str(millis), parse_mixed_time) == dt.datetime(2026, 3, 2)
    assert _one(spark, "12345", parse_mixed_time) is None


def test_urls(spark):
    u = "http://Vod.EPG.example.net:8080/epg/rest/SPM/api/v1/media/detail?a=1&contentid=CT1&contentid=CT2"
    assert _one(spark, u, url_host) == "vod.epg.example.net"
    assert _one(spark, u, url_site) == "vod"
    assert _one(spark, u, url_page) == "detail"
    assert _one(spark, u, lambda c: url_param(c, "contentid")) == "CT1"
    assert _one(spark, "live.epg.example.net/a/b.html?ContentId=9", lambda c: url_param(c, "contentid")) is None
    assert _one(spark, "live.epg.example.net/a/b.html", url_site) == "live"
    assert _one(spark, "index.html", url_host) == ""
    assert _one(spark, "http://x.net/a/", url_page) == ""
    assert _one(spark, "http://x.net?contentid=", lambda c: url_param(c, "contentid")) == ""


def test_field_splitting(spark):
    row = spark.createDataFrame([("a|b||c|",)], "x string").select(
        split_fields(F.col("x"), "|", strip_trailing=True).alias("s"),
        split_fields(F.col("x"), "|").alias("r")).first()
    assert row["s"] == ["a", "b", "", "c"]
    assert row["r"] == ["a", "b", "", "c", ""]
    last = spark.createDataFrame([("1\t2\t3\t4",)], "x string").select(
        field_from_end(F.split("x", "\t"), 2).alias("y")).first()["y"]
    assert last == "3"


def test_word_tokens(spark):
    # a made-up line with tabs, repeated spaces and mixed case
    line = "  Hello  hello\tworld c++  "
    assert _one(spark, line, words_on_single_space) == ["Hello", "hello\tworld", "c++"]
    assert _one(spark, line, words_lower_whitespace) == ["hello", "hello", "world", "c++"]
    assert _one(spark, "", words_on_single_space) == []


def test_sql_functions_and_views(spark, data_dir):
    import os

    from logvane.functions.sql_functions import register_sql_functions, register_views
    from logvane.plans.access import daily_page_report

    register_sql_functions(spark)
    row = spark.sql("SELECT ipv4_num('1.2.3.4') a, ipv4_num('1.2.3.256') b, log_time('2026-03-01 00:00:01') c, "
                    "url_host('Vod.x.net:80/a?b=1') d, url_host('a.html') g, url_param('http://x/a?q=1&contentid=CT9', 'contentid') e, "
                    "url_param('http://x/a', 'contentid') f").first()
    assert (row["a"], row["b"], row["d"], row["e"], row["f"], row["g"]) == (16909060, None, "vod.x.net", "CT9", None, "")
    root = os.path.join(data_dir, "sf0.001")
    register_views(spark, root, "access_log")
    sql = spark.sql("""
        WITH acc AS (SELECT DISTINCT log_id, line FROM access_log),
        f AS (SELECT split(CASE WHEN endswith(line, '|') THEN substr(line, 1, length(line) - 1) ELSE line END,
                           '\\\\|', -1) AS f FROM acc)
        SELECT to_date(log_time(trim(f[0]))) AS day, f[4] AS url, count(*) AS visits,
               max(CASE WHEN trim(f[1]) <> '' THEN trim(f[1]) END) AS max_ip
        FROM f WHERE size(f) >= 5 AND to_date(log_time(trim(f[0]))) > DATE'2026-03-20' GROUP BY 1, 2""")
    job = daily_page_report(spark, root)
    assert sorted(map(tuple, sql.collect())) == sorted(map(tuple, job.collect()))


def test_sql_table_function_matches_word_count(spark, data_dir):
    import os

    from logvane.functions.sql_functions import register_sql_functions, register_views
    from logvane.plans.text import word_count

    root = os.path.join(data_dir, "sf0.001")
    register_sql_functions(spark)
    register_views(spark, root, "text_files")
    got = spark.sql("SELECT w.word, count(*) AS count FROM text_files t, LATERAL line_words(t.line) w "
                    "GROUP BY w.word")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, word_count(spark, root).collect()))
