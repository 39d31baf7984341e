"""The log-parsing helpers as SQL functions, and the landed tables as views.

The functions are SQL-bodied temporary functions: Spark inlines them into
the plan, so SQL reports keep whole-stage code generation and never call
Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from logvane.functions.ip import IPV4_PATTERN
from logvane.functions.times import MILLIS_PATTERN, SECONDS_PATTERN
from logvane.functions.urls import AUTHORITY_PATTERN, QUERY_PATTERN, SCHEME_PATTERN
from logvane.sources.tables import read_table


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


SQL_FUNCTIONS = {
    "ipv4_num": f"""(ip STRING) RETURNS BIGINT RETURN
        CASE WHEN ip RLIKE {_lit(IPV4_PATTERN)}
              AND CAST(split(ip, '\\\\.')[0] AS BIGINT) <= 255 AND CAST(split(ip, '\\\\.')[1] AS BIGINT) <= 255
              AND CAST(split(ip, '\\\\.')[2] AS BIGINT) <= 255 AND CAST(split(ip, '\\\\.')[3] AS BIGINT) <= 255
        THEN CAST(split(ip, '\\\\.')[0] AS BIGINT) * 16777216 + CAST(split(ip, '\\\\.')[1] AS BIGINT) * 65536
           + CAST(split(ip, '\\\\.')[2] AS BIGINT) * 256 + CAST(split(ip, '\\\\.')[3] AS BIGINT) END""",
    "log_time": f"""(t STRING) RETURNS TIMESTAMP RETURN
        CASE WHEN t RLIKE {_lit(SECONDS_PATTERN)} THEN try_to_timestamp(t, 'yyyy-MM-dd HH:mm:ss')
             WHEN t RLIKE {_lit(MILLIS_PATTERN)} THEN try_to_timestamp(t, 'yyyy-MM-dd HH:mm:ss.SSS') END""",
    "url_host": f"""(url STRING) RETURNS STRING RETURN
        regexp_replace(regexp_replace(regexp_replace(lower(regexp_extract(
            CASE WHEN url RLIKE {_lit(SCHEME_PATTERN)} THEN url ELSE concat('http://', url) END,
            {_lit(AUTHORITY_PATTERN)}, 1)), '^.*@', ''), ':[0-9]*$', ''), '^.*\\.html?$', '')""",
    "url_param": f"""(url STRING, name STRING) RETURNS STRING RETURN
        CASE WHEN regexp_extract(url, {_lit(QUERY_PATTERN)}, 1) RLIKE concat('(^|&)', name, '=')
             THEN regexp_extract(regexp_extract(url, {_lit(QUERY_PATTERN)}, 1), concat('(?:^|&)', name, '=([^&]*)'), 1)
        END""",
}


# Table functions: one row in, many rows out, used with LATERAL in FROM clauses.
SQL_TABLE_FUNCTIONS = {
    "line_words": """(line STRING) RETURNS TABLE (pos INT, word STRING) RETURN
        SELECT pos, w FROM (SELECT posexplode(split(line, ' ', -1)) AS (pos, w)) WHERE w <> ''""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register ipv4_num, log_time, url_host, url_param and the line_words table function for SQL."""
    for name, body in {**SQL_FUNCTIONS, **SQL_TABLE_FUNCTIONS}.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS) + list(SQL_TABLE_FUNCTIONS)


def register_views(spark: SparkSession, root: str, *tables: str) -> None:
    """Register landed tables as temporary views under their own names."""
    for t in tables:
        read_table(spark, root, t).createOrReplaceTempView(t)
