"""SQL fragments shared by the equivalent SQL statements of the jobs.

The statements restate each job in plain SQL over tables registered under
their own names (checked with DuckDB in the tests).  Lists are 1-based
there, so field 0 of a job is ``f[1]`` in SQL.
"""

from __future__ import annotations

IPV4_RE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"
SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MILLIS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
SCHEME_RE = r"^[A-Za-z][A-Za-z0-9+.-]*://"
AUTHORITY_RE = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
PATH_RE = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
QUERY_RE = r"^[^?#]*\?([^#]*)"


def ipv4_num(x: str) -> str:
    octet = [f"TRY_CAST(string_split({x}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{o} <= 255" for o in octet)
    return (f"CASE WHEN regexp_matches({x}, '{IPV4_RE}') AND {ok} THEN "
            f"{octet[0]} * 16777216 + {octet[1]} * 65536 + {octet[2]} * 256 + {octet[3]} END")


def log_time(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '{SECONDS_RE}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_matches({x}, '{MILLIS_RE}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S.%g') END")


def millis_time(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{MILLIS_RE}') THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S.%g') END"


def strip_one(x: str, sep: str) -> str:
    return f"CASE WHEN suffix({x}, '{sep}') THEN left({x}, length({x}) - {len(sep)}) ELSE {x} END"


def with_scheme(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{SCHEME_RE}') THEN {x} ELSE 'http://' || {x} END"


def host(u: str) -> str:
    """Host of a URL that already has a scheme."""
    raw = (f"lower(regexp_replace(regexp_replace(regexp_extract({u}, '{AUTHORITY_RE}', 1), "
           f"'^.*@', ''), ':[0-9]*$', ''))")
    return f"CASE WHEN regexp_matches({raw}, '\\.html?$') THEN '' ELSE {raw} END"


def page(u: str) -> str:
    return f"regexp_extract(regexp_extract({u}, '{PATH_RE}', 1), '([^/]*)$', 1)"


def param(url: str, name: str) -> str:
    q = f"regexp_extract({url}, '{QUERY_RE}', 1)"
    return (f"CASE WHEN regexp_matches({q}, '(^|&){name}=') "
            f"THEN regexp_extract({q}, '(?:^|&){name}=([^&]*)', 1) END")


# Distinct access lines with at least 5 fields (one trailing '|' ignored):
# log_id, time, ip, user, url.
ACCESS_REQUESTS_CTE = f"""
acc AS (SELECT log_id, any_value(line) AS line FROM access_log GROUP BY log_id),
acc_f AS (SELECT log_id, string_split({strip_one('line', '|')}, '|') AS f FROM acc),
req AS (
  SELECT log_id, {log_time('trim(f[1])')} AS time, trim(f[2]) AS ip, f[3] AS "user", f[5] AS url,
         {with_scheme('f[5]')} AS u
  FROM acc_f WHERE len(f) >= 5)"""

# Media-detail requests with channel and content id ('' when absent).
DETAIL_CTE = f"""{ACCESS_REQUESTS_CTE},
det AS (
  SELECT log_id, time, "user", url, coalesce({param('url', 'contentid')}, '') AS content_id,
         split_part({host('u')}, '.', 1) AS channel
  FROM req WHERE contains(url, '/epg/rest/SPM/api/v1/media/detail'))"""

# Distinct access lines with at least 2 raw fields: log_id, ip, ip_num.
CLIENT_IPV4_CTE = f"""
acc AS (SELECT log_id, any_value(line) AS line FROM access_log GROUP BY log_id),
ips AS (SELECT log_id, trim(string_split(line, '|')[2]) AS ip FROM acc WHERE len(string_split(line, '|')) >= 2),
ipn AS (SELECT log_id, ip, {ipv4_num('ip')} AS ip_num FROM ips)"""

# Kept service-log records: record_id, server, event_time, user, level, action, detail.
SERVICE_CTE = f"""
svc_f AS (SELECT record_id, kafka_ts, string_split(value, '|') AS f FROM service_log),
svc AS (
  SELECT record_id, kafka_ts, f[1] AS server, date_trunc('second', {millis_time('f[2]')}) AS event_time,
         CASE WHEN f[4] = '-' THEN 'NULL' ELSE f[4] END AS "user", f[3] AS level, f[5] AS action, f[6] AS detail
  FROM svc_f
  WHERE len(f) >= 5 AND trim(f[1]) <> '' AND {millis_time('f[2]')} IS NOT NULL)"""

# Valid purchase records: record_id, kafka_ts, order_code, ip, category, product, price.
PURCHASES_CTE = r"""
pur_f AS (SELECT record_id, kafka_ts, regexp_split_to_array(trim(value), ' +') AS f FROM purchase_log),
pur AS (
  SELECT record_id, kafka_ts, f[1] AS order_code, f[2] AS ip, f[3] AS category, f[4] AS product,
         CAST(f[5] AS DECIMAL(18,2)) AS price
  FROM pur_f WHERE len(f) = 5 AND regexp_matches(f[5], '^[0-9]+(\.[0-9]{1,2})?$'))"""

# Valid traffic records: record_id, phone, up_bytes, down_bytes.
FLOW_CTE = f"""
flow_f AS (SELECT record_id, string_split({strip_one('line', chr(9))}, chr(9)) AS f FROM flow_log),
flow AS (
  SELECT record_id, f[2] AS phone, TRY_CAST(f[len(f) - 2] AS BIGINT) AS up_bytes,
         TRY_CAST(f[len(f) - 1] AS BIGINT) AS down_bytes, f
  FROM flow_f
  WHERE len(f) >= 4 AND regexp_matches(f[len(f) - 2], '^[0-9]+$') AND regexp_matches(f[len(f) - 1], '^[0-9]+$')
    AND TRY_CAST(f[len(f) - 2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[len(f) - 1] AS BIGINT) IS NOT NULL)"""
