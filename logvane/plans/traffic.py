"""Mobile traffic jobs over tab-separated flow records.

Byte fields are counted from the end of the line, because some records lack
the host and category fields in the middle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvane.functions.fields import field_from_end
from logvane.plans import sql_parts as q
from logvane.plans.common import flow_fields, flow_records
from logvane.session import materialize, work_path
from logvane.sources.tables import read_table

PHONE_PREFIXES = ["135", "136", "137", "138", "139"]  # buckets 0..4; every other phone is bucket 5
TRAFFIC_FIELDS = ["up_packets", "down_packets", "up_bytes", "down_bytes"]  # 5th..2nd field from the end


def flows(spark: SparkSession, root: str) -> DataFrame:
    return flow_records(read_table(spark, root, "flow_log", "record_id", "line"))


def totals(records: DataFrame) -> DataFrame:
    """Upload, download and total bytes per phone (batch or stream)."""
    return (records.groupBy("phone")
            .agg(F.sum("up_bytes").alias("up_bytes"), F.sum("down_bytes").alias("down_bytes"))
            .withColumn("total_bytes", F.col("up_bytes") + F.col("down_bytes")))


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload, download and total bytes per phone number."""
    return totals(flows(spark, root))


TRAFFIC_TOTALS_SQL = f"""
WITH {q.FLOW_CTE}
SELECT phone, CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes,
       CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total_bytes
FROM flow GROUP BY phone"""


def prefix_bucket(phone, prefixes: list[str] = PHONE_PREFIXES):
    """Index of the phone's prefix in ``prefixes``; every other phone gets len(prefixes)."""
    expr = None
    for i, p in enumerate(prefixes):
        cond = phone.startswith(p)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(prefixes)))


def traffic_by_prefix(spark: SparkSession, root: str, prefixes: list[str] = PHONE_PREFIXES) -> DataFrame:
    """Per-phone totals with the output bucket of the phone's prefix."""
    t = traffic_totals(spark, root)
    return t.select("phone", prefix_bucket(F.col("phone"), prefixes).alias("bucket"), "up_bytes", "down_bytes",
                    "total_bytes")


TRAFFIC_BY_PREFIX_SQL = f"""
WITH t AS ({TRAFFIC_TOTALS_SQL})
SELECT phone, CAST(CASE WHEN prefix(phone, '135') THEN 0 WHEN prefix(phone, '136') THEN 1
                        WHEN prefix(phone, '137') THEN 2 WHEN prefix(phone, '138') THEN 3
                        WHEN prefix(phone, '139') THEN 4 ELSE 5 END AS INTEGER) AS bucket,
       up_bytes, down_bytes, total_bytes
FROM t"""


def write_by_prefix(by_prefix: DataFrame, path: str, mode: str = "errorifexists",
                    buckets: int = len(PHONE_PREFIXES) + 1) -> None:
    """One output folder per bucket, also for a bucket without phones."""
    for i in range(buckets):
        by_prefix.where(F.col("bucket") == i).drop("bucket").write.mode(mode).parquet(f"{path}/bucket={i}")


def store_by_prefix(spark: SparkSession, root: str, path: str | None = None,
                    prefixes: list[str] = PHONE_PREFIXES) -> DataFrame:
    """Write the per-phone totals to one output per prefix and one for the rest; returns what was stored."""
    path = path or work_path(spark, "traffic_by_prefix")
    totals_once = materialize(traffic_by_prefix(spark, root, prefixes))
    write_by_prefix(totals_once, path, buckets=len(prefixes) + 1)
    return spark.read.schema(totals_once.schema).parquet(path).select(totals_once.columns)


def largest_downloads(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` largest download byte values, repeats kept (a bounded top-k)."""
    from logvane.operators.ranking import first_n

    top = first_n(flows(spark, root).select("down_bytes"), [F.desc("down_bytes")], n)
    return top.select(F.col("position").cast("int").alias("position"), "down_bytes")


LARGEST_DOWNLOADS_SQL = f"""
WITH {q.FLOW_CTE}
SELECT CAST(row_number() OVER (ORDER BY down_bytes DESC) AS INTEGER) AS position, down_bytes
FROM flow ORDER BY down_bytes DESC LIMIT 10"""


def traffic_fields(spark: SparkSession, root: str) -> DataFrame:
    """Valid records whose packet and byte fields (5th..2nd from the end) are whole numbers."""
    lines = read_table(spark, root, "flow_log", "record_id", "line")
    f = flow_fields(F.col("line"))
    raw = lines.select("record_id", *[field_from_end(f, 5 - i).alias(name) for i, name in enumerate(TRAFFIC_FIELDS)])
    whole = None
    for name in TRAFFIC_FIELDS:
        c = F.col(name).rlike(r"^[0-9]+$") & F.col(name).try_cast("bigint").isNotNull()
        whole = c if whole is None else whole & c
    return raw.where(whole).select("record_id", *[F.col(n).cast("bigint").alias(n) for n in TRAFFIC_FIELDS])


def traffic_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample variance, non-zero count and n of each traffic field, one scan."""
    rows = traffic_fields(spark, root)
    aggs = []
    for name in TRAFFIC_FIELDS:
        x = F.col(name).cast("double")
        aggs += [F.avg(x).alias(f"{name}_mean"), F.var_samp(x).alias(f"{name}_var"),
                 F.count(F.when(x != 0, 1)).alias(f"{name}_nz"), F.count(x).alias(f"{name}_n")]
    wide = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("field"), F.col(f"{n}_mean").alias("mean"), F.col(f"{n}_var").alias("variance"),
                 F.col(f"{n}_nz").alias("nonzero"), F.col(f"{n}_n").alias("n")) for n in TRAFFIC_FIELDS]))
    return wide.select(stacked.alias("s")).select("s.*")


_TRAFFIC_FIELDS_CTE = f"""
{q.FLOW_CTE},
tf AS (SELECT TRY_CAST(f[len(f) - 4] AS BIGINT) AS up_packets, TRY_CAST(f[len(f) - 3] AS BIGINT) AS down_packets,
              up_bytes, down_bytes
       FROM flow WHERE len(f) >= 5 AND regexp_matches(f[len(f) - 4], '^[0-9]+$')
                   AND regexp_matches(f[len(f) - 3], '^[0-9]+$')
                   AND TRY_CAST(f[len(f) - 4] AS BIGINT) IS NOT NULL AND TRY_CAST(f[len(f) - 3] AS BIGINT) IS NOT NULL)"""

TRAFFIC_COLUMN_SUMMARY_SQL = f"""
WITH {_TRAFFIC_FIELDS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS field, avg({n}) AS mean, var_samp({n}) AS variance, count(*) FILTER (WHERE {n} <> 0) AS nonzero, "
    f"count({n}) AS n FROM tf" for n in TRAFFIC_FIELDS)


def traffic_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r for every ordered pair of traffic fields (NULL for a constant field)."""
    rows = traffic_fields(spark, root).select(*[F.col(n).cast("double").alias(n) for n in TRAFFIC_FIELDS])
    pairs = [(a, b) for a in TRAFFIC_FIELDS for b in TRAFFIC_FIELDS]
    wide = rows.agg(*[F.corr(a, b).alias(f"{a}__{b}") for a, b in pairs])
    stacked = F.explode(F.array(*[F.struct(F.lit(a).alias("i"), F.lit(b).alias("j"), F.col(f"{a}__{b}").alias("r"))
                                  for a, b in pairs]))
    out = wide.select(stacked.alias("s")).select("s.*")
    return out.withColumn("r", F.when(F.isnan("r"), None).otherwise(F.col("r")))


TRAFFIC_CORRELATION_MATRIX_SQL = f"""
WITH {_TRAFFIC_FIELDS_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS i, '{b}' AS j, CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM tf"
    for a in TRAFFIC_FIELDS for b in TRAFFIC_FIELDS)
