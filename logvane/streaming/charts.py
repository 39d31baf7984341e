"""Reports that late events correct: silent servers and hourly charts of the most viewed content.

Neither job holds stream state.  A batch stores small sums of its own events,
which can be merged in any order, so an event may come late by days and a
replayed batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logvane.operators.ranking import top_n_per_group
from logvane.streaming import sinks

SILENCE = "60 MINUTES"
CHART_HOURS = 24
CHART_SIZE = 10


# ----------------------------------------------------------------------------- silent servers

def active_hours(records: DataFrame) -> DataFrame:
    """First and last event of each server in each hour that has any."""
    return (records.groupBy("server", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")))


def silences(hours: DataFrame, now) -> DataFrame:
    """Times of over an hour without an event, per server; one that still lasts at ``now`` has no end.

    Two events in the same hour are never that far apart, so the first and
    last event of each active hour are all that is needed.
    """
    following = F.lead("first").over(Window.partitionBy("server").orderBy("hour"))
    gaps = hours.select("server", F.col("last").alias("silent_from"), following.alias("silent_until"))
    return gaps.where(F.coalesce("silent_until", F.lit(now)) > F.col("silent_from") + F.expr(f"INTERVAL {SILENCE}"))


def silent_servers(spark, run_dir: str) -> DataFrame:
    """The silences as far as the stream has been read; safe to call while it runs."""
    stored = sinks.read_batches(spark, f"{run_dir}/out")
    if stored is None:
        return spark.createDataFrame([], "server string, silent_from timestamp, silent_until timestamp")
    hours = stored.groupBy("server", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return silences(hours, stored.agg(F.max("last")).first()[0])


def silent_servers_job(records: DataFrame, run_dir: str) -> DataFrame:
    """Drain ``records`` (``server``, ``event_time``) and return the silences known then."""
    def write(df: DataFrame, batch_id: int) -> None:
        sinks.write_batch(active_hours(df), f"{run_dir}/out", batch_id)

    sinks.run_available(records.select("server", "event_time"), write, f"{run_dir}/checkpoint", output_mode="append")
    return silent_servers(records.sparkSession, run_dir)


# ----------------------------------------------------------------------------- trending content

def charts(hourly: DataFrame) -> DataFrame:
    """The most viewed ids of the 24 hours before each full hour, from views per ``hour`` and ``content_id``."""
    ends = F.explode(F.sequence(F.col("hour") + F.expr("INTERVAL 1 HOUR"),
                                F.col("hour") + F.expr(f"INTERVAL {CHART_HOURS} HOURS"), F.expr("INTERVAL 1 HOUR")))
    totals = (hourly.groupBy("hour", "content_id").agg(F.sum("views").alias("views"))
              .select(ends.alias("chart_end"), "content_id", "views")
              .groupBy("chart_end", "content_id").agg(F.sum("views").alias("views")))
    best = top_n_per_group(totals, ["chart_end"], [F.desc("views"), F.asc("content_id")], CHART_SIZE)
    return best.select("chart_end", "rank", "content_id", "views")


def current_charts(spark, run_dir: str) -> DataFrame:
    """Each chart as the last batch that changed it left it; safe to call while the stream runs."""
    stored = sinks.read_batches(spark, f"{run_dir}/charts")
    if stored is None:
        return spark.createDataFrame([], "chart_end timestamp, rank int, content_id string, views bigint")
    newest = stored.groupBy("chart_end").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["chart_end", "batch_id"]).select("chart_end", "rank", "content_id", "views")


def trending_job(views: DataFrame, run_dir: str) -> DataFrame:
    """Drain ``views`` (``log_id``, ``received_at``, ``time``, ``content_id``) into hourly charts.

    Each log_id counts once.  A batch renews only the charts that its views
    fall into, from the hours those charts cover.  Its three steps are stored
    one after the other, and a replay goes on behind the last complete one.
    """
    spark = views.sparkSession
    seen, hours, out = f"{run_dir}/views", f"{run_dir}/hours", f"{run_dir}/charts"
    once = sinks.append_once_writer(spark, seen, "log_id", time_col="received_at")

    def write(df: DataFrame, batch_id: int) -> None:
        once(df, batch_id)
        new = spark.read.schema(df.schema).parquet(sinks.complete_attempt(spark, seen, batch_id))
        sinks.write_batch(new.groupBy(F.date_trunc("hour", "time").alias("hour"), "content_id")
                          .agg(F.count("*").alias("views")), hours, batch_id)
        counted = sinks.read_batches(spark, hours).where(F.col("batch_id") <= batch_id)
        touched = [r[0] for r in counted.where(F.col("batch_id") == batch_id).select("hour").distinct().collect()]
        reach = F.expr(f"INTERVAL {CHART_HOURS - 1} HOURS")
        changed = spark.createDataFrame([(h,) for h in touched], "hour timestamp").select(F.explode(F.sequence(
            F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.col("hour") + reach + F.expr("INTERVAL 1 HOUR"),
            F.expr("INTERVAL 1 HOUR"))).alias("chart_end")).distinct()
        if touched:
            counted = counted.where(F.col("hour").between(F.lit(min(touched)) - reach, F.lit(max(touched)) + reach))
        sinks.write_batch(charts(counted).join(changed, "chart_end", "left_semi"), out, batch_id)

    sinks.run_available(views.select("log_id", "received_at", "time", "content_id"), write, f"{run_dir}/checkpoint",
                        output_mode="append")
    return current_charts(spark, run_dir)
