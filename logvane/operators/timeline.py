"""Sessions and latest-before lookups over events of keys that may be very busy.

A key's events are ordered inside (key, hour) or (key, day) groups, and small
tables with one row per group carry what the next group needs.  So a key with
a large share of all events is spread over its hours or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logvane.session import materialize


def with_session_start(events: DataFrame, key: str, ts: str, gap: str) -> DataFrame:
    """Add ``session_start``: the time of the first event since the last pause longer than ``gap`` (an interval)."""
    rows = events.withColumn("_hour", F.date_trunc("hour", ts))
    hours = Window.partitionBy(key).orderBy("_hour")
    ends = rows.groupBy(key, "_hour").agg(F.max(ts).alias("_end"))
    inside = Window.partitionBy(key, "_hour").orderBy(ts)
    before = F.coalesce(F.lag(ts).over(inside), F.col("_before"))
    pause = before.isNull() | (F.col(ts) > before + F.expr(f"INTERVAL {gap}"))
    marked = materialize(rows.join(ends.select(key, "_hour", F.lag("_end").over(hours).alias("_before")), [key, "_hour"])
                         .withColumn("_begin", F.when(pause, F.col(ts))).drop("_before"))
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    begins = marked.groupBy(key, "_hour").agg(F.max("_begin").alias("_latest"))
    begins = begins.select(key, "_hour", F.max("_latest").over(earlier).alias("_carried"))
    return (marked.join(begins, [key, "_hour"])
            .withColumn("session_start", F.coalesce(F.max("_begin").over(inside), "_carried"))  # events at one time share it
            .drop("_hour", "_begin", "_carried"))


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, tie: str,
                  name: str = "latest") -> DataFrame:
    """Add to each row, as a struct, the key's latest event at or before the row's time; null when there is none.

    Of events at the same time the one with the greatest ``tie`` counts.  A null key or time matches nothing.
    """
    found = F.struct(event_time, tie, *[c for c in events.columns if c not in (key, event_time, tie)])
    past = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(key, F.col(event_time).alias("_t"), found.alias("_event"))
    asked = rows.select(F.col(key), F.col(row_time).alias("_t"), F.struct("*").alias("_row"))
    both = past.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.to_date("_t"))
    so_far = (Window.partitionBy(key, "_day").orderBy("_t", F.col("_row").isNotNull(), f"_event.{tie}")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    today = both.withColumn("_today", F.last("_event", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    days = both.groupBy(key, "_day").agg(F.max("_event").alias("_event"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_event", ignorenulls=True).over(earlier).alias("_carried"))
    return today.join(carried, [key, "_day"], "left").select("_row.*", F.coalesce("_today", "_carried").alias(name))
