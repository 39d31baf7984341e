"""Parsing log time text into UTC timestamps, and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for log times; the value itself is checked by the parser,
# so impossible dates such as Feb 30 become NULL.
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MILLIS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
EPOCH_MILLIS_PATTERN = r"^[0-9]{13}$"


def parse_log_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with optional '.SSS', read in UTC; else NULL."""
    return (F.when(text.rlike(SECONDS_PATTERN),
                   F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(text.rlike(MILLIS_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))))


def parse_millis_time(text: Column) -> Column:
    """Only 'yyyy-MM-dd HH:mm:ss.SSS', read in UTC; else NULL."""
    return F.when(text.rlike(MILLIS_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))


def parse_mixed_time(text: Column) -> Column:
    """Log time text or 13-digit epoch milliseconds; anything else NULL."""
    return F.coalesce(parse_log_time(text),
                      F.when(text.rlike(EPOCH_MILLIS_PATTERN),
                             F.timestamp_millis(text.cast("bigint"))))


def window_start(ts: Column, minutes: int) -> Column:
    """Start of the tumbling window of ``minutes`` holding ``ts`` (aligned to 00:00 UTC)."""
    return F.window(ts, f"{minutes} minutes").start


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
