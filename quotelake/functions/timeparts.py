"""UTC calendar parts of timestamps. The session zone is pinned to UTC (quotelake.session.prepare)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.hour(ts).cast("bigint")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. Wednesday."""
    return F.date_format(ts, "EEEE")


def compact_second(ts: Column) -> Column:
    """yyyyMMddHHmmss of a UTC instant."""
    return F.date_format(ts, "yyyyMMddHHmmss")


def iso_micros(ts: Column) -> Column:
    """ISO-8601 text with microseconds and no zone, e.g. 2026-03-05T14:34:20.126000."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (double) to a timestamp, rounded to the nearest microsecond."""
    return F.timestamp_micros(F.round(seconds.cast("double") * F.lit(1_000_000.0)).cast("bigint"))
