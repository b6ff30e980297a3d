"""Timestamp helpers on zone-less wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def at_hour_minute(day: Column, anchor: Column) -> Column:
    """``day`` at the hour and minute of ``anchor``; seconds and below are dropped."""
    minutes = F.hour(anchor) * 60 + F.minute(anchor)
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in whole seconds, truncated toward zero."""
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000)).cast("long")


def whole_hours_between(start: Column, end: Column) -> Column:
    """(end - start) in whole hours, truncated toward zero."""
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000)).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")
