"""Epoch-millisecond conversion and calendar parts, independent of the session
time zone: everything is computed on ``timestamp_ntz`` values that hold UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_floor(ms: Column | str) -> Column:
    """floor(ms / 1000) in exact integer arithmetic (also for negative ms)."""
    ms = _col(ms).cast("bigint")
    return (ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """UTC timestamp (``timestamp_ntz``) of the whole second of an epoch-ms
    value; the milliseconds are dropped, null stays null."""
    secs = epoch_seconds_floor(ms).cast("bigint")
    return F.timestamp_add("SECOND", secs, F.expr(_EPOCH_NTZ))


def epoch_millis_floor_to_timestamp(ms: Column | str, unit_ms: int) -> Column:
    """UTC timestamp (``timestamp_ntz``) of an epoch-ms value truncated to a
    whole multiple of ``unit_ms`` (3600000 for the hour), by integer
    arithmetic on the epoch value, so no session time zone is involved."""
    ms = _col(ms).cast("bigint")
    return epoch_millis_to_timestamp(ms - F.pmod(ms, F.lit(unit_ms)))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date (a pure date operation)."""
    return F.trunc(_col(day), "week")


def epoch_millis_to_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms value."""
    return F.to_date(epoch_millis_to_timestamp(ms))


def calendar_parts(ts: Column | str, text_month_weekday: bool = False) -> list[Column]:
    """hour, day, week (ISO-8601), month, year and weekday (Sunday = 0) of a
    ``timestamp_ntz``. With ``text_month_weekday`` month and weekday are
    digit strings, as the hourly star stores them."""
    ts = _col(ts)
    month = F.month(ts)
    weekday = F.dayofweek(ts) - 1
    if text_month_weekday:
        month = month.cast("string")
        weekday = weekday.cast("string")
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        month.alias("month"),
        F.year(ts).alias("year"),
        weekday.alias("weekday"),
    ]
