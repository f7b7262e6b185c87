"""Date and timestamp arithmetic in UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
_MICROSECOND = timedelta(microseconds=1)


def _periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    return F.floor(F.unix_seconds(timestamp) / period.total_seconds())


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(_periods_since_epoch(timestamp, DAY).cast("int"))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its ``period``, such as the UTC hour."""
    return F.timestamp_seconds(
        _periods_since_epoch(timestamp, period) * int(period.total_seconds())
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. A day is always 24 hours, even across DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // _MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.unix_seconds(F.timestamp_micros(micros))
