"""Time expressions on wall-clock (zone-less) timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons never pass through a session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def month_of(ts: Column) -> Column:
    """First day of the calendar month of a timestamp; null stays null."""
    return F.trunc(F.to_date(ts), "month")


def week_of(ts: Column) -> Column:
    """The Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(ts), "week")


def event_time(sent_at: Column, created_at: Column) -> Column:
    """Sent time, else stored time."""
    return F.coalesce(sent_at, created_at)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with the fraction kept, as an exact decimal."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return micros.cast("decimal(38,6)") / F.lit(1_000_000).cast("decimal(38,6)")
