"""Wall-clock time expressions.

Trip timestamps are ``TIMESTAMP_NTZ`` values: local meter readings with no
zone. Every expression here works on them directly, so results never depend on
the session time zone or daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SECONDS = T.DayTimeIntervalType(T.DayTimeIntervalType.SECOND, T.DayTimeIntervalType.SECOND)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional minutes; negative when end precedes start.

    Subtracting two NTZ timestamps yields a day-time interval without any zone
    shift; recasting it to an interval of seconds and then to decimal keeps the
    microseconds exactly. Null when either end is null.
    """
    start_c = F.col(start) if isinstance(start, str) else start
    end_c = F.col(end) if isinstance(end, str) else end
    seconds = (end_c - start_c).cast(_SECONDS).cast("decimal(20,6)")
    return seconds.cast("double") / F.lit(60.0)


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from the start of 1970 to a wall-clock timestamp, every day
    having 24 hours."""
    since = (F.col(ts) if isinstance(ts, str) else ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast(_SECONDS).cast("decimal(20,6)") * 1_000_000).cast("long")


def pickup_date(ts: str | Column) -> Column:
    """The calendar date of a wall-clock timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def pickup_hour(ts: str | Column) -> Column:
    """The hour of day, 0 to 23, of a wall-clock timestamp, as smallint."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts).cast("smallint")


def iso_day_of_week(d: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7 (``weekday`` counts from 0)."""
    return (F.weekday(F.col(d) if isinstance(d, str) else d) + 1).cast("smallint")
