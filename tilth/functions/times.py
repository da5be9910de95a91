"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and
shift timestamps around daylight saving transitions, so these helpers use interval arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.values import column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

TimestampLike = str | dt.date | dt.datetime


def timestamp_lit(value: TimestampLike) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO string, a datetime, or a date (at midnight)."""
    parsed = dt.datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        raise ValueError(
            f"{value!r} has a time zone, but measurements carry wall-clock times"
        )
    return F.lit(parsed.isoformat(" ")).cast("timestamp_ntz")


def interval_lit(**components: float) -> Column:
    """Create an interval literal, for example ``interval_lit(hours=6)``."""
    return F.expr(f"INTERVAL '{dt.timedelta(**components).total_seconds():.6f}' SECOND")


def to_calendar_date(timestamp: str | Column) -> Column:
    """Return the calendar date of a timestamp."""
    return column(timestamp).cast("date")


def truncate_to_day(date_or_timestamp: str | Column) -> Column:
    """Return the timestamp at the start of the given day."""
    return to_calendar_date(date_or_timestamp).cast("timestamp_ntz")


def truncate_to_hour(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return truncate_to_day(timestamp) + F.make_dt_interval(
        hours=F.hour(column(timestamp))
    )


def micros_of_day(timestamp: str | Column) -> Column:
    """Return the microseconds since midnight."""
    return ((column(timestamp) - truncate_to_day(timestamp)) * MICROS_PER_SECOND).cast(
        "bigint"
    )


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, exact over any span of years."""
    return (
        (column(end) - column(start)).cast("decimal(20,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def micros_to_seconds(micros: str | Column) -> Column:
    """Convert non-negative microseconds to seconds, rounding down."""
    return F.call_function("div", column(micros), F.lit(MICROS_PER_SECOND))


def combine_date_and_seconds(date: str | Column, seconds: str | Column) -> Column:
    """Return the timestamp ``seconds`` after the start of ``date``."""
    return truncate_to_day(date) + F.make_dt_interval(secs=column(seconds))


def format_time_of_day(seconds: str | Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``, or return null if they are out of range."""
    seconds = column(seconds)
    formatted = (
        combine_date_and_seconds(F.lit(dt.date(2000, 1, 1)), seconds)
        .cast("string")
        .substr(12, 8)
    )
    return F.when(seconds.between(0, SECONDS_PER_DAY - 1), formatted)
