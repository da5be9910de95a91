"""Aggregate functions with fixed-size state, which Spark partially aggregates before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.times import MICROS_PER_SECOND, micros_to_seconds
from tilth.functions.values import column


def first_non_null(value: str | Column, order_by: str | Column) -> Column:
    """Return the first non-null value, ordered by ``order_by``."""
    value = column(value)
    return F.min_by(value, F.when(value.isNotNull(), column(order_by)))


def last_non_null(value: str | Column, order_by: str | Column) -> Column:
    """Return the last non-null value, ordered by ``order_by``."""
    value = column(value)
    return F.max_by(value, F.when(value.isNotNull(), column(order_by)))


def mean_time_of_day_seconds(micros: str | Column) -> Column:
    """Average times of day given in microseconds and return seconds, rounded down.

    Whole and fractional seconds are summed separately. This keeps the result exact, which
    matters because it is used as a merge key, and avoids overflow for any realistic group size.
    """
    micros = column(micros)
    total_seconds = F.sum(micros_to_seconds(micros)) + micros_to_seconds(
        F.sum(micros % MICROS_PER_SECOND)
    )
    return F.call_function("div", total_seconds, F.nullifzero(F.count(micros))).cast(
        "int"
    )


def circular_mean(degrees: Column) -> Column:
    """Return the circular mean of compass directions as a struct of ``direction`` and ``steadiness``.

    Steadiness is the mean resultant length of the unit vectors. At 0 the directions cancel out
    and ``direction`` is null.
    """
    east = F.avg(F.sin(F.radians(degrees)))
    north = F.avg(F.cos(F.radians(degrees)))
    steadiness = F.round(F.hypot(east, north), 6)
    direction = F.round(F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0)), 3) % 360
    return F.struct(
        F.when(steadiness > 0, direction).alias("direction"),
        steadiness.alias("steadiness"),
    )
