"""Time-weighted means and resampling, based on the intervals between consecutive readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.times import (
    MICROS_PER_SECOND,
    to_calendar_date,
    micros_between,
    micros_of_day,
    truncate_to_day,
)
from tilth.operators.columns import computed_once
from tilth.operators.ordered import OrderedGroups
from tilth.plans.store.records import apply_in_time_order

_MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _with_intervals(readings: DataFrame, order: OrderedGroups) -> DataFrame:
    """Add ``next_value`` and the ``start`` and ``end`` of the interval to the next reading.

    Both bounds are in microseconds since midnight on the current reading's day.
    """
    with_next = order.with_neighbours(
        readings,
        lambda window: {
            f"next_{name}": F.lead(name).over(window) for name in ("time", "value")
        },
    )
    start = micros_of_day("time")
    return computed_once(
        with_next, start=start, end=start + micros_between("time", "next_time")
    )


def _explode_inclusive_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if the range is empty."""
    return F.explode(
        F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))
    )


def time_weighted_means(records: DataFrame, max_hold_hours: float = 6) -> DataFrame:
    """Compute time-weighted daily means, which avoid bias from bursts and gaps in sampling.

    Each reading is weighted by the time until the next one, capped at ``max_hold_hours``. The last
    reading has zero weight. ``covered_s`` is the number of seconds of the day that the mean covers.
    """
    start = F.col("start")
    day_offset = F.col("days_later")
    duration_us = F.col("micros")
    capped_end = F.least(
        F.coalesce("end", start), start + round(max_hold_hours * _MICROS_PER_HOUR)
    )
    day_overlap_us = F.least(
        capped_end, (day_offset + 1) * _MICROS_PER_DAY
    ) - F.greatest(start, day_offset * _MICROS_PER_DAY)

    def compute_weighted_means(readings: DataFrame, order: OrderedGroups) -> DataFrame:
        segments = _with_intervals(readings, order).withColumn(
            "days_later",
            _explode_inclusive_range(F.lit(0), F.floor(capped_end / _MICROS_PER_DAY)),
        )
        segments = segments.withColumn("micros", day_overlap_us).filter(duration_us > 0)
        return segments.groupBy(
            "dataset_id", F.date_add(to_calendar_date("time"), day_offset).alias("date")
        ).agg(
            (F.sum(duration_us) / MICROS_PER_SECOND).alias("covered_s"),
            (F.sum(F.col("value") * duration_us) / F.sum(duration_us)).alias("mean"),
        )

    return apply_in_time_order(records, compute_weighted_means)


def resample_hourly(records: DataFrame, max_gap_hours: float = 6) -> DataFrame:
    """Resample each series on the hour, interpolating linearly across gaps of at most ``max_gap_hours``."""
    start = F.col("start")
    end = F.col("end")
    value = F.col("value")
    # A reading covers [start, end) if the next one is within the maximum gap, otherwise only its own timestamp.
    coverage_end = F.when(
        end - start <= round(max_gap_hours * _MICROS_PER_HOUR), end - 1
    ).otherwise(start)
    hours = _explode_inclusive_range(
        F.ceil(start / _MICROS_PER_HOUR), F.floor(coverage_end / _MICROS_PER_HOUR)
    )
    elapsed = F.col("hour") * _MICROS_PER_HOUR - start
    interpolated_value = value + (F.col("next_value") - value) * (
        elapsed / (end - start)
    )
    return (
        apply_in_time_order(records, _with_intervals)
        .withColumn("hour", hours)
        .select(
            "dataset_id",
            (truncate_to_day("time") + F.make_dt_interval(hours="hour")).alias("time"),
            F.when(elapsed > 0, interpolated_value).otherwise(value).alias("value"),
            (elapsed > 0).alias("interpolated"),
        )
    )
