"""Detection of gaps, stuck values and spikes in time-ordered sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tilth.functions.times import MICROS_PER_SECOND, micros_between
from tilth.operators.columns import computed_once
from tilth.operators.medians import aggregate_with_median
from tilth.operators.ordered import OrderedGroups
from tilth.plans.store.records import (
    apply_by_dataset_size,
    get_current_readings,
    apply_in_time_order,
    stage_ordered_readings,
)
from tilth.session import staged

# Converts a median absolute deviation to a standard deviation, assuming normally distributed values.
_MAD_TO_SIGMA = 1.4826


def find_gaps(records: DataFrame, factor: float = 3) -> DataFrame:
    """Find gaps between readings longer than ``factor`` times the dataset's median sampling interval."""

    def compute_steps(readings: DataFrame, groups: OrderedGroups) -> DataFrame:
        lagged = groups.with_neighbours(
            readings.drop("value"),
            lambda window: {"gap_start": F.lag("time").over(window)},
        )
        return lagged.withColumn("step", micros_between("gap_start", "time"))

    def process_small(subset: DataFrame) -> DataFrame:
        steps = compute_steps(
            get_current_readings(subset), OrderedGroups(None, ["dataset_id"], ["time"])
        )
        return steps.withColumn(
            "median", F.median("step").over(Window.partitionBy("dataset_id"))
        )

    def process_large(subset: DataFrame) -> DataFrame:
        steps = staged(compute_steps(*stage_ordered_readings(subset)))
        median_steps = aggregate_with_median(steps, ["dataset_id"], "step").drop(
            "n_distinct"
        )
        return steps.join(staged(median_steps), "dataset_id")

    gaps = apply_by_dataset_size(records, process_small, process_large).filter(
        F.col("step") > factor * F.col("median")
    )
    return gaps.select(
        "dataset_id",
        "gap_start",
        F.col("time").alias("gap_end"),
        (F.col("step") / MICROS_PER_SECOND).alias("gap_s"),
        (F.col("median") / MICROS_PER_SECOND).alias("usual_step_s"),
    )


def find_stuck_runs(records: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of identical current readings. Zeros are ignored, as they are valid in dry or dark conditions."""
    is_run_start = ~F.col("value").eqNullSafe(F.col("before"))

    def aggregate_runs(readings: DataFrame, groups: OrderedGroups) -> DataFrame:
        lagged = groups.with_neighbours(
            readings, lambda window: {"before": F.lag("value").over(window)}
        )
        with_run_id = groups.with_running_sum(
            lagged, "run", is_run_start.cast("bigint")
        ).filter(F.col("value") != 0)
        return with_run_id.groupBy("dataset_id", "run").agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.min("value").alias("value"),
            F.count("*").alias("n_readings"),
        )

    return (
        apply_in_time_order(records, aggregate_runs)
        .filter(F.col("n_readings") >= min_readings)
        .drop("run")
    )


def find_spikes(records: DataFrame, reach: int = 5, n_sigmas: float = 5) -> DataFrame:
    """Find spikes using a Hampel filter over a centred window with ``reach`` readings on either side.

    Distance from the window median is measured in median absolute deviations (``mad``). Readings are
    skipped if their window is incomplete (at either end of a series) or has a MAD of zero.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"at_{reach + offset}": F.lead("value", offset).over(window)
            for offset in range(-reach, reach + 1)
        }

    def compute_median(values: list[Column]) -> Column:
        return F.sort_array(F.array(*values))[reach]

    # A complete window has no nulls, and Spark sorts arrays faster when their elements are non-nullable.
    window_values = [F.zeroifnull(f"at_{index}") for index in range(2 * reach + 1)]
    median, mad = F.col("median"), F.col("mad")
    return (
        apply_in_time_order(
            records,
            lambda readings, groups: groups.with_neighbours(
                readings, build_window_columns, reach
            ),
        )
        .dropna(subset=["at_0", f"at_{2 * reach}"])
        .transform(computed_once, median=compute_median(window_values))
        .transform(
            computed_once,
            mad=compute_median([F.abs(value - median) for value in window_values]),
        )
        .filter(
            (mad > 0)
            & (F.abs(F.col("value") - median) > n_sigmas * _MAD_TO_SIGMA * mad)
        )
        .select("dataset_id", "time", "value", "median", "mad")
    )
