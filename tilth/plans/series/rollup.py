"""Daily statistics per site and level."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import (
    circular_mean,
    first_non_null,
    last_non_null,
    mean_time_of_day_seconds,
)
from tilth.functions.values import finite_or_null
from tilth.operators.columns import normalise_missing
from tilth.operators.medians import aggregate_with_median

Aggregation = str | Callable[[Column], Column]

_COMBINABLE_AGGREGATIONS: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "sum": lambda value: F.coalesce(F.sum(value), F.lit(0.0)),
    "prod": lambda value: F.coalesce(F.product(value), F.lit(1.0)),
    "std": F.stddev_samp,
    "var": F.var_samp,
    "sem": lambda value: F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value))),
    "count": F.count,
    "size": lambda value: F.count("*"),
    "first": lambda value: first_non_null(value, F.struct("dataset_id", "time", value)),
    "last": lambda value: last_non_null(value, F.struct("dataset_id", "time", value)),
}
# Aggregations that need all distinct values of a group, mapped to their output columns in aggregate_with_median.
HOLISTIC_AGGREGATIONS = {"median": "median", "nunique": "n_distinct"}
AGGREGATION_NAMES = (*_COMBINABLE_AGGREGATIONS, *HOLISTIC_AGGREGATIONS)
# Aggregations with variable-width buffers. Any of them makes Spark use sort-based instead of hash aggregation.
SORT_BASED_AGGREGATIONS = ("first", "last", *HOLISTIC_AGGREGATIONS)


def daily_statistics(
    series: DataFrame,
    statistics: Mapping[str, Aggregation],
    by: Sequence[str] = ("valuetype_id",),
    *,
    divisor: Column | None = None,
    min_count: int = 0,
    holistic_where: Column | None = None,
) -> DataFrame:
    """Aggregate a series table per ``by`` group, site, level and day, in one shuffle.

    ``statistics`` maps output columns to one of ``AGGREGATION_NAMES``, or to a function from the
    value column to an aggregate expression. The result also includes ``n_rows`` and ``time_s``, the
    mean time of day of the group's records, including those with null values. Null levels form
    their own group; records with a null site are dropped.

    Values are first divided by ``divisor``. ``sum`` and ``prod`` are null for groups with fewer than
    ``min_count`` non-null values, so ``min_count=1`` avoids reporting missing rainfall as zero. If
    ``holistic_where`` is set, only matching groups retain their values for a median or distinct count.
    """
    if unknown_aggs := [
        agg
        for agg in statistics.values()
        if isinstance(agg, str) and agg not in AGGREGATION_NAMES
    ]:
        raise ValueError(
            f"Unknown aggregation {unknown_aggs[0]!r}; use one of {AGGREGATION_NAMES}"
        )
    keys = ["site", "date", *by, "level"]
    value = F.col("value")
    raw = series.filter(F.isnotnull("site"))
    converted = (
        raw
        if divisor is None
        else raw.withColumn("value", finite_or_null(value / divisor))
    )

    def build_combinable_aggregate(agg: Aggregation) -> Column:
        aggregate = _COMBINABLE_AGGREGATIONS.get(agg, agg)(value)
        return (
            F.when(F.count(value) >= min_count, aggregate)
            if min_count and agg in ("sum", "prod")
            else aggregate
        )

    agg_aliases = {
        agg: HOLISTIC_AGGREGATIONS.get(agg, f"_{index}")
        for index, agg in enumerate(statistics.values())
    }
    aggregates = [
        mean_time_of_day_seconds("time_us").alias("time_s"),
        F.count("*").alias("n_rows"),
    ]
    aggregates += [
        build_combinable_aggregate(agg).alias(name)
        for agg, name in agg_aliases.items()
        if agg not in HOLISTIC_AGGREGATIONS
    ]
    if agg_aliases.keys() & HOLISTIC_AGGREGATIONS.keys():
        needs_holistic = F.lit(True) if holistic_where is None else holistic_where
        median_input = converted.withColumn("ranked", F.when(needs_holistic, value))
        raw_median_input = raw.filter(needs_holistic).withColumn("ranked", value)
        daily_stats = aggregate_with_median(
            median_input, keys, "ranked", aggregates, like=raw_median_input
        )
    else:
        daily_stats = converted.groupBy(*keys).agg(*aggregates)
    output_cols = [
        F.col(agg_aliases[agg]).alias(name) for name, agg in statistics.items()
    ]
    return normalise_missing(
        daily_stats.select(
            *by, "site", "level", "date", "time_s", "n_rows", *output_cols
        )
    )


def daily_directions(series: DataFrame) -> DataFrame:
    """Compute the daily circular mean of compass readings, so 350 and 10 degrees average to north, not south."""

    def valid_direction_or_null(degrees: Column) -> Column:
        return F.when(degrees.between(0, 360), degrees)

    statistics = {
        "n_values": lambda v: F.count(valid_direction_or_null(v)),
        "mean": lambda v: circular_mean(valid_direction_or_null(v)),
    }
    return daily_statistics(series, statistics, by=()).select(
        "site", "level", "date", "n_values", "mean.*"
    )
