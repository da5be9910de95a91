"""Exact medians and distinct counts for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.hot import HotGroups, find_hot_groups
from tilth.operators.joins import join_on
from tilth.operators.ordered import OrderedGroups
from tilth.session import staged


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    extra_aggs: Sequence[Column] = (),
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute the ``median`` and ``n_distinct`` of ``value_column`` per group, along with ``extra_aggs``.

    Spark's built-in median holds a group's distinct values in memory, which is fastest for small
    groups. Hot groups use a histogram distributed across many tasks instead. ``df`` is read
    twice: once for sampling, and once for an aggregation that also builds the histograms.

    ``like`` is an optional proxy that is cheaper to sample than ``df``. It must have at least as
    many distinct values in every group.
    """

    def build_in_memory_aggs(values: Column) -> list[Column]:
        return [
            F.median(values).alias("median"),
            F.size(F.collect_set(values)).cast("bigint").alias("n_distinct"),
        ]

    hot_groups = find_hot_groups(
        df if like is None else like, keys, distinct=[value_column]
    )
    if hot_groups is None:
        return df.groupBy(*keys).agg(
            *extra_aggs, *build_in_memory_aggs(F.col(value_column))
        )
    flagged = join_on(
        df,
        hot_groups.hinted(hot_groups.table.withColumn("_hot", F.lit(True))),
        keys,
        "left",
    )
    # Emit each hot-group value twice: in the null bin for group aggregates, and in its own histogram bin.
    bins = F.explode_outer(
        F.when(
            F.col("_hot") & F.isnotnull(value_column),
            F.array(F.lit(None), value_column),
        )
    )
    aggregated = staged(
        flagged.withColumn("_bin", bins)
        .groupBy(*keys, "_bin")
        .agg(
            *extra_aggs,
            *build_in_memory_aggs(F.when(F.isnull("_hot"), F.col(value_column))),
            F.count("*").alias("_copies"),
        )
    )
    hot_medians = _median_from_histogram(
        aggregated.filter(F.isnotnull("_bin")).select(*keys, "_bin", "_copies"),
        keys,
        hot_groups,
    )
    return (
        join_on(
            aggregated.filter(F.isnull("_bin")),
            hot_groups.hinted(hot_medians),
            keys,
            "left",
        )
        .withColumns(
            {name: F.coalesce(f"_{name}", name) for name in ("median", "n_distinct")}
        )
        .drop("_median", "_n_distinct", "_bin", "_copies")
    )


def _median_from_histogram(
    histogram: DataFrame, keys: Sequence[str], hot_groups: HotGroups
) -> DataFrame:
    totals = histogram.groupBy(*keys).agg(
        F.sum("_copies").alias("_total"), F.count("*").alias("_n_distinct")
    )
    cumulative = OrderedGroups(histogram, keys, ["_bin"]).with_running_sum(
        histogram, "_upto", F.col("_copies")
    )
    is_median_bin = F.col("_total").between(
        2 * (F.col("_upto") - F.col("_copies")), 2 * F.col("_upto")
    )
    return (
        join_on(cumulative, hot_groups.hinted(totals), keys)
        .filter(is_median_bin)
        .groupBy(*keys, "_n_distinct")
        .agg((F.min("_bin") / 2 + F.max("_bin") / 2).alias("_median"))
    )
