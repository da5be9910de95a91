"""Skew detection: find hot groups that are too large for one task, so they can be processed separately.

Group sizes are estimated from a small sample. The estimate only selects the execution strategy for a
group and does not affect the results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.joins import join_on
from tilth.session import cached, staged

SLICE_ROWS_SETTING = "spark.tilth.sliceRows"
DEFAULT_SLICE_ROWS = 200_000
TASK_ROWS_SETTING = "spark.tilth.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
# Maximum number of hot keys or slice boundaries to broadcast. Larger sets are staged and use a shuffle join.
MAX_BROADCAST_ROWS = 65_536
# Average number of sampled rows per slice.
SAMPLES_PER_SLICE = 16
_BYTES_PER_FIELD = 8

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotGroups:
    """The keys and estimated ``_size`` of all hot groups. ``few`` is true if they fit the broadcast limit."""

    sized: DataFrame
    few: bool

    @property
    def table(self) -> DataFrame:
        """The hot keys, without their size estimates."""
        return self.sized.drop("_size")

    def hinted(self, per_group: DataFrame) -> DataFrame:
        """Add a broadcast hint if ``few`` is true. Expects at most one narrow row per hot group."""
        return F.broadcast(per_group) if self.few else per_group

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return join_on(rows, self.hinted(self.table), self.table.columns, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return join_on(rows, self.hinted(self.table), self.table.columns, "left_anti")


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], distinct: Sequence[str] = ()
) -> HotGroups | None:
    """Return the groups whose estimated row count (or ``distinct`` count) exceeds the slice size, or ``None``."""
    return _select_hot_groups(_estimate_group_sizes(rows, keys, distinct))


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    by_range: bool = False,
) -> DataFrame:
    """Apply ``small`` to groups that fit in a slice and ``large`` to the rest, then union the results.

    The input to ``small`` is hash-partitioned by key (range-partitioned if ``by_range``), with about
    ``TASK_ROWS_SETTING`` rows per task. Otherwise Spark would sort or hash a whole file split first, and then
    size partitions by compressed bytes, up to a fixed partition count. With narrow, highly compressible
    rows, either step can use gigabytes in a single task.
    """
    spark = rows.sparkSession
    with cached(_estimate_group_sizes(rows, keys)) as sizes:
        n_rows, any_hot = sizes.agg(
            F.zeroifnull(F.sum("_size")), F.bool_or(_is_hot(spark))
        ).first()
        hot_groups = _select_hot_groups(sizes) if any_hot else None
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    # If the data fits in a single task, let adaptive query execution choose the partition count.
    partition_args = (
        [max(n_tasks, spark.sparkContext.defaultParallelism), *keys]
        if n_tasks > 1
        else keys
    )
    small_df = rows if hot_groups is None else hot_groups.outside(rows)
    result = small(
        small_df.repartitionByRange(*partition_args)
        if by_range
        else small_df.repartition(*partition_args)
    )
    return (
        result
        if hot_groups is None
        else result.unionByName(large(hot_groups.inside(rows)))
    )


def _estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], distinct: Sequence[str] = ()
) -> DataFrame:
    interval = get_sampling_interval(rows.sparkSession)
    sample = (
        sample_distinct_values(rows, keys, distinct, interval)
        if distinct
        else rows.select(*keys).sample(1 / interval, seed=0)
    )
    return sample.groupBy(*keys).agg((F.count("*") * interval).alias("_size"))


def _is_hot(spark: SparkSession) -> Column:
    return F.col("_size") > SAMPLES_PER_SLICE * get_sampling_interval(spark)


def _select_hot_groups(sizes: DataFrame) -> HotGroups | None:
    with cached(sizes.filter(_is_hot(sizes.sparkSession))) as hot_sizes:
        collected = hot_sizes.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        if collected.num_rows > MAX_BROADCAST_ROWS:
            return HotGroups(staged(hot_sizes), few=False)
    return (
        HotGroups(sizes.sparkSession.createDataFrame(collected, sizes.schema), few=True)
        if collected.num_rows
        else None
    )


def get_sampling_interval(spark: SparkSession) -> int:
    """Return the sampling interval for the session's configured slice size."""
    return max(
        1,
        int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        // SAMPLES_PER_SLICE,
    )


def sample_distinct_values(
    rows: DataFrame, keys: Sequence[str], values: Sequence[str], interval: int | Column
) -> DataFrame:
    """Sample each group's distinct values at a rate of about ``1 / interval``.

    Unlike ``DataFrame.sample``, a hash filter is pushed down through joins and aggregations to the scan.
    """
    return (
        rows.filter(F.xxhash64(*values) % interval == 0)
        .select(*keys, *values)
        .distinct()
    )


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join facts to a dimension with unique keys and fixed-width columns, minimising the shuffle.

    Spark estimates a filtered table's size from its files, so it would shuffle all facts to join only a few
    rows. Instead, count the dimension and broadcast it if it fits the session's threshold. Above the
    threshold, adaptive query execution splits skewed shuffle partitions. The facts are read once in either case.
    """
    size_bytes = dimension.count() * (len(dimension.columns) + 1) * _BYTES_PER_FIELD
    return facts.join(
        (
            F.broadcast(dimension)
            if size_bytes <= _broadcast_threshold(facts.sparkSession)
            else dimension
        ),
        key,
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
