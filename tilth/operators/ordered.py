"""Window functions over groups of any size.

A standard window processes each group in one task, and one high-frequency sensor can account for a
third of the store. :class:`OrderedGroups` detects such hot groups from a small sample, splits each into
slices of consecutive rows, evaluates the window per slice and corrects the few rows near slice
boundaries. The sample only determines the boundaries; results are always exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tilth.operators import hot
from tilth.operators.columns import computed_once
from tilth.operators.joins import join_on
from tilth.session import checkpoint_dataframe, create_literal_dataframe, staged

# A group's boundaries are stored in one array, so the slice count is capped. Larger groups get larger slices.
SLICES_PER_GROUP = 65_536


class OrderedGroups:
    """Skew-tolerant windows over groups sorted by ascending ``order``, which must be unique within a group.

    ``like`` is sampled once, on construction. It may be any table whose keys and order values
    approximate those of the tables processed later, such as the raw input they derive from.
    Pass ``None`` if the groups are already known to be small.
    """

    def __init__(
        self, like: DataFrame | None, keys: Sequence[str], order: Sequence[str]
    ):
        self._keys, self._order = list(keys), list(order)
        self._whole = Window.partitionBy(*keys).orderBy(*order)
        self._slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
        self._cuts: DataFrame | None = None
        self._most_cuts = self._all_cuts = 0
        if like is not None and (hot_groups := hot.find_hot_groups(like, keys, order)):
            self._choose_cuts(like, hot_groups)

    def with_neighbours(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        reach: int = 1,
    ) -> DataFrame:
        """Add new window columns that look at most ``reach`` rows back or ahead."""
        if self._cuts is None:
            return rows.withColumns(build_columns(self._whole))

        def is_near_boundary(distance: int) -> Column:
            before = F.lag("_slice", distance)
            after = F.lead("_slice", distance)
            return F.col("_hot") & (
                before.over(self._slice).isNull() | after.over(self._slice).isNull()
            )

        flagged = self._sliced(rows).withColumns(
            {"_rim": is_near_boundary(reach), "_seam": is_near_boundary(2 * reach)}
        )
        interior_rows = flagged.withColumns(build_columns(self._slice)).filter(
            ~F.col("_rim")
        )
        boundary_rows = (
            flagged.filter("_seam")
            .withColumns(build_columns(self._whole))
            .filter("_rim")
        )
        return interior_rows.unionByName(boundary_rows).drop(
            "_slice", "_hot", "_rim", "_seam"
        )

    def with_running_sum(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of ``value``, including the current row. ``value`` must be non-null."""
        return self._with_running(
            rows,
            name,
            value,
            F.sum,
            lambda slice_sum, carry: slice_sum + F.zeroifnull(carry),
        )

    def with_running_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._with_running(rows, name, value, F.max, F.greatest)

    def _with_running(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        running_frame = (Window.unboundedPreceding, Window.currentRow)
        if self._cuts is None:
            return rows.withColumn(
                name, aggregate(value).over(self._whole.rowsBetween(*running_frame))
            )
        sliced = self._sliced(rows)
        prior_slices = (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            sliced.filter("_hot")
            .groupBy(*self._keys, "_slice")
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(F.col("_carried")).over(prior_slices))
        )
        partial_aggs = sliced.withColumn(
            name, aggregate(value).over(self._slice.rowsBetween(*running_frame))
        )
        return (
            join_on(
                partial_aggs, self._hinted(prefix_aggs), [*self._keys, "_slice"], "left"
            )
            .withColumn(name, combine(F.col(name), F.col("_carried")))
            .drop("_slice", "_hot", "_carried")
        )

    def _choose_cuts(self, rows: DataFrame, hot_groups: hot.HotGroups) -> None:
        min_interval = F.ceil(
            F.col("_size") / (SLICES_PER_GROUP * hot.SAMPLES_PER_SLICE)
        )
        interval = F.greatest(
            F.lit(hot.get_sampling_interval(rows.sparkSession)), min_interval
        )
        boundaries = staged(
            hot.sample_distinct_values(
                join_on(rows, hot_groups.hinted(hot_groups.sized), self._keys),
                self._keys,
                self._order,
                interval,
            )
            .withColumn("_mark", F.row_number().over(self._whole))
            .filter(F.col("_mark") % hot.SAMPLES_PER_SLICE == 0)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_list(F.struct(*self._order))).alias("_cuts"))
        )
        max_per_group, total = boundaries.agg(
            F.max(F.size("_cuts")), F.sum(F.size("_cuts"))
        ).first()
        if total:
            self._cuts, self._most_cuts, self._all_cuts = (
                boundaries,
                max_per_group,
                total,
            )

    def _hinted(self, per_slice: DataFrame) -> DataFrame:
        return (
            F.broadcast(per_slice)
            if self._all_cuts <= hot.MAX_BROADCAST_ROWS
            else per_slice
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its group's boundaries, one projection per step."""
        rows = join_on(rows, self._hinted(self._cuts), self._keys, "left")
        rows = rows.withColumns(
            {"_hot": F.col("_cuts").isNotNull(), "_passed": F.lit(0)}
        )
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = F.col("_passed") + (1 << power)
            reaches_boundary = F.get("_cuts", candidate - 1) <= F.struct(*self._order)
            rows = rows.withColumn(
                "_passed",
                F.when(reaches_boundary, candidate).otherwise(F.col("_passed")),
            )
        # Spark traces join keys back through plain projections, which would triple the expression size at each step.
        return computed_once(rows.drop("_cuts"), _slice=F.col("_passed")).drop(
            "_passed"
        )


def sorted_with_position(
    rows: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Sort globally and add a 1-based row number without moving all rows to a single partition."""
    sorted_df = checkpoint_dataframe(
        # Break ties by source partition so that large runs of equal rows span several range partitions.
        rows.withColumn("_source", F.spark_partition_id())
        .orderBy(*order, "_source")
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = itertools.accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    offsets_df = F.broadcast(
        create_literal_dataframe(rows.sparkSession, offsets, "_part int, _shift bigint")
    )
    return (
        sorted_df.join(offsets_df, "_part")
        .select((F.col("_serial") + F.col("_shift")).alias(name), "*")
        .drop("_source", "_part", "_serial", "_shift")
    )
