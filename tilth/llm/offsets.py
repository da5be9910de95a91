"""Distributed prefix sums and row numbering, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.operators.joins import join_on
from tilth.session import staged


def with_offset(
    df: DataFrame, order_by: Sequence[Column | str], size: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of ``size``, in ascending ``order_by`` order.

    Rows are range-partitioned roughly evenly, even with skewed keys. Each partition is summed by one task,
    and only the per-partition totals are moved to a single partition. ``df`` is read twice.
    """
    # Break ties by input partition id so that heavily duplicated keys spread across several ranges.
    sort_key = F.struct(*order_by, F.spark_partition_id())
    partitioned = staged(
        df.select(
            F.struct("*").alias("row"),
            sort_key.alias("place"),
            size.cast("long").alias("size"),
        )
        .repartitionByRange("place")
        .withColumn("range", F.spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    partition_offset = F.sum("size").over(
        Window.orderBy("range").rowsBetween(*preceding_frame)
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("range").orderBy("place").rowsBetween(*preceding_frame)
    )
    partition_totals = partitioned.groupBy("range").agg(F.sum("size").alias("size"))
    partition_starts = partition_totals.select(
        "range", F.zeroifnull(partition_offset).alias("start")
    )
    return staged(
        partitioned.withColumn("within", F.zeroifnull(local_offset))
        .join(F.broadcast(partition_starts), "range")
        .select("row.*", (F.col("start") + F.col("within")).alias(output_col))
    )


def with_group_rank(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the zero-based row number within ``group_col``, in ascending ``order_by`` order.

    Large groups span many range partitions, and only their per-partition counts are combined. ``df`` is read twice.
    """
    sort_key = F.struct(group_col, *order_by, F.spark_partition_id())
    partitioned = staged(
        df.select(
            F.struct("*").alias("row"),
            F.col(group_col).alias("group"),
            sort_key.alias("place"),
        )
        .repartitionByRange("place")
        .sortWithinPartitions("place")
        .select(
            "row",
            "group",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_stats = partitioned.groupBy("group", "range").agg(
        F.count("*").alias("size"), F.min("serial").alias("first")
    )
    offsets = range_stats.select(
        "group",
        "range",
        (F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first")).alias(
            "shift"
        ),
    )
    joined = join_on(partitioned, staged(offsets), ["group", "range"])
    return joined.select("row.*", (F.col("serial") + F.col("shift")).alias(output_col))
