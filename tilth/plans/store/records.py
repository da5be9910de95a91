"""Read, write and compact the record store.

The store is append-only, so a dataset and time can have duplicates and corrections. Its *current*
value is the most recently stored non-null value, with ties broken by the greatest value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.times import to_calendar_date
from tilth.operators.hot import Transform, apply_by_group_size
from tilth.operators.ordered import OrderedGroups
from tilth.session import staged
from tilth.sources.catalog import SCHEMAS
from tilth.sources.tables import Table


def open_store(spark: SparkSession, path: str) -> Table:
    """Open the store at ``path``. It is partitioned by ``date``, so date range filters prune partitions."""
    return Table(
        spark,
        path,
        f"{SCHEMAS['records']}, date date",
        by_day=True,
        sorted_by=["dataset_id"],
    )


def append_records(
    records: DataFrame, store_path: str, label: str | None = None
) -> None:
    """Append records without modifying existing ones. Repeating an append with the same label is a no-op."""
    rows = records.select(
        "dataset_id",
        "time",
        "value",
        "stored_at",
        to_calendar_date("time").alias("date"),
    )
    open_store(records.sparkSession, store_path).append(rows, label)


def replace_records(
    records: DataFrame, store_path: str, clustered: bool = False
) -> DataFrame:
    """Overwrite the store with ``records`` and read them back. Readers see the previous version until the commit.

    The output of :func:`reduce_per_reading` and :func:`compact` is ``clustered`` by time, which avoids a shuffle.
    """
    store = Table(
        records.sparkSession,
        store_path,
        by_day=True,
        sorted_by=["dataset_id"],
        clustered=clustered,
    )
    return store.publish(records.withColumn("date", to_calendar_date("time"))).drop(
        "date"
    )


def get_current_readings(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row for each dataset and time that has a current value.

    ``extra_columns`` are passed through and must be functionally dependent on the dataset and time.
    """
    latest_value = F.max(F.struct("stored_at", "value"))["value"].alias("value")
    return (
        records.filter(F.isnotnull("value"))
        .groupBy("dataset_id", "time", *extra_columns)
        .agg(latest_value)
    )


def apply_by_dataset_size(
    records: DataFrame, small: Transform, large: Transform
) -> DataFrame:
    """Transform each dataset according to its size and union the results. Task count scales with record count.

    ``small`` receives the datasets that fit in a single task, already partitioned by dataset so that
    all its steps reuse one shuffle. ``large`` receives the remaining datasets, if any, partitioned by
    dataset and time, and is responsible for distributing any further work.
    """

    def process_large(large_records: DataFrame) -> DataFrame:
        # Heavily duplicated readings are not repartitioned, so they can be partially aggregated before the shuffle.
        return large(
            apply_by_group_size(
                large_records,
                ["dataset_id", "time"],
                lambda df: df,
                lambda skewed_df: skewed_df,
            )
        )

    return apply_by_group_size(records, ["dataset_id"], small, process_large)


def reduce_per_reading(records: DataFrame, reducer: Transform) -> DataFrame:
    """Reduce the rows of each dataset and time with ``reducer``. Task count scales with record count.

    Rows are range-partitioned by time, so the result can be written by day without another shuffle.
    Heavily duplicated readings are partially aggregated before the shuffle.
    """
    return apply_by_group_size(
        records, ["time", "dataset_id"], reducer, reducer, by_range=True
    )


def apply_in_time_order(
    records: DataFrame, transform: Callable[[DataFrame, OrderedGroups], DataFrame]
) -> DataFrame:
    """Call ``transform`` with the current readings and their ordering by time within each dataset."""
    return apply_by_dataset_size(
        records,
        small=lambda df: transform(
            get_current_readings(df), OrderedGroups(None, ["dataset_id"], ["time"])
        ),
        large=lambda df: transform(*stage_ordered_readings(df)),
    )


def stage_ordered_readings(records: DataFrame) -> tuple[DataFrame, OrderedGroups]:
    """Stage the current readings of large datasets and return them with their ordering, split into slices."""
    readings = staged(get_current_readings(records))
    return readings, OrderedGroups(readings, ["dataset_id"], ["time"])


def compact(records: DataFrame) -> DataFrame:
    """Deduplicate to one row per dataset and time, holding its current value or null if it never had one.

    ``n_rows`` is the number of input rows and ``n_versions`` the number of distinct values among them.
    """
    return reduce_per_reading(records, _resolve_versions)


def _resolve_versions(records: DataFrame) -> DataFrame:
    versions = records.groupBy("dataset_id", "time", "value").agg(
        F.max("stored_at").alias("stored_at"), F.count("*").alias("copies")
    )
    current_version = F.max(F.struct(F.isnotnull("value"), "stored_at", "value"))
    return versions.groupBy("dataset_id", "time").agg(
        current_version["value"].alias("value"),
        current_version["stored_at"].alias("stored_at"),
        F.sum("copies").alias("n_rows"),
        F.count("value").alias("n_versions"),
    )
