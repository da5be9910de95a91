"""Incremental refresh of a published table of daily means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.columns import union_all
from tilth.plans.series.selection import attach_metadata
from tilth.sources.tables import Table

_KEYS = ["valuetype_id", "site", "level", "date"]
_SCHEMA = (
    "valuetype_id bigint, site bigint, level double, n_rows bigint, n_values bigint, total double, "
    "first_refresh int, last_refresh int, previous_mean double, date date"
)
_CHECKPOINT_PREFIX = "store-"


def refresh_daily_means(store: Table, datasets: DataFrame, path: str) -> DataFrame:
    """Merge records appended to the store since the last refresh into the table at ``path``, and return it.

    Only date partitions with new records are read and overwritten. The checkpoint is a store version
    number, so it is independent of event time. It is saved as the label of the table's new version, so
    the checkpoint and the data commit atomically. A rewritten store triggers a full refresh.
    """
    table = Table(store.spark, path, _SCHEMA, by_day=True)
    labels = [
        version.label
        for version in table.versions()
        if version.label.startswith(_CHECKPOINT_PREFIX)
    ]
    checkpoint = int(labels[-1].removeprefix(_CHECKPOINT_PREFIX)) if labels else 0
    versions = store.versions()
    if new_versions := [version for version in versions if version.number > checkpoint]:
        is_append_only = all(version.mode == "added" for version in new_versions)
        latest_version = new_versions[-1].number
        records = store.read(versions=new_versions if is_append_only else versions)
        new_totals = (
            attach_metadata(
                records, datasets.dropna(subset=["valuetype_id", "site_id"])
            )
            .groupBy(*_KEYS)
            .agg(
                F.count("*").alias("n_rows"),
                F.count("value").alias("n_values"),
                F.sum("value").alias("total"),
            )
            .withColumns(
                {
                    "first_refresh": F.lit(latest_version),
                    "last_refresh": F.lit(latest_version),
                }
            )
        )
        if is_append_only:
            table.update_days(
                new_totals, _merge_daily_totals, f"{_CHECKPOINT_PREFIX}{latest_version}"
            )
        else:
            table.publish(new_totals, f"{_CHECKPOINT_PREFIX}{latest_version}")
    return table.read()


def changes_since(means: DataFrame, store_version: int) -> DataFrame:
    """Classify each daily mean as ``added``, ``revised`` or ``kept`` by the refresh after ``store_version``."""
    is_unchanged = F.col("last_refresh") <= store_version
    is_added = F.col("first_refresh") > store_version
    return means.select(
        *_KEYS,
        "n_rows",
        _mean().alias("mean"),
        F.when(is_unchanged, _mean())
        .when(~is_added, F.col("previous_mean"))
        .alias("old_mean"),
        F.when(is_unchanged, "kept")
        .when(is_added, "added")
        .otherwise("revised")
        .alias("status"),
    )


def _mean() -> Column:
    return F.try_divide("total", "n_values")


def _merge_daily_totals(published: DataFrame, news: DataFrame) -> DataFrame:
    combined = union_all([published.withColumn("previous_mean", _mean()), news])
    return combined.groupBy(*_KEYS).agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_values", "total")],
        F.min("first_refresh").alias("first_refresh"),
        F.max("last_refresh").alias("last_refresh"),
        F.max("previous_mean").alias("previous_mean"),
    )
