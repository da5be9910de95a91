"""Select time series from the store.

A *series table* contains records joined with their dataset metadata: ``dataset_id``, ``time``,
``value`` and ``stored_at``, plus ``valuetype_id``, ``site``, ``level``, ``date`` and ``time_us``
(microseconds since midnight).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.times import (
    to_calendar_date,
    interval_lit,
    micros_of_day,
    truncate_to_day,
    timestamp_lit,
)
from tilth.operators.hot import join_dimension
from tilth.session import staged

Day = str | dt.date


@dataclass(frozen=True)
class Selection:
    """Filter criteria for records. Fields left as ``None`` are ignored.

    The date range includes both ``first_day`` and ``last_day`` in full. With ``last_dataset_only``,
    each site and value type keeps only the highest-ID dataset that has records in that range.
    """

    valuetype: int | None = None
    site: int | None = None
    project: int | None = None
    first_day: Day | None = None
    last_day: Day | None = None
    last_dataset_only: bool = False


SELECT_ALL = Selection()


def select_datasets(datasets: DataFrame, selection: Selection) -> DataFrame:
    """Filter datasets by value type, site and project."""
    filters = {
        "valuetype_id": selection.valuetype,
        "site_id": selection.site,
        "project_id": selection.project,
    }
    for name, value in filters.items():
        if value is not None:
            datasets = datasets.filter(F.col(name) == value)
    return datasets


def select_days(
    records: DataFrame, first_day: Day | None, last_day: Day | None
) -> DataFrame:
    """Filter records to an inclusive date range, pruning partitions if the store is partitioned by ``date``."""
    time_cols = [F.col(name) for name in ("time", "date") if name in records.columns]
    for time_col in time_cols:
        if first_day is not None:
            records = records.filter(
                time_col >= truncate_to_day(timestamp_lit(first_day))
            )
        if last_day is not None:
            records = records.filter(
                time_col
                < truncate_to_day(timestamp_lit(last_day)) + interval_lit(days=1)
            )
    return records


def attach_metadata(records: DataFrame, datasets: DataFrame) -> DataFrame:
    """Join records with dataset metadata to build a series table, dropping records of unknown datasets."""
    metadata = datasets.select(
        "dataset_id", "valuetype_id", F.col("site_id").alias("site"), "level"
    )
    series = join_dimension(records, metadata, "dataset_id")
    return series.withColumns(
        {"date": to_calendar_date("time"), "time_us": micros_of_day("time")}
    )


def select_series(
    records: DataFrame, datasets: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the series table for a selection, preserving null values and duplicate records."""
    records = select_days(records, selection.first_day, selection.last_day)
    datasets = select_datasets(datasets, selection)
    if selection.last_dataset_only:
        datasets = staged(
            datasets.join(
                records.select("dataset_id").distinct(), "dataset_id", "left_semi"
            )
            .dropna(subset=["site_id", "valuetype_id"])
            .groupBy("site_id", "valuetype_id")
            .agg(
                F.max_by("level", "dataset_id").alias("level"),
                F.max("dataset_id").alias("dataset_id"),
            )
        )
    return attach_metadata(records, datasets)
