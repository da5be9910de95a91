"""Reprocess loaded readings after a channel map correction.

The readings table records each reading's source file, line and channel. The old and new maps are compared per logger,
and only files from loggers whose datasets changed are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.joins import join_on
from tilth.plans.loggers.convert import accepted_readings
from tilth.session import cached, cleans_up, staged
from tilth.sources import loggers
from tilth.sources.files import Files
from tilth.sources.loggers import CHANNELS
from tilth.sources.tables import Table, publish

_READINGS_SCHEMA = (
    "file_id bigint, received_at timestamp_ntz, line_no int, channel int, time timestamp_ntz, dataset_id bigint, "
    "value double"
)


def open_readings(spark: SparkSession, path: str) -> Table:
    """Open the readings table at ``path``, which includes lineage columns."""
    return Table(spark, path, _READINGS_SCHEMA)


def get_original_channel_map(channel_map: DataFrame) -> DataFrame:
    """Return the channel map before any corrections: the earliest entry for each logger and channel."""
    entries = channel_map.groupBy("datalogger", "channel_name")
    return entries.agg(
        F.min("entry_no").alias("entry_no"),
        F.min_by("dataset_id", "entry_no").alias("dataset_id"),
    )


def load_readings(
    files: Files,
    channel_map: DataFrame,
    readings_path: str,
    output: str,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Overwrite the readings table with the readings from all valid files, and read it back."""
    with accepted_readings(files, channel_map, output, channels) as readings:
        return open_readings(channel_map.sparkSession, readings_path).publish(readings)


@cleans_up
def correct_readings(
    files: Files,
    readings_path: str,
    old_map: DataFrame,
    new_map: DataFrame,
    output: str,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Update a table loaded from ``files`` with ``old_map`` to match a full reload with ``new_map``.

    Returns ``<output>/changes``: each reading that is ``moved`` to another dataset, ``added`` because its file
    became valid, or ``withdrawn`` because its file became invalid. Invalid files are listed with an unmapped channel
    in ``<output>/withdrawn_files``. All rows of the affected files are replaced, so the correction is idempotent
    and can be rerun after a complete or partial run.
    """
    remapped_loggers = staged(_find_remapped_loggers(old_map, new_map, channels))
    checked = loggers.with_verdicts(
        files.transform(join_on, remapped_loggers, ["datalogger"]), channels
    )
    # Files with an invalid header or timestamp are rejected under either map, so they need no correction.
    with cached(
        checked.filter(F.col("verdict").isin("ok", "unmapped_channel"))
    ) as affected_files:
        publish(
            loggers.rejected_files(affected_files.drop("before", "after")),
            f"{output}/withdrawn_files",
        )
        changes = publish(_classify_changes(affected_files), f"{output}/changes")
        table = open_readings(new_map.sparkSession, readings_path)
        file_ids = staged(affected_files.select("file_id"))
        if not file_ids.isEmpty():
            table.publish(
                table.read()
                .join(file_ids, "file_id", "left_anti")
                .unionByName(loggers.readings(affected_files))
            )
    return changes


def _find_remapped_loggers(
    old_map: DataFrame, new_map: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Find loggers whose ``before`` and ``after`` datasets differ. Each array is null if any channel is unmapped."""

    def null_if_incomplete(datasets_col: str) -> Column:
        return F.when(F.forall(datasets_col, F.isnotnull), F.col(datasets_col))

    old, new = (
        loggers.map_channels_to_datasets(df, channels).dropna(subset="datalogger")
        for df in (old_map, new_map)
    )
    joined = old.withColumnRenamed("datasets", "before").join(new, "datalogger", "full")
    joined = joined.withColumns(
        {
            "before": null_if_incomplete("before"),
            "after": null_if_incomplete("datasets"),
        }
    )
    return joined.filter(~F.col("before").eqNullSafe(F.col("after")))


def _classify_changes(affected_files: DataFrame) -> DataFrame:
    old_id, new_id = (
        F.try_element_at(datasets_col, "channel")
        for datasets_col in ("before", "after")
    )
    change_type = (
        F.when(old_id.isNull(), "added")
        .when(new_id.isNull(), "withdrawn")
        .otherwise("moved")
    )
    values = loggers.extract_channel_values(
        affected_files, ["file_id", "before", "after"]
    ).filter(~old_id.eqNullSafe(new_id))
    return values.withColumns(
        {"old_dataset_id": old_id, "dataset_id": new_id, "change": change_type}
    ).drop("before", "after")
