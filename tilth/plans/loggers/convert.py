"""Convert logger downloads to records.

``files`` is either the inbox from :func:`tilth.sources.loggers.list_logger_folder` or a table of file contents.
Every job accepts or rejects each file as a whole, and lists rejected files in the table ``<output>/rejected_files``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import last_non_null
from tilth.functions.times import TimestampLike, timestamp_lit
from tilth.operators.columns import union_all
from tilth.plans.store.records import (
    append_records,
    reduce_per_reading,
    replace_records,
)
from tilth.session import cached, cleans_up, staged
from tilth.sources import loggers
from tilth.sources.files import Files
from tilth.sources.loggers import CHANNELS, TIME_COLUMN
from tilth.sources.tables import CsvTable, Table, publish

STANDARD_COLUMNS = {
    "record_no": ("RECORD", "integer"),
    "battery": ("BattV_Min", "number"),
    "box_temp": ("BoxTemp_Avg", "number"),
    **{f"ch{number}": (name, "number") for number, name in enumerate(CHANNELS, 1)},
}


@contextmanager
def accepted_readings(
    files: Files,
    channel_map: DataFrame,
    output: str,
    channels: Sequence[str] = CHANNELS,
) -> Iterator[DataFrame]:
    """Publish the list of rejected files and yield the readings from valid files. Each file is parsed once."""
    with _stage_checked_files(
        loggers.validate_files(files, channel_map, channels), output
    ) as accepted:
        yield loggers.readings(accepted)


@contextmanager
def _stage_checked_files(checked: DataFrame, output: str) -> Iterator[DataFrame]:
    """Cache validated files for reuse across outputs, publish the rejected ones and yield the valid ones."""
    with cached(checked):
        publish(loggers.rejected_files(checked), f"{output}/rejected_files")
        yield checked.filter(F.col("verdict") == "ok")


def convert_folder(
    folder: str,
    channel_map: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    output: str,
    *,
    register: DataFrame | None = None,
    datalogger: str | None = None,
    channels: Sequence[str] = CHANNELS,
) -> DataFrame:
    """Write the readings from ``start`` to ``end`` as CSV to ``<output>/records``, and read them back.

    Both bounds are inclusive, and a date without a time is treated as midnight. The columns are ``time``,
    ``dataset_id`` and ``value``; each download's rows are ordered by channel, then by line.

    Every file is validated in full, but the task that reads it retains only its validation result and in-range lines.
    """
    spark = channel_map.sparkSession
    inbox = loggers.list_logger_folder(spark, folder, register, datalogger)
    checked = loggers.validate_files(inbox, channel_map, channels)
    with _stage_checked_files(
        loggers.filter_lines_by_time(checked, timestamp_lit(start), timestamp_lit(end)),
        output,
    ) as accepted:
        records = loggers.readings(accepted).sortWithinPartitions(
            "file_id", "channel", "line_no"
        )
        return CsvTable(spark, f"{output}/records").publish(
            records.select("time", "dataset_id", "value")
        )


@cleans_up
def load_new_files(
    files: Files,
    channel_map: DataFrame,
    store_path: str,
    output: str,
    channels: Sequence[str] = CHANNELS,
) -> None:
    """Incrementally append readings to the store from files that have not been loaded yet.

    Each load first records its files in the ledger at ``<store_path>/loaded_files``, then appends under a unique
    label. A ledger entry is committed only once the store has that label, so an interruption never loses or
    duplicates a file. Rejected files are retried by the next load, and already loaded inbox files are not opened.
    """
    spark = channel_map.sparkSession
    ledger = Table(spark, f"{store_path}/loaded_files", "file_id bigint")
    committed_labels = {
        version.label for version in Table(spark, store_path).versions()
    }
    loaded_ids = ledger.read(
        versions=[
            entry for entry in ledger.versions() if entry.label in committed_labels
        ]
    )
    # There are usually few new files, so an inner join can broadcast their IDs regardless of the ledger's size.
    if loaded_ids.inputFiles():
        files = files.transform(
            lambda df: df.join(
                staged(df.select("file_id").subtract(loaded_ids)), "file_id"
            )
        )
    with _stage_checked_files(
        loggers.validate_files(files, channel_map, channels), output
    ) as accepted:
        if not accepted.isEmpty():
            label = f"load-{uuid.uuid4().hex}"
            ledger.append(accepted.select("file_id"), label)
            append_records(
                loggers.readings(accepted).withColumnRenamed(
                    "received_at", "stored_at"
                ),
                store_path,
                label,
            )


def _latest_download_value() -> Column:
    return last_non_null(
        "value", F.struct("received_at", "file_id", "line_no", "channel")
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by dataset and time, keeping the most recently downloaded non-null value, if any."""
    return readings.groupBy("dataset_id", "time").agg(
        _latest_download_value().alias("value")
    )


def merge_readings(
    records: DataFrame, readings: DataFrame, store_path: str
) -> DataFrame:
    """Upsert readings into records by dataset and time, publish the result as the store, and read it back.

    ``action`` indicates whether a row was ``inserted``, ``updated`` or left ``unchanged``. Both sides
    are deduplicated and matched in a single aggregation instead of two aggregations and a join, and its
    shuffle is reused to write the store partitioned by day.
    """

    def aggregate_latest_values(df: DataFrame) -> DataFrame:
        return df.groupBy("dataset_id", "time").agg(
            last_non_null("stored", F.struct("stored_at", "stored")).alias("stored"),
            _latest_download_value().alias("incoming"),
            F.max("stored_at").alias("stored_at"),
            F.max("received_at").alias("received_at"),
        )

    combined = union_all(
        [
            records.select(
                "dataset_id", "time", "stored_at", F.col("value").alias("stored")
            ),
            readings,
        ]
    )
    matched = reduce_per_reading(combined, aggregate_latest_values)
    value = F.coalesce("incoming", "stored")
    action = F.when(F.isnull("stored_at"), "inserted").when(
        value.eqNullSafe(F.col("stored")), "unchanged"
    )
    merged = matched.select(
        "dataset_id",
        "time",
        value.alias("value"),
        F.greatest("stored_at", "received_at").alias("stored_at"),
        action.otherwise("updated").alias("action"),
    )
    return replace_records(merged, store_path, clustered=True)


@cleans_up
def wide_table(
    files: Files, output: str, columns: Mapping[str, tuple[str, str]] = STANDARD_COLUMNS
) -> DataFrame:
    """Publish all files as one typed table at ``<output>/lines``. Requires valid timestamps but no channel map.

    Lines are written directly to the table, so nothing is cached regardless of inbox size. Only files whose
    ``file_id`` is missing from the table are parsed again, to distinguish rejected files from those with no data.
    """
    has_time = F.coalesce(F.array_contains("names", TIME_COLUMN), F.lit(False))
    reason = F.when(~has_time, "bad_header").when(
        F.isnotnull("first_bad_line"), "bad_time"
    )
    accepted = loggers.split_files(files).filter(reason.isNull())
    lines = publish(
        loggers.parse_wide_rows(accepted, columns, ["file_id"]), f"{output}/lines"
    )
    remaining_files = loggers.split_files(
        files.transform(_exclude_processed_files, lines.select("file_id").dropna())
    )
    rejected = remaining_files.withColumn("reason", reason).filter(
        F.isnotnull("reason")
    )
    publish(rejected.drop("names", *loggers.LINE_COLUMNS), f"{output}/rejected_files")
    return lines


def _exclude_processed_files(files: DataFrame, done: DataFrame) -> DataFrame:
    """Return files whose ID is not in ``done``. There are usually few, so an inner join can broadcast their IDs."""
    remaining_ids = staged(files.select("file_id").subtract(done).toDF("_left"))
    return files.join(remaining_ids, F.col("file_id").eqNullSafe(F.col("_left"))).drop(
        "_left"
    )
