"""Data quality checks to run on downloads and the channel map before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.joins import join_on, lookup
from tilth.operators.ordered import OrderedGroups
from tilth.session import staged
from tilth.sources.loggers import CHANNELS, validate_files, split_files, parse_wide_rows


def audit_files(
    files: DataFrame, channel_map: DataFrame, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Return each file's validation status, first error location, data line count and time range."""
    times = F.when(F.col("verdict") != "bad_header", F.col("times"))
    return validate_files(files, channel_map, channels).select(
        "file_id",
        "verdict",
        F.size(F.array_remove("lines", "")).cast("bigint").alias("data_lines"),
        "first_bad_line",
        "channel",
        F.array_min(times).alias("first_time"),
        F.array_max(times).alias("last_time"),
    )


def find_sequence_breaks(files: DataFrame, counter: str = "RECORD") -> DataFrame:
    """Find breaks in each logger's record sequence across all its downloads. The counter should increment by one.

    ``counter_jump`` indicates missing lines, ``counter_back`` a counter reset, and ``same_time`` a clock rollback.
    """
    parsed_files = split_files(files.filter(F.isnotnull("datalogger")))
    lines = parse_wide_rows(
        parsed_files, {"record_no": (counter, "integer")}, keep=["datalogger"]
    )
    lines = staged(lines.drop("line_no").distinct()).dropna()
    with_previous = OrderedGroups(
        lines, ["datalogger"], ["time", "record_no"]
    ).with_neighbours(
        lines,
        lambda window: {
            "prev_time": F.lag("time").over(window),
            "prev_record_no": F.lag("record_no").over(window),
        },
    )
    counter_delta = F.col("record_no") - F.col("prev_record_no")
    break_type = F.when(F.col("time") == F.col("prev_time"), "same_time")
    break_type = break_type.when(counter_delta < 1, "counter_back").when(
        counter_delta > 1, "counter_jump"
    )
    return with_previous.withColumn("kind", break_type).filter(F.isnotnull("kind"))


def find_overlap_conflicts(readings: DataFrame) -> DataFrame:
    """Find the (dataset, time) keys for which downloads report conflicting values.

    A cheap min/max aggregation finds the few conflicting keys, so distinct counts run only on their readings.
    """
    keys = ["dataset_id", "time"]
    readings = staged(readings.select(*keys, "file_id", "value"))
    value_ranges = readings.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    conflicts = join_on(
        readings, value_ranges.filter(F.col("low") < F.col("high")), keys
    ).filter(F.isnotnull("value"))
    conflict_counts = conflicts.groupBy(*keys, "low", "high").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct("value").alias("n_versions"),
    )
    return conflict_counts.select(
        *keys, "n_readings", "n_files", "n_versions", "low", "high"
    )


def audit_channel_map(channel_map: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the latest mapping for each logger channel, flagging unmapped channels and unknown or shared datasets."""
    keys = ["datalogger", "channel_name"]
    resolved = channel_map.dropna(subset=keys).groupBy(*keys)
    resolved = resolved.agg(
        F.max_by("dataset_id", "entry_no").alias("dataset_id"),
        F.count("*").alias("n_entries"),
        F.count_distinct("dataset_id").alias("n_targets"),
    )
    feed_counts = (
        resolved.groupBy("dataset_id")
        .agg(F.count("*").alias("n_feeds"))
        .join(datasets, "dataset_id", "left_semi")
    )
    status = (
        F.when(F.isnull("dataset_id"), "unmapped")
        .when(F.isnull("n_feeds"), "unknown_dataset")
        .when(F.col("n_feeds") > 1, "shared")
        .otherwise("ok")
    )
    return (
        lookup(resolved, feed_counts, ["dataset_id"])
        .withColumn("status", status)
        .drop("n_feeds")
    )
