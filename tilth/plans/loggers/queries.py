"""Logger queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.columns import union_tagged
from tilth.plans.loggers import audit, convert, remap
from tilth.plans.season import LIGHT_CAMPAIGN
from tilth.plans.series.directives import collect_directives, daily_variables
from tilth.plans.series.selection import attach_metadata
from tilth.plans.store.records import append_records, open_store
from tilth.session import cleans_up, new_output_dir, staged, new_work_dir
from tilth.sources import loggers
from tilth.sources.catalog import read_table, read_tables
from tilth.sources.files import reconcile_register, unpack_archive
from tilth.sources.tables import publish


def _read_downloads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "logger_files", "channel_map")


def _restore_inbox(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    inbox = new_work_dir(spark, "logger_inbox")
    return inbox, unpack_archive(
        read_table(spark, data_dir, "logger_files"), inbox, "file_id", loggers.SUFFIX
    )


@cleans_up
def logger_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the light campaign's readings to CSV in long format."""
    inbox, register = _restore_inbox(spark, data_dir)
    channel_map = read_table(spark, data_dir, "channel_map")
    output = new_output_dir(spark, "logger_records")
    return convert.convert_folder(
        inbox, channel_map, *LIGHT_CAMPAIGN, output, register=register
    )


def map_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map readings from valid downloads to their datasets, retaining file, line and channel lineage."""
    return loggers.readings(loggers.validate_files(*_read_downloads(spark, data_dir)))


@cleans_up
def logger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloads into one typed wide table."""
    files = loggers.list_logger_folder(spark, *_restore_inbox(spark, data_dir))
    return convert.wide_table(files, new_output_dir(spark, "logger_scan"))


@cleans_up
def logger_inbox_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloads would be included, skipped or missing in a load of the loggers in the channel map."""
    inbox, downloads = _restore_inbox(spark, data_dir)
    register = downloads.join(
        read_table(spark, data_dir, "channel_map"), "datalogger", "left_semi"
    )
    report = reconcile_register(inbox, register, "file_id", loggers.SUFFIX).drop("path")
    return publish(report, new_output_dir(spark, "logger_inbox"))


def logger_append_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from the records, load every download into it, and return the whole store."""
    output = new_output_dir(spark, "logger_load")
    append_records(
        read_table(spark, data_dir, "records"), f"{output}/store", label="initial"
    )
    convert.load_new_files(*_read_downloads(spark, data_dir), f"{output}/store", output)
    return open_store(spark, f"{output}/store").read().drop("date")


def logger_merge_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all downloads into the store, so overlapping downloads create no duplicates."""
    records = read_table(spark, data_dir, "records")
    output = new_output_dir(spark, "logger_merge")
    with convert.accepted_readings(
        *_read_downloads(spark, data_dir), output
    ) as readings:
        return convert.merge_readings(records, readings, f"{output}/store").drop(
            "stored_at"
        )


def correct_remapped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads with the original channel map, apply the current map, and return the changes."""
    (files, channel_map), output = _read_downloads(spark, data_dir), new_output_dir(
        spark, "logger_remap"
    )
    old_map = remap.get_original_channel_map(channel_map)
    remap.load_readings(files, old_map, f"{output}/readings", output)
    return remap.correct_readings(
        files, f"{output}/readings", old_map, channel_map, output
    )


def logger_daily_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily standard variables directly from the downloads, bypassing the store."""
    datasets, valuetypes = read_tables(spark, data_dir, "datasets", "valuetypes")
    with convert.accepted_readings(
        *_read_downloads(spark, data_dir), new_output_dir(spark, "logger_daily")
    ) as readings:
        series = staged(
            attach_metadata(convert.get_latest_readings(readings), datasets)
        )
    daily = daily_variables(series, collect_directives(valuetypes))
    return daily.select(
        "valuetype_id",
        "position",
        "variable",
        "site",
        "level",
        "date",
        "value",
        "n_rows",
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored records and downloaded readings into one series table for review before a load."""
    records, datasets = read_tables(spark, data_dir, "records", "datasets")
    combined = union_tagged(
        {"store": records, "download": map_channels(spark, data_dir)}, "source"
    )
    return attach_metadata(combined, datasets).select(
        "source", "valuetype_id", "site", "level", "time", "value"
    )


def logger_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each download."""
    return audit.audit_files(*_read_downloads(spark, data_dir))


def logger_sequence_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing lines, counter resets and clock changes for each logger."""
    return audit.find_sequence_breaks(read_table(spark, data_dir, "logger_files"))


def logger_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with conflicting values across downloads."""
    return audit.find_overlap_conflicts(map_channels(spark, data_dir))


def channel_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved channel map with a validation status for each channel."""
    return audit.audit_channel_map(
        *read_tables(spark, data_dir, "channel_map", "datasets")
    )
