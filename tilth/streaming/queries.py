"""Queries that run each streaming job over a replayed data directory and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.session import cleans_up, new_output_dir, new_work_dir
from tilth.sources.catalog import read_table, read_tables
from tilth.streaming import ingest, monitoring, weather
from tilth.streaming.batches import replay


def _replay_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    """Return a streaming replay of a table and a new output directory."""
    output = new_output_dir(spark, "stream")
    return (
        replay(
            read_table(spark, data_dir, table_name),
            new_work_dir(spark, "arrivals"),
            table_name,
        ),
        output,
    )


@cleans_up
def stream_logger_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all logger files as a stream and return their readings."""
    files_df, output = _replay_table(spark, data_dir, "logger_files")
    ingest.ingest_logger_files(
        files_df, read_table(spark, data_dir, "channel_map"), output
    ).awaitTermination()
    return ingest.ingested_readings(spark, output).drop("stored_at", "date")


@cleans_up
def stream_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with duplicates removed."""
    records_df, output = _replay_table(spark, data_dir, "records")
    ingest.deduplicate_records(records_df, output).awaitTermination()
    return ingest.distinct_records(spark, output).drop("date")


@cleans_up
def stream_sample_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every replicate with all its corrections applied."""
    samples_df, output = _replay_table(spark, data_dir, "field_samples")
    ingest.upsert_samples(
        samples_df, read_table(spark, data_dir, "plot_map"), output
    ).awaitTermination()
    return ingest.current_replicates(spark, output)


@cleans_up
def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics for records stored within 48 hours of the day's end, and a count of late records."""
    records_df, output = _replay_table(spark, data_dir, "records")
    monitoring.roll_up_days(
        records_df, read_table(spark, data_dir, "datasets"), output
    ).awaitTermination()
    return monitoring.current_days(spark, output)


@cleans_up
def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest value and whether it has stopped reporting."""
    records_df, output = _replay_table(spark, data_dir, "records")
    monitoring.watch_sensors(records_df, output).awaitTermination()
    return monitoring.sensor_status(spark, output)


@cleans_up
def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather sheet updated with the sensors' daily temperature extremes and rainfall."""
    records_df, output = _replay_table(spark, data_dir, "records")
    datasets_df, sheet_df = read_tables(spark, data_dir, "datasets", "weather_sheet")
    weather.keep_sheet_current(
        records_df, datasets_df, sheet_df, output
    ).awaitTermination()
    return weather.weather_sheet(spark, output)


@cleans_up
def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rain events for each gauge."""
    records_df, output = _replay_table(spark, data_dir, "records")
    weather.track_rain_events(
        records_df, read_table(spark, data_dir, "datasets"), output
    ).awaitTermination()
    return weather.rain_events(spark, output)


@cleans_up
def stream_vapour_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vapour pressure deficit for each station's paired temperature and humidity readings."""
    records_df, output = _replay_table(spark, data_dir, "records")
    weather.derive_vapour_deficit(
        records_df, read_table(spark, data_dir, "datasets"), output
    ).awaitTermination()
    return weather.vapour_deficits(spark, output)
