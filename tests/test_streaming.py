"""Streaming jobs must match the reference SQL given out-of-order input and a restart after a mid-batch failure."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, at, counting_rows
from tests.test_loggers import CHANNELS, VALID_DOWNLOAD
from tilth.sources import tables
from tilth.sources.loggers import watch_logger_folder
from tilth.sources.tables import read_parquet
from tilth.streaming import ingest, monitoring, queries, weather
from tilth.streaming.batches import read_parquet_stream

# Query name -> (job, streaming and static input tables, last table written per micro-batch, output reader).
JOBS = {
    "stream_logger_ingest": (
        ingest.ingest_logger_files,
        ["logger_files", "channel_map"],
        "records",
        ingest.ingested_readings,
    ),
    "stream_records_dedup": (
        ingest.deduplicate_records,
        ["records"],
        "records",
        ingest.distinct_records,
    ),
    "stream_sample_upsert": (
        ingest.upsert_samples,
        ["field_samples", "plot_map"],
        "replicates",
        ingest.current_replicates,
    ),
    "stream_daily_rollup": (
        monitoring.roll_up_days,
        ["records", "datasets"],
        "days",
        monitoring.current_days,
    ),
    "stream_sensor_status": (
        monitoring.watch_sensors,
        ["records"],
        "status",
        monitoring.sensor_status,
    ),
    "stream_weather_upsert": (
        weather.keep_sheet_current,
        ["records", "datasets", "weather_sheet"],
        "sheet",
        weather.weather_sheet,
    ),
    "stream_rain_events": (
        weather.track_rain_events,
        ["records", "datasets"],
        "events",
        weather.rain_events,
    ),
    "stream_vapour_deficit": (
        weather.derive_vapour_deficit,
        ["records", "datasets"],
        "readings",
        weather.vapour_deficits,
    ),
}
QUARANTINE_CHECKS = {
    "stream_logger_ingest": (
        "rejected_files",
        "SELECT count(*) FROM ({logger_file_audit}) WHERE verdict <> 'ok'",
    ),
    "stream_daily_rollup": (
        "late_records",
        "SELECT sum(n_late) FROM ({stream_daily_rollup})",
    ),
    "stream_sample_upsert": (
        "rejected_samples",
        "SELECT (SELECT count(*) FROM field_samples) - sum(n_entries) FROM ({stream_sample_upsert})",
    ),
}


@pytest.mark.parametrize(
    "name",
    [
        "stream_records_dedup",
        "stream_sensor_status",
        "stream_rain_events",
        "stream_vapour_deficit",
    ],
)
def test_batch_io_stays_constant_as_history_grows(
    spark, table, tmp_path, output, monkeypatch, name
):
    """Each batch adds a new station's readings for the same two dates, so those partitions keep growing."""
    job, (_, *static_tables), _, _ = JOBS[name]
    datasets = table(
        "datasets",
        *[(3 * site + n, 7, site, n + 1, None) for site in range(30) for n in range(3)],
    )
    timestamps = [at("2026-04-01") + dt.timedelta(hours=7 * n) for n in range(6)] * 3
    listed_paths = []
    list_paths = tables.matching_paths
    monkeypatch.setattr(
        tables,
        "matching_paths",
        lambda *args: listed_paths.extend(paths := list_paths(*args)) or paths,
    )
    (tmp_path / "arrivals").mkdir()

    def measure_batch_io(sites):
        for site in sites:
            ids = sorted([3 * site, 3 * site + 1, 3 * site + 2] * 6)
            readings = pa.table(
                {
                    "dataset_id": ids,
                    "time": timestamps,
                    "value": [50.0] * 18,
                    "stored_at": timestamps,
                }
            )
            pq.write_table(readings, tmp_path / "arrivals" / f"{site}.parquet")
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "arrivals"), "records", files_per_batch=1
        )
        with counting_rows(spark) as row_counts:
            job(
                stream_df, *[datasets for _ in static_tables], output
            ).awaitTermination()
        return row_counts

    measure_batch_io([0])
    second_batch_io = measure_batch_io([1])
    measure_batch_io(range(2, 29))
    assert (
        len(listed_paths) < 5 * 30
    ), "every version and day folder is listed about once"
    assert measure_batch_io([29]) == second_batch_io and second_batch_io["written"] > 0


def test_late_reading_merges_two_rain_events(spark, table, tmp_path, output):
    input_dir = str(tmp_path / "arrivals")
    gauges_df = table("datasets", (1, None, None, 2, None))

    def append_and_run(*hours):
        readings = [
            (1, at(f"2026-04-01 {hour:02}:00"), float(hour), at("2026-06-01"))
            for hour in hours
        ]
        table("records", *readings).write.mode("append").parquet(input_dir)
        weather.track_rain_events(
            read_parquet_stream(spark, input_dir, "records"), gauges_df, output
        ).awaitTermination()
        return weather.rain_events(spark, output).select("n_rows", "rain_mm", "peak_mm")

    assert_rows_equal(append_and_run(1, 13), [(1, 1.0, 1.0), (1, 13.0, 13.0)])
    assert_rows_equal(append_and_run(7), [(3, 21.0, 13.0)])


def test_rain_batch_prunes_unaffected_event_partitions(spark, table, tmp_path):
    input_dir = str(tmp_path / "arrivals")
    gauges_df = table("datasets", (1, None, None, 2, None))
    rows_scanned = []
    for days in ([1], [2], range(3, 30), [30]):
        readings = [
            (1, at(f"2026-04-{day_of_month:02} 03:00"), 1.0, at("2026-06-01"))
            for day_of_month in days
        ]
        table("records", *readings).coalesce(1).write.mode("append").parquet(input_dir)
        with counting_rows(spark, "rain") as row_counts:
            stream_df = read_parquet_stream(spark, input_dir, "records")
            weather.track_rain_events(
                stream_df, gauges_df, f"{tmp_path}/rain.parquet"
            ).awaitTermination()
        rows_scanned.append(row_counts["scanned"])
    assert (
        rows_scanned[1] == rows_scanned[-1] == 1
        and weather.rain_events(spark, f"{tmp_path}/rain.parquet").count() == 30
    )


def test_file_stream_ingests_each_file_once_regardless_of_age(
    spark, table, tmp_path, output
):
    channel_map = table(
        "channel_map", *[(n, "T2", name, n) for n, name in enumerate(CHANNELS)]
    )
    inbox = tmp_path / "inbox"
    (inbox / "T2").mkdir(parents=True)
    for file_no, modified_at in enumerate([at("2026-05-15"), at("2020-01-01")], 1):
        file = inbox / "T2" / f"{file_no}.dat"
        file.write_text(VALID_DOWNLOAD)
        os.utime(file, (0, modified_at.timestamp()))
        files_df = watch_logger_folder(spark, str(inbox))
        ingest.ingest_logger_files(
            files_df, channel_map, output, channels=CHANNELS
        ).awaitTermination()
        assert ingest.ingested_readings(spark, output).count() == 8 * file_no
