"""Tests for ingesting folders using a file register. All files, including the malformed ones, are synthetic."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, rows_of, settings
from tests.test_loggers import CHANNELS, RECEIVED_AT, VALID_DOWNLOAD, download
from tests.test_physical_plans import NO_BROADCAST_CONF, get_shuffled_columns
from tests.workbook_builder import build_workbook
from tilth.plans.loggers import convert
from tilth.plans.store.records import open_store
from tilth.session import staged
from tilth.sources import files, loggers, workbooks
from tilth.sources.tables import read_parquet

DOWNLOAD_SCHEMA = "file_id bigint, datalogger string, received_at timestamp_ntz"
WORKBOOK_SCHEMA = "workbook_id bigint, path string"


@pytest.fixture
def inbox(tmp_path):
    (folder := tmp_path / "Eingang 100% Süd").mkdir()
    return folder


@pytest.fixture(params=["known to arrow", "only for spark"])
def location(request, spark, inbox):
    """The inbox as a local path that Arrow can read, or as a ViewFS URI that only Spark can read."""
    if request.param == "known to arrow":
        return str(inbox)
    mount = f"m{abs(hash(inbox))}"
    (inbox.parent / "mounted").symlink_to(inbox)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./all", inbox.parent.as_uri()
    )
    return f"viewfs://{mount}/all/mounted"


def make_channel_map(table, **first_dataset_ids):
    entries = [
        (logger, name, first_id + n)
        for logger, first_id in first_dataset_ids.items()
        for n, name in enumerate(CHANNELS)
    ]
    return table(
        "channel_map", *[(entry_no, *entry) for entry_no, entry in enumerate(entries)]
    )


@pytest.mark.parametrize(
    "corrected", ["T9", "a very long name " * 20], ids=["short name", "long name"]
)
def test_edited_register_controls_loaded_files_and_target_datasets(
    table, inbox, location, output, corrected
):
    archive = table(
        "logger_files",
        *[(file_id, "T2", RECEIVED_AT, VALID_DOWNLOAD) for file_id in (1, 2, 3)],
    )
    register = files.unpack_archive(
        archive, f"{location}/restored", "file_id", loggers.SUFFIX
    )
    (inbox / "4.dat").write_text(VALID_DOWNLOAD)
    register = register.filter("file_id = 2").withColumn("datalogger", F.lit(corrected))
    channel_map = make_channel_map(table, **{"T2": 10, corrected: 90})
    time = at("2026-05-14 10:01")
    records = convert.convert_folder(
        location, channel_map, time, time, output, register=register, channels=CHANNELS
    )
    assert_rows_equal(records, [(time, 90, 1.7), (time, 91, 2.4)])


def test_scan_reads_only_registered_files_and_reports_missing_ones(
    spark, table, inbox, location, output
):
    (inbox / "old").mkdir()
    for name, text in {
        "1": VALID_DOWNLOAD,
        "old/1": download("2020-01-01 00:00:00"),
        "2": "",
        "4": VALID_DOWNLOAD,
        "x1": VALID_DOWNLOAD,
    }.items():
        (inbox / f"{name}.dat").write_text(text)
    os.utime(inbox / "old/1.dat", (0, 0))
    register = table(
        DOWNLOAD_SCHEMA, *[(file_id, None, RECEIVED_AT) for file_id in (1, 2, 3, None)]
    )
    lines = convert.wide_table(
        loggers.list_logger_folder(spark, location, register), output
    )
    assert_rows_equal(
        lines.select("file_id", "line_no", "record_no"),
        [(1, 4 + n, n) for n in range(1, 5)],
    )
    rejected_df = read_parquet(spark, f"{output}/rejected_files").select(
        "file_id", "reason"
    )
    assert_rows_equal(
        rejected_df, [(file_id, "bad_header") for file_id in (2, 3, None)]
    )


def test_register_controls_decoded_workbooks_and_their_paths(
    spark, table, inbox, location
):
    for workbook_id in (1, 2, 3):
        (inbox / f"{workbook_id}.xlsx").write_bytes(
            build_workbook({"Data": [[workbook_id]]})
        )
    long_path = "trials/" * 60
    decoded_df = workbooks.decode_folder(
        spark,
        location,
        table(WORKBOOK_SCHEMA, (1, "renamed"), (3, long_path), (4, "lost")),
    )
    expected = [(1, "renamed", "1"), (3, long_path, "3"), (4, "lost", None)]
    assert_rows_equal(decoded_df.select("workbook_id", "path", "text"), expected)
    assert workbooks.get_unreadable_files(decoded_df).first().workbook_id == 4


@pytest.mark.parametrize("registered", [True, False])
def test_files_with_simple_names_are_opened_after_last_shuffle(
    spark, table, inbox, location, monkeypatch, registered
):
    monkeypatch.setattr(loggers, "MAX_BROADCAST_CHANNELS", 0)
    (inbox / "T2").mkdir()
    for file_id in range(8):
        (inbox / "T2" / f"{file_id}.dat").write_text(VALID_DOWNLOAD)
        (inbox / f"{file_id}.xlsx").write_bytes(build_workbook({"Data": [[file_id]]}))
    download_register = (
        table(DOWNLOAD_SCHEMA, *[(file_id, "T2", RECEIVED_AT) for file_id in range(8)])
        if registered
        else None
    )
    workbook_register = (
        table(WORKBOOK_SCHEMA, *[(file_id, "book") for file_id in range(8)])
        if registered
        else None
    )
    with settings(spark, NO_BROADCAST_CONF):
        listing = loggers.list_logger_folder(spark, location, download_register)
        readings = loggers.readings(
            loggers.validate_files(listing, make_channel_map(table, T2=1), CHANNELS)
        )
        for df, expected_count in (
            (readings, 64),
            (workbooks.decode_folder(spark, location, workbook_register), 8),
        ):
            assert not get_shuffled_columns(df) & {"content", "lines", "stored", "text"}
            # Listing entries are always repartitioned across reader tasks; Spark's native scan may need no shuffle.
            assert get_shuffled_columns(df) or listing.storage_uri is None
            partition_ids = rows_of(df.select(F.spark_partition_id()))
            assert len(partition_ids) == expected_count and len(set(partition_ids)) > 1


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_unregistered_and_filtered_out_files_are_never_opened(
    table, inbox, location, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(files, "MAX_BROADCAST_ENTRY_BYTES", broadcast_bytes)
    (folder := inbox / "Süd + 100% [a]").mkdir()
    for file_id in range(1, 5):
        (folder / f"{file_id}.dat").write_text(f"file {file_id}")
    register = table("file_id bigint", (1,), (2,), (3,), (9,))
    listing = files.list_registered(
        location, register, "file_id", loggers.SUFFIX
    ).transform(staged)
    # Delete these files so that any attempt to open them fails the job.
    for file_id in (3, 4):
        (folder / f"{file_id}.dat").unlink()
    filtered_listing = listing.transform(lambda entries: entries.filter("file_id != 3"))
    assert_rows_equal(
        filtered_listing.open(), [(1, b"file 1"), (2, b"file 2"), (9, None)]
    )
    assert (
        listing.transform(lambda entries: entries.filter("file_id = 0"))
        .open()
        .isEmpty()
    )


def test_files_are_read_in_batches_up_to_their_listed_size(spark, inbox, monkeypatch):
    monkeypatch.setattr(files, "_BYTES_AT_ONCE", 25)
    contents = [bytes([size]) * size for size in range(1, 40)]
    for content in contents:
        (inbox / f"{len(content)}.gz").write_bytes(content)
    listing = files.list_folder(spark, str(inbox), ".gz").transform(staged)
    (inbox / "7.gz").write_bytes(contents[6] + b"written since")
    assert_rows_equal(
        listing.open().select("content"), [(content,) for content in contents]
    )


def test_incremental_load_does_not_reopen_loaded_files(spark, table, inbox, output):
    def load_and_count(listing):
        convert.load_new_files(
            listing, make_channel_map(table, T2=1), f"{output}/store", output, CHANNELS
        )
        return open_store(spark, f"{output}/store").read().count()

    for file_id in (1, 2):
        (inbox / f"{file_id}.dat").write_text(VALID_DOWNLOAD)
    listing = loggers.list_logger_folder(
        spark,
        str(inbox),
        table(DOWNLOAD_SCHEMA, (1, "T2", RECEIVED_AT), (2, "T2", RECEIVED_AT)),
    )
    assert (
        load_and_count(listing.transform(lambda entries: entries.filter("file_id = 1")))
        == 8
    )
    invalid_location = F.replace("_location", F.lit("/1.dat"), F.lit("/no such file"))
    assert (
        load_and_count(
            listing.transform(
                lambda entries: entries.withColumn("_location", invalid_location)
            )
        )
        == 16
    )


def test_out_of_range_lines_are_validated_but_not_cached(
    spark, table, inbox, output, monkeypatch
):
    cache_sizes, original_cached = [], convert.cached

    @contextmanager
    def cache_and_record_size(df):
        with original_cached(df):
            yield df
            cache_sizes.append(
                df.select("*")
                ._jdf.queryExecution()
                .withCachedData()
                .stats()
                .sizeInBytes()
            )

    monkeypatch.setattr(convert, "cached", cache_and_record_size)
    register = table(
        DOWNLOAD_SCHEMA, *[(file_id, "T2", RECEIVED_AT) for file_id in (1, 2, 3)]
    )
    for n_out_of_range in (1, 3_000):
        out_of_range_lines = [
            f"2026-03-01 10:{n // 60:02}:{n % 60:02},{n},{n * 7},{n * 13}"
            for n in range(n_out_of_range)
        ]
        (inbox / "1.dat").write_text(
            download("2026-05-14 10:00:00,1,2,3", *out_of_range_lines)
        )
        (inbox / "2.dat").write_text(download(*out_of_range_lines))
        (inbox / "3.dat").write_text(
            download(
                "2026-05-14 10:00:00,1,8,9", "2026-02-30 10:00:00", *out_of_range_lines
            )
        )
        date_range = ("2026-05-14", "2026-05-21")
        options = {"register": register, "channels": CHANNELS}
        records = convert.convert_folder(
            str(inbox), make_channel_map(table, T2=1), *date_range, output, **options
        )
        assert_rows_equal(records.drop("time"), [(1, 2.0), (2, 3.0)])
        assert read_parquet(spark, f"{output}/rejected_files").select(
            "file_id", "first_bad_line"
        ).collect() == [(3, 6)]
    assert 0 < cache_sizes[0] == cache_sizes[1] < 2_000


def test_file_with_duplicate_register_entries_is_loaded_once(
    spark, table, inbox, location, output
):
    (inbox / "1.dat").write_text(VALID_DOWNLOAD)
    listing = loggers.list_logger_folder(
        spark, location, table(DOWNLOAD_SCHEMA, *[(1, "T2", RECEIVED_AT)] * 3)
    )
    convert.load_new_files(
        listing, make_channel_map(table, T2=1), f"{output}/store", output, CHANNELS
    )
    assert open_store(spark, f"{output}/store").read().count() == 8


def test_register_uses_latest_entry_and_rejects_conflicts_without_entry_no(
    table, inbox, location
):
    (inbox / "1.dat").write_text("one")
    rows = [
        (10, 1, "new"),
        (9, 1, "old"),
        (1, None, "first without id"),
        (2, None, "second without id"),
    ]
    register = table("entry_no bigint, file_id bigint, version string", *rows)
    actual = files.read_registered(location, register, "file_id", loggers.SUFFIX)
    assert_rows_equal(actual, [(*rows[0], b"one"), (*rows[2], None), (*rows[3], None)])
    with pytest.raises(Exception, match="different rows for file_id 1"):
        files.read_registered(
            location, register.drop("entry_no"), "file_id", loggers.SUFFIX
        ).collect()


def test_reconciliation_reports_every_file_and_registered_id(
    spark, table, inbox, location
):
    (inbox / "old").mkdir()
    texts = {
        "1.dat": "new",
        "old/1.dat": "older",
        "2.DAT": "card",
        "3.dat": "",
        "5.dat": "x",
        "a.dat": "xy",
    }
    for name, text in (texts | {"notes.txt": "no download"}).items():
        (inbox / name).write_text(text)
    os.utime(inbox / "old/1.dat", (0, 0))
    register = table(
        "file_id bigint", *[(file_id,) for file_id in (1, 1, 2, 3, 4, None)]
    )
    report = files.reconcile_register(location, register, "file_id", loggers.SUFFIX)
    expected = [
        (1, "1.dat", 3, "taken"),
        (1, "1.dat", 5, "superseded"),
        (2, "2.DAT", 4, "taken"),
    ]
    expected += [(5, "5.dat", 1, "unlisted"), (None, "a.dat", 2, "unlisted")]
    expected += [(file_id, None, None, "missing") for file_id in (3, 4, None)]
    assert_rows_equal(
        report.withColumn("path", F.substring_index("path", "/", -1)), expected
    )
    assert "content" not in report._jdf.queryExecution().executedPlan().toString()
    assert loggers.list_logger_folder(spark, location).entries.count() == 5


def test_scan_caches_nothing_and_reparses_only_files_without_output_rows(
    spark, table, inbox, output, monkeypatch
):
    texts = {
        1: VALID_DOWNLOAD,
        2: VALID_DOWNLOAD,
        3: download(),
        4: download("2026-05-14 10:00:00,1", "2026-02-30 10:00:00,2"),
    }
    for file_id, text in texts.items():
        (inbox / f"{file_id}.dat").write_text(text)
    ids_per_call = []
    original_split_files = loggers.split_files

    def split_files_spy(listing):
        ids_per_call.append(sorted(row.file_id for row in listing.entries.collect()))
        return original_split_files(listing)

    register = table(
        DOWNLOAD_SCHEMA, *[(file_id, "T2", RECEIVED_AT) for file_id in texts]
    )
    monkeypatch.setattr(loggers, "split_files", split_files_spy)
    monkeypatch.setattr(
        type(register), "persist", lambda *_: pytest.fail("the scan cached rows")
    )
    lines = convert.wide_table(
        loggers.list_logger_folder(spark, str(inbox), register), output
    )
    assert_rows_equal(lines.groupBy("file_id").count(), [(1, 4), (2, 4)])
    rejected_df = read_parquet(spark, f"{output}/rejected_files").select(
        "file_id", "reason", "first_bad_line"
    )
    assert rejected_df.collect() == [(4, "bad_time", 6)] and ids_per_call == [
        [1, 2, 3, 4],
        [3, 4],
    ]


def test_workbook_is_read_once_with_latest_registered_path(spark, table, inbox):
    (inbox / "1.XLSX").write_bytes(build_workbook({"Data": [[5]]}))
    register = table(
        f"entry_no bigint, {WORKBOOK_SCHEMA}", (1, 1, "mistyped"), (2, 1, "corrected")
    )
    assert_rows_equal(
        workbooks.decode_folder(spark, str(inbox), register).select("path", "text"),
        [("corrected", "5")],
    )
