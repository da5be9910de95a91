"""Tests for logger file ingestion. All downloads, including the malformed ones, are synthetic."""

from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal, at, stopping_at_write
from tilth.plans.loggers import audit, convert
from tilth.plans.store.records import open_store
from tilth.sources import loggers
from tilth.sources.tables import read_parquet

CHANNELS = loggers.CHANNELS[:2]
HEADER_LINE = '"TIMESTAMP","RECORD","SEVolt_Avg(1)","SEVolt_Avg(2)"'
RECEIVED_AT = at("2026-05-15 08:00")


def download(*lines, names=HEADER_LINE, end="\n"):
    return end.join(
        [
            '\ufeff"station","T2"',
            names,
            '"TS","RN","mV","mV"',
            '"","","Avg","Avg"',
            *lines,
            "",
        ]
    )


VALID_DOWNLOAD = download(
    '"2026-05-14 09:59:00",1,1.0,2.0',
    '"2026-05-14 10:00:00",2,1.5,"NAN"',
    '"2026-05-14 10:01:00",3,1.7,2.4',
    '"2026-05-14 10:02:00",4,1.9,2.6',
)


@pytest.fixture
def channel_map(table):
    entries = [
        ("T2", 0, 100),
        ("T2", 1, 102),
        ("T2", 0, 101),
        ("T1", 0, 900),
        ("T1", 1, 901),
        ("T1", 1, None),
    ]
    return table(
        "channel_map",
        *[
            (n, logger, CHANNELS[i], dataset_id)
            for n, (logger, i, dataset_id) in enumerate(entries)
        ],
    )


def test_convert_folder_writes_records_as_csv(spark, channel_map, tmp_path, output):
    for logger in ("T1", "T2"):
        (tmp_path / "inbox" / logger).mkdir(parents=True)
        (tmp_path / "inbox" / logger / "minutes.dat").write_text(VALID_DOWNLOAD)
    convert.convert_folder(
        str(tmp_path / "inbox"),
        channel_map,
        "2026-05-14 10:00",
        "2026-05-14 10:01",
        output,
        channels=CHANNELS,
    )
    lines_per_file = [
        file.read_text().splitlines()
        for file in Path(output, "records").glob("*/*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {"time,dataset_id,value"}
    assert [line for lines in lines_per_file for line in lines[1:]] == [
        "2026-05-14 10:00:00,101,1.5",
        "2026-05-14 10:01:00,101,1.7",
        "2026-05-14 10:00:00,102,",
        "2026-05-14 10:01:00,102,2.4",
    ]
    [rejected_file] = read_parquet(spark, f"{output}/rejected_files").collect()
    assert (rejected_file.reason, rejected_file.channel_name) == (
        "unmapped_channel",
        "SEVolt_Avg(2)",
    )
    assert rejected_file.path.endswith("T1/minutes.dat")


def test_columns_are_resolved_by_name_in_each_file(table, channel_map):
    header = 'SEVolt_Avg(2),"Extra","TIMESTAMP","SEVolt_Avg(1)","SEVolt_Avg(2)"'
    content = download(
        '" 2.5 ",x,2026-05-14 10:00:00,1.5,9,9',
        "",
        'INF,,"2026-05-14 10:01:00"',
        names=header,
        end="\r\n",
    )
    validated_files = loggers.validate_files(
        table("logger_files", (1, "T2", RECEIVED_AT, content)), channel_map, CHANNELS
    )
    actual = loggers.readings(validated_files).select("line_no", "dataset_id", "value")
    assert_rows_equal(
        actual, [(5, 101, 1.5), (5, 102, 2.5), (7, 101, None), (7, 102, None)]
    )


def test_audit_reports_reason_and_location_of_each_error(table, channel_map):
    cases = [
        ("T2", VALID_DOWNLOAD, ("ok", 4, None, None)),
        ("T2", download(), ("ok", 0, None, None)),
        ("T2", None, ("bad_header", 0, None, None)),
        ("T2", "", ("bad_header", 0, None, None)),
        (
            "T1",
            download("junk", names='"TIMESTAMP","SEVolt_Avg(1)"'),
            ("bad_header", 1, None, None),
        ),
        ("T1", VALID_DOWNLOAD + '\n"2026-05-14 10:', ("bad_time", 5, 10, None)),
        ("T2", download('"2026-02-30 10:00:00",1,1,1'), ("bad_time", 1, 5, None)),
        ("T2", VALID_DOWNLOAD + VALID_DOWNLOAD, ("bad_time", 12, 9, None)),
        ("T1", VALID_DOWNLOAD, ("unmapped_channel", 4, None, 2)),
        (None, VALID_DOWNLOAD, ("unmapped_channel", 4, None, 1)),
    ]
    files = table(
        "logger_files",
        *[
            (n, logger, RECEIVED_AT, content)
            for n, (logger, content, _) in enumerate(cases)
        ],
    )
    audit_rows = sorted(audit.audit_files(files, channel_map, CHANNELS).collect())
    assert [row[1:5] for row in audit_rows] == [expected for *_, expected in cases]


@pytest.mark.parametrize("table_written", ["loaded_files", "store"])
def test_retry_after_interruption_loads_each_file_exactly_once(
    spark, table, channel_map, output, table_written
):
    store_path = f"{output}/store"
    files = table(
        "logger_files",
        (1, "T2", RECEIVED_AT, VALID_DOWNLOAD),
        (2, "T2", RECEIVED_AT, VALID_DOWNLOAD),
        (3, "T1", RECEIVED_AT, VALID_DOWNLOAD),
    )

    def load_and_count(files, channel_map):
        convert.load_new_files(files, channel_map, store_path, output, CHANNELS)
        return open_store(spark, store_path).read().count()

    assert load_and_count(files.filter("file_id = 1"), channel_map) == 8
    with stopping_at_write(table_written):
        load_and_count(files, channel_map)
    assert [load_and_count(files, channel_map), load_and_count(files, channel_map)] == [
        16,
        16,
    ]
    assert (
        load_and_count(
            files, channel_map.union(table("channel_map", (99, "T1", CHANNELS[1], 901)))
        )
        == 24
    )


def test_merge_readings_is_idempotent(spark, table, channel_map, output):
    store_path = f"{output}/store"
    stored_at = at("2026-05-14 12:00")
    records = table(
        "records",
        (101, at("2026-05-14 10:00"), 0.5, stored_at),
        (102, at("2026-05-14 10:00"), 7.0, stored_at),
    )
    files = table("logger_files", (1, "T2", RECEIVED_AT, VALID_DOWNLOAD))
    with convert.accepted_readings(files, channel_map, output, CHANNELS) as readings:
        first_merge = convert.merge_readings(records, readings, store_path)
        second_merge = convert.merge_readings(
            open_store(spark, store_path).read(), readings, store_path
        )
    overlap_df = first_merge.filter("minute(time) = 0").select(
        "dataset_id", "value", "action"
    )
    assert_rows_equal(overlap_df, [(101, 1.5, "updated"), (102, 7.0, "unchanged")])
    assert_rows_equal(second_merge.drop("action"), first_merge.drop("action"))
    assert {row.action for row in second_merge.collect()} == {"unchanged"}
