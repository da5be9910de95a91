"""Tests for remapping loaded readings. All downloads, including the malformed one, are synthetic."""

from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, rows_of, stopping_at_write
from tests.test_loggers import CHANNELS, RECEIVED_AT, VALID_DOWNLOAD
from tilth.plans.loggers import remap
from tilth.sources import loggers
from tilth.sources.catalog import read_tables
from tilth.sources.tables import read_parquet

# Dataset IDs of each logger's two channels, before and after the correction.
DATASETS = {
    "same": ([1, 2], [1, 2]),
    "moved": ([3, 4], [3, 5]),
    "completed": ([6, None], [6, 7]),
    "new": ([], [8, 9]),
    "broken": ([10, 11], [10, None]),
    "dropped": ([12, 13], []),
    "never sound": ([14, None], [None, 15]),
}


@pytest.fixture
def case(table, output):
    def make_channel_map(version):
        entries = [
            (logger, *pair)
            for logger, dataset_ids in DATASETS.items()
            for pair in zip(CHANNELS, dataset_ids[version])
        ]
        return table(
            "channel_map",
            *[(entry_no, *entry) for entry_no, entry in enumerate(entries)],
        )

    downloads = [
        (file_id, logger, RECEIVED_AT, VALID_DOWNLOAD)
        for file_id, logger in enumerate([*DATASETS, None, "moved"])
    ]
    files = table(
        "logger_files", *downloads, (99, "moved", RECEIVED_AT, VALID_DOWNLOAD + "cut")
    )
    remap.load_readings(
        files, make_channel_map(0), f"{output}/readings", output, CHANNELS
    )
    return (
        files,
        f"{output}/readings",
        make_channel_map(0),
        make_channel_map(1),
        output,
        CHANNELS,
    )


def test_readings_are_moved_added_and_withdrawn_after_interrupted_runs(
    spark, case, output
):
    files, path, _, new_map, *_ = case
    initial_rows = rows_of(read_parquet(spark, path))
    with stopping_at_write("readings"):
        remap.correct_readings(*case)
    assert_rows_equal(read_parquet(spark, path), initial_rows)
    with stopping_at_write("readings", after=True):
        remap.correct_readings(*case)
    changes = remap.correct_readings(*case).select(
        "file_id", "old_dataset_id", "dataset_id", "change"
    )
    expected = [(1, 4, 5, "moved"), (8, 4, 5, "moved")]
    expected += [
        (file_id, None, 2 * file_id + n, "added") for file_id in (2, 3) for n in (2, 3)
    ]
    expected += [
        (file_id, 2 * file_id + n, None, "withdrawn")
        for file_id in (4, 5)
        for n in (2, 3)
    ]
    assert Counter(rows_of(changes)) == dict.fromkeys(expected, 4)
    assert_rows_equal(
        read_parquet(spark, path),
        loggers.readings(loggers.validate_files(files, new_map, CHANNELS)),
    )
    withdrawn_df = read_parquet(spark, f"{output}/withdrawn_files").select(
        "file_id", "reason", "channel_name"
    )
    assert_rows_equal(
        withdrawn_df,
        [(4, "unmapped_channel", CHANNELS[1]), (5, "unmapped_channel", CHANNELS[0])],
    )


def test_remap_with_unchanged_channel_map_is_noop(spark, case):
    files, path, old_map, _, *rest = case
    assert remap.correct_readings(files, path, old_map, old_map, *rest).isEmpty()
    assert len(remap.open_readings(spark, path).versions()) == 1


def test_corrected_sample_readings_match_full_reload(spark, sample_data, output):
    files, channel_map = read_tables(spark, sample_data, "logger_files", "channel_map")
    old_map = remap.get_original_channel_map(channel_map)
    path = f"{output}/readings"
    initial_df = remap.load_readings(files, old_map, path, output)
    remap.correct_readings(files, path, old_map, channel_map, output)
    corrected_df = read_parquet(spark, path)
    reloaded_df = remap.load_readings(files, channel_map, f"{output}/fresh", output)
    assert (
        corrected_df.count() == reloaded_df.count()
        and reloaded_df.exceptAll(corrected_df).isEmpty()
    )
    assert not reloaded_df.exceptAll(initial_df).isEmpty()
