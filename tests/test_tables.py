import contextlib
import csv
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, day
from tilth import session
from tilth.plans.sheets.delivery import export_csv
from tilth.sources.files import read_registered, unpack_archive
from tilth.sources.tables import CsvTable, Table, read_parquet

MONDAY = day("2026-03-02")
TUESDAY = day("2026-03-03")
WEDNESDAY = day("2026-03-04")


def test_publish_can_overwrite_its_source_table(spark, table, output):
    target = Table(spark, output)
    target.publish(target.publish(table("n int", (1,))).selectExpr("n + 1 AS n"))
    assert read_parquet(spark, output).collect() == [(2,)]


def test_failed_write_preserves_previous_version(spark, output):
    Table(spark, output).publish(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        Table(spark, output).publish(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "stopped").isNull()
            ),
            "again",
        )
    assert Table(spark, output).read().collect() == [(0,)]
    assert Table(spark, output).publish(spark.range(5, 6), "again").collect() == [(5,)]


def test_append_is_idempotent_per_label(spark, table, output):
    target = Table(spark, output)
    for n, label in enumerate(["a", "a", "b", None, None]):
        target.append(table("n int", (n,)), label)
    assert_rows_equal(target.read(), [(0,), (2,), (3,), (4,)])
    with pytest.raises(ValueError, match="label"):
        target.append(table("n int"), "../elsewhere")


def test_missing_table_reads_as_empty_only_with_schema(spark, output):
    assert Table(spark, output, "n int").read().dtypes == [("n", "int")]
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_update_days_reads_and_writes_only_affected_partitions(spark, table, output):
    schema = "n int, date date"
    target = Table(spark, output, schema, by_day=True)
    target.publish(table(schema, (0, WEDNESDAY)))
    target.publish(table(schema, (1, MONDAY), (2, TUESDAY)))
    target.append(table(schema, (3, TUESDAY)))

    def sum_by_date(existing_df, updates_df):
        assert all(f"date={TUESDAY}" in file for file in existing_df.inputFiles())
        return (
            existing_df.union(updates_df)
            .groupBy("date")
            .agg(F.sum("n").cast("int").alias("n"))
        )

    target.update_days(table(schema, (10, TUESDAY)), sum_by_date)
    target.append(table(schema, (4, TUESDAY)))
    assert_rows_equal(target.read(), [(1, MONDAY), (15, TUESDAY), (4, TUESDAY)])
    assert_rows_equal(read_parquet(spark, output), target.read())
    assert target.read([MONDAY, WEDNESDAY]).collect() == [(1, MONDAY)]


@example(
    notes=[
        "",
        " ",
        '"',
        '""',
        "\\",
        'a\\"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "#",
        "\x00",
        "\ufeff",
        "note",
        "NULL",
    ]
)
@example(notes=["x" * 300_000])
@given(
    notes=st.lists(st.text(' ,"\\\r\n\t#aé🌱', max_size=6), min_size=40, max_size=60)
)
def test_csv_round_trip_preserves_arbitrary_text(spark, table, tmp_path_factory, notes):
    df = table(
        "n int, note string, x double",
        *[(n, note, n / 7) for n, note in enumerate([None, *notes])],
        [None] * 3,
    )
    assert_rows_equal(
        CsvTable(spark, str(tmp_path_factory.mktemp("csv"))).publish(df), df
    )


def test_csv_round_trip_preserves_fractional_seconds(spark, table, output):
    df = table(
        "time timestamp_ntz",
        *[
            (at(f"2026-03-29 02:30:00{fraction}"),)
            for fraction in ("", ".5", ".000001")
        ],
    )
    assert_rows_equal(CsvTable(spark, output).publish(df), df)


def test_csv_export_is_sorted_and_overwrites_previous_export(spark, table, output):
    schema = "note string, site int, day date, time_of_measurement int"
    export_csv(table(schema, ("old", 9, MONDAY, 0)), ["site"], output)
    sheet_df = table(
        schema, ("a", None, MONDAY, 61), ("b", 2, None, -5), ("c,d", 1, TUESDAY, 0)
    )
    files = sorted(
        Path(export_csv(sheet_df, ["site"], output).folder.removeprefix("file:")).rglob(
            "*.csv"
        )
    )
    assert [
        row for file in files for row in csv.reader(file.read_text().splitlines())
    ] == [
        ["position", "note", "site", "day", "time_of_measurement"],
        ["1", "c,d", "1", "2026-03-03", "00:00:00"],
        ["2", "b", "2", "", ""],
        ["3", "a", "", "2026-03-02", "00:01:01"],
    ]


@pytest.mark.parametrize("known_to_arrow", [True, False])
def test_archive_round_trips_through_unpacked_files(
    spark, table, tmp_path, known_to_arrow
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trials.link./shared", tmp_path.as_uri()
    )
    folder = (
        str(tmp_path / "Versuch Süd")
        if known_to_arrow
        else "viewfs://trials/shared/inbox"
    )
    rows = [
        (-1, "Süd/ü?>~ 🌱", at("2026-03-29 02:30:00.000001"), b"\x00\xff\r\n"),
        (5, None, None, b"y"),
    ]
    rows += [
        (20_000, "too long for a file name" * 20, None, b"x"),
        (4, "", at("2026-01-01"), None),
    ]
    archive_df = table(
        "id bigint, note string, time timestamp_ntz, content binary",
        *rows,
        (3, "empty", None, b""),
    )
    manifest_df = unpack_archive(archive_df, folder, "id", ".bin")
    assert_rows_equal(
        read_registered(folder, manifest_df, "id", ".bin"),
        [*rows, (3, "empty", None, None)],
    )
    with pytest.raises(FileExistsError):
        unpack_archive(archive_df, folder, "id", ".bin")


def test_staging_writes_to_configured_checkpoint_dir(spark):
    files = session.staged(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(session.get_shared_dir(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)


@pytest.mark.parametrize("fails", [False, True])
def test_job_cleans_up_only_its_own_staging_tables(spark, output, fails):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = session.staged(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())

    @session.cleans_up
    def duplicate_rows(df):
        return Table(spark, output).publish(session.staged(df.union(df)))

    @session.cleans_up
    def job():
        staged_df = session.staged(input_df)
        assert (
            duplicate_rows(staged_df).count() == 2 * staged_df.count()
            and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        )
        if fails:
            raise InterruptedError

    with contextlib.suppress(InterruptedError):
        job()
    assert set(checkpoint_dir.iterdir()) == paths_before and (
        input_df.count(),
        read_parquet(spark, output).count(),
    ) == (3, 6)
