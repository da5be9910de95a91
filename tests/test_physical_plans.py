"""Tests for the physical plan properties that jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import counting_rows, settings
from tilth.operators.hot import SLICE_ROWS_SETTING
from tilth.operators.joins import resolve_mapping, lookup
from tilth.operators.upsert import upsert
from tilth.plans.series.selection import attach_metadata, select_days
from tilth.plans.store.records import append_records, get_current_readings, open_store
from tilth.registry import discover_queries
from tilth.sources import loggers, workbooks
from tilth.sources.catalog import read_table, read_tables
from tilth.sources.files import unpack_archive

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
LARGE_TABLE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_filters_and_projections_are_pushed_down(spark, tiny_data, plan_of):
    plan = plan_of(discover_queries()["series_by_valuetype"](spark, tiny_data))
    for pushed_filter in (
        "GreaterThanOrEqual(time,2026-03-05T00:00)",
        "LessThan(time,2026-05-28T00:00)",
        "EqualTo(project_id,7)",
    ):
        assert pushed_filter in plan
    assert "stored_at" not in plan


def test_date_range_filter_prunes_store_partitions(spark, tiny_data, output, plan_of):
    append_records(read_table(spark, tiny_data, "records"), output)
    plan = plan_of(
        select_days(open_store(spark, output).read(), "2026-04-01", "2026-04-02")
    )
    assert re.search(r"PartitionFilters: \[[^]]*2026-04-01[^]]*2026-04-0[23]", plan)


@pytest.mark.parametrize(
    "name",
    ["attach_dataset_metadata", "map_channels", "map_custom_ids", "dictionary_join"],
)
def test_broadcast_is_not_forced_for_unbounded_tables(
    spark, tiny_data, plan_of, name, monkeypatch
):
    monkeypatch.setattr(loggers, "MAX_BROADCAST_CHANNELS", 0)
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in plan_of(discover_queries()[name](spark, tiny_data))


def test_join_with_filtered_datasets_does_not_shuffle_records(
    spark, sample_data, plan_of
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert " Exchange " not in plan_of(
            discover_queries()["series_by_site"](spark, sample_data)
        )
        assert " Exchange " in plan_of(
            discover_queries()["attach_dataset_metadata"](spark, sample_data)
        )


def test_logger_files_are_parsed_once_without_python_udfs_or_shuffling_readings(
    spark, tiny_data, plan_of
):
    plan = plan_of(discover_queries()["map_channels"](spark, tiny_data))
    assert plan.count("coalesce(content") == 1 and not re.search("Python|Arrow", plan)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["datalogger"]


def get_shuffled_columns(df):
    def visit(node):
        children, output = node.children(), node.output()
        columns = (
            {output.apply(n).name() for n in range(output.size())}
            if node.nodeName() == "Exchange"
            else set()
        )
        return columns.union(
            *(visit(children.apply(n)) for n in range(children.size()))
        )

    return visit(df._jdf.queryExecution().executedPlan().initialPlan())


@pytest.mark.parametrize("registered", [True, False])
def test_file_contents_are_never_shuffled(spark, tiny_data, output, registered):
    logger_files, workbook_files, channel_map = read_tables(
        spark, tiny_data, "logger_files", "workbook_files", "channel_map"
    )
    logger_files = unpack_archive(
        logger_files, f"{output}/loggers", "file_id", loggers.SUFFIX
    )
    workbook_files = unpack_archive(
        workbook_files, f"{output}/books", "workbook_id", workbooks.SUFFIX
    )
    with settings(spark, NO_BROADCAST_CONF):
        files = loggers.read_logger_folder(
            spark, f"{output}/loggers", logger_files if registered else None
        )
        cells = workbooks.decode_folder(
            spark, f"{output}/books", workbook_files if registered else None
        )
        for df in (loggers.readings(loggers.validate_files(files, channel_map)), cells):
            assert get_shuffled_columns(df) and not get_shuffled_columns(df) & {
                "content",
                "lines",
            }


@pytest.mark.parametrize(
    "name",
    [
        "daily_rollup",
        "daily_time_weighted_mean",
        "record_gaps",
        "stuck_sensor_runs",
        "review_sample",
        "sigma_clipped_limits",
    ],
)
def test_records_are_shuffled_once(spark, tiny_data, plan_of, name):
    assert plan_of(discover_queries()[name](spark, tiny_data)).count(" Exchange ") == 1


@pytest.mark.parametrize(
    "name, scans",
    [
        ("attach_dataset_metadata", 1),
        ("daily_rollup", 2),
        ("daily_rollup_by_directive", 2),
    ],
)
def test_records_are_scanned_at_most_twice_even_with_hot_groups(
    spark, sample_data, name, scans
):
    with settings(spark, NO_BROADCAST_CONF | {SLICE_ROWS_SETTING: 32}), counting_rows(
        spark
    ) as row_counts:
        discover_queries()[name](spark, sample_data).write.format("noop").mode(
            "append"
        ).save()
    assert (
        row_counts["scanned"]
        == scans * read_table(spark, sample_data, "records").count()
    )
    assert (row_counts["written"] > 0) == (
        scans > 1
    ), "only the histograms of hot groups are written"


@pytest.mark.parametrize("name", ["import_samples", "import_samples_summarized"])
def test_import_scans_samples_once(spark, tiny_data, name):
    with settings(spark, NO_BROADCAST_CONF), counting_rows(
        spark, "field_samples"
    ) as row_counts:
        discover_queries()[name](spark, tiny_data)
    assert (
        row_counts["scanned"] == read_table(spark, tiny_data, "field_samples").count()
    )


def test_aqe_splits_skewed_join_partitions(spark, plan_of):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        join_key, F.sqrt("id").alias("x")
    )
    uniform_df = spark.range(60_000).select(
        F.col("id").alias("k"), F.sqrt("id").alias("x"), F.col("id").alias("n")
    )
    time = (
        F.lit("2026-03-01").cast("timestamp_ntz") + F.make_dt_interval(secs="x")
    ).alias("time")
    records = skewed_df.select(
        F.col("k").alias("dataset_id"),
        time,
        F.col("x").alias("value"),
        time.alias("stored_at"),
    )
    datasets = uniform_df.selectExpr(
        "k AS dataset_id", "n AS valuetype_id", "n AS site_id", "x AS level"
    )
    with settings(spark, LARGE_TABLE_CONF):
        for joined_df in (
            upsert(skewed_df, uniform_df, ["k"]),
            upsert(uniform_df, skewed_df, ["k"]),
            lookup(skewed_df, resolve_mapping(uniform_df, ["k"], "n", ["x"]), ["k"]),
            get_current_readings(attach_metadata(records, datasets), "site"),
        ):
            joined_df.collect()
            assert "skew=true" in plan_of(joined_df)
