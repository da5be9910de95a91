"""Check that task and broadcast sizes stay bounded as tables grow, with no unnecessary scans or shuffles."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, counting_rows, day, most_rows, settings
from tilth.operators import upsert
from tilth.operators.hot import SLICE_ROWS_SETTING
from tilth.plans.exports.export import Measurements
from tilth.plans.loggers.convert import merge_readings
from tilth.plans.samples.context import growth_intervals
from tilth.plans.series.selection import attach_metadata
from tilth.plans.workbooks.merge import sheet_values
from tilth.plans.workbooks.series import export_into_workbooks
from tilth.registry import discover_queries, load_duckdb_sql
from tilth.sources.catalog import read_table

N_RECORDS, TASK_ROWS = 60_000, 3_000
SMALL_TASK_CONF = {
    "spark.tilth.taskRows": TASK_ROWS,
    SLICE_ROWS_SETTING: 800,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}


@pytest.fixture(scope="module")
def store(spark, table, tmp_path_factory):
    """A data folder with one records file: many low-rate sensors, a high-rate one, and a key repeated 2,400 times."""
    data_dir = tmp_path_factory.mktemp("store")
    time = "TIMESTAMP_NTZ '2026-03-27' + make_dt_interval(0, 0, 0, if(id % 25 = 1, 0, 5 * id + id DIV 25000 * 20000))"
    spark.range(N_RECORDS, numPartitions=1).selectExpr(
        "if(id % 25 < 3, 1, 2 + id % 500) AS dataset_id",
        f"{time} AS time",
        "nullif(id % 97, 0) / 4 AS value",
        f"{time} + make_dt_interval(0, int(id % 53)) AS stored_at",
    ).write.parquet(f"{data_dir}/records.parquet")
    table("datasets", (1, 7, 1, 5, None), (900, 7, 1, 5, None)).write.parquet(
        f"{data_dir}/datasets.parquet"
    )
    return data_dir


def assert_correct_with_small_tasks(spark, data_dir, query_name):
    with settings(spark, SMALL_TASK_CONF), most_rows(spark) as max_rows:
        result = discover_queries()[query_name](spark, str(data_dir)).toArrow()
    assert 0 < max_rows["held"] < 3 * TASK_ROWS and len(result) > 0
    with duckdb.connect() as connection:
        for path in data_dir.iterdir():
            connection.read_parquet(f"{path}/*.parquet").create_view(path.stem)
        assert_rows_equal(
            result, connection.sql(load_duckdb_sql()[query_name]).to_arrow_table()
        )


@pytest.mark.parametrize("year", [1969, 2026])
def test_growth_intervals_does_not_broadcast_exploded_days(spark, table, year):
    first, second, third = (
        day(f"{year}-{date}") for date in ("01-01", "10-28", "10-29")
    )
    heights = table(
        "sampled_on date, h_cm double", (first, 0.0), (second, 300.0), (third, 302.0)
    )
    treatment = F.explode(F.sequence(F.lit(1), F.lit(50))).alias("treatment_number")
    values = {
        "01-01 00:00": 1.0,
        "06-15 12:00": 2.0,
        "10-27 23:59": 6.0,
        "10-28 00:00": 7.0,
        "10-29 00:00": 9.0,
    }
    records = table(
        "records",
        *[
            (1, at(f"{year}-{time}"), value, at("2027-01-01"))
            for time, value in values.items()
        ],
    )
    with most_rows(spark) as max_rows:
        series = attach_metadata(records, table("datasets", (1, 7, 1, 11, None)))
        growth = growth_intervals(heights.select("*", treatment), series).collect()
    expected = [
        (1, first, second, 0.0, 3.0, 0.01, 3, 2.0),
        (1, second, third, 3.0, 3.02, 0.02, 1, 7.0),
    ]
    assert_rows_equal([row for row in growth if row.n_readings], expected)
    assert max_rows["broadcast"] <= len(growth) == 100


def test_workbook_export_scans_store_once_and_deduplicates_overlapping_days(
    spark, table, tmp_path, output
):
    times = [
        at(f"2026-04-{n:02} {hour:02}:00") for n in range(1, 12) for hour in (1, 3)
    ]
    readings = [(1, time, float(time.day * time.hour), time) for time in times]
    table("records", *readings).write.parquet(f"{tmp_path}/records.parquet")
    valuetypes = table(
        "valuetypes", (2, "rain", "mm", "STDVAR: rain, sum\nSTDVAR: usual, median")
    )
    records = read_table(spark, str(tmp_path), "records")
    datasets = table("datasets", (1, 7, 5, 2, None))
    periods = [(1, 5), (1, 5), (2, 3), (4, 6), (6, 6), (7, 7), (9, 11)]
    date_ranges = [[day(f"2026-04-{n:02}") for n in period] for period in periods]
    requests = table(
        "export_requests",
        *[(n, 1, None, 5, None, *period) for n, period in enumerate(date_ranges)],
    )
    headers = enumerate(["weather_station_id", "weather_date", "rain", "usual"], 1)
    cells = table(
        "workbook_cells",
        *[(1, 1, "WEATHER", 4, col_no, name) for col_no, name in headers],
    )
    with counting_rows(spark) as row_counts:
        merged = export_into_workbooks(
            Measurements(records, datasets, valuetypes), requests, cells, output
        )
    factors = {"rain": 4.0, "usual": 2.0}
    expected = [
        (day(f"2026-04-{n:02}"), name, n * factors[name])
        for n in range(1, 12)
        if n != 8
        for name in factors
    ]
    assert_rows_equal(
        sheet_values(merged).select("date", "variable", "value"), expected
    )
    assert row_counts["scanned"] == len(readings)


@pytest.mark.parametrize("most_gathered", [0, 1, 100])
def test_upsert_fans_out_only_on_duplicate_steps(table, monkeypatch, most_gathered):
    monkeypatch.setattr(upsert, "_MAX_GATHERED", most_gathered)
    repeated = [(1, 0, 1.0), (1, 0, None), (1, 1, 2.0), (1, 2, 3.0), (1, 2, 4.0)]
    values = table(
        "k int, step int, value double",
        *repeated,
        (2, 1, 6.0),
        (2, 0, 5.0),
        (3, 2, 7.0),
        (4, 1, None),
    )
    candidates = (
        upsert.StepwiseUpsert(values, ["k"]).offers().select("k", "offers.value")
    )
    fanned_out = [
        (1, [*first, 2.0, last]) for first in ([1.0], []) for last in (3.0, 4.0)
    ]
    assert_rows_equal(candidates, [*fanned_out, (2, [5.0, 6.0]), (3, [7.0]), (4, [])])


def test_merge_readings_shuffles_each_row_once_with_bounded_task_size(
    spark, table, store, output
):
    records = read_table(spark, str(store), "records")
    times = [at("2026-03-27"), at("2026-05-01")]
    lineage_schema = (
        "file_id bigint, received_at timestamp_ntz, line_no int, channel int"
    )
    downloaded = [(1, at("2026-06-01"), 5, 1, time, 1, -1.0) for time in times]
    readings = table(
        f"{lineage_schema}, time timestamp_ntz, dataset_id bigint, value double",
        *downloaded,
    )
    with settings(spark, SMALL_TASK_CONF), counting_rows(
        spark
    ) as row_counts, most_rows(spark) as max_rows:
        merged = merge_readings(records, readings, output)
    changed = merged.filter("action <> 'unchanged'").select("time", "value", "action")
    assert_rows_equal(
        changed, [(times[0], -1.0, "updated"), (times[1], -1.0, "inserted")]
    )
    assert merged.count() == records.select("dataset_id", "time").distinct().count() + 1
    assert row_counts["shuffled"] < 1.1 * N_RECORDS and max_rows["held"] < 3 * TASK_ROWS
    assert len(merged.inputFiles()) < 2 * N_RECORDS / TASK_ROWS
