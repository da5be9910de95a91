import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, at, day, stopping_at_write
from tests.test_loggers import CHANNELS, VALID_DOWNLOAD
from tilth.plans.loggers.convert import load_new_files
from tilth.plans.series import directives, refresh
from tilth.plans.series.rollup import AGGREGATION_NAMES, daily_statistics
from tilth.plans.series.selection import Selection, select_series
from tilth.plans.store.records import append_records, open_store, replace_records
from tilth.sources.tables import Table

FIRST = day("2025-10-18")
SECOND = day("2025-10-19")
DIRECTIVE_CASES = {
    "STDVAR: rain": [("rain", None, None, None)],
    "STDVAR: wind*0.5": [("wind", 0.5, None, None)],
    "see STDVAR:soil_water*100,mean": [("soil_water", 100.0, "mean", None)],
    "air\nSTDVAR: t_min*10, min\nSTDVAR: t_max*10, max": [
        ("t_min", 10.0, "min", None),
        ("t_max", 10.0, "max", None),
    ],
    "STDVAR: rain *10": [("rain", 10.0, None, None)],
    "STDVAR: rain\r\nSTDVAR: wind, max\r\n": [
        ("rain", None, None, None),
        ("wind", None, "max", None),
    ],
    "STDVAR:\nrain": [("rain", None, None, None)],
    "STDVAR: rain*0, Sum": [("rain", 0.0, "Sum", "zero_factor")],
    "STDVAR: rain, Sum": [("rain", None, "Sum", "unknown_aggregation")],
    "stdvar: rain": [],
    None: [],
}
MALFORMED_DIRECTIVES = [
    "STDVAR: rain*-1",
    "STDVAR: rain*1e3",
    "STDVAR: rain*.5",
    "STDVAR: rain*10 , sum",
    "STDVAR: rain, min, max",
]


@pytest.fixture
def datasets(table):
    return table(
        "datasets",
        (1, 7, 10, 1, None),
        (2, 7, 10, 1, 0.3),
        (3, 7, 10, 1, 0.6),
        (4, 8, 10, 1, None),
    )


@pytest.fixture
def records(table):
    rows = [
        (1, "2025-10-18 06:00:00", 10.0),
        (1, "2025-10-18 18:00:00", 30.0),
        (1, "2025-10-19 23:59:59.5", None),
        (1, "2025-10-20 00:00:00", 99.0),
        (2, "2025-10-18 09:00:00", 50.0),
        (4, "2025-10-18 09:00:00", 77.0),
    ]
    return table(
        "records",
        *[(dataset_id, at(time), value, at(time)) for dataset_id, time, value in rows],
    )


@pytest.fixture
def series(records, datasets):
    return select_series(
        records,
        datasets,
        Selection(valuetype=1, project=7, first_day=FIRST, last_day=SECOND),
    )


def test_directive_grammar(table):
    valuetypes = table(
        "valuetype_id bigint, comment string",
        *enumerate([*DIRECTIVE_CASES, *MALFORMED_DIRECTIVES]),
    )
    expected = [
        (n, position, *fields)
        for n, parsed in enumerate(DIRECTIVE_CASES.values())
        for position, fields in enumerate(parsed, 1)
    ]
    assert_rows_equal(directives.parse_directives(valuetypes), expected)
    assert_rows_equal(
        directives.malformed_directives(valuetypes).select("text"),
        list(zip(MALFORMED_DIRECTIVES)),
    )


def test_directive_marker_is_configurable(table):
    valuetypes = table("valuetype_id bigint, comment string", (1, "STDVAR: a\n[to] b"))
    assert [
        directive.variable
        for directive in directives.collect_directives(valuetypes, "[to]")
    ] == ["b"]


def test_exceeding_max_directives_raises_instead_of_truncating(table, monkeypatch):
    monkeypatch.setattr(directives, "MAX_DIRECTIVES", 1)
    with pytest.raises(ValueError, match="several runs"):
        directives.collect_directives(
            table("valuetype_id bigint, comment string", (1, "STDVAR: a\nSTDVAR: b"))
        )


def test_all_aggregations_on_populated_and_all_null_days(table, series):
    expected = {
        "mean": (2.0, None),
        "min": (1.0, None),
        "max": (3.0, None),
        "sum": (4.0, 0.0),
        "prod": (3.0, 1.0),
        "std": (2**0.5, None),
        "var": (2.0, None),
        "sem": (1.0, None),
        "count": (2.0, 0.0),
        "size": (2.0, 1.0),
        "first": (1.0, None),
        "last": (3.0, None),
        "median": (2.0, None),
        "nunique": (2.0, 0.0),
    }
    comment = "\n".join(f"STDVAR: {name}*10, {name}" for name in AGGREGATION_NAMES)
    parsed_directives = directives.collect_directives(
        table("valuetype_id bigint, comment string", (1, comment))
    )
    daily_df = directives.daily_variables(series, parsed_directives).filter(
        "level IS NULL"
    )
    assert_rows_equal(
        daily_df.select("variable", "date", "time_s", "value"),
        [
            (name, *row)
            for name, values in expected.items()
            for row in zip((FIRST, SECOND), (43_200, 86_399), values)
        ],
    )


def test_min_count_returns_null_instead_of_zero_for_missing_rain(series):
    sums_df = daily_statistics(series, {"rain": "sum"}, min_count=1).select(
        "date", "level", "rain"
    )
    assert_rows_equal(
        sums_df, [(FIRST, None, 40.0), (FIRST, 0.3, 50.0), (SECOND, None, None)]
    )


def test_accepts_custom_aggregation_and_rejects_unknown_name(series):
    ranges_df = daily_statistics(
        series, {"span": lambda value: F.max(value) - F.min(value)}
    )
    assert_rows_equal(ranges_df.select("span"), [(20.0,), (0.0,), (None,)])
    with pytest.raises(ValueError, match="'Mean'"):
        daily_statistics(series, {"value": "Mean"})


def test_last_dataset_only_skips_empty_datasets(records, datasets):
    last_dataset_df = select_series(
        records, datasets, Selection(project=7, last_dataset_only=True)
    )
    assert_rows_equal(last_dataset_df.select("dataset_id", "level"), [(2, 0.3)])


@pytest.fixture
def store(spark, records, tmp_path):
    append_records(records, str(tmp_path / "store"))
    return open_store(spark, str(tmp_path / "store"))


def test_refresh_overwrites_only_affected_partitions_and_is_idempotent(
    table, store, datasets, output
):
    before_df = refresh.refresh_daily_means(store, datasets, output)
    append_records(
        table("records", (2, at("2025-10-18 10:00"), 70.0, at("2025-11-30"))),
        store.path,
    )
    with stopping_at_write("output"):
        refresh.refresh_daily_means(store, datasets, output)
    after_df = refresh.refresh_daily_means(store, datasets, output)
    assert {
        file.split("/")[-2]
        for file in set(after_df.inputFiles()) - set(before_df.inputFiles())
    } == {f"date={FIRST}"}
    revised_df = refresh.changes_since(after_df, 1).filter("status <> 'kept'")
    assert_rows_equal(revised_df, [(1, 10, 0.3, FIRST, 2, 60.0, 50.0, "revised")])
    assert sorted(
        refresh.refresh_daily_means(store, datasets, output).inputFiles()
    ) == sorted(after_df.inputFiles())


def test_refresh_includes_late_loaded_file_after_republish(
    spark, table, store, datasets, tmp_path, output
):
    files_df = table(
        "logger_files",
        (1, "old", at("2020-01-01"), VALID_DOWNLOAD),
        (2, "new", at("2026-06-01"), VALID_DOWNLOAD),
    )
    for mapped_loggers, expected_count in ((["new"], 6 + 8), (["new", "old"], 6 + 16)):
        channel_map = table(
            "channel_map",
            *[(1, logger, name, 3) for logger in mapped_loggers for name in CHANNELS],
        )
        load_new_files(
            files_df, channel_map, store.path, str(tmp_path / "reports"), CHANNELS
        )
        means_df = refresh.refresh_daily_means(store, datasets, output)
        assert means_df.agg(F.sum("n_rows")).first()[0] == expected_count
        Table(spark, output, by_day=True).publish(means_df)


def test_overwritten_store_triggers_full_refresh(records, store, datasets, output):
    refresh.refresh_daily_means(store, datasets, output)
    replace_records(records.filter("dataset_id = 2"), store.path)
    assert_rows_equal(
        refresh.refresh_daily_means(store, datasets, output).select("n_rows", "total"),
        [(1, 50.0)],
    )
