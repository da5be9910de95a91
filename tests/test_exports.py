import pytest

from tests.helpers import assert_rows_equal, at, day, stopping_at_write
from tilth.plans.exports.export import (
    Measurements,
    export_series,
    export_site,
    export_valuetype,
)
from tilth.plans.sheets.layout import SOIL_COLUMNS, WEATHER_COLUMNS, Sheet
from tilth.sources.tables import Table, read_parquet

DAY = day("2026-04-01")
COMMENTS = {
    1: "STDVAR: t_min*10, min\nSTDVAR: t_max*10, max",
    2: "STDVAR: rain\nSTDVAR: Rain, sum\nSTDVAR: t_min*0, min\nSTDVAR: t_max, highest",
    3: "STDVAR: soil_water*100, mean",
    4: "STDVAR: t_min, min",
}


@pytest.fixture
def store(table):
    readings = [(1, 6, 200.0), (2, 7, 1.0), (2, 19, 2.0), (3, 10, 20.0), (3, 14, 30.0)]
    return Measurements(
        table(
            "records",
            *[
                (dataset_id, at(f"{DAY} {hour:02}:00"), value, at("2026-05-01"))
                for dataset_id, hour, value in readings
            ],
        ),
        table(
            "datasets",
            (1, 7, 5, 1, 2.0),
            (2, 7, 5, 2, None),
            (3, 7, 6, 3, 0.3),
            (4, 7, 5, 4, None),
        ),
        table(
            "valuetypes",
            *[
                (valuetype_id, None, None, comment)
                for valuetype_id, comment in COMMENTS.items()
            ],
        ),
    )


@pytest.fixture
def weather(table):
    schema = "weather_station_id bigint, weather_date date, t_min double, t_max double, rain double"
    return Sheet("weather", table(schema, (5, DAY, None, 25.0, None)), WEATHER_COLUMNS)


@pytest.fixture
def soil(table):
    schema = "sampling_location_number bigint, date_of_measurement date, time_of_measurement int, soil_water double"
    return Sheet("soil", table(schema, (6, DAY, 100, 0.9)), SOIL_COLUMNS)


def test_export_site_fills_nulls_and_reports_skipped_variables_and_duplicate_keys(
    spark, store, weather, soil, output
):
    sheets = {"weather": weather.rows, "soil": soil.rows}
    merged = export_site(store, sheets, output, 5, None, DAY, DAY, WEATHER_COLUMNS)
    assert_rows_equal(
        merged["weather"], [(5, DAY, 20.0, 25.0, 1.0), (5, DAY, 20.0, 25.0, 2.0)]
    )
    assert not Table(spark, f"{output}/soil").versions()
    assert_rows_equal(
        read_parquet(spark, f"{output}/skipped_variables"),
        [
            (2, 2, "Rain", "no_sheet"),
            (2, 3, "t_min", "zero_factor"),
            (2, 4, "t_max", "unknown_aggregation"),
            (4, 1, "t_min", "no_data"),
        ],
    )
    assert_rows_equal(
        read_parquet(spark, f"{output}/multiplied_keys/weather"),
        [(2, 1, "rain", 5, DAY, 2)],
    )


def test_exports_merge_incrementally_without_compounding_factors(
    store, weather, output
):
    sheets = {"weather": weather.rows}
    export_valuetype(
        store, sheets, output, 1, 7, DAY, DAY, WEATHER_COLUMNS, overwrite=True
    )
    merged = export_valuetype(store, sheets, output, 2, 7, DAY, DAY, WEATHER_COLUMNS)
    assert_rows_equal(
        merged["weather"], [(5, DAY, 20.0, 20.0, 1.0), (5, DAY, 20.0, 20.0, 2.0)]
    )


def test_export_targets_last_matching_sheet_and_requires_date_column(
    spark, store, soil, output
):
    undated = Sheet("summary", soil.rows.drop("date_of_measurement"))
    merged = export_series(store, [soil, undated], output)
    assert merged["soil"] is soil.rows
    assert (3, 1, "soil_water", "no_date_column") in read_parquet(
        spark, f"{output}/skipped_variables"
    ).collect()


def test_mean_time_is_a_merge_key_unless_overridden(store, soil, output):
    assert_rows_equal(
        export_series(store, [soil], output)["soil"],
        [(6, DAY, 100, 0.9), (6, DAY, 43_200, 0.25)],
    )
    by_day = Sheet(
        "by_day",
        soil.rows,
        SOIL_COLUMNS,
        merge_on=[SOIL_COLUMNS.site, SOIL_COLUMNS.date],
    )
    assert_rows_equal(
        export_series(store, [by_day], output, overwrite=True)["by_day"],
        [(6, DAY, 100, 0.25)],
    )


def test_parses_string_keys_and_skips_sheets_with_unparseable_keys(
    spark, table, store, output
):
    schema = "sampling_location_number int, date_of_measurement string, time_of_measurement string, soil_water double"
    valid_sheet = Sheet(
        "typed_in",
        table(
            schema, (6, "2026-04-01 08:00:00", "12:00:00", None), (7, None, None, 0.5)
        ),
    )
    assert_rows_equal(
        export_series(store, [valid_sheet], output)["typed_in"],
        [(6, DAY, 43_200, 0.25), (7, None, None, 0.5)],
    )
    invalid_sheet = Sheet("vague", table(schema, (6, "spring", None, None)))
    assert export_series(store, [invalid_sheet], output)["vague"] is invalid_sheet.rows
    assert (3, 1, "soil_water", "unreadable_key") in read_parquet(
        spark, f"{output}/skipped_variables"
    ).collect()


@pytest.mark.parametrize("key", [SOIL_COLUMNS.level, "soil_water"])
def test_rejects_invalid_merge_keys(soil, key):
    with pytest.raises(ValueError, match=key):
        Sheet("soil", soil.rows, SOIL_COLUMNS, merge_on=[SOIL_COLUMNS.date, key])


def test_restart_resumes_remaining_sheets_and_is_idempotent(
    spark, store, weather, soil, output
):
    Table(spark, f"{output}/soil").publish(soil.rows)
    with stopping_at_write("output/soil"):
        export_series(store, [weather, soil], output, run="april")
    assert_rows_equal(read_parquet(spark, f"{output}/soil"), soil.rows)
    for _ in range(2):
        merged = export_series(store, [weather, soil], output, run="april")
        assert {name: df.count() for name, df in merged.items()} == {
            "weather": 2,
            "soil": 2,
        }
