import pytest

from tests.helpers import assert_rows_equal, day
from tilth.plans.samples.harmonise import import_into_sheet, merge_keys
from tilth.sources.tables import read_parquet

DAY = day("2025-07-01")
SHEET = (
    "treatment_number bigint, date_of_measurement date, RP int, time_of_measurement int, height double, "
    "height_stdev double, mass double, number_of_samples bigint"
)


@pytest.fixture
def run_import(table, output):
    samples = table(
        "id string, day date, RP int, h_cm double, mass double, clock string, observer string",
        ("A", DAY, 1, 100.0, 4.0, "10:00:00", "x"),
        ("A", DAY, 2, 120.0, 5.0, "10:30:00", "x"),
        ("A", DAY, 3, None, 9.0, "11:00:02", "x"),
        ("B", DAY, 1, 80.0, 3.0, "noon", "y"),
        ("Z", DAY, 1, 50.0, 1.0, "13:00:00", "y"),
    )
    defaults = {
        "column_map": {
            "day": "date_of_measurement",
            "clock": "time_of_measurement",
            "h_cm": "height",
        },
        "id_map": table("plot_map", (1, 9, "A"), (2, 2, "B"), (3, 1, "A")),
        "id_column": "id",
        "unit_factors": {"height": 0.01},
    }
    return lambda **options: import_into_sheet(
        samples, table(SHEET), "growth", output, **defaults | options
    )


def test_summaries_count_first_measure_and_exclude_unknown_plots(
    spark, run_import, output
):
    expected = [
        (1, DAY, None, 37_800, 1.1, 0.02**0.5, 6.0, 2),
        (2, DAY, None, None, 0.8, None, 3.0, 1),
    ]
    for _ in range(2):
        assert_rows_equal(run_import(summarise=True), expected)
    assert read_parquet(spark, f"{output}/unknown_codes").collect() == [("Z", 1)]


def test_counted_measure_is_configurable(run_import):
    counts = run_import(summarise=True, counted="mass").select(
        "treatment_number", "number_of_samples"
    )
    assert dict(counts.collect()) == {1: 3, 2: 1}


def test_unaggregated_import_keeps_rows_with_unknown_plots(run_import):
    actual = run_import().select("treatment_number", "RP", "height")
    assert_rows_equal(
        actual, [(1, 1, 1.0), (1, 2, 1.2), (1, 3, None), (2, 1, 0.8), (None, 1, 0.5)]
    )


@pytest.mark.parametrize("name", ["observer", "height_stdev"])
def test_unit_factor_requires_column_in_source_and_target(run_import, name):
    with pytest.raises(ValueError, match=name):
        run_import(unit_factors={name: 2})


def test_merge_keys():
    treatment_col = "treatment_number"
    date_col = "date_of_measurement"
    assert merge_keys(["RP", date_col, treatment_col]) == [
        treatment_col,
        date_col,
        "RP",
    ]
    assert merge_keys([treatment_col, "RP"]) == [treatment_col, "RP"]
    assert merge_keys([treatment_col, date_col, "time_of_measurement"]) == [
        treatment_col,
        date_col,
    ]
    assert merge_keys([treatment_col, "mass"]) == [treatment_col]
    with pytest.raises(ValueError, match=treatment_col):
        merge_keys([date_col, "RP"])
