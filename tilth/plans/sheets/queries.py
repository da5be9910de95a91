"""Entry points for running sheet jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.sheets import delivery, weather
from tilth.plans.sheets.layout import SOIL_COLUMNS, WEATHER_COLUMNS, Sheet
from tilth.session import new_output_dir
from tilth.sources.catalog import read_table, read_tables


def sheet_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the soil sheet to CSV and return the exported rows."""
    keys = list(SOIL_COLUMNS.by_role.values())
    return delivery.export_csv(
        read_table(spark, data_dir, "soil_sheet"),
        keys,
        new_output_dir(spark, "soil_csv"),
    ).rows


def sheet_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the growth, soil and weather sheets, which would fan out rows in the next merge."""
    keys_by_sheet = {
        "growth_sheet": {
            "site": "treatment_number",
            "date": "date_of_measurement",
            "rp": "rp",
        },
        "soil_sheet": SOIL_COLUMNS.by_role,
        "weather_sheet": {"site": WEATHER_COLUMNS.site, "date": WEATHER_COLUMNS.date},
    }
    report = delivery.report_duplicate_keys(
        {
            name: (read_table(spark, data_dir, name), keys)
            for name, keys in keys_by_sheet.items()
        }
    )
    return report.select(
        "sheet", "site", "date", "time_s", "level", "rp", "n_rows", "n_variants"
    )


def weather_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and whole-season weather statistics, per station and across all stations."""
    return weather.period_summary(read_table(spark, data_dir, "weather_sheet"))


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative growing degree days and rainfall per station and day."""
    return weather.degree_days(read_table(spark, data_dir, "weather_sheet"))


def merge_submitted_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing values in the weather sheet from the archived workbooks."""
    cells, weather_df = read_tables(spark, data_dir, "workbook_cells", "weather_sheet")
    target = Sheet("weather_sheet", weather_df, WEATHER_COLUMNS)
    return weather.merge_submissions(
        cells, "WEATHER", target, new_output_dir(spark, "sheets")
    )
