"""Export queries that run against a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.columns import union_tagged
from tilth.plans.exports.export import (
    Measurements,
    export_series,
    export_site,
    export_valuetype,
    preview_changes,
)
from tilth.plans.season import FIRST_DAY, LAST_DAY, PROJECT, WEATHER_STATION
from tilth.plans.series.valuetypes import SOIL_WATER
from tilth.plans.sheets.layout import SOIL_COLUMNS, WEATHER_COLUMNS, Sheet
from tilth.session import new_output_dir
from tilth.sources.catalog import read_table, read_tables

SOIL, WEATHER = "soil_sheet", "weather_sheet"
_KEY_COLUMNS = {SOIL: SOIL_COLUMNS, WEATHER: WEATHER_COLUMNS}


def _read_store(spark: SparkSession, data_dir: str) -> Measurements:
    return Measurements(
        *read_tables(spark, data_dir, "records", "datasets", "valuetypes")
    )


def _sheet(spark: SparkSession, data_dir: str, name: str) -> Sheet:
    return Sheet(name, read_table(spark, data_dir, name), _KEY_COLUMNS[name])


def export_by_valuetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the soil sheet from the project's soil water probes."""
    store = _read_store(spark, data_dir)
    sheets = {SOIL: read_table(spark, data_dir, SOIL)}
    output = new_output_dir(spark, "sheets")
    return export_valuetype(
        store, sheets, output, SOIL_WATER, PROJECT, FIRST_DAY, LAST_DAY, SOIL_COLUMNS
    )[SOIL]


def export_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the weather sheet from the main weather station."""
    store = _read_store(spark, data_dir)
    sheets = {WEATHER: read_table(spark, data_dir, WEATHER)}
    output = new_output_dir(spark, "sheets")
    return export_site(
        store,
        sheets,
        output,
        WEATHER_STATION,
        None,
        FIRST_DAY,
        LAST_DAY,
        WEATHER_COLUMNS,
    )[WEATHER]


def export_all_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole store to both sheets in one resumable run and return their populated cells."""
    sheets = [_sheet(spark, data_dir, name) for name in (SOIL, WEATHER)]
    merged = export_series(
        _read_store(spark, data_dir),
        sheets,
        new_output_dir(spark, "sheets"),
        run="full-export",
    )
    cells = {
        sheet.name: replace(sheet, rows=merged[sheet.name]).filled_cells()
        for sheet in sheets
    }
    return union_tagged(cells, "sheet")


def export_weather_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite manually entered values in the weather sheet with each station's sensor values."""
    sheets = [_sheet(spark, data_dir, WEATHER)]
    return export_series(
        _read_store(spark, data_dir),
        sheets,
        new_output_dir(spark, "sheets"),
        overwrite=True,
    )[WEATHER]


def export_soil_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the soil sheet's daily values, excluding the time of day from the merge key."""
    sheet = replace(
        _sheet(spark, data_dir, SOIL),
        merge_on=[SOIL_COLUMNS.site, SOIL_COLUMNS.date, SOIL_COLUMNS.level],
    )
    output = new_output_dir(spark, "sheets")
    return export_series(
        _read_store(spark, data_dir), [sheet], output, overwrite=True, daily_only=True
    )[SOIL]


def export_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the new rows, filled cells and conflicts that a weather export would produce."""
    return preview_changes(
        _read_store(spark, data_dir), _sheet(spark, data_dir, WEATHER)
    )
