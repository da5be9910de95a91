"""Schemas and readers for the tables in a field-trial data directory. See the README for column descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.operators.columns import normalise_missing
from tilth.session import configure, create_literal_dataframe

_CELL_SCHEMA = "workbook_id bigint, sheet_pos int, sheet string, row_no int, col_no int, text string"
SCHEMAS = {
    "records": "dataset_id bigint, time timestamp_ntz, value double, stored_at timestamp_ntz",
    "datasets": "dataset_id bigint, project_id bigint, site_id bigint, valuetype_id bigint, level double",
    "valuetypes": "valuetype_id bigint, name string, unit string, comment string",
    "logger_files": "file_id bigint, datalogger string, received_at timestamp_ntz, content string",
    "channel_map": "entry_no bigint, datalogger string, channel_name string, dataset_id bigint",
    "field_samples": (
        "sample_no bigint, plot_code string, sampled_on date, h_cm double, mass double, leaf_area double, "
        "clock string, rp int, observer string, remark string"
    ),
    "plot_map": "entry_no bigint, treatment_number bigint, plot_code string",
    "growth_sheet": (
        "treatment_number bigint, date_of_measurement date, rp int, time_of_measurement int, height double, "
        "height_stdev double, mass double, mass_stdev double, leaf_area double, number_of_samples bigint, note string"
    ),
    "soil_sheet": (
        "sampling_location_number bigint, date_of_measurement date, time_of_measurement int, "
        "me_soil_layer_top_depth double, soil_water double, soil_water_stdev double, soil_temperature double, "
        "soil_conductivity double, water_table_depth double, note string"
    ),
    "weather_sheet": (
        "weather_station_id bigint, weather_date date, t_min double, t_max double, t_mean double, rain double, "
        "humidity double, radiation double, wind_run double, wind_max double, evaporation double, note string"
    ),
    "workbook_cells": _CELL_SCHEMA,
    "workbook_files": "workbook_id bigint, path string, content binary",
    "draft_cells": _CELL_SCHEMA,
    "export_requests": (
        "request_no bigint, workbook_id bigint, project_id bigint, site_id bigint, valuetype_id bigint, "
        "first_day date, last_day date"
    ),
    "unit_factors": "entry_no bigint, workbook_id bigint, sheet string, variable_name string, factor double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, replacing NaN and infinities with null."""
    return normalise_missing(
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named table's schema, as a placeholder for an optional input."""
    return create_literal_dataframe(spark, [], SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
