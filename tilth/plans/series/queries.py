"""Entry points for running time series jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.times import timestamp_lit
from tilth.plans.season import (
    FIRST_DAY,
    FIRST_PUBLICATION,
    LAST_DAY,
    PROJECT,
    WEATHER_STATION,
)
from tilth.plans.series import directives, refresh, resample, rollup, soil
from tilth.plans.series.selection import (
    SELECT_ALL,
    Selection,
    select_datasets,
    select_series,
)
from tilth.plans.series.valuetypes import SOIL_WATER, WIND_DIRECTION
from tilth.plans.store.records import append_records, open_store
from tilth.session import new_output_dir, new_work_dir
from tilth.sources.catalog import read_table, read_tables
from tilth.sources.tables import publish


def _read_series(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    return select_series(
        *read_tables(spark, data_dir, "records", "datasets"), selection
    )


def dataset_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project's soil water datasets."""
    return select_datasets(
        read_table(spark, data_dir, "datasets"),
        Selection(valuetype=SOIL_WATER, project=PROJECT),
    )


def record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project's raw records for the season, as delivered to partners."""
    selection = Selection(project=PROJECT, first_day=FIRST_DAY, last_day=LAST_DAY)
    return _read_series(spark, data_dir, selection).select(
        "dataset_id", "time", "value"
    )


def attach_dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the store by adding value type, site, level, date and time of day to every record."""
    return _read_series(spark, data_dir).select(
        "dataset_id", "valuetype_id", "site", "level", "date", "time_us", "value"
    )


def series_by_valuetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project's soil water records for the season, across all its sites."""
    selection = Selection(
        valuetype=SOIL_WATER, project=PROJECT, first_day=FIRST_DAY, last_day=LAST_DAY
    )
    return _read_series(spark, data_dir, selection).select(
        "site", "level", "date", "time_us", "value"
    )


def series_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all of the season's records from the main weather station."""
    selection = Selection(site=WEATHER_STATION, first_day=FIRST_DAY, last_day=LAST_DAY)
    return _read_series(spark, data_dir, selection).select(
        "valuetype_id", "level", "date", "time_us", "value"
    )


def last_dataset_per_valuetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series of the latest non-empty dataset for each site and value type."""
    selection = Selection(
        first_day=FIRST_DAY, last_day=LAST_DAY, last_dataset_only=True
    )
    return _read_series(spark, data_dir, selection).select(
        "site", "valuetype_id", "dataset_id", "level", "time", "value"
    )


def extract_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the directives in all value type comments and publish a report of malformed ones."""
    valuetypes = read_table(spark, data_dir, "valuetypes")
    publish(
        directives.malformed_directives(valuetypes),
        new_output_dir(spark, "malformed_directives"),
    )
    return (
        directives.parse_directives(valuetypes)
        .withColumn("usable", F.isnull("problem"))
        .drop("problem")
    )


def directive_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each record to one row per standard variable that it maps to."""
    all_directives = directives.collect_directives(
        read_table(spark, data_dir, "valuetypes")
    )
    converted = directives.convert_records(
        _read_series(spark, data_dir), all_directives
    )
    return converted.select(
        "dataset_id", "time", "site", "level", "position", "variable", "value"
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per value type, site, level and day."""
    agg_names = (
        "mean",
        "sum",
        "min",
        "max",
        "median",
        "std",
        "var",
        "sem",
        "first",
        "last",
    )
    statistics = {"n_values": "count", "n_distinct": "nunique"} | {
        f"v_{name}": name for name in agg_names
    }
    return rollup.daily_statistics(
        _read_series(spark, data_dir).filter(F.isnotnull("valuetype_id")), statistics
    )


def daily_rollup_by_directive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all daily standard variables and publish a report of directives that cannot be applied."""
    valuetypes = read_table(spark, data_dir, "valuetypes")
    invalid_directives = directives.parse_directives(valuetypes).filter(
        F.isnotnull("problem")
    )
    publish(invalid_directives, new_output_dir(spark, "unusable_directives"))
    daily_values = directives.daily_variables(
        _read_series(spark, data_dir), directives.collect_directives(valuetypes)
    )
    return daily_values.select(
        "valuetype_id",
        "position",
        "variable",
        "site",
        "level",
        "date",
        "time_s",
        "value",
    )


def daily_wind_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wind direction per site, level and day."""
    return rollup.daily_directions(
        _read_series(spark, data_dir, Selection(valuetype=WIND_DIRECTION))
    )


def daily_time_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily means for each dataset."""
    return resample.time_weighted_means(read_table(spark, data_dir, "records"))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all datasets to a common hourly grid."""
    return resample.resample_hourly(read_table(spark, data_dir, "records"))


def daily_refresh_after_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily means as of the first publication, apply late-arriving records, and report the changes."""
    records, datasets = read_tables(spark, data_dir, "records", "datasets")
    output_dir = new_output_dir(spark, "daily_means")
    store = open_store(spark, new_work_dir(spark, "store"))
    is_initial_load = F.col("stored_at") < timestamp_lit(FIRST_PUBLICATION)
    for batch_filter in (is_initial_load, ~is_initial_load):
        append_records(records.filter(batch_filter), store.path)
        means = refresh.refresh_daily_means(store, datasets, output_dir)
    return refresh.changes_since(means, store.versions()[0].number)


def soil_profile_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily water storage in the top metre of soil for each site."""
    return soil.compute_water_storage(
        _read_series(spark, data_dir, Selection(valuetype=SOIL_WATER))
    )
