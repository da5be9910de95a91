"""Query entry points that fit models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.models import calibration, curves, effects, gaps, recognition
from tilth.plans.samples.plots import filter_with_treatment_and_date
from tilth.plans.season import SEASON_START
from tilth.plans.series.selection import Selection, select_series
from tilth.plans.series.valuetypes import RADIATION
from tilth.session import new_output_dir
from tilth.sources import loggers
from tilth.sources.catalog import read_table, read_tables
from tilth.sources.tables import publish


def adjusted_treatment_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate treatment heights adjusted for sampling date."""
    return effects.estimate_adjusted_heights(
        filter_with_treatment_and_date(
            *read_tables(spark, data_dir, "field_samples", "plot_map")
        )
    )


def growth_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth curve per treatment and return its final height, midpoint and rate."""
    return curves.fit_growth_curves(
        filter_with_treatment_and_date(
            *read_tables(spark, data_dir, "field_samples", "plot_map")
        ),
        SEASON_START,
    )


def light_sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish linear calibrations from logged voltage to radiation."""
    records, datasets = read_tables(spark, data_dir, "records", "datasets")
    voltages = loggers.readings(
        loggers.validate_files(
            *read_tables(spark, data_dir, "logger_files", "channel_map")
        )
    )
    radiation = select_series(records, datasets, Selection(valuetype=RADIATION))
    return publish(
        calibration.fit_calibration_lines(voltages, radiation, datasets),
        new_output_dir(spark, "calibration"),
    )


def sample_mass_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's mass from its height and leaf area."""
    return gaps.estimate_mass(read_table(spark, data_dir, "field_samples"))


def weather_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the maximum temperature for each station and day in the weather sheet."""
    return gaps.estimate_maximum_temperature(
        read_table(spark, data_dir, "weather_sheet")
    )


def valuetype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and declared value type of each dataset."""
    return recognition.classify_datasets(
        *read_tables(spark, data_dir, "records", "datasets")
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group datasets into five clusters by daily cycle. A sensor in an unexpected cluster should be inspected."""
    return recognition.cluster_shapes(
        recognition.compute_daily_shapes(read_table(spark, data_dir, "records"))
    )
