"""Query entry points that process the field samples in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.functions.text import as_clock_seconds
from tilth.operators.columns import convert_units, rename_columns
from tilth.plans.samples import context, plots, replicates
from tilth.plans.samples.harmonise import (
    DATE,
    TIME,
    conform_to_sheet,
    import_into_sheet,
)
from tilth.plans.samples.plots import TREATMENT
from tilth.plans.series.selection import Selection, select_series
from tilth.plans.series.valuetypes import SOIL_TEMPERATURE, SOIL_WATER
from tilth.session import new_output_dir
from tilth.sources.catalog import read_table, read_tables

# Map the field crew's column names and units to those of the growth sheet.
CREW_COLUMNS = {"sampled_on": DATE, "clock": TIME, "h_cm": "height", "remark": "note"}
CREW_UNITS = {"height": context.METRES_PER_CM}


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return plots.with_treatment(
        *read_tables(spark, data_dir, "field_samples", "plot_map")
    )


def _read_series(spark: SparkSession, data_dir: str, valuetype: int) -> DataFrame:
    return select_series(
        *read_tables(spark, data_dir, "records", "datasets"),
        Selection(valuetype=valuetype),
    )


def _import_samples(
    spark: SparkSession, data_dir: str, summarise: bool, overwrite: bool
) -> DataFrame:
    samples, plot_map, sheet = read_tables(
        spark, data_dir, "field_samples", "plot_map", "growth_sheet"
    )
    return import_into_sheet(
        samples,
        sheet,
        "growth_sheet",
        new_output_dir(spark, "sheets"),
        column_map=CREW_COLUMNS,
        id_map=plot_map,
        unit_factors=CREW_UNITS,
        summarise=summarise,
        overwrite=overwrite,
    )


def last_wins_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest treatment mapping for each plot code."""
    return plots.resolve_plot_map(read_table(spark, data_dir, "plot_map"))


def map_custom_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the plot codes in the field samples with treatment numbers."""
    return _read_samples(spark, data_dir).drop(plots.CODE)


def harmonised_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the samples to the growth sheet's schema and units for review before the upsert."""
    renamed = rename_columns(_read_samples(spark, data_dir), CREW_COLUMNS)
    return conform_to_sheet(
        renamed, read_table(spark, data_dir, "growth_sheet"), CREW_UNITS
    )


def import_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert individual replicates into the growth sheet, preserving existing values."""
    return _import_samples(spark, data_dir, summarise=False, overwrite=False)


def upsert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert individual replicates into the growth sheet, overwriting existing values."""
    return _import_samples(spark, data_dir, summarise=False, overwrite=True)


def import_samples_summarized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert replicate means, standard deviations and counts into the growth sheet, preserving existing values."""
    return _import_samples(spark, data_dir, summarise=True, overwrite=False)


def import_samples_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert replicate summaries into the growth sheet, overwriting existing values."""
    return _import_samples(spark, data_dir, summarise=True, overwrite=True)


def replicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each measure and the time of day, per treatment and date."""
    samples = convert_units(
        rename_columns(_read_samples(spark, data_dir), CREW_COLUMNS), CREW_UNITS
    )
    samples = samples.withColumn("time_s", as_clock_seconds(TIME))
    return replicates.summarise_replicates(
        samples, [TREATMENT, DATE], ["height", "mass", "leaf_area", "time_s"]
    )


def replicate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier measurements that suggest a misplaced decimal point."""
    samples = plots.filter_with_treatment_and_date(
        *read_tables(spark, data_dir, "field_samples", "plot_map")
    )
    return replicates.find_outliers(
        samples, [TREATMENT, "sampled_on"], ["h_cm", "mass", "leaf_area"]
    )


def unknown_plot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched plot codes that need fixing before an import."""
    return plots.unknown_codes(
        *read_tables(spark, data_dir, "field_samples", "plot_map")
    )


def plot_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plots that are linked through renumbering."""
    return plots.find_identity_groups(read_table(spark, data_dir, "plot_map"))


def samples_with_soil_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample to the soil water reading at each depth as of its sampling time."""
    return context.with_soil_water(
        _read_samples(spark, data_dir), _read_series(spark, data_dir, SOIL_WATER)
    )


def growth_between_samplings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each treatment's growth rate and median soil temperature between sampling dates."""
    return context.growth_intervals(
        _read_samples(spark, data_dir), _read_series(spark, data_dir, SOIL_TEMPERATURE)
    )
