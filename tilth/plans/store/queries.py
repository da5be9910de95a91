"""Entry points for running store jobs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.series.selection import select_series
from tilth.plans.store import profile
from tilth.plans.store.records import compact, replace_records
from tilth.session import new_output_dir
from tilth.sources.catalog import read_table, read_tables


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset in the store to help decide which ones to export."""
    return profile.build_inventory(*read_tables(spark, data_dir, "records", "datasets"))


def records_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store partitioned by day, with duplicates removed and corrections applied."""
    compacted = compact(read_table(spark, data_dir, "records"))
    return replace_records(compacted, new_output_dir(spark, "store"), clustered=True)


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles per value type to help detect incorrect units."""
    return profile.monthly_quantiles(
        select_series(*read_tables(spark, data_dir, "records", "datasets"))
    )


def reporting_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of sites, datasets and readings for each value type."""
    return profile.reporting_coverage(
        select_series(*read_tables(spark, data_dir, "records", "datasets"))
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 readings from each dataset for manual review."""
    return profile.sample_per_dataset(read_table(spark, data_dir, "records"))
