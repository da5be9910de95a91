"""Query entry points that run data quality checks on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilth.plans.quality import clipping, peers, sequences
from tilth.sources.catalog import read_table, read_tables


def record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each dataset relative to its median sampling interval."""
    return sequences.find_gaps(read_table(spark, data_dir, "records"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a sensor repeatedly reported the same value."""
    return sequences.find_stuck_runs(read_table(spark, data_dir, "records"))


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes that would distort daily minima and maxima."""
    return sequences.find_spikes(read_table(spark, data_dir, "records"))


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's bias and drift relative to its peers."""
    return peers.deviation_from_peers(
        *read_tables(spark, data_dir, "records", "datasets")
    )


def sigma_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's normal range by sigma clipping."""
    return clipping.compute_clipped_limits(read_table(spark, data_dir, "records"))
