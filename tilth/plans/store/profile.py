"""Data profiling for the measurement store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.times import to_calendar_date, interval_lit
from tilth.plans.store.records import apply_by_dataset_size, get_current_readings

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def build_inventory(
    records: DataFrame, datasets: DataFrame, late_after_hours: float = 48
) -> DataFrame:
    """Compute counts and the time range per dataset, including ``empty`` and ``unknown`` datasets."""
    is_late = F.col("stored_at") > F.col("time") + interval_lit(hours=late_after_hours)

    def compute_dataset_stats(df: DataFrame) -> DataFrame:
        counts_by_time = df.groupBy("dataset_id", "time").agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.count_if(is_late).alias("n_late"),
        )
        return counts_by_time.groupBy("dataset_id").agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_values", "n_late")],
            F.count("*").alias("n_times"),
            F.count_distinct(to_calendar_date("time")).alias("n_days"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )

    dataset_stats = apply_by_dataset_size(
        records, small=compute_dataset_stats, large=compute_dataset_stats
    )
    status = (
        F.when(F.isnull("listed"), "unknown")
        .when(F.isnull("n_rows"), "empty")
        .otherwise("ok")
    )
    count_cols = [
        F.zeroifnull(name).alias(name)
        for name in ("n_rows", "n_values", "n_times", "n_days", "n_late")
    ]
    joined = datasets.withColumn("listed", F.lit(True)).join(
        dataset_stats, "dataset_id", "full"
    )
    id_cols = ["dataset_id", "project_id", "site_id", "valuetype_id"]
    return joined.select(
        *id_cols, status.alias("status"), *count_cols, "first_time", "last_time"
    )


def monthly_quantiles(series: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate percentiles per value type and month, for plausibility limits."""
    percentiles = F.percentile_approx("value", [0.01, 0.5, 0.99], _QUANTILE_ACCURACY)
    month = F.trunc("date", "month").alias("month")
    return (
        series.dropna(subset=["valuetype_id", "value"])
        .groupBy("valuetype_id", month)
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("v_min"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p01", "p50", "p99"))
            ],
            F.max("value").alias("v_max"),
        )
    )


def reporting_coverage(series: DataFrame) -> DataFrame:
    """Estimate distinct counts of sites, datasets and readings per value type and day.

    Rows with a null date hold the totals across all days. HyperLogLog sketches are built once per
    value type and day, then merged to produce those totals.
    """
    distinct_cols = {
        "n_sites": F.col("site"),
        "n_datasets": F.col("dataset_id"),
        "n_readings": F.xxhash64("dataset_id", "time"),
    }
    sketches = [
        F.hll_sketch_agg(col, _SKETCH_BITS).alias(name)
        for name, col in distinct_cols.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_cols
    ]
    return (
        series.dropna(subset=["valuetype_id", "value"])
        .groupBy("valuetype_id", "date")
        .agg(F.count("*").alias("n_rows"), *sketches)
        .withColumn("date", F.explode(F.array("date", F.lit(None))))
        .groupBy("valuetype_id", "date")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def sample_per_dataset(records: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of each dataset's current readings, with their total count.

    Readings are ranked by a hash of their key. For a large dataset, Spark applies the rank limit
    before the shuffle, so each task shuffles at most ``size`` of that dataset's rows.
    """
    dataset_window = Window.partitionBy("dataset_id")
    rank = F.row_number().over(
        dataset_window.orderBy(F.xxhash64("dataset_id", "time", F.lit(seed)), "time")
    )

    def take_sample(readings: DataFrame) -> DataFrame:
        return (
            readings.withColumn("rank", rank).filter(F.col("rank") <= size).drop("rank")
        )

    def sample_small_datasets(df: DataFrame) -> DataFrame:
        return take_sample(
            get_current_readings(df).withColumn(
                "n_readings", F.count("*").over(dataset_window)
            )
        )

    def sample_large_datasets(df: DataFrame) -> DataFrame:
        readings = get_current_readings(df)
        reading_counts = readings.groupBy("dataset_id").agg(
            F.count("value").alias("n_readings")
        )
        return take_sample(readings).join(reading_counts, "dataset_id")

    return apply_by_dataset_size(records, sample_small_datasets, sample_large_datasets)
