"""Sensor bias and drift relative to a peer group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.times import to_calendar_date
from tilth.operators.joins import join_on
from tilth.operators.medians import aggregate_with_median
from tilth.plans.store.records import apply_by_dataset_size, get_current_readings
from tilth.session import staged

_PEER_DAY_KEYS = ["project_id", "valuetype_id", "level", "date"]


def deviation_from_peers(
    records: DataFrame, datasets: DataFrame, min_peers: int = 3
) -> DataFrame:
    """Compute each dataset's ``bias``, ``worst`` deviation and ``drift_per_day`` relative to its peers.

    Peers have the same project, value type and level. A dataset's daily median is compared with the
    peer group's median on days when at least ``min_peers`` datasets, including itself, have readings.
    """
    daily = _daily_medians(records).join(
        datasets.dropna(subset=["project_id", "valuetype_id"]), "dataset_id"
    )
    daily = staged(
        daily.select("dataset_id", *_PEER_DAY_KEYS, F.col("median").alias("daily"))
    )
    peer_stats = aggregate_with_median(
        daily, _PEER_DAY_KEYS, "daily", [F.count("*").alias("n_peers")]
    )
    deviation = F.col("daily") - F.col("median")
    return (
        join_on(daily, peer_stats.filter(F.col("n_peers") >= min_peers), _PEER_DAY_KEYS)
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(deviation).alias("bias"),
            F.max(F.abs(deviation)).alias("worst"),
            F.regr_slope(deviation, F.unix_date("date")).alias("drift_per_day"),
        )
    )


def _daily_medians(records: DataFrame) -> DataFrame:
    group_keys = ["dataset_id", "date"]

    def with_date(df: DataFrame) -> DataFrame:
        return df.withColumn("date", to_calendar_date("time"))

    def process_small(subset: DataFrame) -> DataFrame:
        return (
            with_date(get_current_readings(subset))
            .groupBy(*group_keys)
            .agg(F.median("value").alias("median"))
        )

    def process_large(subset: DataFrame) -> DataFrame:
        return aggregate_with_median(
            with_date(get_current_readings(subset)),
            group_keys,
            "value",
            like=with_date(subset),
        ).drop("n_distinct")

    return apply_by_dataset_size(records, process_small, process_large)
