"""Incrementally maintained tables of daily statistics and sensor status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.times import interval_lit, truncate_to_day
from tilth.plans.series.selection import attach_metadata
from tilth.plans.store.records import apply_by_dataset_size
from tilth.sources.tables import Table
from tilth.streaming.batches import for_each_batch

_DAY_KEYS = ["valuetype_id", "site", "level", "date"]
_DAILY_AGGREGATIONS = {
    "n_rows": F.sum,
    "n_late": F.sum,
    "n_values": F.sum,
    "v_min": F.min,
    "v_max": F.max,
    "v_sum": F.sum,
}
_STATUS_AGGREGATIONS = {
    "n_rows": F.sum,
    "n_missing": F.sum,
    "newest": F.max,
    "heard_at": F.max,
}
_CHANGES_PER_SNAPSHOT = 100


def roll_up_days(
    records: DataFrame,
    datasets: DataFrame,
    output: str,
    every: str | None = None,
    close_after_hours: float = 48,
) -> StreamingQuery:
    """Maintain daily statistics per value type, site and level, closing each day ``close_after_hours`` after it ends.

    Records stored after the cutoff only count towards ``n_late`` and are written to ``<output>/late_records``.
    Lateness is based on each record's ``stored_at``, so a replay gives the same result as the live run.
    """
    spark = datasets.sparkSession
    stats_table = _daily_stats_table(spark, output)
    late_table = Table(spark, f"{output}/late_records")
    metadata_df = datasets.dropna(subset=["site_id", "valuetype_id"])
    is_late = F.col("stored_at") >= truncate_to_day("time") + interval_lit(
        days=1, hours=close_after_hours
    )
    on_time_value = F.when(~is_late, F.col("value"))
    count_flags = {
        "n_rows": ~is_late,
        "n_late": is_late,
        "n_values": on_time_value.isNotNull(),
    }
    agg_inputs = {
        name: count_flags[name].cast("bigint") if name in count_flags else on_time_value
        for name in _DAILY_AGGREGATIONS
    }

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DAY_KEYS).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in _DAILY_AGGREGATIONS.items()]
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = attach_metadata(batch_df, metadata_df)
        late_table.append(enriched_df.filter(is_late).select(batch_df.columns), label)
        updates_df = aggregate_daily(enriched_df.withColumns(agg_inputs))
        stats_table.update_days(
            updates_df,
            lambda existing_df, new_df: aggregate_daily(
                existing_df.unionByName(new_df)
            ),
            label,
        )

    return for_each_batch(records, process_batch, output, every)


def current_days(spark: SparkSession, output: str) -> DataFrame:
    """Return the daily statistics maintained by :func:`roll_up_days`."""
    mean = F.try_divide("v_sum", "n_values").alias("v_mean")
    total = F.zeroifnull("v_sum").alias("v_sum")
    return (
        _daily_stats_table(spark, output)
        .read()
        .select(*_DAY_KEYS, "n_rows", "n_late", mean, "v_min", "v_max", total)
    )


def _daily_stats_table(spark: SparkSession, output: str) -> Table:
    schema = (
        "valuetype_id bigint, site bigint, level double, n_rows bigint, n_late bigint, n_values bigint, "
        "v_min double, v_max double, v_sum double, date date"
    )
    return Table(spark, f"{output}/days", schema, by_day=True)


def watch_sensors(
    records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Track each dataset's latest value and last-seen time.

    Each batch is aggregated to one row per sensor, with parallelism scaled to its size, and these deltas are appended
    to ``<output>/sensor_status``. They can be merged in any order; periodic snapshots compact them to keep reads fast.
    """
    table = _sensor_status_table(records.sparkSession, output)

    def compute_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy("dataset_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.max(
                F.when(F.isnotnull("value"), F.struct("time", "stored_at", "value"))
            ).alias("newest"),
            F.max("time").alias("heard_at"),
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.append(
            apply_by_dataset_size(batch_df, small=compute_deltas, large=compute_deltas),
            label,
        )
        if len(table.versions()) % _CHANGES_PER_SNAPSHOT == 0:
            table.publish(_aggregate_status_changes(table.read()))

    return for_each_batch(records, process_batch, output, every)


def sensor_status(
    spark: SparkSession, output: str, silent_after_hours: float = 48
) -> DataFrame:
    """Return each dataset's status from :func:`watch_sensors`, flagging those that are silent while others report."""
    deltas_df = _sensor_status_table(spark, output).read()
    max_event_time = F.lit(
        deltas_df.agg(F.max("heard_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    is_silent = F.isnull("last_time") | (
        F.col("last_time") < max_event_time - interval_lit(hours=silent_after_hours)
    )
    latest_cols = [
        F.col("newest")[name].alias(f"last_{name}") for name in ("time", "value")
    ]
    return (
        _aggregate_status_changes(deltas_df)
        .select("dataset_id", "n_rows", "n_missing", *latest_cols)
        .withColumn("silent", is_silent)
    )


def _aggregate_status_changes(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("dataset_id").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in _STATUS_AGGREGATIONS.items()]
    )


def _sensor_status_table(spark: SparkSession, output: str) -> Table:
    latest_ddl = (
        "newest struct<time: timestamp_ntz, stored_at: timestamp_ntz, value: double>"
    )
    schema = f"dataset_id bigint, n_rows bigint, n_missing bigint, {latest_ddl}, heard_at timestamp_ntz"
    return Table(spark, f"{output}/sensor_status", schema)
