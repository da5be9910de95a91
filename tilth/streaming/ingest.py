"""Streaming ingestion of logger files, records and samples into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.times import to_calendar_date, truncate_to_hour
from tilth.operators.columns import union_tagged
from tilth.plans.samples.context import METRES_PER_CM
from tilth.plans.samples.plots import TREATMENT, with_treatment
from tilth.plans.store.records import reduce_per_reading
from tilth.session import cached
from tilth.sources import loggers
from tilth.sources.tables import Table, collect_distinct_dates
from tilth.streaming.batches import for_each_batch, prefilter_by_keys

_SAMPLE_COLUMN_TYPES = {
    "height": "double",
    "mass": "double",
    "leaf_area": "double",
    "note": "string",
}


def ingest_logger_files(
    files: DataFrame,
    channel_map: DataFrame,
    output: str,
    every: str | None = None,
    channels: Sequence[str] = loggers.CHANNELS,
) -> StreamingQuery:
    """Append readings from valid files to ``<output>/records`` and list invalid files in ``rejected_files``."""
    spark = channel_map.sparkSession
    readings_table = _readings_table(spark, output)
    rejected_table = Table(spark, f"{output}/rejected_files")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            loggers.validate_files(batch_df, channel_map, channels)
        ) as validated_df:
            rejected_table.append(loggers.rejected_files(validated_df), label)
            readings_df = loggers.readings(validated_df).withColumnRenamed(
                "received_at", "stored_at"
            )
            readings_table.append(
                readings_df.withColumn("date", to_calendar_date("time")), label
            )

    return for_each_batch(files, process_batch, output, every)


def ingested_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return the readings written by :func:`ingest_logger_files`."""
    return _readings_table(spark, output).read()


def _readings_table(spark: SparkSession, output: str) -> Table:
    schema = "file_id bigint, line_no int, channel int, time timestamp_ntz, dataset_id bigint, value double"
    return Table(
        spark,
        f"{output}/records",
        f"{schema}, stored_at timestamp_ntz, date date",
        by_day=True,
    )


def deduplicate_records(
    records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append records deduplicated on dataset, time and value, however late duplicates arrive. Corrections are kept."""
    table = _deduplicated_records_table(records.sparkSession, output)
    sensor_hour_keys = ["dataset_id", truncate_to_hour("time").alias("hour")]
    dated_df = records.select(
        "dataset_id", "time", "value", to_calendar_date("time").alias("date")
    )

    def select_new_records(df: DataFrame) -> DataFrame:
        # A single aggregation deduplicates both within the batch and against existing rows.
        distinct_df = df.groupBy(*dated_df.columns).agg(
            F.every(F.col("source") == "batch").alias("is_new")
        )
        return distinct_df.filter("is_new").drop("is_new")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        existing_df = prefilter_by_keys(
            table.read(collect_distinct_dates(batch_df)),
            sensor_hour_keys,
            batch_df.select(sensor_hour_keys),
        )
        table.append(
            reduce_per_reading(
                union_tagged({"batch": batch_df, "table": existing_df}, "source"),
                select_new_records,
            ),
            label,
        )

    return for_each_batch(dated_df, process_batch, output, every)


def distinct_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the records written by :func:`deduplicate_records`."""
    return _deduplicated_records_table(spark, output).read()


def _deduplicated_records_table(spark: SparkSession, output: str) -> Table:
    schema = "dataset_id bigint, time timestamp_ntz, value double, date date"
    return Table(spark, f"{output}/records", schema, by_day=True, clustered=True)


def upsert_samples(
    samples: DataFrame, plot_map: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per treatment, date and replicate, keeping the latest non-null value of each column.

    Each value is versioned by its ``sample_no``, so an out-of-order entry cannot overwrite its own
    correction. Samples without a treatment or date are written to ``<output>/rejected_samples``.
    """
    spark = plot_map.sparkSession
    replicates_table = _replicates_table(spark, output)
    rejected_table = Table(spark, f"{output}/rejected_samples")
    keys = [TREATMENT, "rp", "date"]
    is_valid = F.isnotnull(TREATMENT) & F.isnotnull("sampled_on")
    versioned_cols = [
        F.when(F.isnotnull(c), F.struct("sample_no", F.col(c).alias("value"))).alias(c)
        for c in _SAMPLE_COLUMN_TYPES
    ]

    def merge_latest_values(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        by_replicate = existing_df.unionByName(updates_df).groupBy(*keys)
        return by_replicate.agg(
            *[F.max(name).alias(name) for name in _SAMPLE_COLUMN_TYPES],
            F.sum("n_entries").alias("n_entries"),
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updates_df = with_treatment(batch_df, plot_map)
        rejected_table.append(updates_df.filter(~is_valid), label)
        derived_cols = {
            "date": F.col("sampled_on"),
            "height": F.col("h_cm") * METRES_PER_CM,
            "note": F.col("remark"),
        }
        updates_df = (
            updates_df.filter(is_valid)
            .withColumns(derived_cols)
            .select(*keys, *versioned_cols, F.lit(1).alias("n_entries"))
        )
        replicates_table.update_days(updates_df, merge_latest_values, label)

    return for_each_batch(samples, process_batch, output, every)


def current_replicates(spark: SparkSession, output: str) -> DataFrame:
    """Return the current replicate values maintained by :func:`upsert_samples`."""
    value_cols = [F.col(name)["value"].alias(name) for name in _SAMPLE_COLUMN_TYPES]
    replicates_df = _replicates_table(spark, output).read()
    return replicates_df.select(
        TREATMENT,
        F.col("date").alias("date_of_measurement"),
        "rp",
        *value_cols,
        "n_entries",
    )


def _replicates_table(spark: SparkSession, output: str) -> Table:
    columns_ddl = ", ".join(
        f"{name} struct<sample_no: bigint, value: {dtype}>"
        for name, dtype in _SAMPLE_COLUMN_TYPES.items()
    )
    schema = f"{TREATMENT} bigint, rp int, {columns_ddl}, n_entries bigint, date date"
    return Table(spark, f"{output}/replicates", schema, by_day=True)
