"""Streaming table sources and exactly-once micro-batch processing."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilth.operators.columns import normalise_missing
from tilth.session import cleans_up
from tilth.sources.catalog import SCHEMAS

_NUM_HASH_BUCKETS = 1 << 22
# Keep row groups small: each is read by a single task, and the default size holds tens of millions of records.
_ROW_GROUP_BYTES = 4 << 20


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of a catalog table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return normalise_missing(reader.parquet(path))


def replay(
    df: DataFrame, landing_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Write existing rows to a new landing directory and stream them back to backfill a job."""
    spark = df.sparkSession
    writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        landing_dir
    )
    files = spark.read.schema(df.schema).parquet(landing_dir).inputFiles()
    return read_parquet_stream(
        spark, landing_dir, table_name, max(1, math.ceil(len(files) / num_batches))
    )


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[Column | str], batch_keys_df: DataFrame
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` appear in ``batch_keys_df``, without shuffling ``df``.

    Only a bitmap of the batch's key hashes is broadcast: ``_NUM_HASH_BUCKETS`` bits in 64-bit words.
    Hash collisions can produce a few false positives.
    """

    def locate_bit(columns: Sequence[Column | str]) -> tuple[Column, Column]:
        bucket = F.pmod(F.xxhash64(*columns), F.lit(_NUM_HASH_BUCKETS)).cast("int")
        return F.shiftright(bucket, 6), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bucket % 64
        )

    word_index, bit_mask = locate_bit(batch_keys_df.columns)
    bitmap_df = batch_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = locate_bit(keys)
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and a label for the table versions that it writes.

    On restart, Spark retries an unfinished batch with the same batch ID. Tables skip labels they have
    already committed, so each batch is applied exactly once, even when it writes to multiple tables.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda df, batch_id: cleans_up(process_batch)(df, f"batch-{batch_id}")
    ).start()
