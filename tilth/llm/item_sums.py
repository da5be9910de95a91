"""Count the items in texts, such as words or byte strings, and sum a model's values over each text.

The model grows with the corpus, so it is never broadcast in full. Only the most frequent items are broadcast, up to
a byte limit, and they cover most of any text. The rest use a shuffle join, which is therefore free of hot keys.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import iter_text_slices
from tilth.operators.columns import union_all
from tilth.session import staged

# Splits each text into a list of items. Must return at least one item per text.
ItemSplitter = Callable[[pa.Array], pa.ListArray]

MAX_FREQUENT_ITEM_BYTES = 16 << 20
_BYTES_AT_ONCE = 4 << 20
_ITEM_OVERHEAD_BYTES = 20
_BANDS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Scorer:
    """Defines how to split a text into items and score them."""

    # Name of the output column that holds each text's item count.
    size: str
    cut: ItemSplitter
    # Size-bounded lookup table of ``item`` and one or more value columns, for the rows of :func:`select_frequent_items`.
    common: DataFrame
    # Adds the same value columns to any DataFrame with an ``item`` column, including for unseen items.
    look_up: Callable[[DataFrame], DataFrame]


def count_items(docs: DataFrame, splitter: ItemSplitter, item_type: str) -> DataFrame:
    """Return a staged DataFrame with the exact ``count`` of every ``item`` in the texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _BYTES_AT_ONCE):
                counts = pc.value_counts(splitter(batch["text"][rows]).values)
                yield pa.record_batch(counts.flatten(), names=["item", "count"])

    partial = docs.select(F.col("text").cast("string")).mapInArrow(
        count_partition, f"item {item_type}, count long"
    )
    return staged(partial.groupBy("item").agg(F.sum("count").alias("count")))


def select_frequent_items(counts: DataFrame, max_bytes: int) -> DataFrame:
    """Filter the output of :func:`count_items` to the highest frequency bands that fit within ``max_bytes``."""
    band = F.floor(F.log2("count") * _BANDS_PER_DOUBLING)
    item_bytes = (
        F.octet_length("item") if dict(counts.dtypes)["item"] == "string" else F.lit(8)
    )
    bands = sorted(
        counts.groupBy(band).agg(F.sum(item_bytes + _ITEM_OVERHEAD_BYTES)).collect(),
        reverse=True,
    )
    running_totals = itertools.accumulate(size for _, size in bands)
    return counts.filter(
        band.isin(
            [
                band_id
                for (band_id, _), total in zip(bands, running_totals)
                if total <= max_bytes
            ]
        )
    )


def score_texts(docs: DataFrame, *scorers: Scorer) -> DataFrame:
    """Return each row's ``doc_id`` and, for each scorer, its item count and the sums of its item values.

    The texts are read once and never shuffled. Every row is scored, including rows with a null or duplicate id.
    """
    lookups = docs.sparkSession.sparkContext.broadcast(
        [scorer.common.toArrow().combine_chunks() for scorer in scorers]
    )
    splitters = [scorer.cut for scorer in scorers]
    fields, rare_cols = {"doc_id": "long"}, [f"rare_{i}" for i in range(len(scorers))]
    for scorer, rare_col in zip(scorers, rare_cols):
        dtypes = dict(scorer.common.dtypes)
        fields |= {
            rare_col: f"array<{dtypes.pop('item')}>",
            scorer.size: "long",
            **dtypes,
        }
    column_names = list(fields)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _BYTES_AT_ONCE):
                sums = (
                    _sum_frequent_items(split(batch["text"][rows]), lookup)
                    for split, lookup in zip(splitters, lookups.value)
                )
                yield pa.record_batch(
                    [batch["doc_id"][rows], *itertools.chain(*sums)], names=column_names
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    partial = texts.mapInArrow(
        score_partition, ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    )
    partial = staged(partial.withColumn("row", F.monotonically_increasing_id()))
    rare_scores = [
        scorer.look_up(partial.select("row", F.explode(rare_col).alias("item"))).drop(
            "item"
        )
        for scorer, rare_col in zip(scorers, rare_cols)
    ]
    sums = [
        F.sum(name).alias(name) for name in column_names[1:] if name not in rare_cols
    ]
    return (
        union_all([partial.drop(*rare_cols), *rare_scores])
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sums)
        .drop("row")
    )


def _sum_frequent_items(
    items: pa.ListArray, lookup: pa.Table
) -> list[pa.Array | np.ndarray]:
    """For each text, return the items missing from ``lookup``, the total item count, and the sums of matched values."""
    offsets = items.offsets.to_numpy().astype(np.int64)
    indices = (
        pc.index_in(items.values, lookup["item"]).fill_null(len(lookup)).to_numpy()
    )
    unmatched = np.flatnonzero(indices == len(lookup))
    rare_items = pa.ListArray.from_arrays(
        np.int32(np.searchsorted(unmatched, offsets)), items.values.take(unmatched)
    )
    values = (
        np.append(column.to_numpy(), 0)
        for column in lookup.drop_columns("item").columns
    )
    return [
        rare_items,
        np.diff(offsets),
        *(np.add.reduceat(column.take(indices), offsets[:-1]) for column in values),
    ]
