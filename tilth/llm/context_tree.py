"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each decision, identified by the bits before it, has a tree that branches
on the preceding bytes, most recent first. A node averages its own Krichevsky-Trofimov (KT) estimate with the product
of its children's probabilities, which gives a mixture over all prunings of the tree.

The model is fully determined by the counts of *grams*: a byte with its full context. Grams are partitioned by the
last two bytes of the context, so that each task holds complete subtrees. Only the top of the tree (the ``crown``),
which has at most 255 x 256 nodes, is collected to the driver.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.llm.arrays import run_start_mask, sliding_uint64, flatten_to_bytes
from tilth.llm.item_sums import (
    MAX_FREQUENT_ITEM_BYTES,
    Scorer,
    select_frequent_items,
    count_items,
    score_texts,
)
from tilth.llm.word_model import tokens_of
from tilth.operators.joins import join_on
from tilth.session import create_literal_dataframe, staged

# Terminates a text and pads the context before its start. This byte never occurs in a word.
END_MARKER = "\n"
_SUBTREE_DEPTH, _GREATEST_DEPTH = 2, 6
_GRAMS_AT_ONCE = 1 << 18
_LEVEL_SCHEMA = "node long, zeros long, ones long, below double"


class _Level(NamedTuple):
    """The sorted nodes at one depth. A node key packs a leading 1, the bits before its decision, and its context."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    # The log of the product of the children's weighted probabilities. None at the deepest level.
    below: np.ndarray | None


@dataclass(frozen=True)
class ContextTree:
    """A fitted model: the materialized ``count`` of every gram (``item``), and the nodes at depth 1."""

    depth: int
    counts: DataFrame
    crown: pa.Table

    def code_lengths(self, grams: DataFrame) -> DataFrame:
        """Return the code length in ``bits`` of the last byte of each gram (``item``), including unseen grams."""
        depth, top_nodes = self.depth, self.crown

        def compute_code_lengths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_levels = _compute_level_weights(
                _Level(*(top_nodes[name].to_numpy() for name in _Level._fields)),
                _SUBTREE_DEPTH,
            )[0]
            for items, counts in _iter_subtree_batches(batches):
                is_observed = counts > 0
                query_grams = items[counts == 0]
                bits = np.zeros(len(query_grams))
                for bit_idx in range(8):
                    levels, _ = _compute_subtree_weights(
                        items[is_observed], counts[is_observed], bit_idx, depth
                    )
                    bits -= np.log2(
                        _predict(
                            [*levels, *top_levels],
                            *_get_nodes_and_bits(query_grams, bit_idx, depth),
                        )
                    )
                yield pa.record_batch({"item": query_grams, "bits": bits})

        combined = self.counts.union(grams.select("item", F.lit(0)))
        return _partition_by_subtree(combined, depth).mapInArrow(
            compute_code_lengths, "item long, bits double"
        )

    def scorer(self, common_bytes: int = MAX_FREQUENT_ITEM_BYTES) -> Scorer:
        """Build a scorer for :func:`score_texts` that reports the ``n_bytes`` encoded and their length in ``bits``."""

        def join_code_lengths(df: DataFrame) -> DataFrame:
            return join_on(
                df, self.code_lengths(df.select("item").distinct()), ["item"]
            )

        frequent_lengths = self.code_lengths(
            select_frequent_items(self.counts, common_bytes)
        )
        return Scorer(
            "n_bytes",
            functools.partial(grams_of, depth=self.depth),
            frequent_lengths,
            join_code_lengths,
        )

    def revised(
        self, added: DataFrame | None = None, withdrawn: DataFrame | None = None
    ) -> ContextTree:
        """Return an incrementally updated model, equal to a refit with ``added`` included and ``withdrawn`` removed.

        Only those documents are read, and they are counted as in :func:`fit_context_tree`. Raises ``ValueError`` if a
        gram's count would become negative. This model is not modified.
        """
        counts = self.counts
        to_grams = functools.partial(grams_of, depth=self.depth)
        for docs, sign in ((added, 1), (withdrawn, -1)):
            if docs is not None:
                counts = counts.unionByName(
                    count_items(docs, to_grams, "long").withColumn(
                        "count", sign * F.col("count")
                    )
                )
        counts = staged(
            counts.groupBy("item")
            .agg(F.sum("count").alias("count"))
            .filter("count != 0")
        )
        if not counts.filter("count < 0").isEmpty():
            raise ValueError(
                "Some withdrawn documents are not among those that the model has learned"
            )
        return _build_tree_from_counts(counts, self.depth)

    def save(self, folder: str) -> None:
        """Write the model to a new folder for reuse by later jobs. The depth is written last to mark completion."""
        spark = self.counts.sparkSession
        self.counts.write.parquet(f"{folder}/counts")
        spark.createDataFrame(self.crown, _LEVEL_SCHEMA).write.parquet(
            f"{folder}/crown"
        )
        create_literal_dataframe(spark, [(self.depth,)], "depth int").write.parquet(
            f"{folder}/depth"
        )


def load_context_tree(spark: SparkSession, folder: str) -> ContextTree:
    """Load a model written by :meth:`ContextTree.save`. Counts are read lazily; an incomplete save fails to load."""
    ((depth,),) = spark.read.parquet(f"{folder}/depth").collect()
    top_nodes = (
        spark.read.schema(_LEVEL_SCHEMA)
        .parquet(f"{folder}/crown")
        .toArrow()
        .sort_by("node")
    )
    return ContextTree(
        depth,
        spark.read.schema("item long, count long").parquet(f"{folder}/counts"),
        top_nodes,
    )


def fit_context_tree(docs: DataFrame, depth: int = 4) -> ContextTree:
    """Fit a model on every byte of every text, with contexts of up to ``depth`` bytes that never span documents.

    Texts are encoded as tokens: each word, with A to Z lowercased, followed by a space, and finally ``END_MARKER``.
    Each task holds complete subtrees of at most ``256 ** (depth - 1)`` grams each, regardless of corpus size or skew.

    A null or blank text contributes only its end marker, and duplicate rows are each counted. Empty input gives a
    uniform model that uses eight bits per byte.
    """
    if not _SUBTREE_DEPTH <= depth <= _GREATEST_DEPTH:
        raise ValueError(f"depth must be from {_SUBTREE_DEPTH} to {_GREATEST_DEPTH}")
    return _build_tree_from_counts(
        count_items(docs, functools.partial(grams_of, depth=depth), "long"), depth
    )


def _build_tree_from_counts(counts: DataFrame, depth: int) -> ContextTree:
    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for grams, counts in _iter_subtree_batches(batches):
            for bit_idx in range(8):
                yield pa.record_batch(
                    _compute_subtree_weights(grams, counts, bit_idx, depth)[1]._asdict()
                )

    partial_sums = _partition_by_subtree(counts, depth).mapInArrow(
        aggregate_subtrees, _LEVEL_SCHEMA
    )
    top_nodes = partial_sums.groupBy("node").agg(
        *[F.sum(name).alias(name) for name in _Level._fields[1:]]
    )
    return ContextTree(depth, counts, top_nodes.toArrow().sort_by("node"))


def score_documents(
    docs: DataFrame,
    model: ContextTree,
    *extra_scorers: Scorer,
    common_bytes: int = MAX_FREQUENT_ITEM_BYTES,
) -> DataFrame:
    """Score the full text of each document without updating the model.

    Returns, per row, ``doc_id``, the ``n_bytes`` encoded, their code length in ``bits``, the sums from any
    ``extra_scorers``, ``score`` (the log10 probability) and ``bits_per_byte``. ``common_bytes`` limits how much of the
    model is broadcast and does not affect the result.

    A null or blank text is encoded as the single byte ``END_MARKER``. Even a very long text is processed by one task,
    which needs about 30 bytes of memory per byte of text. Duplicate rows and null ids are preserved. Other columns are
    ignored, regardless of name, and empty input returns no rows.
    """
    bits = F.col("bits")
    scored = score_texts(docs, model.scorer(common_bytes), *extra_scorers)
    return scored.withColumns(
        {"score": -bits * math.log10(2), "bits_per_byte": bits / F.col("n_bytes")}
    )


def grams_of(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return one gram per encoded byte: an integer packing that byte (highest) and the ``depth`` bytes before it."""
    padded = pc.binary_join_element_wise(
        END_MARKER * depth, pc.binary_join(tokens_of(texts), " "), END_MARKER, ""
    )
    data, offsets = flatten_to_bytes(padded)
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, depth + 1)] = False
    grams = (sliding_uint64(data) & np.uint64((1 << 8 * (depth + 1)) - 1))[
        in_bounds
    ].view(np.int64)
    return pa.ListArray.from_arrays(
        np.int32(offsets - depth * np.arange(len(offsets))), grams
    )


def _partition_by_subtree(grams: DataFrame, depth: int) -> DataFrame:
    subtree = F.shiftright("item", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    return (
        grams.withColumn("subtree", subtree)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )


def _iter_subtree_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grams and counts from :func:`_partition_by_subtree` in bounded batches that never split a subtree."""

    def concat_to_numpy(chunks: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        combined = pa.concat_batches(chunks)
        return combined["item"].to_numpy(), combined["count"].to_numpy()

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        subtrees = batch["subtree"].to_numpy()
        last_start = int(np.searchsorted(subtrees, subtrees[-1]))
        if last_start and sum(map(len, buffer)) >= _GRAMS_AT_ONCE:
            yield concat_to_numpy([*buffer, batch[:last_start]])
            buffer, batch = [], batch[last_start:]
        buffer.append(batch)
    if buffer:
        yield concat_to_numpy(buffer)


def _get_nodes_and_bits(
    grams: np.ndarray, bit_idx: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and bit value at ``bit_idx`` (0 is most significant) of each gram's last byte."""
    byte = grams >> 8 * depth
    context = grams & (1 << 8 * depth) - 1
    return (byte | 256) >> 8 - bit_idx << 8 * depth | context, byte >> 7 - bit_idx & 1


def _compute_subtree_weights(
    grams: np.ndarray, counts: np.ndarray, bit_idx: int, depth: int
) -> tuple[list[tuple[_Level, np.ndarray]], _Level]:
    """Apply :func:`_compute_level_weights` to the subtree levels (those below ``crown``) for one bit position."""
    nodes, bits = _get_nodes_and_bits(grams, bit_idx, depth)
    order = np.argsort(nodes)
    leaf_level = _Level(
        *_sum_by_node(
            nodes[order], (counts * (1 - bits))[order], (counts * bits)[order]
        ),
        below=None,
    )
    return _compute_level_weights(leaf_level, depth - _SUBTREE_DEPTH + 1)


def _compute_level_weights(
    level: _Level, height: int
) -> tuple[list[tuple[_Level, np.ndarray]], _Level]:
    """Return ``height`` levels from ``level`` upwards, each with its posterior KT weights, and the next level up."""
    levels = []
    for _ in range(height):
        log_weighted = log_kt = _kt_log_probability(level.zeros, level.ones)
        if level.below is not None:
            log_kt = log_kt - math.log(2)
            log_weighted = np.logaddexp(log_kt, level.below - math.log(2))
        levels.append((level, np.exp(log_kt - log_weighted)))
        level = _Level(
            *_sum_by_node(level.node >> 8, level.zeros, level.ones, log_weighted)
        )
    return levels, level


def _predict(
    levels: list[tuple[_Level, np.ndarray]], nodes: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Return the probability of each bit, mixing estimates from its leaf node upwards. Unseen nodes predict 0.5."""
    probability = np.full(len(nodes), 0.5)
    for level, weights in levels:
        indices = np.searchsorted(level.node, nodes)
        matched = np.flatnonzero(np.append(level.node, -1)[indices] == nodes)
        zeros = level.zeros[indices[matched]]
        ones = level.ones[indices[matched]]
        weight = weights[indices[matched]]
        estimate = (np.where(bits[matched], ones, zeros) + 0.5) / (zeros + ones + 1)
        probability[matched] = weight * estimate + (1 - weight) * probability[matched]
        nodes = nodes >> 8
    return probability


def _sum_by_node(nodes: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    starts = np.flatnonzero(run_start_mask(nodes))
    return [nodes[starts], *(np.add.reduceat(column, starts) for column in values)]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of any sequence with these counts."""

    def log_gamma(counts: np.ndarray, shift: float) -> np.ndarray:
        encoded = pa.array(counts).dictionary_encode()
        values = np.array(
            [math.lgamma(count + shift) for count in encoded.dictionary.to_pylist()]
        )
        return values[encoded.indices.to_numpy()]

    return (
        log_gamma(zeros, 0.5)
        + log_gamma(ones, 0.5)
        - log_gamma(zeros + ones, 1)
        - math.log(math.pi)
    )
