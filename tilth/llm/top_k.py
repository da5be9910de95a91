"""Exact top-k inner product search using a cover tree whose top level is distributed across the cluster.

Queries and data share the same top-level nodes, and large nodes are split into blocks of bounded size. Each query
first probes one block of its highest-scoring node to get a lower bound on its k-th score. It is then routed only to
nodes whose covering radius allows a score at least that high. Each task continues with a dual-tree search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.llm.arrays import iter_matrices_by_dimension
from tilth.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from tilth.llm.tree_top import CoarseQuantiser
from tilth.llm.vectors import all_finite
from tilth.session import create_literal_dataframe, staged

# Top-level nodes per data block, capped at _MAX_NODES in total. Beyond the cap, each node holds more blocks.
_NODES_PER_BLOCK = 2
_MAX_NODES = 4096
# Centres are chosen from a sample limited by row and component count. Radii are computed over all rows.
_SAMPLE_ROWS_PER_NODE = 16
_SAMPLE_COMPONENTS = 1 << 22
_TASK_KEYS = ("node", "block", "party")


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    block_rows: int = 16_384,
    leaf_size: int = 256,
) -> DataFrame:
    """Find each query's ``k`` highest inner products with data vectors of the same dimension and a different id.

    Both inputs have ``vec_id`` and an integer ``vector``; see :func:`tilth.llm.vectors.quantise`. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id and scores are limited
    to 64 bits. ``block_rows`` and ``leaf_size`` only affect how the work is partitioned.

    Rows with a null id, vector or component are skipped. Duplicate data rows are separate candidates; queries
    sharing an id are deduplicated to the greatest vector. A query with fewer than ``k`` candidates returns them
    all, and empty inputs return no rows. Other columns are ignored regardless of name.
    """
    return VectorIndex(data, block_rows, leaf_size).search(queries, k)


class VectorIndex:
    """A reusable index of data vectors, assigned to top-level nodes and staged in shared storage."""

    def __init__(self, data: DataFrame, block_rows: int = 16_384, leaf_size: int = 256):
        if min(block_rows, leaf_size) < 1:
            raise ValueError("block_rows and leaf_size must be at least 1")
        self._block_rows = block_rows
        self._leaf_size = leaf_size
        # Assign rows to blocks by a materialised row id so that many identical rows do not cause skew.
        numbered_rows = staged(
            _filter_valid_vectors(data).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        self._top = quantiser = _fit_coarse_quantiser(numbered_rows, block_rows)
        self._rows = staged(
            _with_batch_columns(
                numbered_rows,
                "node long, distance double",
                lambda batch: quantiser.place(batch["vector"]),
            )
        )
        self._sizes = np.zeros(quantiser.rest + 1, np.int64)
        self._radii = np.zeros(quantiser.rest + 1)
        for node, size, radius in (
            self._rows.groupBy("node").agg(F.count("*"), F.max("distance")).collect()
        ):
            self._sizes[node], self._radii[node] = size, radius

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """See :func:`top_inner_products`."""
        if k < 1:
            raise ValueError("k must be at least 1")
        quantiser = self._top
        radii = self._radii
        has_enough_rows = self._sizes > k
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy(F.col("vec_id").alias("query_id"))
            .agg(F.max("vector").alias("vector"))
        )
        unique_queries = staged(
            _with_batch_columns(
                unique_queries,
                "favourite long",
                lambda batch: [quantiser.favourites(batch["vector"], has_enough_rows)],
            )
        )
        no_score = F.lit(NO_SCORE).cast("long")
        initial_probes = unique_queries.withColumns(
            {"node": F.col("favourite"), "kth": no_score}
        )
        initial_matches = staged(_best(self._visit(initial_probes, k, first=True), k))
        kth_scores = initial_matches.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("kth")
        )
        queries_with_bounds = unique_queries.join(
            kth_scores, "query_id", "left"
        ).withColumn("kth", F.coalesce("kth", no_score))

        def find_candidate_nodes(batch: pa.RecordBatch) -> list[pa.Array]:
            return [
                pa.array(
                    quantiser.in_reach(batch["vector"], batch["kth"].to_numpy(), radii),
                    pa.list_(pa.int64()),
                )
            ]

        routed_queries = staged(
            _with_batch_columns(
                queries_with_bounds.sortWithinPartitions("favourite"),
                "nodes array<long>",
                find_candidate_nodes,
            )
        )
        remaining_matches = self._visit(
            routed_queries.withColumn("node", F.explode("nodes")), k, first=False
        )
        return _best(initial_matches.drop("rank").unionByName(remaining_matches), k)

    def _visit(self, probes: DataFrame, k: int, first: bool) -> DataFrame:
        """Search the probed nodes: block 0 of each query's best node if ``first``, otherwise all remaining blocks.

        A node's queries are split into batches (``party``) of bounded size. Its rows are shuffled once per batch,
        so nodes with no queries are not shuffled.
        """
        block_rows = self._block_rows
        leaf_size = self._leaf_size
        split_counts = [
            (
                node,
                math.ceil(self._sizes[node] / block_rows),
                math.ceil(n_queries / block_rows),
            )
            for node, n_queries in probes.groupBy("node").count().collect()
            if self._sizes[node]
        ]
        nodes = F.broadcast(
            create_literal_dataframe(
                probes.sparkSession,
                split_counts,
                "node long, blocks long, parties long",
            )
        )
        block_limit = F.lit(1) if first else F.col("blocks")
        is_initial_block = (F.col("node") == F.col("favourite")) & (F.col("block") == 0)
        query_rows = (
            probes.join(nodes, "node")
            .withColumn("party", F.pmod(F.xxhash64("query_id"), "parties"))
            .withColumn("block", _explode_range(block_limit))
            .filter(is_initial_block == first)
            .select(*_TASK_KEYS, F.col("query_id").alias("vec_id"), "vector", "kth")
        )
        data_rows = (
            self._rows.join(nodes, "node")
            .withColumn("block", F.pmod(F.xxhash64("serial"), "blocks"))
            .filter(F.col("block") < block_limit)
            .withColumn("party", _explode_range(F.col("parties")))
            .select(*_TASK_KEYS, "vec_id", "vector")
        )

        def search_cogroup(party: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(party, block, k, leaf_size)

        cogrouped = query_rows.groupBy(*_TASK_KEYS).cogroup(
            data_rows.groupBy(*_TASK_KEYS)
        )
        return cogrouped.applyInArrow(
            search_cogroup, "query_id long, score long, vec_id long"
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_rows.filter(F.isnotnull("vec_id") & all_finite("vector"))


def _fit_coarse_quantiser(numbered_rows: DataFrame, block_rows: int) -> CoarseQuantiser:
    n_rows, max_dimension = numbered_rows.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    n_nodes = min(_NODES_PER_BLOCK * math.ceil(n_rows / block_rows), _MAX_NODES)
    sample_size = min(
        n_nodes * _SAMPLE_ROWS_PER_NODE, _SAMPLE_COMPONENTS // (max_dimension or 1)
    )
    # Downsample first so that the number of rows sorted does not depend on the partition count.
    downsampled = numbered_rows.filter(
        F.pmod(F.hash("serial"), F.lit(max(1, n_rows // max(1, 2 * sample_size)))) == 0
    )
    sample = (
        downsampled.orderBy(F.xxhash64("serial"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return CoarseQuantiser(sample["vector"].combine_chunks(), n_nodes)


def _with_batch_columns(
    rows: DataFrame, columns_ddl: str, compute: Callable[[pa.RecordBatch], Sequence]
) -> DataFrame:
    """Append the columns declared in ``columns_ddl`` to ``rows``, calling ``compute`` on each Arrow batch."""
    schema = StructType([*rows.schema, *StructType.fromDDL(columns_ddl)])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, *compute(batch)], names=schema.names)

    return rows.mapInArrow(append_columns, schema)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_block(party: pa.Table, block: pa.Table, k: int, leaf_size: int) -> pa.Table:
    """Return each query's top matches in ``block`` that have the same dimension and score at least its ``kth``."""
    data_by_dimension = {
        vectors.shape[1]: (data_indices, vectors)
        for data_indices, vectors in iter_matrices_by_dimension(
            block["vector"].combine_chunks()
        )
    }
    matches = [np.zeros((3, 0), np.int64)]
    for query_indices, queries in iter_matrices_by_dimension(
        party["vector"].combine_chunks()
    ):
        if queries.shape[1] in data_by_dimension:
            data_indices, vectors = data_by_dimension[queries.shape[1]]
            query_tree = CoverTree(
                queries, party["vec_id"].to_numpy()[query_indices], leaf_size
            )
            data_tree = CoverTree(
                vectors, block["vec_id"].to_numpy()[data_indices], leaf_size
            )
            matches += DualTreeSearch(
                query_tree, data_tree, k, party["kth"].to_numpy()[query_indices]
            ).matches()
    return pa.table(
        list(np.concatenate(matches, axis=1)), names=["query_id", "score", "vec_id"]
    )
