"""Cluster near-duplicate pairs into connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tilth.operators.components import connected_components

LINK_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to the smallest node (``root``) in its connected component.

    ``edges`` is a materialized DataFrame of ``node, root`` pairs. Each task first compresses paths locally,
    ``links_per_task`` edges at a time, so the distributed contraction needs only a few iterations.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= links_per_task:
                yield _batches_to_star_edges(buffered)
                buffered = []
        if buffered:
            yield _batches_to_star_edges(buffered)

    num_tasks = max(1, math.ceil(edges.count() / links_per_task))
    return connected_components(
        edges.select("node", "root")
        .coalesce(num_tasks)
        .mapInArrow(compress_paths, LINK_SCHEMA)
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]


def _batches_to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    return pa.record_batch(
        list(to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
        names=["node", "root"],
    )
