"""The top level of a cover tree that is too large for one task.

Queries and data share the same centres. Each vector is assigned to the node with the nearest centre, so a node's
covering radius bounds the scores of all its rows before any of them is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tilth.llm.arrays import iter_matrices_by_dimension
from tilth.llm.cover_tree import score_upper_bounds

_BATCH_SIZE = 1024


class CoarseQuantiser:
    """Assigns vectors to about ``n_nodes`` sampled centres. Vectors of an unseen dimension go to the last node."""

    def __init__(self, sample: pa.Array, n_nodes: int):
        self._by_length: dict[int, tuple[int, np.ndarray]] = {}
        self.rest = 0
        for rows, vectors in iter_matrices_by_dimension(sample):
            centres = _select_centres(
                vectors.astype(np.float64), math.ceil(n_nodes * len(rows) / len(sample))
            )
            self._by_length[vectors.shape[1]] = self.rest, centres
            self.rest += len(centres)

    def place(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned node and its distance from that node's centre."""
        assignments = np.full(len(vectors), self.rest)
        distances = np.zeros(len(vectors))
        for rows, points, nodes, centres in self._portions(vectors):
            nearest = np.argmin(
                (centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1
            )
            assignments[rows], distances[rows] = nodes[nearest], np.linalg.norm(
                points - centres[nearest], axis=1
            )
        return assignments, distances

    def favourites(self, queries: pa.Array, eligible: np.ndarray) -> np.ndarray:
        """Return the node with the highest-scoring centre for each query, preferring ``eligible`` nodes."""
        best_nodes = np.full(len(queries), self.rest)
        for rows, points, nodes, centres in self._portions(queries):
            best_nodes[rows] = nodes[
                np.argmax(
                    np.where(eligible[nodes], points @ centres.T, -np.inf), axis=1
                )
            ]
        return best_nodes

    def in_reach(
        self, queries: pa.Array, kth_scores: np.ndarray, radii: np.ndarray
    ) -> list[np.ndarray]:
        """Return each query's candidate nodes: those whose upper bound, given ``radii``, is at least its k-th score.

        Nodes are pruned first per group of queries sharing a node, using their lowest k-th score, then per query.
        """
        candidate_nodes, (assignments, distances) = [np.array([self.rest])] * len(
            queries
        ), self.place(queries)
        for rows, points, nodes, centres in self._portions(queries):
            for node in np.unique(assignments[rows]):
                in_node = assignments[rows] == node
                group = rows[in_node]
                upper_bounds = score_upper_bounds(
                    centres[nodes == node],
                    distances[group].max(),
                    centres,
                    radii[nodes],
                )
                group_candidates = np.flatnonzero(
                    upper_bounds[0] >= kth_scores[group].min()
                )
                upper_bounds = score_upper_bounds(
                    points[in_node],
                    0,
                    centres[group_candidates],
                    radii[nodes[group_candidates]],
                )
                for row, is_candidate in zip(
                    group, upper_bounds >= kth_scores[group, None]
                ):
                    candidate_nodes[row] = nodes[group_candidates[is_candidate]]
        return candidate_nodes

    def _portions(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of row indices and points, with the nodes and centres for their dimension."""
        for rows, matrix in iter_matrices_by_dimension(vectors):
            if matrix.shape[1] in self._by_length:
                node_offset, centres = self._by_length[matrix.shape[1]]
                for start in range(0, len(rows), _BATCH_SIZE):
                    batch = slice(start, start + _BATCH_SIZE)
                    yield rows[batch], matrix[batch].astype(
                        np.float64
                    ), node_offset + np.arange(len(centres)), centres


def _select_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` centres farthest-first, weighting by node size so large nodes split sooner."""
    centre_indices = [0]
    assignments = np.zeros(len(points), np.int64)
    distances = np.linalg.norm(points - points[0], axis=1)
    while len(centre_indices) < max_centres and distances.any():
        centre_indices.append(
            int(np.argmax(distances * np.bincount(assignments)[assignments]))
        )
        # By the triangle inequality, only these candidates can be closer to the new centre than to their own.
        centre_distances = np.linalg.norm(
            points[centre_indices] - points[centre_indices[-1]], axis=1
        )
        candidates = np.flatnonzero(2 * distances > centre_distances[assignments])
        new_distances = np.linalg.norm(
            points[candidates] - points[centre_indices[-1]], axis=1
        )
        is_closer = new_distances < distances[candidates]
        assignments[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(centre_indices) - 1,
            new_distances[is_closer],
        )
    return points[centre_indices]
