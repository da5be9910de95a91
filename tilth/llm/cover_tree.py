"""Exact maximum inner product search between a query block and a data block, using dual cover-tree traversal.

The tree follows Beygelzimer, Kakade and Langford (2006) and is built top-down. The bounds come from
Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014). Vectors must be integer-valued.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tilth.llm.arrays import expand_runs

# Scale ratio between parent and child. High-dimensional distances are too concentrated for the usual base of 2.
_BASE = 1.1
# Relative tolerance added to the bounds, well above their rounding error.
_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 2048
_INT64_INFO = np.iinfo(np.int64)
# Sentinel k-th score for a query that has fewer than k matches so far.
NO_SCORE = _INT64_INFO.min

# Parallel arrays of (query row, score, data id), sorted by query and then by descending score.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class CoverTree:
    """Node ``n`` holds ``size[n]`` points from ``start[n]``, all within ``radius[n]`` of the first, its centre.

    Its children form a net at the next smaller scale: their centres are separated by more than that scale, the first
    child shares its parent's centre, and every point is assigned to a child whose centre is within that scale.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_size: int):
        points = vectors.astype(np.float64)
        order = np.arange(len(vectors))
        spans, nodes = [(0, len(points))], []
        for start, size in spans:
            remaining = order[start : start + size].copy()
            radius = _compute_distances(points[remaining]).max()
            first_child = len(spans)
            if size > leaf_size and radius > 0:
                scale = _BASE ** math.floor(math.log(radius * (1 - _TOLERANCE), _BASE))
                while len(remaining):
                    is_covered = _compute_distances(points[remaining]) <= scale
                    child = remaining[is_covered]
                    remaining = remaining[~is_covered]
                    order[start : start + len(child)] = child
                    spans.append((start, len(child)))
                    start += len(child)
            nodes.append((radius, first_child, len(spans) - first_child))
        self.order = order
        self.vectors = vectors[order]
        self.points = points[order]
        self.ids = ids[order]
        self.start, self.size = np.array(spans).T
        self.radius, self.first_child, self.children = map(np.array, zip(*nodes))
        self.centre = self.points[self.start]
        self.norm = np.linalg.norm(self.centre, axis=1)

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        node_idx, offset = expand_runs(self.children[nodes])
        return self.first_child[nodes][node_idx] + offset

    def rows_of(self, nodes: np.ndarray) -> np.ndarray:
        node_idx, offset = expand_runs(self.size[nodes])
        return self.start[nodes][node_idx] + offset


def _compute_distances(points: np.ndarray) -> np.ndarray:
    differences = points - points[0]
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def score_upper_bounds(
    queries: np.ndarray, query_radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score between each ball around ``queries`` and each ball around ``centres``."""
    norms = np.linalg.norm(centres, axis=1)
    max_query_norms = np.linalg.norm(queries, axis=1) + query_radius
    margin = query_radius * norms + np.outer(
        max_query_norms, (1 + _TOLERANCE) * radii + _TOLERANCE * norms
    )
    return np.maximum(queries @ centres.T + margin, _INT64_INFO.min)


class DualTreeSearch:
    """Traverses both trees together. A node pair is pruned once its upper bound falls below the query node's
    *threshold*: a lower bound on the k-th best score of every query in that node.

    ``kth`` holds each query's k-th best score from other searches, in the original query order. Lower scores are
    not reported.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, k: int, kth: np.ndarray | None = None
    ):
        self._queries = queries
        self._data = data
        self._k = k
        self._kth = (
            np.full(len(queries.ids), NO_SCORE) if kth is None else kth[queries.order]
        )
        # This many data points guarantee at least k candidates after excluding a query's own id.
        self._enough = k + int(np.unique(data.ids, return_counts=True)[1].max())
        self._fits_double = (queries.norm[0] + queries.radius[0]) * (
            data.norm[0] + data.radius[0]
        ) < 2.0**52
        self.scored_pairs = 0

    def matches(self) -> Iterator[Matches]:
        """Yield each query's top k ``(query id, score, data id)``, one query leaf at a time. Smaller ids win ties."""
        queries, data = self._queries, self._data
        stack = [(0, np.array([0]), self._kth.min())]
        while stack:
            node, candidates, threshold = stack.pop()
            if not queries.children[node]:
                yield self._finish_leaf(node, candidates, threshold)
                continue
            candidates, threshold = self._prune(node, candidates, threshold)
            to_expand = (data.radius[candidates] > queries.radius[node]) & (
                data.children[candidates] > 0
            )
            if to_expand.any():
                stack.append(
                    (
                        node,
                        np.concatenate(
                            [
                                candidates[~to_expand],
                                data.children_of(candidates[to_expand]),
                            ]
                        ),
                        threshold,
                    )
                )
            else:
                stack += [
                    (child, candidates, threshold)
                    for child in queries.children_of(np.array([node]))
                ]

    def _prune(
        self, node: int, candidates: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, float]:
        """Tighten the threshold using the candidate nodes' centres, and drop candidates that cannot reach it."""
        queries, data = self._queries, self._data
        max_query_norm = queries.norm[node] + queries.radius[node]
        centre_scores = data.centre[candidates] @ queries.centre[node]
        query_margin = (queries.radius[node] + _TOLERANCE * max_query_norm) * data.norm[
            candidates
        ]
        if len(candidates) >= self._enough:
            threshold = max(
                threshold,
                np.partition(centre_scores - query_margin, -self._enough)[
                    -self._enough
                ],
            )
        upper_bounds = (
            centre_scores
            + query_margin
            + (1 + _TOLERANCE) * max_query_norm * data.radius[candidates]
        )
        return (
            candidates[
                np.maximum(upper_bounds, _INT64_INFO.min)
                >= min(threshold, _INT64_INFO.max)
            ],
            threshold,
        )

    def _prune_by_query(
        self, query_rows: np.ndarray, candidates: np.ndarray, kth: np.ndarray
    ) -> np.ndarray:
        """Prune using per-query bounds (radius zero), and sort each query's most promising candidates first."""
        bounds = score_upper_bounds(
            self._queries.points[query_rows],
            0,
            self._data.centre[candidates],
            self._data.radius[candidates],
        )
        is_viable = bounds >= kth[:, None]
        gaps = np.where(
            is_viable,
            bounds.max(axis=1, keepdims=True, initial=-np.inf) - bounds,
            np.inf,
        ).min(axis=0)
        return candidates[np.argsort(gaps)[: np.isfinite(gaps).sum()]]

    def _finish_leaf(
        self, node: int, candidates: np.ndarray, threshold: float
    ) -> Matches:
        """Run a best-first search for one query leaf, so that early scores raise the threshold and prune the rest."""
        data = self._data
        query_rows = self._queries.rows_of(np.array([node]))
        top_k: Matches = tuple(np.zeros((3, 0), np.int64))
        kth = self._kth[query_rows]
        batch_size = self._enough
        while True:
            candidates, threshold = self._prune(
                node, candidates, max(threshold, kth.min())
            )
            candidates = self._prune_by_query(query_rows, candidates, kth)
            if not len(candidates):
                return self._queries.ids[query_rows][top_k[0]], top_k[1], top_k[2]
            count = 1 + np.searchsorted(np.cumsum(data.size[candidates]), batch_size)
            expanded = candidates[:count]
            candidates = np.concatenate(
                [candidates[count:], data.children_of(candidates[:count])]
            )
            if len(data_rows := data.rows_of(expanded[data.children[expanded] == 0])):
                top_k = self._merge(top_k, query_rows, data_rows, kth)
                batch_size = min(4 * batch_size, _ROWS_PER_BATCH)

    def _merge(
        self,
        top_k: Matches,
        query_rows: np.ndarray,
        data_rows: np.ndarray,
        kth: np.ndarray,
    ) -> Matches:
        """Score the queries against ``data_rows``, keep the top k per query, and update ``kth`` in place."""
        scores = self._scores(query_rows, data_rows)
        ids = self._data.ids[data_rows]
        min_scores = kth
        if len(data_rows) > self._enough:
            min_scores = np.maximum(
                kth, np.partition(scores, -self._enough, axis=1)[:, -self._enough]
            )
        query, row = np.nonzero(
            (scores >= min_scores[:, None])
            & (self._queries.ids[query_rows, None] != ids)
        )
        query, score, match_id = map(
            np.concatenate, zip(top_k, (query, scores[query, row], ids[row]))
        )
        order, (_, rank) = np.lexsort((match_id, ~score, query)), expand_runs(
            np.bincount(query)
        )
        kth_idx = order[rank == self._k - 1]
        top_k_idx = order[rank < self._k]
        kth[query[kth_idx]] = score[kth_idx]
        return query[top_k_idx], score[top_k_idx], match_id[top_k_idx]

    def _scores(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        self.scored_pairs += len(query_rows) * len(data_rows)
        if self._fits_double:
            return (
                self._queries.points[query_rows] @ self._data.points[data_rows].T
            ).astype(np.int64)
        exact_scores = (
            self._queries.vectors[query_rows].astype(object)
            @ self._data.vectors[data_rows].astype(object).T
        )
        return exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
