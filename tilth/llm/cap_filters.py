"""Spherical-cap filters from a random product code.

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap height. Each direction
concatenates one random codeword from each of a few small codebooks, so the filters that a vector passes can be
enumerated without scanning the others. See Becker, Ducas, Gama and Laarhoven, "New Directions
in Nearest Neighbor Searching with Applications to Lattice Sieving" (2016).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from tilth.llm.arrays import expand_runs, sizes_to_offsets

# Enough filters per vector that each vector has only a few random collisions.
_FILTERS_PER_ROW = 4000
_LEAST_BOOKS = 3
_LEAST_WORDS = 64
_WORDS_BEFORE_ANOTHER_BOOK = 4096
# Shorter vectors are projected up to this many dimensions to keep the codewords well separated.
_MIN_DIMENSIONS = 48
# The cap height is chosen so that a random vector falls in about this many caps.
_CAPS_PER_VECTOR = 8


def choose_code_size(n_vectors: int) -> tuple[int, int]:
    """Return the codebook size and codebook count for ``n_vectors``. The code scales by adding codebooks."""
    n_filters = n_vectors * _FILTERS_PER_ROW
    n_codebooks = max(
        _LEAST_BOOKS, math.ceil(math.log(n_filters, _WORDS_BEFORE_ANOTHER_BOOK))
    )
    return max(_LEAST_WORDS, math.ceil(n_filters ** (1 / n_codebooks))), n_codebooks


class ProductCode:
    """``n_codewords ** n_codebooks`` filter directions for vectors of a given length, determined by ``seed``."""

    def __init__(
        self, length: int, n_codewords: int, seed: int, n_codebooks: int = _LEAST_BOOKS
    ):
        rng = np.random.default_rng([seed, length])
        subspace_dim = math.ceil(max(length, _MIN_DIMENSIONS) / n_codebooks)
        self.dimensions = n_codebooks * subspace_dim
        # A random rotation spreads every vector evenly across the codebooks, regardless of the embedding's basis.
        rotation, _ = np.linalg.qr(rng.standard_normal((self.dimensions, length)))
        codebooks = rng.standard_normal((n_codebooks, n_codewords, subspace_dim))
        codebooks /= np.linalg.norm(codebooks, axis=2, keepdims=True) * math.sqrt(
            n_codebooks
        )
        self.books = codebooks @ rotation.reshape(n_codebooks, subspace_dim, length)
        z_score = -NormalDist().inv_cdf(
            min(0.5, _CAPS_PER_VECTOR / n_codewords**n_codebooks)
        )
        self.height = math.tanh(z_score / math.sqrt(self.dimensions - 2))

    def decode(
        self, unit_vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filters that each unit vector passes, as a flat array of codes and per-vector offsets.

        If a vector's best filter does not exceed the cap height by ``margin``, its threshold is lowered until it does.
        This ensures that every vector has enough filters to collide with its neighbours.
        """
        scores = [unit_vectors @ codebook.T for codebook in self.books]
        max_scores = [score.max(axis=1) for score in scores]
        max_loss = np.maximum(sum(max_scores) - self.height, margin)
        stride = max_loss.max() + 1
        vector_idx = np.arange(len(unit_vectors))
        code = np.zeros(len(unit_vectors), np.int64)
        slack = max_loss
        for score, max_score in zip(scores, max_scores):
            # Sort codewords by vector, then by loss against its best score, so those within the slack form a prefix.
            row, codeword = np.nonzero(score >= (max_score - max_loss)[:, None])
            loss = max_score[row] - score[row, codeword]
            order = np.lexsort((loss, row))
            codeword = codeword[order]
            loss = loss[order]
            start = np.searchsorted(row, vector_idx)
            prefix, rank = expand_runs(
                np.searchsorted(
                    row * stride + loss, vector_idx * stride + slack, "right"
                )
                - start
            )
            selected = start[prefix] + rank
            vector_idx = vector_idx[prefix]
            code = code[prefix] * score.shape[1] + codeword[selected]
            slack = np.maximum(slack[prefix] - loss[selected], 0)
        return code, sizes_to_offsets(
            np.bincount(vector_idx, minlength=len(unit_vectors))
        )
