import itertools
import math

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, counting_rows
from tests.llm.corpora import reference_connected_components, with_conflicting_columns
from tilth.llm import queries
from tilth.llm.cap_filters import ProductCode, choose_code_size
from tilth.llm.embedding_dedup import find_near_duplicate_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to ``vectors``."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(rows):
    unit_vectors = [units(np.array(row[1])) for row in rows]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(rows)), 2)
        if rows[a][2] == rows[b][2]
        and len(rows[a][1]) == len(rows[b][1])
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    components = reference_connected_components(
        [row[0] for row in rows], [(rows[a][0], rows[b][0]) for a, b in edges]
    )
    return [
        (row[0], degree, components[row[0]], components[row[0]] == row[0])
        for row, degree in zip(rows, degrees)
    ]


def test_decode_returns_exactly_the_filters_above_threshold():
    code = ProductCode(20, 12, seed=0)
    vectors = units(np.random.default_rng(0).normal(size=(50, 20)))
    directions = np.array(
        [sum(codewords) for codewords in itertools.product(*code.books)]
    )
    filters, offsets = code.decode(vectors, margin=0.03)
    for scores, filter_ids in zip(
        vectors @ directions.T, np.split(filters, offsets[1:-1])
    ):
        assert sorted(filter_ids) == list(
            np.flatnonzero(scores >= min(code.height, scores.max() - 0.03))
        )


@pytest.mark.parametrize(
    "length, words, n_books",
    [
        (3, 64, 3),
        (64, 600, 3),
        (64, 4096, 3),
        (384, 600, 3),
        (64, *choose_code_size(10**9)),
    ],
)
def test_pairs_at_threshold_share_a_filter_and_random_pairs_do_not(
    length, words, n_books
):
    rng = np.random.default_rng(1)
    code = ProductCode(length, words, 0, n_books)
    vectors = units(rng.normal(size=(2_000, length)))

    def get_filter_sets(batch):
        filters, offsets = code.decode(batch, 2 * 0.2 / math.sqrt(code.dimensions))
        return [
            set(filter_ids.tolist()) for filter_ids in np.split(filters, offsets[1:-1])
        ]

    base_sets = get_filter_sets(vectors)
    neighbour_sets = get_filter_sets(make_vectors_at_cosine(rng, vectors, 0.98))
    assert np.mean([bool(a & b) for a, b in zip(base_sets, neighbour_sets)]) >= 0.999
    assert np.mean([bool(a & b) for a, b in zip(base_sets, base_sets[1:])]) < (
        0.5 if length == 3 else 0.003
    )


@pytest.mark.parametrize("tile_rows", [16, 1024])
def test_edge_cases_chain_and_dense_cluster_match_brute_force(table, tile_rows):
    rng = np.random.default_rng(2)
    base = units(rng.normal(size=(60, 64)))
    chain = itertools.accumulate(
        range(20),
        lambda vector, _: make_vectors_at_cosine(rng, vector, 0.985),
        initial=base[1],
    )
    cluster = make_vectors_at_cosine(rng, np.tile(base[0], (70, 1)), 0.99)
    borderline = [
        *make_vectors_at_cosine(rng, base[10:20], 0.9801),
        *make_vectors_at_cosine(rng, base[20:30], 0.9799),
    ]
    rows = [
        (500 - n, vector.tolist(), 0)
        for n, vector in enumerate(
            [*base, *chain, *cluster, *borderline, 1e9 * base[2]]
        )
    ]
    rows += [
        rows[3],
        (600, rows[3][1], 0),
        (601, rows[3][1], 1),
        (602, [1.0, 0.0], 0),
        (603, [2.0, 0.01], 0),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    invalid_rows = [
        (700 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)
    ]
    invalid_rows += [(800, [1.0], None), (801, [1.0], None), (None, rows[3][1], 0)]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(table(VECTOR_SCHEMA, *rows, *invalid_rows)),
        tile_rows=tile_rows,
    )
    assert_rows_equal(
        result,
        brute_force_near_duplicates(rows)
        + [(row[0], 0, row[0], True) for row in invalid_rows],
    )


def test_adjacent_clusters_with_border_points_and_duplicates_match_brute_force(table):
    rng = np.random.default_rng(3)
    centre = units(rng.normal(size=64))
    clusters = [(centre, 40, cosine) for cosine in (0.9999, 0.9952, 0.99)]
    clusters += [
        (make_vectors_at_cosine(rng, centre, cosine), 4, 0.9999)
        for cosine in np.linspace(0.9, 0.985, 30)
    ]
    vectors = [
        vector
        for centroid, size, cosine in clusters
        for vector in make_vectors_at_cosine(rng, np.tile(centroid, (size, 1)), cosine)
    ]
    rows = [
        (n, vector.tolist(), 0)
        for n, vector in enumerate([*vectors, *vectors[::7], 1e-120 * vectors[0]])
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(table(VECTOR_SCHEMA, *rows), tile_rows=32),
        brute_force_near_duplicates(rows),
    )


def test_shuffle_scales_linearly_with_dense_cluster_size(spark, table):
    rng, shuffle_counts = np.random.default_rng(4), []
    centre = units(rng.normal(size=64))
    for size in (250, 1_000):
        rows = [
            (n, vector.tolist(), 0)
            for n, vector in enumerate(
                make_vectors_at_cosine(rng, np.tile(centre, (size, 1)), 0.999)
            )
        ]
        with counting_rows(spark) as row_counts:
            result = find_near_duplicate_vectors(
                table(VECTOR_SCHEMA, *rows), tile_rows=8
            )
            assert_rows_equal(result, [(n, size - 1, 0, n == 0) for n in range(size)])
        shuffle_counts.append(row_counts["shuffled"])
    assert shuffle_counts[1] < 4.2 * shuffle_counts[0]


def test_sample_embeddings_match_brute_force(spark, sample_data):
    rows = queries.read_corpus_table(spark, sample_data, "embeddings").collect()
    assert_rows_equal(
        queries.embedding_groups(spark, sample_data), brute_force_near_duplicates(rows)
    )


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicate_vectors(table(VECTOR_SCHEMA)).isEmpty()
