import math

import duckdb
import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tilth.llm import queries, top_k
from tilth.llm.cover_tree import CoverTree, DualTreeSearch
from tilth.llm.top_k import VectorIndex, top_inner_products
from tilth.llm.vectors import quantise


def brute_force_top_k(query_rows, index_rows, k):
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in index_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        exact_scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in exact_scores
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def measure_scored_pair_fraction(points, k, leaf_size):
    ids = np.arange(len(points))
    search = DualTreeSearch(
        CoverTree(points[::20], ids[::20], leaf_size),
        CoverTree(points, ids, leaf_size),
        k,
    )
    actual = np.concatenate(list(search.matches()), axis=1).T.tolist()
    rows = list(enumerate(points.tolist()))
    assert_rows_equal(
        actual,
        [
            (query_id, score, vec_id)
            for query_id, _, vec_id, score in brute_force_top_k(rows[::20], rows, k)
        ],
    )
    return search.scored_pairs / (len(points) * len(points[::20]))


@pytest.mark.parametrize(
    "dimensions, spread", [(1, 1000), (3, 2), (3, 1000), (64, 200), (4, 2**40)]
)
@pytest.mark.parametrize("leaf_size", [1, 16])
def test_dual_tree_search_is_exact_with_ties_and_large_scores(
    dimensions, spread, leaf_size
):
    measure_scored_pair_fraction(
        np.random.default_rng(0).integers(-spread, spread, (300, dimensions)),
        10,
        leaf_size,
    )


def test_search_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (41, 16))
    assert (
        measure_scored_pair_fraction(
            centres[np.arange(2_000) % 41] + rng.integers(-20, 20, (2_000, 16)), 10, 8
        )
        < 0.25
    )


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree(
        np.random.default_rng(2).integers(-99, 99, (400, 4)), np.arange(400), 4
    )
    assert sorted(tree.ids) == list(range(400))
    for node in np.flatnonzero(tree.children)[:, None]:
        children = tree.children_of(node)
        distances = np.linalg.norm(tree.points - tree.centre[node], axis=1)
        assert list(tree.rows_of(children)) == list(tree.rows_of(node))
        assert distances[tree.rows_of(node)].max() == pytest.approx(tree.radius[node])
        assert distances[tree.start[children[1:]]].min() > tree.radius[children].max()


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_edge_case_rows_match_brute_force_for_any_block_size(table, block_rows):
    valid_rows = [*enumerate(np.random.default_rng(3).normal(size=(40, 3)).tolist())]
    valid_rows += [(50 + n, [0.5, -0.0001, 2.0]) for n in range(20)] + [
        (50, [0.5, -0.0001, 2.0])
    ]
    valid_rows += [
        (80, [0.0] * 3),
        (81, [1e30, 1.0, 1.0]),
        (82, [1.0]),
        (84, [2.0]),
        (86, []),
        (87, []),
    ]
    invalid_rows = [
        (90, None),
        (92, [1.0, None, 1.0]),
        (94, [math.nan] * 3),
        (96, [-math.inf] * 3),
        (None, [9.0] * 3),
    ]
    embeddings = with_conflicting_columns(
        table("vec_id long, embedding array<double>", *valid_rows, *invalid_rows)
    )
    vectors = embeddings.withColumn("vector", quantise("embedding", 1024))
    index_rows = [
        (vec_id, tuple(min(math.floor(1024 * x), 2**63 - 1) for x in vector))
        for vec_id, vector in valid_rows
    ]
    actual = top_inner_products(
        vectors.filter("vec_id % 2 = 0"), vectors, 5, block_rows, leaf_size=2
    )
    assert_rows_equal(
        actual,
        list(
            brute_force_top_k(
                {row for row in index_rows if row[0] % 2 == 0}, index_rows, 5
            )
        ),
    )


def test_queries_are_routed_to_few_blocks_on_clustered_data(spark, table, monkeypatch):
    candidate_pairs = spark.sparkContext.accumulator(0)
    search_block = top_k._search_block

    def search_block_spy(query_batch, block, *args):
        candidate_pairs.add(len(query_batch) * len(block))
        return search_block(query_batch, block, *args)

    monkeypatch.setattr(top_k, "_search_block", search_block_spy)
    rng = np.random.default_rng(4)
    n_rows = 2_400
    block_rows = 100
    centres = rng.integers(-1000, 1000, (29, 16))
    rows = list(
        enumerate(
            (
                centres[np.arange(n_rows) % 29] + rng.integers(-20, 20, (n_rows, 16))
            ).tolist()
        )
    )
    vectors = table("vec_id long, vector array<long>", *rows)
    query_rows = rows[::20]
    actual = top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 10, block_rows, leaf_size=16
    )
    assert_rows_equal(actual, list(brute_force_top_k(query_rows, rows, 10)))
    assert 0 < candidate_pairs.value < len(query_rows) * n_rows / 10


def test_index_with_many_duplicate_vectors_is_reusable_across_searches(table):
    rng = np.random.default_rng(5)
    rows = [
        (n, [50, 50, 50] if n % 3 == 0 else rng.integers(-40, 40, 3).tolist())
        for n in range(300)
    ]
    rows += [(300, [7, 7]), (301, [-7, 1]), (302, [0, 0, 0])]
    vectors = table("vec_id long, vector array<long>", *rows)
    index = VectorIndex(vectors, block_rows=32, leaf_size=8)
    for k in (1, 40):
        assert_rows_equal(
            index.search(vectors.filter("vec_id % 2 = 0"), k),
            list(brute_force_top_k(rows[::2], rows, k)),
        )


def test_empty_input(table):
    non_empty = table("vec_id long, vector array<long>", (1, [1]))
    empty = table("vec_id long, vector array<long>")
    assert (
        top_inner_products(non_empty, empty, 3).isEmpty()
        and top_inner_products(empty, non_empty, 3).isEmpty()
    )


def test_sample_embeddings_match_duckdb(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.NEAREST_BY_INNER_PRODUCT_SQL).to_arrow_table()
    actual = queries.nearest_by_inner_product(spark, sample_data).toArrow()
    assert actual.schema.types == expected.schema.types and len(actual)
    assert_rows_equal(actual, expected)
