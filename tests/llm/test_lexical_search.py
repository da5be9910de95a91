"""Test BM25 ranking against integer-arithmetic and SQL reference implementations. The small corpora are synthetic."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tilth.llm import queries
from tilth.llm.lexical_search import (
    BM25Params,
    TilingConfig,
    exact_matmul,
    rank_documents,
)


def terms(text):
    return Counter(
        re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    )


def reference_bm25_ranking(items, docs, k, k1=12, b=25):
    docs = [
        (doc_id, tf, tf.total()) for doc_id, text, *_ in docs if (tf := terms(text))
    ]
    total_len = sum(doc_len for *_, doc_len in docs)
    doc_freqs = Counter(term for _, tf, _ in docs for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    for item_id, text, *_ in items:
        hits, query_tf = [], terms(text)
        for doc_id, tf, doc_len in docs:
            norm = 100 - b + b * doc_len * len(docs) // total_len
            term_scores = (
                query_tf[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t in query_tf
                if t in tf
            )
            if score := sum(term_scores):
                hits.append((-score, doc_id is None, doc_id))
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(hits)[:k], 1)
        )


def ranked(spark, items, docs, *args, **kwargs):
    items = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    return rank_documents(items, documents(spark, docs).repartition(3), *args, **kwargs)


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(items=3, terms=50, documents=7, block_bytes=700)],
)
def test_edge_case_items_and_documents_match_reference(spark, tiling):
    docs = [
        *make_edge_case_rows(),
        *((i, generate_text(i, 5 + i)) for i in range(60)),
        (70, "a_b-C,9Z {é}"),
    ]
    items = [
        *make_edge_case_rows(long_words=300),
        (1, "c 9z É é"),
        (2, "nowhere"),
        (3, "?!"),
        (4, "ta TA ta mo"),
    ]
    assert_rows_equal(
        ranked(spark, items, docs, 5, tiling=tiling),
        list(reference_bm25_ranking(items, docs, 5)),
    )


def test_ties_break_by_smallest_id_across_tiles(spark):
    docs = [
        (None, "same words"),
        *((i * 37 % 101 - 50, "same words") for i in range(101)),
        (500, "other"),
    ]
    items = [(1, "words"), (2, "other same")]
    result = ranked(
        spark, items, docs, 4, BM25Params(20, 75), TilingConfig(documents=3)
    )
    assert_rows_equal(result, list(reference_bm25_ranking(items, docs, 4, 20, 75)))


def test_score_is_exact_beyond_double_precision(spark):
    docs = [
        (0, "a " * 4_001 + "b " * 7_001),
        *((i, "c " * 9_000) for i in range(1, 200)),
    ]
    items = [(1, "a " * 1_100_001 + "b " * 900_002)]
    expected = list(reference_bm25_ranking(items, docs, 3))
    assert expected[0][-1] > 2**53
    assert_rows_equal(ranked(spark, items, docs, 3), expected)


def test_exact_matmul_avoids_float_precision_loss():
    rng = np.random.default_rng(0)
    weights = rng.integers(0, 1 << 31, (5, 2048))
    impacts = rng.integers(0, 10**6, (2048, 9))
    assert np.array_equal(
        exact_matmul(weights, impacts.astype(float)), weights @ impacts
    )
    assert not np.array_equal(
        (weights.astype(float) @ impacts).astype(np.int64), weights @ impacts
    )


@pytest.mark.parametrize(
    "items, docs",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "!")], [(1, "?"), (2, None)])],
)
def test_returns_no_rows_when_either_side_has_no_terms(spark, items, docs):
    result = ranked(spark, items, docs)
    assert result.columns == ["item_id", "rank", "doc_id", "score"] and result.isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    with duckdb.connect() as conn:
        for name in ("benchmark", "documents"):
            conn.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
        expected = conn.sql(queries.BENCHMARK_MATCHES_SQL).to_arrow_table()
    result = queries.benchmark_matches(spark, sample_data).toArrow()
    assert result.schema.types == expected.schema.types and len(result) > 0
    assert_rows_equal(result, expected)
