"""Rank documents with an integer variant of BM25, computed as dense matrix products.

A score is the dot product of a query item's term weights and a document's term *impacts*. A small group of items has
few distinct terms, so a weight tile restricted to those terms is dense enough for BLAS, as is the matching impact
tile. Both hold integers, and the weights are split into digits small enough that no partial sum reaches 2 ** 53,
so the float64 products are exact regardless of summation order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.arrays import expand_runs, flatten_to_bytes, iter_text_slices
from tilth.llm.offsets import with_offset
from tilth.operators.columns import union_all
from tilth.session import create_literal_dataframe, staged

# Keeps letters, digits and non-ASCII bytes, lowercases A-Z, and maps every other byte to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)
# Exclusive upper bound on term impacts.
_IMPACT_SCALE = 1_000_000
_EXACT_BITS = 53
_BYTES_AT_ONCE = 4 << 20
_BYTES_PER_HIT = 4
_TASKS_PER_MERGE = 1024
_HIT_SCHEMA = "item_no long, item_id long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 12
    b_percent: int = 25


@dataclass(frozen=True)
class TilingConfig:
    """Tile and block sizes, which never affect the result. The corpus is scanned once per ``block_bytes`` of items."""

    items: int = 64
    terms: int = 2048
    documents: int = 512
    block_bytes: int = 4 << 20


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 20,
    bm25: BM25Params = BM25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query row of ``item_id`` and ``text``.

    Let ``N`` be the number of documents with terms and ``L`` their total term count. A term with document frequency
    ``df`` has weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms has length norm
    ``m = 100 - b + b * n * N // L``, and a term with frequency ``tf`` in it has impact
    ``10**9 * tf // (1000 * tf + k1 * m)``. The score sums weight times impact over the item's terms, including repeats.

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by ascending id, with nulls
    last. Items are broadcast in blocks of bounded size, and corpus text is never shuffled.

    Texts that are null, empty or have no terms never match. Very long texts on either side are scored exactly, without
    truncation. Each row is a separate item or document, even with a null or duplicate id. Other columns are
    ignored regardless of name, and empty input on either side returns no rows.
    """
    if (
        min(k, bm25.k1_tenths, *vars(tiling).values()) < 1
        or not 0 <= bm25.b_percent < 100
    ):
        raise ValueError(
            "k, k1 and all tile sizes must be at least 1, and b from 0 to 99 percent"
        )
    items = items.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).filter("text <> ''")
    item_bytes = F.octet_length("text").cast("long") + k * _BYTES_PER_HIT
    items = with_offset(items, ["item_id", F.xxhash64("text")], item_bytes, "item_no")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    block_hits = [create_literal_dataframe(docs.sparkSession, [], _HIT_SCHEMA)]
    for start in range(
        0, items.agg(F.zeroifnull(F.max("item_no") + 1)).first()[0], tiling.block_bytes
    ):
        block = items.filter(
            F.col("item_no").between(start, start + tiling.block_bytes - 1)
        ).toArrow()
        if len(block):
            hits = _search_block(block, texts, k, bm25, tiling)
            hits = hits.withColumn(
                "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
            )
            block_hits.append(
                staged(_best(hits, k, "item_no", "tasks").drop("tasks", "rank"))
            )
    return _best(union_all(block_hits), k, "item_no").select(
        "item_id", "rank", "doc_id", "score"
    )


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into an ordered list of terms, or null if it has none."""
    data, offsets = flatten_to_bytes(texts)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets),
        pa.py_buffer(_BYTE_NORMALIZATION_TABLE.take(data)),
    )
    normalized = pc.ascii_trim_whitespace(normalized)
    return pc.ascii_split_whitespace(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )


def exact_matmul(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Return the exact int64 product of non-negative int64 weights and integer-valued float64 impacts.

    Impacts must be below ``_IMPACT_SCALE``.
    """
    digit_bits = _EXACT_BITS - (len(impacts) * _IMPACT_SCALE).bit_length()
    product = np.zeros((len(weights), impacts.shape[1]), np.int64)
    for shift in range(0, int(weights.max()).bit_length(), digit_bits):
        digits = weights >> shift & (1 << digit_bits) - 1
        product += (digits.astype(np.float64) @ impacts).astype(np.int64) << shift
    return product


def _best(hits: DataFrame, k: int, *partition_keys: Column | str) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _count_term_frequencies(
    terms: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, term ids and frequencies for in-vocabulary terms, sorted by row and term id."""
    term_ids = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    pairs = (pc.list_parent_indices(terms).to_numpy() << 32 | term_ids)[term_ids >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _build_postings(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Stage one row per document with terms: its length ``n``, its in-vocabulary ``terms`` and their ``counts``."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _BYTES_AT_ONCE):
                terms = extract_terms(batch["text"][rows])
                row_indices, *ids_and_counts = _count_term_frequencies(
                    terms, vocabulary
                )
                offsets = np.int32(
                    np.searchsorted(row_indices, np.arange(len(terms) + 1))
                )
                lists = [
                    pa.ListArray.from_arrays(offsets, np.int32(values))
                    for values in ids_and_counts
                ]
                columns = [batch["doc_id"][rows], pc.list_value_length(terms), *lists]
                yield pa.record_batch(columns, names=["doc_id", "n", "terms", "counts"])

    return staged(
        texts.mapInArrow(
            index_partition, "doc_id long, n int, terms array<int>, counts array<int>"
        ).filter("n > 0")
    )


def _search_block(
    block: pa.Table, texts: DataFrame, k: int, bm25: BM25Params, tiling: TilingConfig
) -> DataFrame:
    """Return the top ``k`` documents per partition for each item in the block."""
    item_terms = extract_terms(block["text"].combine_chunks())
    item_keys = block.select(["item_no", "item_id"])
    vocabulary = pc.unique(item_terms.flatten())
    postings = _build_postings(texts, vocabulary)
    n_docs, total_terms = postings.agg(F.count("*"), F.sum("n")).first()
    doc_freqs = (
        postings.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(len(vocabulary), np.int64)
    idf_ratio = (2 * n_docs + 2) / (2 * doc_freqs["count"].to_numpy() + 1)
    weights[doc_freqs["term"].to_numpy()] = np.floor(1000 * np.log(idf_ratio))
    item_indices, term_ids, query_tf = _count_term_frequencies(item_terms, vocabulary)
    entries = np.stack([item_indices, term_ids, query_tf * weights[term_ids]])[
        :, weights[term_ids] > 0
    ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_starts = np.searchsorted(
            entries[0], range(0, len(item_keys), tiling.items)
        )
        tiles = [
            _ItemTile(*chunk, k, tiling.terms)
            for chunk in np.split(entries, tile_starts, axis=1)
            if chunk.size
        ]
        for batch in batches:
            for start in range(0, len(batch), tiling.documents):
                impacts = _ImpactTile(
                    batch.slice(start, tiling.documents), bm25.k1_tenths
                )
                for tile in tiles:
                    tile.offer(impacts)
        for tile in tiles:
            item_indices, score, is_null_id, doc_id = tile.hits()
            hits = item_keys.take(item_indices).append_column(
                "doc_id", pa.array(doc_id, mask=is_null_id > 0)
            )
            yield from hits.append_column("score", pa.array(score)).to_batches()

    # Cast to decimal so the product cannot overflow.
    scaled_length = F.col("n").cast("decimal(10, 0)") * (bm25.b_percent * n_docs)
    length_norm = (
        100
        - bm25.b_percent
        + F.call_function("div", scaled_length, F.lit(total_terms or 1))
    )
    return (
        postings.filter(F.size("terms") > 0)
        .withColumn("m", length_norm)
        .mapInArrow(search_partition, _HIT_SCHEMA)
    )


class _ImpactTile:
    """Sparse term impacts for a batch of documents, sorted by term for building dense tiles on demand."""

    def __init__(self, postings: pa.RecordBatch, k1_tenths: int):
        self.ids = postings["doc_id"].fill_null(0).to_numpy()
        self.unnamed = postings["doc_id"].is_null().to_numpy(zero_copy_only=False)
        terms = postings["terms"].flatten().to_numpy()
        order = np.argsort(terms)
        self._terms = terms[order]
        self._documents = pc.list_parent_indices(postings["terms"]).to_numpy()[order]
        tf = postings["counts"].flatten().to_numpy()[order].astype(np.int64)
        length_norm = postings["m"].to_numpy()
        self._impacts = (
            1000
            * _IMPACT_SCALE
            * tf
            // (1000 * tf + k1_tenths * length_norm[self._documents])
        )

    def dense(self, terms: np.ndarray) -> np.ndarray:
        """Return a dense impact matrix with one row per term and one column per document."""
        starts = np.searchsorted(self._terms, terms)
        rows, positions = expand_runs(
            np.searchsorted(self._terms, terms, "right") - starts
        )
        positions += starts[rows]
        tile = np.zeros((len(terms), len(self.ids)))
        tile[rows, self._documents[positions]] = self._impacts[positions]
        return tile


class _ItemTile:
    """Term weights for a small batch of query items, with the running top-k documents for each."""

    def __init__(
        self,
        items: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        terms_per_tile: int,
    ):
        self._items, self._rows = np.unique(items, return_inverse=True)
        self._terms, self._columns = np.unique(
            terms.astype(np.int32), return_inverse=True
        )
        self._weights = weights
        self._k = k
        self._width = terms_per_tile
        self._best = np.zeros((4, 0), np.int64)
        self._least = np.ones(len(self._items), np.int64)

    def offer(self, impacts: _ImpactTile) -> None:
        """Score a tile of documents and update each item's top k. Ties with the k-th score are broken by id."""
        scores = sum(
            self._partial_scores(impacts, start)
            for start in range(0, len(self._terms), self._width)
        )
        rows, columns = np.nonzero(scores >= self._least[:, None])
        candidates = [
            rows,
            scores[rows, columns],
            impacts.unnamed[columns],
            impacts.ids[columns],
        ]
        row, score, is_null_id, doc_id = merged = np.concatenate(
            [self._best, candidates], axis=1
        )
        merged = merged[:, np.lexsort((doc_id, is_null_id, -score, row))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self._best, kth_hits = (
            merged[:, ranks < self._k],
            merged[:, ranks == self._k - 1],
        )
        self._least[kth_hits[0]] = kth_hits[1]

    def hits(self) -> list[np.ndarray]:
        """Return the top-k hits as arrays of item index, score, null-id flag and document id."""
        return [self._items[self._best[0]], *np.ascontiguousarray(self._best[1:])]

    def _partial_scores(self, impacts: _ImpactTile, start: int) -> np.ndarray:
        terms = self._terms[start : start + self._width]
        in_tile = (self._columns >= start) & (self._columns < start + len(terms))
        weights = np.zeros((len(self._items), len(terms)), np.int64)
        weights[self._rows[in_tile], self._columns[in_tile] - start] = self._weights[
            in_tile
        ]
        return exact_matmul(weights, impacts.dense(terms))
