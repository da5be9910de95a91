"""Near-duplicate detection with SimHash, using exact comparison of tiles of fingerprints.

Flipping a bit changes the popcount by one, so two tiles whose popcounts differ by more than the Hamming radius
cannot contain a matching pair and are never compared. The same bound applies to the summed differences when the
64 bits are split into several fields. Larger corpora use more fields to limit the candidate pairs per tile.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import encode_utf8
from tilth.llm.documents import identity, join_documents
from tilth.llm.linkage import LINK_SCHEMA, find_connected_components, to_star_edges
from tilth.operators.joins import join_on
from tilth.session import staged

BITS = 64
SEED = 42
_MAX_FIELDS = 16
_HASH_BATCH_SIZE = 65_535
_PAIR_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed fingerprint of the bits set in more than half of the text's XXH64 shingle hashes.

    Only A to Z are lowercased and only ASCII whitespace separates words. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(SEED)),
        "<u8",
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 4096
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` (the smallest id in the group) for
    each input row. ``tile_size`` only affects how the work is partitioned.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Very long texts are hashed
    in full by the task that reads them. Duplicate rows are preserved. Rows with a null id are grouped too, but
    ``component_id`` is null only if the group has no other id. Other columns are ignored regardless of name.
    Empty input returns no rows.
    """
    fingerprints, groups = _group_by_fingerprint(docs, shingle_words, radius, tile_size)
    return fingerprints.join(groups, "fingerprint").select(
        F.col("identity.id").alias("doc_id"),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 4096
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Duplicates are removed by an anti-join on narrow keys. Only rows sharing both id and text are sorted to pick one.
    """
    fingerprints, groups = _group_by_fingerprint(docs, shingle_words, radius, tile_size)
    key_counts = fingerprints.groupBy("identity", "fingerprint").count()
    flagged_keys = join_on(key_counts, groups, ["fingerprint"]).withColumn(
        "kept", F.col("identity") == F.col("keeper")
    )
    duplicate_keys = staged(
        flagged_keys.filter("count > 1 OR NOT kept").select("identity", "kept")
    )
    keyed_docs = docs.select(identity("text"), F.struct("*").alias("document"))
    tied_keys = duplicate_keys.filter("kept")
    unique_docs = keyed_docs.join(duplicate_keys, "identity", "left_anti").select(
        "document.*"
    )
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = keyed_docs.join(tied_keys, "identity", "left_semi").select("document.*")
    return unique_docs.union(
        join_documents(tied_keys, tied_docs, "text").select("document.*")
    )


def copy_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 4096
) -> DataFrame:
    """Return a staged table of each row's ``identity``, ``doc_id`` and ``root`` in the :func:`near_duplicate_groups`.

    Unlike the smallest id, ``root`` uniquely identifies a group even when ids are null or duplicated.
    """
    fingerprints, groups = _group_by_fingerprint(docs, shingle_words, radius, tile_size)
    return staged(
        fingerprints.join(groups, "fingerprint").select(
            "identity", F.col("identity.id").alias("doc_id"), "root"
        )
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the group ``root`` and ``keeper`` of each distinct fingerprint."""
    if shingle_words < 1 or radius < 0 or tile_size < 1:
        raise ValueError(
            "shingle_words and tile_size must be positive, and radius not negative"
        )

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in encode_utf8(texts)], pa.int64()
        )

    fingerprints = staged(
        docs.select(
            identity("text"),
            compute_fingerprints(F.col("text").cast("string")).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("identity.id").alias("unnamed"), "identity")
    distinct_fingerprints = staged(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        staged(link_similar_fingerprints(distinct_fingerprints, radius, tile_size))
    )
    components = distinct_fingerprints.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    representatives = components.groupBy("root").agg(
        F.min("first")["identity"].alias("keeper")
    )
    return fingerprints, join_on(components.drop("first"), representatives, ["root"])


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as all ``fingerprint`` pairs within ``radius``."""
    widths = _choose_field_widths(distinct_fingerprints.count(), tile_size)
    popcounts = distinct_fingerprints.select(
        "fingerprint", _population_counts(widths).alias("counts")
    )
    tile_counts = popcounts.groupBy("counts").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = staged(
        join_on(popcounts, tile_counts, ["counts"])
        .groupBy(
            F.struct(
                "counts", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("number")
            ).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("fingerprints"))
    )
    # A delta and its negation produce the same tile pair, so only one of them is needed.
    deltas = [
        delta
        for delta in _enumerate_popcount_deltas(len(widths), radius)
        if delta >= (0,) * len(widths)
    ]
    deltas_col = F.from_json(
        F.lit(str([list(delta) for delta in deltas])), "array<array<int>>"
    )
    probes = tiles.select("tile", F.explode(deltas_col).alias("step")).select(
        "tile",
        F.zip_with("tile.counts", "step", lambda count, delta: count + delta).alias(
            "counts"
        ),
    )
    candidate_tiles = tiles.select(F.col("tile").alias("partner"), "tile.counts")
    pairs = (
        probes.join(candidate_tiles, "counts")
        .filter("tile <= partner")
        .select("tile", "partner")
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(batch["fingerprints"], batch["others"])
            edges = [
                _compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in tile_pairs
            ]
            yield pa.record_batch(
                list(to_star_edges(*np.concatenate(edges, axis=1))),
                names=["node", "root"],
            )

    # Tile pairs are small but expensive to compare, so partitions must not be coalesced by size.
    n_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        pairs.join(tiles, "tile")
        .repartition(n_partitions, "partner")
        .join(tiles.toDF("partner", "others"), "partner")
        .select("fingerprints", "others")
        .mapInArrow(compare_tile_pairs, LINK_SCHEMA)
    )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return the edges between two tiles as a 2 x N array, comparing in batches that fit the CPU cache."""
    batch_rows = max(1, _PAIR_BATCH_SIZE // len(right))
    matches = []
    for start in range(0, len(left), batch_rows):
        differing_bits = (left[start : start + batch_rows, None] ^ right).view(
            np.uint64
        )
        matches.append(
            np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
            + start * len(right)
        )
    rows, columns = np.divmod(np.concatenate(matches), len(right))
    return np.stack(to_star_edges(left[rows], right[columns]))


def _choose_field_widths(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return the widths of the fewest fields that limit a popcount bucket of random fingerprints to about one tile."""
    for n_fields in range(1, _MAX_FIELDS + 1):
        widths = [(BITS + field) // n_fields for field in range(n_fields)]
        if (
            n_fingerprints
            * math.prod(math.comb(2 * width, width) / 4**width for width in widths)
            <= tile_size
        ):
            break
    return widths


def _population_counts(widths: list[int]) -> Column:
    starts = itertools.accumulate(widths, initial=0)
    fields = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", start), BITS - width)
        for start, width in zip(starts, widths)
    ]
    return F.array(*map(F.bit_count, fields))


def _enumerate_popcount_deltas(n_fields: int, radius: int) -> list[tuple[int, ...]]:
    """List every change to the popcounts of ``n_fields`` fields that flipping at most ``radius`` bits can cause."""
    if n_fields == 0:
        return [()]
    return [
        (delta, *rest)
        for delta in range(-radius, radius + 1)
        for rest in _enumerate_popcount_deltas(n_fields - 1, radius - abs(delta))
    ]
