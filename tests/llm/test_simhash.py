import itertools
import random
import re
import string

import pytest
import xxhash

from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    make_edge_case_rows,
    generate_text,
)
from tilth.llm import queries
from tilth.llm.linkage import find_connected_components
from tilth.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 3]) for pos in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, radius):
    edges = [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def reference_groups(rows, radius):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = brute_force_components(fingerprints, radius)
    for row, fp in zip(rows, fingerprints):
        ids = [
            other[0]
            for other, other_fp in zip(rows, fingerprints)
            if groups[other_fp] == groups[fp] and other[0] is not None
        ]
        yield row[0], fp, min(ids, default=None)


@pytest.fixture(scope="module")
def rows():
    """Odd rows, a text that drifts word by word, and a third of all rows as copies of one text."""
    words = generate_text(6, 460).split()
    window_rows = [(100 - n, " ".join(words[n : n + 400])) for n in range(60)]
    return (
        make_edge_case_rows(70_000)
        + window_rows
        + [(200 + n, "The  same\nTHREE words"[: 21 - n % 2]) for n in range(36)]
    )


def test_groups_match_brute_force(spark, rows):
    actual = near_duplicate_groups(documents(spark, rows), tile_size=3).collect()
    expected = list(reference_groups(rows, 2))
    assert_rows_equal(
        [(doc_id, fp % 2**64, group) for doc_id, fp, group in actual], expected
    )
    assert (
        len({group for _, _, group in expected})
        < len({fp for _, fp, _ in expected}) - 20
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (5, "a b c d"),
        (3, "A  b c d"),
        (3, "A  b c d"),
        (None, "a b c d"),
        (None, "x y"),
        (8, None),
        (7, " "),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, [rows[1], rows[4], rows[6]]),
    )


@pytest.mark.parametrize("radius, tile_size", [(2, 4096), (2, 1), (3, 6)])
def test_tile_pruning_preserves_connected_components(table, radius, tile_size):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for centre in centres
        for n in (0, 2, 3, 4)
    }
    fingerprints = [value - 2**63 for value in neighbours]
    edges = link_similar_fingerprints(
        table("fingerprint long", *zip(fingerprints)), radius, tile_size
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == brute_force_components(fingerprints, radius)


def test_simhash_sets_tied_bits_to_zero():
    assert simhash(b"a b", 1) % 2**64 == xxhash.xxh64_intdigest(
        b"a", 42
    ) & xxhash.xxh64_intdigest(b"b", 42)


def test_connected_components_merge_across_partitions(table):
    chain = random.Random(1).sample(range(60), 60)
    edges = table("node long, root long", *zip(chain, chain[1:]), (70, 70))
    assert_rows_equal(
        find_connected_components(edges, links_per_task=7),
        [(node, 0) for node in range(1, 60)],
    )


def test_sample_corpus_matches_reference(spark, tiny_data):
    rows = (
        queries.read_corpus_table(spark, tiny_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", group) for doc_id, fp, group in reference_groups(rows, 2)
    ]
    assert_rows_equal(queries.simhash_groups(spark, tiny_data), expected)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
