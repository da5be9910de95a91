import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.helpers import assert_rows_equal, settings
from tests.llm.corpora import documents, make_edge_case_rows
from tilth.llm import queries
from tilth.llm.sharding import assign_shards, build_ring, write_shards


def reference_shard_assignments(rows, capacities, virtual_nodes):
    points, owners = build_ring(len(capacities), virtual_nodes)
    text_counts = Counter((row[1] or "").encode() for row in rows)
    loads = Counter()
    hashes = {
        text: (xxhash.xxh64_intdigest(text, 42) + 2**63) % 2**64 - 2**63
        for text in text_counts
    }
    arcs = {
        text: np.searchsorted(points, text_hash) % len(points)
        for text, text_hash in hashes.items()
    }
    for text in sorted(
        text_counts.elements(),
        key=lambda text: (text_counts[text] == 1, arcs[text], hashes[text]),
    ):
        probe_order = np.roll(owners, -arcs[text]).tolist()
        hops, shard = next(
            (hops, shard)
            for hops, shard in enumerate(probe_order)
            if loads[shard] < capacities[shard]
        )
        yield len(text), zlib.crc32(text), shard, loads[shard], hops
        loads[shard] += 1


@pytest.mark.parametrize(
    "slack, capacities", [(0, [63, 63, 62, 62, 62]), (0.25, [78] * 5)]
)
def test_assignments_match_sequential_reference(spark, slack, capacities):
    rows = make_edge_case_rows() + [
        (n, f"text {n}" if n % 3 else "a third of all rows") for n in range(300)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest = assign_shards(
            documents(spark, rows), 5, virtual_nodes=8, slack=slack
        ).collect()
    assert_rows_equal(
        [row[1:6] for row in manifest],
        list(reference_shard_assignments(rows, capacities, 8)),
    )
    assert_rows_equal(
        [row[:2] for row in manifest],
        [(row[0], len((row[1] or "").encode())) for row in rows],
    )


def test_adding_shard_reassigns_few_documents(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    before, after = (
        dict(assign_shards(docs, n_shards).select("doc_id", "shard").collect())
        for n_shards in (24, 25)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 2 * 20_000 / 25


def test_writes_each_row_exactly_once(spark, output):
    docs = documents(spark, make_edge_case_rows())
    write_shards(docs, assign_shards(docs, 3), output, rows_per_task=2)
    written = spark.read.parquet(output)
    assert_rows_equal(written.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert_rows_equal(
        written.select("shard", "slot"),
        [(shard, slot) for shard in range(3) for slot in range(4)],
    )


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample_data):
    slots = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in (manifest := queries.shard_manifest(spark, sample_data).collect()):
        slots[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert sorted(slots) == list(range(24)) and all(
        sorted(ids) == list(range(len(ids))) for ids in slots.values()
    )
    assert set(map(len, slots.values())) == {
        len(manifest) // 24,
        math.ceil(len(manifest) / 24),
    }
    assert len(shards_by_checksum) < len(manifest) and set(
        map(len, shards_by_checksum.values())
    ) == {1}


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
