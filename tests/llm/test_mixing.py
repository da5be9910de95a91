import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, settings
from tests.llm.corpora import documents, make_edge_case_rows
from tilth.llm import queries
from tilth.llm.mixing import (
    WORD_PATTERN,
    mix_sources,
    permute_index,
    assign_cyclic_weights,
)

WEIGHT_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def rows():
    """Build sources of 6000, 3000, 100 and 900 words, where each word encodes its document ID and position."""
    sources = ["big"] * 120 + [None] * 60 + ["small"] * 2 + ["unweighted"] * 18
    return [
        (n, "\n".join(f"{n}.{pos}" for pos in range(33 + n % 2 * 34)), source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def plan(spark, table):
    ignored_weights = [(None, 2.0), ("unweighted", math.nan), ("absent", 9.0)]
    weights = table(
        WEIGHT_SCHEMA, ("big", 1.0), (None, 3.0), ("small", 4.0), *ignored_weights
    )
    return lambda rows: mix_sources(
        documents(spark, rows), weights, share=0.91, block_words=16, shard_blocks=40
    )


@pytest.fixture(scope="module")
def mix(plan, rows):
    return plan(rows)


def test_meets_targets_and_exhausts_each_source_before_repeating(rows, mix):
    counts_by_source = defaultdict(Counter)
    for block in mix.blocks().collect():
        counts_by_source[block.source].update(block.words)
    assert {
        source: Counter(counts.values()) for source, counts in counts_by_source.items()
    } == {
        "small": {3: 100},
        "big": {1: 2_200},
        None: {2: 2_400, 3: 600},
    }
    word_counts = sum(counts_by_source.values(), Counter())
    sampled = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    stats = {
        "big": (6_000, 2_200.0),
        None: (3_000, 6_600.0),
        "small": (100, 300.0),
        "unweighted": (900, 0.0),
    }
    assert_rows_equal(
        mix.taken(),
        [
            (n, len(text.split()), *stats[source], sampled[n])
            for n, text, source in rows
        ],
    )
    texts = [row.text for row in mix.documents().collect()]
    assert Counter(word for text in texts for word in text.split()) == word_counts
    assert texts.count(rows[180][1]) == 3


def test_shards_have_full_blocks_contiguous_slots_and_random_sources(mix):
    blocks = mix.blocks().toPandas()
    assert (blocks.words.map(len) == 16).sum() >= len(blocks) - 7
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in blocks.groupby("shard")
    )
    counts = (blocks.source == "big").groupby(blocks.shard).sum()[:14]
    share = 2_200 / 9_100
    assert counts.mean() == pytest.approx(40 * share, rel=0.1)
    assert 0.4 < counts.std() / math.sqrt(40 * share * (1 - share)) < 1.8


def test_mix_is_independent_of_row_order_and_partitioning(spark, plan, rows, mix):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        assert_rows_equal(
            plan(rows[::-1]).spans().drop("row_no"), mix.spans().drop("row_no")
        )


def test_permute_index_gives_uncorrelated_permutations_of_any_size(table):
    indexes = table("size long", *zip([1, 2, 97, 1000])).selectExpr(
        "size", "explode(sequence(0L, size - 1)) AS index"
    )
    permuted = indexes.select(
        "*",
        *(
            permute_index(F.col("index"), F.col("size"), F.lit(key)).alias(key)
            for key in "ab"
        ),
    )
    for size, group in permuted.toPandas().groupby("size"):
        assert sorted(group.a) == sorted(group.b) == list(range(size))
    assert np.abs(group[["index", "a", "b"]].corr().to_numpy() - np.eye(3)).max() < 0.12


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", source) for source in (None, "🌱", "￿", "a", "Z", "", "a")]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "Z": 2,
        "a": 1,
        "￿": 5,
        "🌱": 2,
        None: 1,
    }


def test_sample_corpus_matches_reference_allocation(spark, sample_data):
    docs = queries.read_corpus_table(spark, sample_data, "documents").collect()
    sizes = {doc.doc_id: len(re.findall(WORD_PATTERN, doc.text or "")) for doc in docs}
    totals = Counter()
    sampled = Counter()
    for doc in docs:
        totals[doc.source] += sizes[doc.doc_id]
    weights, capped = (
        dict(
            zip(
                sorted(totals, key=lambda name: (name is None, name)),
                itertools.cycle((5, 2, 1)),
            )
        ),
        {},
    )
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (totals.total() - sum(capped.values())) / sum(uncapped.values())
        if not (
            over_cap := {
                name: 3.0 * totals[name]
                for name in uncapped
                if uncapped[name] * scale > 3 * totals[name]
            }
        ):
            break
        capped |= over_cap
    targets = {name: weight * scale for name, weight in uncapped.items()} | capped
    actual = {
        row.doc_id: row
        for row in queries.mixed_word_counts(spark, sample_data).collect()
    }
    expected = [
        (doc.doc_id, sizes[doc.doc_id], totals[doc.source], targets[doc.source])
        for doc in docs
    ]
    assert_rows_equal([row[:4] for row in actual.values()], expected)
    for doc in docs:
        sampled[doc.source] += actual[doc.doc_id].taken
    assert sampled == pytest.approx(targets, abs=1) and all(
        0 <= row.taken <= 3 * row.size for row in actual.values()
    )


def test_mixes_edge_case_rows_without_python_udfs(spark, capsys):
    rows = make_edge_case_rows()
    mix = queries.build_weighted_mix(docs := documents(spark, rows))
    counts = mix.taken().toPandas()
    assert sorted(counts["size"]) == sorted(
        len(re.findall(WORD_PATTERN, row[1] or "")) for row in rows
    )
    assert (
        counts.taken.sum() == counts["size"].sum()
        and (counts.taken <= 3 * counts["size"]).all()
    )
    mixed = mix.documents()
    assert (
        mixed.schema.names == docs.columns and mixed.where("doc_id = 9005").count() == 6
    )
    mixed.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("blank", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, blank):
    assert_rows_equal(
        queries.build_weighted_mix(documents(spark, blank)).taken(),
        [(row[0], 0, 0, 0.0, 0) for row in blank],
    )
