import hashlib
import itertools
import os
import random
import string
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tilth.llm import queries, repeats
from tilth.llm.disk_queue import DiskQueue, ScratchSpace
from tilth.llm.induced_sort import sort_suffixes
from tilth.llm.repeats import remove_repeats


def reference_remove_repeats(rows, window):
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for row, text in zip(rows, texts):
        is_repeated = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                is_repeated[pos : pos + window] = True
        spans = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield row[0], len(text), spans, bytes(itertools.compress(text, ~is_repeated))


def assert_matches_reference(spark, rows, window, **options):
    actual = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, [list(span) for span in row.removed], row.kept)
        for row in actual
    ]
    assert_rows_equal(actual, list(reference_remove_repeats(rows, window)))


@settings(max_examples=60)
@example(unit=b"a", copies=1, tail=b"", block=3)
@example(unit=b"abaababaabaab", copies=9, tail=b"\x00", block=7)
@given(
    unit=st.text("abc", min_size=1, max_size=12).map(str.encode),
    copies=st.integers(0, 6),
    tail=st.lists(st.sampled_from(b"ab\x00\xff"), max_size=30).map(bytes),
    block=st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, unit, copies, tail, block
):
    text = unit * copies + tail
    scratch = ScratchSpace(str(tmp_path_factory.getbasetemp()), block)
    actual = [
        pair
        for batch in sort_suffixes(np.frombuffer(text, np.uint8), 256, scratch)
        for pair in zip(*batch)
    ]
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_array], suffix_array)
    ]
    assert actual == list(zip(suffix_array, lcp))


def test_disk_queue_pops_in_order_and_raises_on_missing_priority(tmp_path):
    queue = DiskQueue(ScratchSpace(str(tmp_path), 8), 100, np.int32)
    priorities = np.random.default_rng(0).permutation(100)
    for batch in np.array_split(priorities[priorities != 50], 9):
        queue.push(batch, 2 * batch, batch + 1)
    popped = []
    with pytest.raises(LookupError, match="50"):
        while queue:
            popped += zip(*queue.pop(5))
    queue.push(*np.array([[50], [100], [51]]))
    while queue:
        popped += zip(*queue.pop(5))
    assert popped == [(2 * n, n + 1) for n in range(100)]


def test_suffix_sort_peak_memory_is_well_below_output_size(tmp_path):
    text = np.frombuffer(generate_text(7, 120_000).encode(), np.uint8)
    tracemalloc.start()
    n_suffixes = sum(
        len(batch)
        for batch, _ in sort_suffixes(text, 256, ScratchSpace(str(tmp_path), 2048))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_suffixes == len(text) and peak < 8 * len(text) / 5
    assert not list(tmp_path.iterdir())


def test_edge_cases_near_duplicates_overlaps_and_document_boundaries(spark):
    base = generate_text(8, 200)
    passage = generate_text(9, 30)
    rows = make_edge_case_rows(50_000) + [
        (1, base),
        (2, base[:300] + "#" + base[301:700] + base[705:]),
        (3, f"{generate_text(10, 20)}{passage}{generate_text(11, 20)}{passage}"),
        (4, "x" * 40),
        (5, "y" * 41),
        (6, "ab" * 300),
        # Documents 7 and 8 would duplicate document 9 if concatenated.
        (7, "0123456789" * 2 + "ABCDEFGHIJ"),
        (8, "KLMNOPQRST" + "9876543210" * 2),
        (9, "0123456789" * 2 + "ABCDEFGHIJKLMNOPQRST" + "9876543210" * 2),
        (10, generate_text(1, 50_000)[-150:-20]),
    ]
    assert_matches_reference(spark, rows, 40, shard_bytes=2_000, block_items=256)


@pytest.mark.parametrize("window", [1, 13])
def test_binary_alphabet_matches_reference(spark, window):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("ab", k=2 * n)) + "c" * (n == 5)) for n in range(40)
    ]
    assert_matches_reference(spark, rows, window)


def test_periodic_runs_near_repeat_threshold(spark):
    rng = random.Random(2)
    units = [
        "".join(rng.choices(string.ascii_letters, k=1 + n % 25)) for n in range(300)
    ]
    runs = enumerate((unit * 99)[: rng.randint(38, 99)] for unit in units)
    assert_matches_reference(
        spark,
        [(n, generate_text(n, n % 3) + run + "." * (n % 2)) for n, run in runs],
        40,
    )


def test_frequent_passage_is_split_across_shards(spark):
    passage = generate_text(12, 40).encode()[:50].decode(errors="ignore")
    rows = [
        (n, generate_text(100 + n, 12) + passage + generate_text(300 + n, 12))
        for n in range(150)
    ]
    assert_matches_reference(spark, rows, 54, shard_bytes=1_500)


@pytest.fixture
def replace_in_tasks(monkeypatch):
    """Patch an attribute of the ``repeats`` module on both the driver and the executors."""
    cloudpickle.register_pickle_by_value(repeats)
    yield lambda name, value: monkeypatch.setattr(repeats, name, value)
    cloudpickle.unregister_pickle_by_value(repeats)


def test_removal_requires_suffix_array_match(spark, replace_in_tasks):
    replace_in_tasks("sort_suffixes", lambda text, alphabet, scratch: iter(()))
    rows = [(n, generate_text(13, 100)) for n in range(5)] + [
        (5, "ab" * 300),
        (6, generate_text(13, 100)[:300] + generate_text(14, 20)),
    ]
    assert [
        row.removed for row in remove_repeats(documents(spark, rows), 40).collect()
    ] == [[]] * len(rows)


def test_hash_collisions_do_not_remove_text(spark, replace_in_tasks):
    replace_in_tasks("digest_of", lambda data: 0)
    assert_matches_reference(
        spark,
        [(1, string.ascii_letters[:40]), (2, string.ascii_letters[:39] + "?")],
        40,
    )


def test_sample_corpus_matches_reference(spark, tiny_data):
    rows = (
        queries.read_corpus_table(spark, tiny_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(rows, 400)
    ]
    assert_rows_equal(queries.repeat_removal(spark, tiny_data), expected)


def test_empty_input(spark):
    assert_matches_reference(spark, [], 400)
