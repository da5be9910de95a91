"""Test context-tree weighting against a recursive reference implementation. The small corpora are synthetic."""

import functools
import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, settings
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tilth.llm import context_tree, item_sums, queries, word_model


def split_words(text):
    return (text or "").encode().lower().split()


def get_bit_contexts(text, depth):
    """Yield (preceding bits of the same byte, preceding ``depth`` bytes in reverse order, bit) for each bit."""
    data = b"\n" * depth + b"".join(word + b" " for word in split_words(text)) + b"\n"
    for pos in range(depth, len(data)):
        bits, context = f"{data[pos]:08b}", data[pos - depth : pos][::-1]
        yield from ((bits[:i], context, int(bit)) for i, bit in enumerate(bits))


class ReferenceContextTree:
    """Reference model. A bit's probability is the ratio of the root's weighted probability after and before it."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for (prefix, context, bit), count in Counter(
            obs for text in texts for obs in get_bit_contexts(text, depth)
        ).items():
            for length in range(depth + 1):
                self.counts[prefix, context[:length]][bit] += count
                self.children[prefix, context[:length]].add(context[: length + 1])
        self.weighted = functools.cache(self.weighted)
        self.below = functools.cache(self.below)

    def below(self, prefix, node):
        return math.fsum(
            self.weighted(prefix, child) for child in self.children[prefix, node]
        )

    def weighted(self, prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value)
            for value, count in enumerate(self.counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == self.depth:
            return log_kt
        log_children = self.below(prefix, node)
        if context:
            child = context[: len(node) + 1]
            log_children += self.weighted(prefix, child, context, bit) - self.weighted(
                prefix, child
            )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )

    def score(self, text):
        log_probs = (
            self.weighted(p, b"", *event) - self.weighted(p, b"")
            for p, *event in get_bit_contexts(text, self.depth)
        )
        return math.fsum(log_probs) / math.log(10)


def reference_scores(rows):
    holdout_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, *_ in rows
    ]
    training = [row[1] for row, is_holdout in zip(rows, holdout_mask) if not is_holdout]
    counts = Counter(token for text in training for token in [*split_words(text), None])
    tree = ReferenceContextTree(training, 4)
    for (doc_id, text, *_), is_holdout in zip(rows, holdout_mask):
        freqs, total = [
            counts[token] for token in [*split_words(text), None]
        ], counts.total()
        unigram_score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in freqs
        )
        score = tree.score(text)
        n_bytes = sum(map(len, split_words(text))) + len(freqs)
        yield doc_id, is_holdout, len(freqs), sum(
            map(bool, freqs)
        ), total, unigram_score, score, -score / math.log10(2) / n_bytes


def run_query(spark, rows, data_dir):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return queries.language_model_scores(spark, str(data_dir))


def test_kt_estimate_matches_add_half_smoothing():
    probability, counts = Fraction(1), [0, 0]
    for bit in [0, 1, 1, 0, 1, 1, 1]:
        probability *= Fraction(2 * counts[bit] + 1, 2 * sum(counts) + 2)
        counts[bit] += 1
    zeros, ones = (pa.array([count]).to_numpy() for count in counts)
    assert math.exp(context_tree._kt_log_probability(zeros, ones)[0]) == pytest.approx(
        probability
    )


def test_tokens_are_words_plus_end_token():
    texts = [None, "", " \t\r\n\x0b\x0c", "a", "  A  É\x1f\x85\xa0b \n\n ", "x\x00 y"]
    expected = [[*(word.decode() for word in split_words(text)), ""] for text in texts]
    assert (
        word_model.tokens_of(pa.array(["cut off", *texts])[1:]).to_pylist() == expected
    )


def test_query_matches_reference_on_edge_cases(spark, tmp_path):
    rows = [
        *make_edge_case_rows(long_words=8_000),
        *((i, generate_text(i, 40) + f" {i}Q") for i in range(30)),
    ]
    expected = list(reference_scores(rows))
    assert {row[1] for row in expected} == {True, False} and any(
        row[3] < row[2] for row in expected
    )
    assert_rows_equal(run_query(spark, rows, tmp_path), expected, 1e-8)


def test_empty_training_set_scores_eight_bits_per_byte(spark, tmp_path):
    holdout_id = next(i for i in range(99) if zlib.crc32(str(i).encode()) % 10 == 0)
    expected = [(holdout_id, True, 2, 0, 0, 0.0, -32 * math.log10(2), 8.0)]
    assert_rows_equal(
        run_query(spark, [(holdout_id, "ab")], tmp_path / "held"), expected
    )
    assert run_query(spark, [], tmp_path / "empty").isEmpty()


@pytest.mark.parametrize("depth, common_bytes", [(2, 0), (3, 2_000), (6, 20_000)])
def test_broadcast_size_does_not_affect_scores(spark, monkeypatch, depth, common_bytes):
    monkeypatch.setattr(context_tree, "_GRAMS_AT_ONCE", 50)
    training = [generate_text(seed, 200) for seed in range(5)]
    eval_rows = list(
        enumerate([training[0], generate_text(9, 100), "unheard-of \x7f🌱 " * 3, None])
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        model = context_tree.fit_context_tree(
            documents(spark, list(enumerate(training))), depth
        )
        result = context_tree.score_documents(
            documents(spark, eval_rows), model, common_bytes=common_bytes
        )
        tree = ReferenceContextTree(training, depth)
        assert_rows_equal(
            result.select("doc_id", "score"),
            [(doc_id, tree.score(text)) for doc_id, text in eval_rows],
        )
    n_frequent = item_sums.select_frequent_items(model.counts, common_bytes).count()
    assert (
        n_frequent * 16 <= common_bytes
        and (n_frequent > 0) == (common_bytes > 0)
        and n_frequent < model.counts.count()
    )


def test_holdout_text_has_fewer_bits_per_byte_than_shuffled_text(spark, sample_data):
    texts = pq.read_table(f"{sample_data}/documents.parquet")["text"].to_pylist()
    holdout = [text for text in texts[900:] if len(text) > 200]
    shuffled_texts = [
        "".join(random.Random(0).sample(text, len(text))) for text in holdout
    ]
    model = context_tree.fit_context_tree(
        documents(spark, list(enumerate(texts[:900])))
    )
    result = context_tree.score_documents(
        documents(spark, list(enumerate(holdout + shuffled_texts))), model
    )
    bpb = [row.bits_per_byte for row in result.orderBy("doc_id").collect()]
    assert sum(
        original < shuffled for original, shuffled in zip(bpb, bpb[len(holdout) :])
    ) >= 0.95 * len(holdout)
    assert sorted(bpb[: len(holdout)])[len(holdout) // 2] < 3


def test_incremental_update_of_saved_model_matches_full_refit(spark, output):
    retained = [(1, generate_text(1, 80)), (2, None)]
    removed = make_edge_case_rows(long_words=50)
    added = [(3, generate_text(3, 60))] * 2
    context_tree.fit_context_tree(documents(spark, retained + removed), 3).save(output)
    loaded = context_tree.load_context_tree(spark, output)
    updated = loaded.revised(documents(spark, added), documents(spark, removed))
    updated.save(f"{output}-revised")
    refitted = context_tree.fit_context_tree(documents(spark, retained + added), 3)
    docs = documents(spark, removed + added)
    assert_rows_equal(updated.counts, refitted.counts)
    reloaded = context_tree.load_context_tree(spark, f"{output}-revised")
    assert_rows_equal(
        *(context_tree.score_documents(docs, model) for model in (reloaded, refitted))
    )
    with pytest.raises(ValueError, match="not among"):
        loaded.revised(withdrawn=documents(spark, [(4, "xqxqxq")]))


def test_model_can_be_saved_after_removing_all_documents(spark, output):
    docs = documents(spark, [(1, "ab")])
    context_tree.fit_context_tree(docs).revised(withdrawn=docs).save(output)
    scored = context_tree.score_documents(
        docs, context_tree.load_context_tree(spark, output)
    )
    assert_rows_equal(scored.select("bits_per_byte"), [(8.0,)])
