"""Tests for the toxicity classifier. All insults are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tilth.llm import queries, toxicity
from tilth.llm.toxicity import (
    TrainingConfig,
    _minimise_risk,
    _words,
    drop_toxic,
    fit_toxicity,
    with_toxicity,
)

INSULTS = ["grobnik", "Flürb", "snargleblastingfizzwit"]


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus in which every tenth document is toxic."""
    rng = random.Random(0)
    return [
        (n, generate_text(n, 30) + (f", {rng.choice(INSULTS)}!" if n % 10 == 0 else ""))
        for n in range(2_000)
    ]


@pytest.fixture(scope="module")
def model(spark, table, corpus):
    positive_ids = table(
        "doc_id long", *zip(range(0, 2_000, 20)), (0,), (None,), (77_777,)
    )
    config = TrainingConfig(max_positives=80, max_unlabelled=1_500)
    return fit_toxicity(
        documents(spark, corpus + make_edge_case_rows()), positive_ids, 0.1, config
    )


def test_detects_unlabelled_toxic_documents(spark, corpus, model):
    scored = with_toxicity(documents(spark, corpus), model)
    assert sorted(row.doc_id for row in scored.where("score >= 0.7").collect()) == list(
        range(0, 2_000, 10)
    )


def test_non_negative_risk_minimisation_matches_dense_reference():
    rng = np.random.default_rng(0)
    prior = 0.4
    config = TrainingConfig(dropout=0, steps=40)
    features = rng.random((60, 12)) < 0.3
    is_positive = np.arange(60) < 10
    features[:, 0] = is_positive

    def compute_risks(params):
        score = 1 / (1 + np.exp(-(features @ params[:-1] + params[-1])))
        return (
            prior * (1 - score[is_positive]).mean(),
            score[~is_positive].mean() - prior * score[is_positive].mean(),
        )

    def objective(params, needs_correction):
        pos_risk, neg_risk = compute_risks(params)
        return (
            -neg_risk if needs_correction else pos_risk + neg_risk
        ) + config.sparsity * prior / 10 * params[:-1].sum()

    params, first_moment, second_moment, branches = (
        np.append(np.zeros(12), np.log(prior)),
        0,
        0,
        set(),
    )
    for step in range(1, config.steps + 1):
        branches.add(needs_correction := compute_risks(params)[1] < 0)
        # Complex-step differentiation needs no analytic gradient and avoids cancellation error.
        gradient = np.array(
            [
                objective(params + 1e-20j * unit, needs_correction).imag * 1e20
                for unit in np.eye(13)
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        params -= (
            config.rate
            * first_moment
            / (1 - 0.9**step)
            / np.sqrt(second_moment / (1 - 0.999**step))
        )
        params[:-1] = params[:-1].clip(0)
    feature_indices = pa.array([np.flatnonzero(row) for row in features])
    assert branches == {True, False}
    assert _minimise_risk(
        feature_indices, 12, is_positive, prior, config
    ) == pytest.approx(params, abs=1e-6)


def test_matches_whole_words_regardless_of_position_and_case(model):
    long_text = generate_text(1, 300_000)
    texts = [
        f"{long_text} grobnik",
        "«FLÜRB»",
        long_text,
        "grobniks",
        "snargleblosting" + "fizzwit",
        "grob",
        "nik",
    ]
    assert list(model.scores(pa.array(texts)) >= 0.7) == [True, True] + [False] * 5


def test_detects_rare_word_forms_by_stem(spark, table):
    rows = [
        (n, generate_text(n, 30) + f" grobnik{n}" * (n % 10 == 0)) for n in range(2_000)
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(docs, table("doc_id long", *zip(range(0, 2_000, 20))), 0.1)
    toxic = with_toxicity(docs, model).where("score >= 0.7")
    assert sorted(row.doc_id for row in toxic.collect()) == list(range(0, 2_000, 10))


def test_long_tokens_are_matched_as_whole_words(spark, table):
    prefix = "grob" * 40
    rows = [
        (n, f"{generate_text(n, 30)} {prefix}{'nik' if n % 10 == 0 else 'nak'}")
        for n in range(2_000)
    ]
    model = fit_toxicity(
        documents(spark, rows), table("doc_id long", *zip(range(0, 2_000, 20))), 0.1
    )
    long_token = "acgt" * 5_000_000
    texts = [
        f"{long_token} {prefix}nik",
        f"{prefix}nik".upper(),
        f"{prefix}nak",
        f"{prefix}nik{long_token}",
    ]
    assert list(model.scores(pa.array(texts)) >= 0.7) == [True, True, False, False]


def test_vocabulary_includes_all_discriminative_words(spark, table):
    rng = random.Random(0)
    insults = [f"x{n}" for n in range(3_000)]
    rows = [
        (n, " ".join([generate_text(n, 30), *rng.sample(insults, 600 * (n % 10 == 0))]))
        for n in range(2_000)
    ]
    model = fit_toxicity(
        documents(spark, rows), table("doc_id long", *zip(range(0, 2_000, 10))), 0.1
    )
    assert np.isin(_words(pa.array(insults))[1], model.words).all()


@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact", "near"])
def test_training_deduplicates_long_toxic_documents(spark, table, corpus, ending):
    long_text = " ".join(f"w{n}" for n in range(9_000)) + " grobnik"
    rows = corpus + [(n, long_text + ending.format(n)) for n in range(2_000, 2_300)]
    labels = table(
        "doc_id long, toxic int",
        *((n, int(n % 10 == 0 or n >= 2_000)) for n, _ in rows),
    )
    model = queries.train_toxicity_model(documents(spark, rows), labels)
    held_out = with_toxicity(
        documents(spark, corpus).where(queries.is_held_out()), model
    ).collect()
    assert [
        row.doc_id for row in held_out if (row.score >= 0.7) != (row.doc_id % 10 == 0)
    ] == []
    assert model.scores(pa.array([long_text.removesuffix("grobnik")])) == model.scores(
        pa.array([""])
    )


def test_deduplication_runs_only_on_oversampled_subset(
    spark, table, corpus, monkeypatch
):
    sample_sizes = []
    copy_groups = toxicity.copy_groups
    monkeypatch.setattr(
        toxicity,
        "copy_groups",
        lambda df: sample_sizes.append(df.count()) or copy_groups(df),
    )
    docs = documents(spark, corpus)
    labels = table("doc_id long, toxic boolean", *((n, n % 10 == 0) for n, _ in corpus))
    model = toxicity.fit_from_labels(
        docs, labels, TrainingConfig(max_positives=60, max_unlabelled=300)
    )
    toxic = with_toxicity(docs, model).where("score >= 0.7")
    assert sorted(row.doc_id for row in toxic.collect()) == list(range(0, 2_000, 10))
    assert len(sample_sizes) == 1 and 550 < sample_sizes[0] < 2 * (60 + 300)


def test_edge_case_rows_pass_through_unchanged(spark, model):
    clean = documents(spark, make_edge_case_rows())
    assert_rows_equal(
        drop_toxic(clean.union(documents(spark, [(None, "grobnik")] * 2)), model, 0.7),
        clean,
    )
    scores = {row.text: row.score for row in with_toxicity(clean, model).collect()}
    assert 0 < scores[None] == scores[""] == min(scores.values())


@pytest.mark.parametrize("rows", [[], [(1, "grobnik"), (2, None)]])
def test_scores_are_zero_without_positive_examples(spark, table, rows):
    docs = documents(spark, rows)
    model = queries.train_toxicity_model(
        docs, table("doc_id long, toxic int", (2, None), (None, 1))
    )
    assert [row.score for row in with_toxicity(docs, model).collect()] == [0.0] * len(
        rows
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_data):
    data_dir = sample_data.replace("sf0.01", "sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    scored = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    positive_rates = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.015

    docs, labels = (
        queries.read_corpus_table(spark, sample_data, name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    baseline = queries.train_toxicity_model(docs, labels)
    retrained = queries.train_toxicity_model(docs.repartition(3), flipped)
    assert (
        len(baseline.words)
        and np.array_equal(baseline.words, retrained.words)
        and np.array_equal(baseline.weights, retrained.weights)
    )
