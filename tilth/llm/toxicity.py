"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No negative labels are needed. Unlabelled text is a mixture of clean text and a known fraction (the *prior*) of toxic
text, so the negative risk is the risk on unlabelled text minus the prior-weighted risk on the toxic examples.
Overfitting drives this estimate below zero, at which point training takes a corrective step. See
Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as digest_of

from tilth.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    flatten_to_bytes,
    sizes_to_offsets,
    iter_text_slices,
)
from tilth.llm.documents import identity
from tilth.llm.simhash import copy_groups
from tilth.session import staged

_BYTES_AT_ONCE = 1 << 20
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 18
_MIN_LIFT = 3.0
_STEM_BYTES = (5, 7)
_LONG_WORD_BYTES = 64
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits and hyperparameters for training.

    At most ``max_positives`` and ``max_unlabelled`` texts are sampled, and only their vocabulary indices are
    collected. The vocabulary consists of words overrepresented among the positives by ``significance`` standard
    deviations. It can also include *stems*: prefixes shared by several distinct words in the positives, which
    pool forms too rare to be significant individually. Each step masks a ``dropout`` fraction of the words in every
    text, so that co-occurring words become predictive on their own. ``sparsity`` is the L1 penalty per unit of
    weight, measured in misclassified positives. :func:`fit_from_labels` searches for duplicates among
    ``oversampling`` times the sample limits, and estimates the prior from about
    ``oversampling * max_unlabelled`` labels.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 50_000
    significance: float = 3.5
    dropout: float = 0.3
    sparsity: float = 0.02
    steps: int = 500
    rate: float = 0.2
    oversampling: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: log-odds are ``bias`` plus the weights of the ``words`` (sorted hashes) present in a text."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        word_indices = _lookup_word_indices(texts, self.words)
        row_indices = pc.list_parent_indices(word_indices).to_numpy()
        return _sigmoid(
            self.bias
            + np.bincount(
                row_indices, self.weights[word_indices.values.to_numpy()], len(texts)
            )
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed from the full text and no other column.

    Null and empty texts get the minimum score, like any text with no vocabulary words. Null ids and duplicate
    rows are preserved, and empty input returns no rows.
    """
    return docs.withColumn("score", _score_text(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose :func:`with_toxicity` score is below ``threshold``, with their columns unchanged."""
    return docs.filter(_score_text(model) < threshold)


def estimate_toxic_prior(labels: DataFrame, copies: DataFrame) -> float:
    """Return the toxic fraction of ``labels`` (``doc_id``, boolean ``toxic``), counting each ``copies`` group once.

    A label with no matching document forms its own group. Null labels are ignored; returns zero if none remain.
    """
    groups = labels.join(copies, "doc_id", "left").groupBy(
        "root", F.when(F.isnull("root"), F.col("doc_id"))
    )
    # Decimal sums are order-independent, so partitioning cannot affect the model.
    toxic_rates = groups.agg(
        F.avg(F.col("toxic").cast("int")).cast("decimal(13, 12)").alias("share")
    )
    return float(toxic_rates.agg(F.avg("share")).first()[0] or 0)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Run :func:`fit_toxicity`, deriving the positives and prior from ``labels`` (``doc_id``, boolean ``toxic``).

    Duplicates are grouped only among sampled rows, so the cost is bounded apart from scanning the corpus.
    """

    def is_sampled(limit: int, total: int) -> Column:
        return F.xxhash64(
            F.col("doc_id").cast("long")
        ) / 2.0**64 + 0.5 <= config.oversampling * limit / max(1, total)

    n_labels, n_toxic = labels.agg(F.count("toxic"), F.count_if("toxic")).first()
    prior_filter = F.isnotnull("toxic") & is_sampled(config.max_unlabelled, n_labels)
    positive_filter = F.col("toxic") & is_sampled(config.max_positives, n_toxic)
    unlabelled_filter = is_sampled(config.max_unlabelled, docs.count())
    labels = staged(labels.filter(prior_filter | positive_filter))
    labelled_ids = labels.select("doc_id", F.lit(True).alias("wanted")).distinct()
    if labels.count() <= _MAX_BROADCAST_IDS:
        labelled_ids = F.broadcast(labelled_ids)
    sampled_docs = (
        docs.select("doc_id", "text")
        .join(labelled_ids, "doc_id", "left")
        .filter(unlabelled_filter | F.col("wanted"))
    )
    copies = copy_groups(sampled_docs)
    prior = estimate_toxic_prior(labels.filter(prior_filter), copies)
    return fit_toxicity(
        docs, labels.filter(positive_filter), prior, config, copies, unlabelled_filter
    )


def fit_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    copies: DataFrame | None = None,
    unlabelled_filter: Column | str = "true",
) -> ToxicityModel:
    """Train with the documents whose ``doc_id`` is in ``positives`` as toxic, and all documents as unlabelled.

    Duplicates add no evidence, so each group of exact and near duplicates contributes at most one unlabelled text
    and one positive. Pass ``copies`` to reuse precomputed :func:`copy_groups` of ``docs``. If they cover only some
    documents, ``unlabelled_filter`` selects the rows that form an unbiased sample of the corpus.

    ``prior`` is the estimated fraction of groups that are toxic. Null texts are treated as empty. With no positive
    documents or a zero prior, the model scores every text as zero.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    copies = copy_groups(docs) if copies is None else copies
    # Sample the keys first so they are small enough to broadcast and only sampled text is shuffled.
    sampled_keys = (
        _sample_groups(
            copies.join(positives.select("doc_id"), "doc_id", "left_semi"),
            config.max_positives,
        )
        .withColumn("positive", F.lit(True))
        .unionByName(
            _sample_groups(
                copies.filter(unlabelled_filter), config.max_unlabelled
            ).withColumn("positive", F.lit(False))
        )
    )
    n_positive, n_unlabelled = sampled_keys.agg(
        F.count_if("positive"), F.count_if(~F.col("positive"))
    ).first()
    if not (n_positive and n_unlabelled and prior):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -math.inf)
    texts = docs.select(identity("text"), F.col("text").cast("string"))
    sample = staged(
        texts.join(F.broadcast(sampled_keys), "identity").dropDuplicates(
            ["identity", "positive"]
        )
    )
    vocabulary = _select_vocabulary(sample, n_positive, n_unlabelled, prior, config)

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return _lookup_word_indices(texts, vocabulary)

    examples = sample.select(
        "positive", "draw", extract_features("text").alias("held")
    ).toArrow()
    examples = examples.sort_by([("positive", "ascending"), ("draw", "ascending")])
    word_indices = examples["held"].combine_chunks()
    is_positive = examples["positive"].to_numpy()
    *weights, bias = _minimise_risk(
        word_indices, len(vocabulary), is_positive, prior, config
    )
    return ToxicityModel(vocabulary, np.array(weights), float(bias))


def _score_text(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(F.col("text").cast("string"))


def _sample_groups(copies: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` groups by lowest hash, one identity per group. Only about ``limit`` rows are sorted."""
    representatives = staged(
        copies.groupBy("root").agg(F.min("identity").alias("identity"))
    )
    scaled_hash = F.xxhash64("identity") / 2.0**64 + 0.5
    sample = representatives.select("identity", scaled_hash.alias("draw")).filter(
        F.col("draw") <= limit / max(1, representatives.count())
    )
    # Cut off at the first hash past the limit. Excluding all ties with it keeps the sample within the limit.
    cutoff = sample.select("draw").orderBy("draw").offset(limit).first()
    return sample.filter(F.col("draw") < cutoff["draw"]) if cutoff else sample


def _select_vocabulary(
    sample: DataFrame,
    n_positive: int,
    n_unlabelled: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Select words that are much more frequent in positives than in unlabelled texts and pass a G-test."""

    @F.arrow_udf("array<struct<word: long, form: long>>")
    def extract_words(texts: pa.Array) -> pa.Array:
        return _extract_distinct_words(texts)

    def g_test_term(count: Column, expected_fraction: float) -> Column:
        return F.when(
            count > 0,
            2
            * count
            * F.log(count / (positive_freq + unlabelled_freq) / expected_fraction),
        ).otherwise(0)

    positive_freq = F.col("toxic")
    unlabelled_freq = F.col("other")
    positive_fraction = n_positive / (n_positive + n_unlabelled)
    # A word that occurs only in toxic texts has a lift of 1 / prior.
    min_lift = min(_MIN_LIFT, math.sqrt(1 / prior))
    is_enriched = (positive_freq > 1) & (
        positive_freq / n_positive > min_lift * unlabelled_freq / n_unlabelled
    )
    # A stem seen in only one toxic form is not evidence about other words with the same prefix.
    positive_form = F.when(F.col("positive"), F.col("form"))
    is_word_or_shared_stem = (
        (F.min(positive_form) == F.col("word"))
        | (F.min(positive_form) < F.max(positive_form))
    ).alias("attested")
    vocabulary = (
        sample.select("positive", F.inline(extract_words("text")))
        .groupBy("word")
        .agg(
            F.count_if("positive").alias("toxic"),
            F.count_if(~F.col("positive")).alias("other"),
            is_word_or_shared_stem,
        )
        .withColumn(
            "g",
            g_test_term(positive_freq, positive_fraction)
            + g_test_term(unlabelled_freq, 1 - positive_fraction),
        )
        .filter(F.col("attested") & is_enriched & (F.col("g") > config.significance**2))
        .select("word")
    )
    return np.sort(vocabulary.toArrow()["word"].to_numpy())


def _minimise_risk(
    held: pa.Array,
    n_words: int,
    is_positive: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss using Adam. Return the weights followed by the bias.

    Weights are clipped to be non-negative, so no amount of harmless text can offset a toxic passage.
    """
    all_row_indices = pc.list_parent_indices(held).to_numpy()
    all_word_indices = held.flatten().to_numpy()
    # Per-example weights for the positive (toxic) risk and the prior-corrected negative (clean) risk.
    positive_weights = np.where(is_positive, prior / is_positive.sum(), 0)
    negative_weights = np.where(
        is_positive, -positive_weights, 1 / (~is_positive).sum()
    )
    l1_penalty = config.sparsity * prior / is_positive.sum()
    rng = np.random.default_rng(0)
    parameters, first_moment, second_moment = np.zeros((3, n_words + 1))
    parameters[-1] = math.log(prior)
    for step in range(1, config.steps + 1):
        keep_mask = rng.random(len(all_row_indices)) >= config.dropout
        row_indices = all_row_indices[keep_mask]
        word_indices = all_word_indices[keep_mask]
        scores = _sigmoid(
            parameters[-1]
            + np.bincount(row_indices, parameters[word_indices], len(held))
        )
        negative_risk = negative_weights @ scores
        logit_gradient = (
            (
                negative_weights - positive_weights
                if negative_risk >= 0
                else -negative_weights
            )
            * scores
            * (1 - scores)
        )
        gradient = np.append(
            np.bincount(word_indices, logit_gradient[row_indices], n_words)
            + l1_penalty,
            logit_gradient.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters -= (
            config.rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and *form* (the hash of the full word) of every word and stem.

    A word is a lowercased run of letters and digits.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(normalised.cast(pa.string()), "", " ")
    )
    start, end = (
        np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
        .reshape(-1, 2)
        .T
    )
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, offsets))
    )
    byte_windows = sliding_uint64(data)
    # Vectorised hashing takes one iteration per eight bytes of the longest word, so hash long words individually.
    forms = np.empty(len(start), np.int64)
    is_long = end - start > _LONG_WORD_BYTES
    forms[~is_long] = _hash_spans(byte_windows, start[~is_long], end[~is_long])
    forms.view(np.uint64)[is_long] = [
        digest_of(data[word_start:word_end])
        for word_start, word_end in zip(start[is_long], end[is_long])
    ]
    features = [(row_indices, forms, forms)]
    for length in _STEM_BYTES:
        stemmable = np.flatnonzero(end - start > length)
        # Invert the hash so that a stem does not collide with a full word of the same spelling.
        features.append(
            (
                row_indices[stemmable],
                ~_hash_spans(byte_windows, start[stemmable], start[stemmable] + length),
                forms[stemmable],
            )
        )
    return tuple(map(np.concatenate, zip(*features)))


def _hash_spans(
    byte_windows: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    hashes = np.zeros(len(start), np.uint64)
    active = np.arange(len(start))
    while len(active):
        mixed = (
            hashes[active]
            ^ byte_windows[start] & _PREFIX_MASKS[np.minimum(end - start, 8)]
        ) * _HASH_MULTIPLIER
        hashes[active] = mixed ^ mixed >> np.uint64(32)
        remaining = np.flatnonzero(end - start > 8)
        active = active[remaining]
        start = start[remaining] + 8
        end = end[remaining]
    return hashes.view(np.int64)


def _extract_distinct_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct word and stem hashes, each with the form of its first occurrence."""
    chunks = [
        pa.array([], pa.list_(pa.struct({"word": pa.int64(), "form": pa.int64()})))
    ]
    for rows in iter_text_slices(texts, _BYTES_AT_ONCE):
        row_indices, hashes, forms = _words(texts[rows])
        order = np.lexsort((hashes, row_indices))
        first_indices = order[run_start_mask(row_indices[order], hashes[order])]
        distinct_words = pa.StructArray.from_arrays(
            [hashes[first_indices], forms[first_indices]], ["word", "form"]
        )
        chunks.append(
            pa.ListArray.from_arrays(
                _row_offsets(row_indices[first_indices], rows), distinct_words
            )
        )
    return pa.concat_arrays(chunks)


def _lookup_word_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Return the distinct indices in ``vocabulary`` (sorted hashes) of the words and stems in each text."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    chunks = [pa.array([], pa.list_(pa.int32()))]
    prefilter[vocabulary >> 64 - _PREFILTER_BITS] = True
    for rows in iter_text_slices(texts, _BYTES_AT_ONCE):
        row_indices, hashes, _ = _words(texts[rows])
        candidates = np.flatnonzero(prefilter[hashes >> 64 - _PREFILTER_BITS])
        word_indices = np.searchsorted(vocabulary, hashes[candidates])
        is_match = vocabulary.take(word_indices, mode="clip") == hashes[candidates]
        pairs = np.sort(
            row_indices[candidates[is_match]] << 32 | word_indices[is_match]
        )
        pairs = pairs[run_start_mask(pairs)]
        chunks.append(
            pa.ListArray.from_arrays(
                _row_offsets(pairs >> 32, rows), pairs.astype(np.int32)
            )
        )
    return pa.concat_arrays(chunks)


def _row_offsets(row_indices: np.ndarray, rows: slice) -> np.ndarray:
    return sizes_to_offsets(
        np.bincount(row_indices, minlength=rows.stop - rows.start)
    ).astype(np.int32)
