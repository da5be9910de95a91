"""Tokenisation for language model scoring, and a smoothed unigram model used as the evaluation baseline."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.item_sums import (
    MAX_FREQUENT_ITEM_BYTES,
    Scorer,
    select_frequent_items,
    count_items,
)
from tilth.operators.joins import lookup


def tokens_of(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on whitespace and append ``""`` as the end token. Null is treated as empty."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


@dataclass(frozen=True)
class WordModel:
    """Unigram model holding the ``count`` of each token (``item``) and the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int

    def scorer(
        self, smoothing: float = 0.1, max_frequent_bytes: int = MAX_FREQUENT_ITEM_BYTES
    ) -> Scorer:
        """Build a :func:`score_texts` scorer for ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

        Uses additive smoothing: ``smoothing`` is added to every token count, including one out-of-vocabulary token.
        """
        count = F.zeroifnull("count")
        total = self.tokens + smoothing * (self.distinct + 1)
        score_columns = {
            "n_known": (count > 0).cast("long"),
            "base_score": F.log10((count + smoothing) / total),
        }

        def add_scores(counts: DataFrame) -> DataFrame:
            return counts.withColumns(score_columns).drop("count")

        frequent_scores = add_scores(
            select_frequent_items(self.counts, max_frequent_bytes)
        )
        return Scorer(
            "n_tokens",
            tokens_of,
            frequent_scores,
            lambda df: add_scores(lookup(df, self.counts, ["item"])),
        )


def fit_word_model(docs: DataFrame) -> WordModel:
    """Fit a unigram model. Null or blank texts contribute only the end token; empty input gives an empty model."""
    counts = count_items(docs, tokens_of, "string")
    return WordModel(
        counts, *counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    )
