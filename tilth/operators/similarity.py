"""Fuzzy name matching that finds every match within two edits using an equi-join.

Each known name is split into eight segments. Two edits can affect at most two of them, so a
matching text contains the other six unchanged, shifted by at most two characters. Both sides are
joined on signatures (hashes) of those six segments. The number of signatures per name is independent
of its length. When many known names share a signature, as numbered names with a common prefix do, the
two edited segments are split recursively until a text has only a few candidates per signature.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.columns import union_all
from tilth.operators.joins import join_on
from tilth.session import staged

MAX_EDITS = 2
_SEGMENTS = 8
_NAMES_PER_HASH = 24
_LENGTH_DELTAS = [
    pair
    for pair in itertools.product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDITS
]


def find_fuzzy_matches(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Return all pairs of a ``text`` and a ``known`` name within two edits, with their Levenshtein ``distance``.

    Each input must have a single string column.
    """
    distance = F.levenshtein("text", "known", MAX_EDITS).alias("distance")
    return (
        candidate_pairs(texts, known)
        .select("*", distance)
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def candidate_pairs(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Generate candidate pairs for :func:`find_fuzzy_matches`. The result may contain duplicates."""
    texts, known = (
        names.toDF(side)
        .dropna()
        .distinct()
        .withColumns({"open": F.col(side), "signature": F.lit(0)})
        for side, names in (("text", texts), ("known", known))
    )
    pairs = []
    while True:
        texts, known = _compute_signatures(texts, _LENGTH_DELTAS), _compute_signatures(
            known, [(0, 0)]
        )
        buckets = known.groupBy("signature").agg(
            F.count("*").alias("names"), F.max(F.length("open")).alias("open")
        )
        hot_signatures = staged(
            buckets.filter(f"names > {_NAMES_PER_HASH} AND open > {MAX_EDITS}").select(
                "signature"
            )
        )
        joinable_names = join_on(known, hot_signatures, ["signature"], "left_anti")
        pairs.append(
            join_on(texts, joinable_names, ["signature"]).select("text", "known")
        )
        if hot_signatures.isEmpty():
            return union_all(pairs)
        texts, known = (
            staged(join_on(side, hot_signatures, ["signature"], "left_semi"))
            for side in (texts, known)
        )


def _compute_signatures(
    names: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Compute one signature per combination of two edited segments of ``open`` and their length deltas.

    Each hash includes the previous ``signature``. The edited segments are concatenated into the new ``open`` value.
    """
    remainder = F.col("open")
    edit_patterns = ", ".join(
        f"struct({i} AS i, {j} AS j, {first_delta} AS first_growth, {first_delta + second_delta} AS growth)"
        for i, j in itertools.combinations(range(_SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
    )
    i = F.col("i")
    j = F.col("j")
    length = F.col("known_length")

    def get_segment_start(segment: Column) -> Column:
        return F.floor(length * segment / _SEGMENTS).cast("int")

    bounds = [
        get_segment_start(i),
        get_segment_start(i + 1),
        get_segment_start(j),
        get_segment_start(j + 1),
    ]
    shifts = [0, F.col("first_growth"), F.col("first_growth"), F.col("growth")]
    offsets = [
        F.lit(0),
        *(bound + shift for bound, shift in zip(bounds, shifts)),
        F.length(remainder),
    ]
    substrings = [
        remainder.substr(start + 1, end - start)
        for start, end in itertools.pairwise(offsets)
    ]
    return (
        names.select(
            "*",
            F.length(remainder).cast("bigint").alias("length"),
            F.inline(F.expr(f"array({edit_patterns})")),
        )
        .withColumn("known_length", F.col("length") - F.col("growth"))
        .filter((length >= 0) & (offsets[1] <= offsets[2]) & (offsets[3] <= offsets[4]))
        .select(
            names.columns[0],
            F.concat(*substrings[1::2]).alias("open"),
            F.xxhash64("signature", length, i, j, *substrings[::2]).alias("signature"),
        )
    )
