"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import create_literal_dataframe

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "block content copies copy count data document draw entry fingerprint identity ids kept length new_text node "
    "offset part place position rank root row score secrets shard size slot spans start target vector weight"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ta", "Ri", "mo", "ßen", "ul", "é", "ka", "no", "試", "vi", "st", "or"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(long_words: int = 40_000) -> list[tuple]:
    """Return (id, text, source) rows with nulls in every column, empty and very long texts, ties and duplicates."""
    return [
        (9_000, None, "a"),
        (9_001, "", None),
        (9_002, " \t\r\n\x0b\x0c", "b"),
        (9_003, generate_text(1, long_words), "a"),
        (9_004, "Ünïcode 🌱 é ́x İ\x1fſ \x00 <|endoftext|>", ""),
        (9_005, generate_text(2, 30), "b"),
        (9_005, generate_text(2, 30), "b"),
        (9_006, generate_text(3, 25), None),
        (9_006, generate_text(4, 25), "a"),
        (None, generate_text(5, 20), "a"),
        (None, None, None),
        (-1, "one", "b"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``source``, plus columns that test for name collisions."""
    padded = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        create_literal_dataframe(
            spark, padded, "doc_id long, text string, source string"
        )
    )


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
