"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, whatever their names. Every stage evaluates the full text regardless of length, and
only the last two may truncate or split it. See the operator docstrings for null, empty and duplicate row handling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilth.llm import queries, secret_scan, simhash, toxicity
from tilth.session import cleans_up, new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents marked toxic in the ``labels`` table and drop every document it flags.

    Null and empty texts are kept. If there are no confirmed toxic documents, nothing is dropped.
    """
    model = queries.train_toxicity_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept; null texts and texts without secrets are unchanged."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document appears once per epoch that samples words from it.

    If an epoch samples only some of its blocks, only their words are emitted. Texts without words are dropped.
    """
    return queries.build_weighted_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return its chunks with their ids and sequence positions.

    Each epoch's copy of a document gets its own pseudorandom position, and no two copies share a sequence.
    """
    return queries.pack_with_checksums(docs, scatter=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = _write_stage(stage, docs, sf_dir, new_work_dir(spark, name))
    return docs


@cleans_up
def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> DataFrame:
    """Run a stage, write its result to ``path`` and read it back. The stage's intermediate tables are deleted."""
    result = stage(docs.sparkSession, docs, sf_dir)
    result.write.parquet(path)
    return docs.sparkSession.read.schema(result.schema).parquet(path)
