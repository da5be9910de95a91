"""Helpers for selecting documents on narrow rows and joining the text back afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def identity(*content_cols: str) -> Column:
    """Build a compact join key from ``doc_id`` and a hash of ``content_cols``, as ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(*content_cols).alias("hash"),
    ).alias("identity")


def join_documents(
    selected: DataFrame, docs: DataFrame, *content_cols: str
) -> DataFrame:
    """Deduplicate ``docs`` on ``identity`` and join each match to ``selected`` as a ``document`` struct."""
    tiebreaker = F.to_json(F.col("document").dropFields("text"))
    deduplicated = (
        docs.select(identity(*content_cols), F.struct("*").alias("document"))
        .withColumn(
            "copy",
            F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker)),
        )
        .filter("copy = 1")
        .drop("copy")
    )
    return selected.join(deduplicated, "identity")


def replace_document_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct with its text replaced. Update ``n_chars``, if present, where text changed."""
    document = F.col("document")
    doc_schema = df.schema["document"].dataType
    updated = document.withField("text", F.col("new_text"))
    if "n_chars" in doc_schema.names:
        length = F.length("new_text").cast(doc_schema["n_chars"].dataType)
        is_unchanged = F.col("new_text").eqNullSafe(document["text"])
        updated = updated.withField(
            "n_chars", F.when(is_unchanged, document["n_chars"]).otherwise(length)
        )
    return (
        df.select(document, text.alias("new_text"))
        .select(updated.alias("document"))
        .select("document.*")
    )
