"""Credential detection and redaction using a trigram inverted index.

The index is partitioned by document: each row holds a segment of documents together with their postings.
Building it, intersecting postings and verifying candidates therefore need no shuffle, and no trigram becomes a hot key.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tilth.llm.arrays import iter_text_slices
from tilth.llm.documents import replace_document_text
from tilth.llm.trigrams import TEXTS_PER_SEGMENT, Postings, trigram_query

_SEGMENT_BYTES = 2 << 20
_POSTINGS_SCHEMA = "trigrams array<int>, starts array<int>, postings binary"
_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long>>"
_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret: the leftmost non-overlapping matches of ``pattern`` under ``re.ASCII``.

    A match is dropped if its capture ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing each row's matches as ``kind, start, end``, sorted by start, then rule order.

    Positions are zero-based code point offsets and the end is exclusive. A rule runs only on texts that contain its
    required trigrams, or on all texts if it has none. Each segment is searched as soon as it is indexed; to search a
    corpus repeatedly, persist the output of :func:`build_index` and use :func:`search_index`.

    Null or empty text has no secrets, and very long texts are searched in full. Rows are processed independently, so
    null ids, duplicate rows and all columns except ``secrets`` pass through. Empty input returns no rows.
    """
    return _flatten_results(
        docs.mapInArrow(
            lambda batches: _search_batches(rules, _index(batches)),
            _result_schema(docs.schema),
        )
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each span detected by :func:`find_secrets` with ``mark``, in a single pass over the text.

    Overlapping or adjacent secrets share one placeholder. Rows without secrets, including null texts, are unchanged.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _search_batches(rules, _index(batches)):
            rows = zip(batch["document"].field("text"), batch["secrets"].to_pylist())
            texts = [
                (
                    _redact_text(text.as_py(), secrets, mark)
                    if secrets and text.is_valid
                    else None
                )
                for text, secrets in rows
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "redacted": pa.array(texts, pa.string()),
                }
            )

    schema = StructType(
        [StructField("document", docs.schema), *StructType.fromDDL("redacted string")]
    )
    return replace_document_text(
        docs.mapInArrow(redact, schema), F.coalesce("redacted", "document.text")
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build a trigram index of all texts, with one row per segment. It includes the documents and can be persisted."""
    schema = StructType(
        [
            StructField("documents", ArrayType(docs.schema)),
            *StructType.fromDDL(_POSTINGS_SCHEMA),
        ]
    )
    return docs.mapInArrow(_index, schema)


def search_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Search a prebuilt index, returning the same result as :func:`find_secrets` on its documents."""
    schema = _result_schema(index.schema["documents"].dataType.elementType)
    return _flatten_results(
        index.mapInArrow(functools.partial(_search_batches, rules), schema)
    )


def _redact_text(text: str, secrets: list[dict], mark: str) -> str:
    clean_parts, end = [], 0
    for secret in secrets:
        if secret["start"] > end or not clean_parts:
            clean_parts.append(text[end : secret["start"]])
        end = max(end, secret["end"])
    return mark.join([*clean_parts, text[end:]])


def _result_schema(document_schema: StructType) -> StructType:
    return StructType(
        [StructField("document", document_schema), *StructType.fromDDL(_SECRETS_SCHEMA)]
    )


def _flatten_results(results: DataFrame) -> DataFrame:
    return results.select(
        F.col("document").withField("secrets", F.col("secrets")).alias("row")
    ).select("row.*")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(
            batch["text"], _SEGMENT_BYTES, TEXTS_PER_SEGMENT
        ):
            postings = Postings.of(batch["text"][row_slice])
            arrays = (
                batch[row_slice].to_struct_array(),
                postings.trigrams,
                postings.starts,
            )
            columns = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
            ]
            columns.append(pa.array([postings.texts.tobytes()]))
            yield pa.record_batch(
                columns, names=["documents", "trigrams", "starts", "postings"]
            )


def _search_batches(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = list(map(trigram_query, patterns))
    for batch in batches:
        for documents, trigrams, starts, text_ids in zip(*batch.columns):
            arrays = (
                trigrams.values.to_numpy(),
                starts.values.to_numpy(),
                np.frombuffer(text_ids.as_py(), np.uint8),
            )
            postings, texts = (
                Postings(*arrays),
                documents.values.field("text").to_pylist(),
            )
            secrets: list[list[tuple]] = [[] for _ in texts]
            for rule, pattern, query in zip(rules, patterns, queries):
                for candidate in np.flatnonzero(postings.meeting(query)[: len(texts)]):
                    for match in pattern.finditer(texts[candidate] or ""):
                        if len(match[rule.group] or "") >= rule.min_length:
                            secrets[candidate].append((rule.kind, *match.span()))
            sorted_secrets = pa.array(
                [sorted(matches, key=lambda secret: secret[1]) for matches in secrets],
                _SECRETS_TYPE,
            )
            yield pa.record_batch(
                {"document": documents.values, "secrets": sorted_secrets}
            )
