"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tilth.llm import queries
from tilth.llm.secret_scan import (
    RULES,
    build_index,
    find_secrets,
    redact_secrets,
    search_index,
)
from tilth.llm.trigrams import MATCH_ALL, Postings, trigram_query
from tilth.session import staged

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    '🌱 PassWord\' :  "hunter22" and api_key=short, APIKEY=long-enough',
    "token=abc password=x toKen=abcdefg ſecret=abcdefg toKen=abcdefg",
    f"{ACCESS} {ACCESS[:-1]} {ACCESS.lower()} secret={HEX} {HEX[:23]}",
    "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
    f"ghp_{'x' * 36} xoxb-{'1' * 12} sk_live_{'y' * 16} Bearer {'z' * 20} db://me:pw@host",
    ".".join(["eyJ" + "a" * 8] * 3),
    f"{generate_text(1, 400_000)} passwd=at-the-end",
    "pass",
    "word=abcdefg",
]


def reference_find_secrets(text):
    matches = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def filter_candidate_texts(pattern, texts):
    candidate_mask = Postings.of(pa.array(texts, pa.string())).meeting(
        trigram_query(pattern)
    )
    return [text for text, is_candidate in zip(texts, candidate_mask) if is_candidate]


PATTERN_TEMPLATES = st.sampled_from(
    ["{}{}", "(?:{}|{})", "({})?{}", "{}(?:{})+", "(?:{})*{}", "(?:{}){{2}}{}"]
)
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "ab",
            "bab",
            "aBa",
            "é",
            "[ab]",
            "[^a]",
            "[a-b]",
            ".",
            r"\b",
            "(?=a)",
            "(?i:Ab)",
        ]
    ),
    lambda inner: st.builds(str.format, PATTERN_TEMPLATES, inner, inner),
    max_leaves=6,
)


@settings(max_examples=300)
@given(
    PATTERNS,
    st.lists(st.text("abABéÉ ", max_size=9), min_size=20),
    st.sampled_from([re.ASCII, re.UNICODE]),
)
def test_trigram_index_has_no_false_negatives(pattern, texts, flags):
    pattern = re.compile(pattern, flags)
    assert set(filter(pattern.search, texts)) <= set(
        filter_candidate_texts(pattern, texts)
    )


def test_prefilter_selects_only_texts_with_required_trigrams():
    patterns = {rule.kind: re.compile(rule.pattern, re.ASCII) for rule in RULES}
    texts = [
        "a TOKEN",
        "tok",
        "en",
        "toke ken",
        "api key",
        "apikey",
        None,
        "",
        "Slovakia",
    ]
    assert filter_candidate_texts(patterns["assign"], texts) == [
        "a TOKEN",
        "toke ken",
        "apikey",
    ]
    assert filter_candidate_texts(patterns["access"], texts) == ["Slovakia"]
    assert [
        kind
        for kind, pattern in patterns.items()
        if trigram_query(pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize("stored", [False, True])
def test_edge_case_rows_match_full_scan(spark, stored):
    rows = make_edge_case_rows() + list(
        enumerate([*TEXTS_WITH_SECRETS, *["token=123456", "clean"] * 300])
    )
    docs = documents(spark, rows).coalesce(1)
    actual = search_index(staged(build_index(docs))) if stored else find_secrets(docs)
    assert actual.columns == docs.columns
    spans = [(row.doc_id, list(map(tuple, row.secrets))) for row in actual.collect()]
    assert_rows_equal(spans, [(row[0], reference_find_secrets(row[1])) for row in rows])
    assert {kind for _, doc_spans in spans for kind, _, _ in doc_spans} == {
        rule.kind for rule in RULES
    }
    assert dict(spans)[0] == [("assign", 2, 24), ("assign", 45, 63)] and dict(spans)[
        1
    ] == [("assign", 21, 34)]


def test_redacts_overlapping_secrets_and_preserves_clean_rows(table):
    schema = "doc_id long, text string, n_chars long, secrets string, document string"
    rows = [
        (f"secret={HEX} é {ACCESS}", 0),
        (f"🌱 {HEX}{ACCESS}!", 0),
        ("clean", 77),
        ("", 0),
        (None, None),
    ]
    expected = [("[X] é [X]", 9), ("🌱 [X]!", 6), *rows[2:]]
    redacted = redact_secrets(
        table(schema, *[(None, *row, "a", "b") for row in rows]), mark="[X]"
    )
    assert_rows_equal(redacted, [(None, *row, "a", "b") for row in expected])


def test_sample_corpus_matches_reference(spark, sample_data):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    base_rules = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in (
        queries.read_corpus_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in base_rules.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialised = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in base_rules]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    assert_rows_equal(queries.secret_spans(spark, sample_data).drop("spans"), expected)
    assert any(row[1] for row in expected)


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_redacts_long_text_with_many_secrets(spark):
    # Fake checksums, one per line as in a lock file.
    text = "".join(f"{n:032x} é{n}\n" for n in range(100_000))
    (row,) = redact_secrets(documents(spark, [(1, text)])).collect()
    assert row.text.splitlines() == [f"[REDACTED] é{n}" for n in range(100_000)]
