"""Trigram queries derived from regular expressions, and an inverted index to evaluate them against.

The derivation follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three
UTF-8 bytes with A to Z lowercased, so one index supports both case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

import functools
import operator
import re
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilth.llm.arrays import run_start_mask, sliding_uint64, flatten_to_bytes

# A posting is one byte: the index of a text within its segment.
TEXTS_PER_SEGMENT = 256
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms`` if ``every`` is true, otherwise an OR. Each term is a trigram or a nested query."""

    every: bool
    terms: frozenset[TrigramQuery | bytes]


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query satisfied by every text matching ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    return _to_query(
        _analyse_concatenation(
            syntax.parse(pattern.pattern, pattern.flags), pattern.flags
        )
    )


def _combine_terms(
    require_all: bool, terms: list[TrigramQuery | bytes]
) -> TrigramQuery:
    if not require_all and MATCH_ALL in terms:
        return MATCH_ALL
    return TrigramQuery(require_all, frozenset(terms) - {MATCH_ALL})


def _to_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    """Convert the exact set of strings a subpattern can match to a query. Queries are returned unchanged."""
    if isinstance(known, TrigramQuery):
        return known
    return _combine_terms(
        False,
        [
            _combine_terms(True, [text[i : i + 3] for i in range(len(text) - 2)])
            for text in known
        ],
    )


def _analyse_concatenation(nodes: list[tuple], flags: int) -> set[bytes] | TrigramQuery:
    required_terms, exact_strings = [], {b""}
    for opcode, argument in nodes:
        match_info = _part(opcode, argument, flags)
        if isinstance(match_info, TrigramQuery):
            required_terms += [_to_query(exact_strings), match_info]
            exact_strings = {b""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            required_terms.append(_to_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _combine_terms(True, [*required_terms, _to_query(exact_strings)])
        if required_terms
        else exact_strings
    )


def _part(opcode: int, argument, flags: int) -> set[bytes] | TrigramQuery:
    if opcode is syntax.LITERAL:
        # Unicode case folding matches letters that the index treats as distinct.
        uses_unicode_folding = flags & re.IGNORECASE and flags & re.UNICODE
        return (
            MATCH_ALL
            if uses_unicode_folding
            else {chr(argument).encode("utf-8", "surrogatepass").lower()}
        )
    if opcode is syntax.AT:
        return {b""}
    if opcode is syntax.SUBPATTERN:
        _, added_flags, _, nodes = argument
        return _analyse_concatenation(nodes, flags | added_flags)
    if opcode is syntax.IN:
        return _analyse_alternation([_part(*member, flags) for member in argument])
    if opcode is syntax.BRANCH:
        return _analyse_alternation(
            [_analyse_concatenation(nodes, flags) for nodes in argument[1]]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, nodes = argument
        match_info = _analyse_concatenation(nodes, flags)
        if min_repeats == 0:
            return (
                _analyse_alternation([{b""}, match_info])
                if max_repeats == 1
                else MATCH_ALL
            )
        return _to_query(match_info)
    return MATCH_ALL


def _analyse_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine_terms(False, list(map(_to_query, branches)))


@dataclass(frozen=True)
class Postings:
    """One segment's inverted index: ``texts[starts[n]:starts[n + 1]]`` is the posting list for ``trigrams[n]``."""

    trigrams: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        """Index every trigram of at most ``TEXTS_PER_SEGMENT`` texts."""
        data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint8), np.diff(offsets)
        )
        entries = sliding_uint64(data).astype(np.uint32) << 8 | text_indices
        entries = np.sort(entries[:-2][text_indices[:-2] == text_indices[2:]])
        entries = entries[run_start_mask(entries)]
        starts = np.flatnonzero(run_start_mask(entries >> 8))
        trigrams = (entries[starts] >> 8).astype(np.int32)
        return cls(
            trigrams,
            np.append(starts, len(entries)).astype(np.int32),
            entries.astype(np.uint8),
        )

    def meeting(self, term: TrigramQuery | bytes) -> np.ndarray:
        """Return a boolean mask of the texts that satisfy ``term``, by intersection and union of posting masks."""
        if isinstance(term, TrigramQuery):
            combine = operator.and_ if term.every else operator.or_
            return functools.reduce(
                combine,
                map(self.meeting, term.terms),
                np.full(TEXTS_PER_SEGMENT, term.every),
            )
        code = np.int32(int.from_bytes(term, "little"))
        start = self.trigrams.searchsorted(code)
        end = self.trigrams.searchsorted(code, "right")
        mask = np.zeros(TEXTS_PER_SEGMENT, bool)
        mask[self.texts[self.starts[start] : self.starts[end]]] = True
        return mask
