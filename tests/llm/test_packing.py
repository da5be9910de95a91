import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tilth.llm import queries, tokens
from tilth.llm.packing import OpenBinIndex, assemble_sequences, pack_documents
from tilth.llm.tokens import Encoder, read_tokenizer


def reference_pieces(rows, tokenizer_json, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def assert_contiguous_sequences(pieces, capacity):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=200)
@given(lengths=st.lists(st.integers(1, 12), max_size=60), limit=st.integers(1, 5))
def test_bin_index_uses_best_fit_and_evicts_fullest_bin(lengths, limit):
    bins, open_loads, load_by_bin = OpenBinIndex(12, limit), [], defaultdict(int)
    for length in lengths:
        best_load = max((load for load in open_loads if load + length <= 12), default=0)
        if best_load:
            open_loads.remove(best_load)
        elif len(open_loads) == limit and length < 12:
            open_loads.remove(max(open_loads))
        open_loads += [best_load + length] if best_load + length < 12 else []
        bin_id, offset = bins.place(length)
        assert offset == best_load == load_by_bin[bin_id]
        load_by_bin[bin_id] += length


@pytest.mark.parametrize(
    "file, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_and_sequences_preserve_tokens_of_edge_case_rows(spark, file, by_word):
    rows = make_edge_case_rows() + [(n, "a " * n) for n in (62, 63, 64, 127, 128)]
    tokenizer_json = read_tokenizer(file)
    packed = pack_documents(
        documents(spark, rows),
        tokenizer_json,
        capacity=64,
        open_bins=3,
        by_word=by_word,
    )
    pieces = packed.collect()
    assert_rows_equal(
        [piece[:5] for piece in pieces],
        list(reference_pieces(rows, tokenizer_json, 64)),
    )
    expected = {
        key: b"".join(piece.ids for piece in seq)
        for key, seq in assert_contiguous_sequences(pieces, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 800)
    cached, uncached = (
        Encoder(read_tokenizer(queries.TOKENIZER_FILE), by_word)
        for by_word in (True, False)
    )
    for seed in range(5):
        texts = pa.array(["skipped", generate_text(seed, 60), None, " it's  A.b\n"])[1:]
        assert all(map(np.array_equal, cached.encode(texts), uncached.encode(texts)))


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n, generate_text(n, n % 9)) for n in range(60)]
    tokenizer_json = read_tokenizer(queries.TOKENIZER_FILE)
    forward, reverse = (
        pack_documents(documents(spark, data).coalesce(1), tokenizer_json, 64)
        for data in (rows, rows[::-1])
    )
    assert_rows_equal(forward, reverse)


def test_scatter_puts_duplicates_in_separate_sequences_with_low_overhead(spark):
    rows = [
        (n if n % 9 else None, generate_text(n, 1 + n % 23)) for n in range(300)
    ] * 3
    tokenizer_json = read_tokenizer(queries.TOKENIZER_FILE)
    forward, reverse = (
        pack_documents(
            documents(spark, data).coalesce(1), tokenizer_json, 256, scatter=True
        ).collect()
        for data in (rows, rows[::-1])
    )
    assert_rows_equal(
        [piece[:5] for piece in forward],
        list(reference_pieces(rows, tokenizer_json, 256)),
    )
    sequences = assert_contiguous_sequences(forward, 256).values()
    assert forward == reverse and all(
        len({(piece.doc_id, piece.ids) for piece in seq}) == len(seq)
        for seq in sequences
    )
    assert len(sequences) <= 1.02 * sum(piece.length for piece in forward) / 256 + 3


def test_sample_corpus_packing_is_near_optimal(spark, sample_data):
    pieces = queries.packed_pieces(spark, sample_data).collect()
    rows = (
        queries.read_corpus_table(spark, sample_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = reference_pieces(rows, read_tokenizer(queries.TOKENIZER_FILE), 2048)
    assert_rows_equal(
        [piece[:5] for piece in pieces],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert len(assert_contiguous_sequences(pieces, 2048)) <= 1.005 * math.ceil(
        sum(piece.length for piece in pieces) / 2048
    )


def test_empty_input(spark):
    assert pack_documents(
        documents(spark, []), read_tokenizer(queries.TOKENIZER_FILE)
    ).isEmpty()
