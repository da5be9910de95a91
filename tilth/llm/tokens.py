"""Batch encoding of texts to token ids."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tilth.llm.arrays import sizes_to_offsets, iter_text_slices

_CACHE_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 17


def read_tokenizer(file_name: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text("utf-8")


class Encoder:
    """Encodes texts without adding special tokens.

    Use ``by_word`` only with tokenizers that discard whitespace and tokenize each word independently. Each
    distinct word is then encoded once and cached, which gives the same ids several times faster.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        cache_indices = self._remember(words.flatten())
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _remember(self, words: pa.Array) -> pa.Array:
        """Encode and cache any uncached words, and return the cache index of every word."""
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(self._words[n_cached:])]
        )
        return dict_encoded.indices[n_cached:]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for rows in iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64)).astype(
                np.int32
            )
            chunks.append(
                pa.ListArray.from_arrays(
                    offsets, np.fromiter(itertools.chain.from_iterable(ids), np.uint32)
                )
            )
        return pa.concat_arrays(chunks)
