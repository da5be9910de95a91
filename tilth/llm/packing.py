"""Pack documents into training sequences using bounded-space online best-fit bin packing.

The algorithm is from Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
Each partition is tokenized and packed by one task, so token ids are never shuffled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Hashable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.arrays import expand_runs, sizes_to_offsets, iter_text_slices
from tilth.llm.tokens import Encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_LOOKAHEAD_BYTES = 8 << 20
_SEQUENCES_PER_PARTITION = 1 << 36


class OpenBinIndex:
    """Index of up to ``limit`` open bins by free space. Bit ``n`` of a bitset is set if a bin has exactly ``n`` free."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._keys_of_open: dict[int, set[Hashable]] = {}
        self._opened = 0

    def place(self, length: int, key: Hashable = None) -> tuple[int, int]:
        """Add an item to the best-fit bin, opening a new bin if none fits. Returns the bin id and the item's offset.

        Items with the same ``key`` never share a bin, unless the key is ``None``.
        """
        if best_fit := self._best_fit(length, key):
            free_space, (bin_id, keys) = best_fit[0], self._take(*best_fit)
        else:
            if len(self._keys_of_open) == self._limit and length < self._capacity:
                self._take(
                    _lowest_set_bit(self._free_spaces), -1
                )  # Close the fullest bin to stay within the limit.
            free_space = self._capacity
            bin_id = self._opened
            keys = set()
            self._opened += 1
        if remaining := free_space - length:
            self._bins_by_space[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._keys_of_open[bin_id] = keys
            keys.add(key)
        return bin_id, self._capacity - free_space

    def _best_fit(self, length: int, key: Hashable) -> tuple[int, int] | None:
        """Return the free space and list index of the tightest-fitting bin without ``key``, or ``None`` if none fits."""
        candidate_mask = self._free_spaces >> length
        while candidate_mask:
            free_space = length + _lowest_set_bit(candidate_mask)
            for index, bin_id in enumerate(reversed(self._bins_by_space[free_space])):
                if key is None or key not in self._keys_of_open[bin_id]:
                    return free_space, -1 - index
            candidate_mask &= candidate_mask - 1
        return None

    def _take(self, free_space: int, index: int) -> tuple[int, set[Hashable]]:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        bin_id = bins.pop(index)
        return bin_id, self._keys_of_open.pop(bin_id)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    by_word: bool = False,
    scatter: bool = False,
) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a definition from :func:`read_tokenizer`; see :class:`Encoder` for ``by_word``. ``end_id`` is
    appended to each document's token ids. Only documents longer than ``capacity`` are split, into full-length pieces
    and a remainder. Pieces are packed longest first, in batches of up to ``open_bins`` documents. Each partition is
    packed independently, so repartitioning gives the same pieces with different sequence assignments.

    Use ``scatter`` for a mix that intentionally repeats documents. It orders rows pseudorandomly within each
    partition and ensures that no sequence holds two pieces with the same ``doc_id``, or two identical null-id pieces.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (contiguous from 0).

    A null or empty text yields the single token ``end_id``. Every row is packed, so duplicates are retained
    and null ids stay null. Other columns are ignored regardless of name. Empty input returns no pieces.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"], by_word
            )
        bins = OpenBinIndex(capacity, open_bins)
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for batch in batches:
            for row_slice in iter_text_slices(
                batch["text"], _LOOKAHEAD_BYTES, open_bins
            ):
                pieces = _tokenize_and_split(
                    batch[row_slice], broadcast_state.value["encoder"], capacity, end_id
                )
                lengths = pieces["length"].to_numpy()
                order = np.argsort(-lengths, kind="stable")
                assignments = np.empty((len(order), 2), np.int64)
                keys = _get_duplicate_keys(pieces) if scatter else [None] * len(order)
                assignments[order] = [
                    bins.place(int(lengths[row]), keys[row]) for row in order.tolist()
                ]
                pieces = pieces.append_column(
                    "sequence_id", pa.array(assignments[:, 0] + base_sequence_id)
                )
                yield pieces.append_column("offset", pa.array(assignments[:, 1]))

    # Sort within partitions so that task retries produce the same sequences regardless of input row order.
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.sortWithinPartitions("doc_id", "text")
    if scatter:
        texts = texts.withColumn(
            "draw", F.xxhash64(F.monotonically_increasing_id())
        ).sortWithinPartitions("draw")
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA)


def _get_duplicate_keys(pieces: pa.RecordBatch) -> list[Hashable]:
    doc_ids = pieces["doc_id"].to_pylist()
    return [
        pieces["ids"][row].as_py() if doc_id is None else doc_id
        for row, doc_id in enumerate(doc_ids)
    ]


def _tokenize_and_split(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets).astype(np.int64) + 1
    doc_index, piece_index = expand_runs(-(-token_counts // capacity))
    lengths = np.minimum(capacity, token_counts[doc_index] - piece_index * capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths * token_ids.itemsize)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_index), buffers
            ).cast(pa.binary()),
        }
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets`` for attention masks.

    Sequence length is bounded by the packing capacity. Null and duplicate document ids keep their positions.
    Empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
