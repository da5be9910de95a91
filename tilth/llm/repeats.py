"""Exact substring deduplication of a corpus using sharded suffix arrays.

Identical windows must be sent to the same shard, wherever they occur. Each window is therefore keyed by a *core*,
a long substring determined only by the window's own bytes, and consecutive windows with the same core form a
*fragment*. Fragments are partitioned by core, and each shard sorts their suffixes; a window is a duplicate if it
is a prefix of an adjacent suffix in that order. Fragments whose core occurs only once need not be sent to a shard.

Fragments with the same hashes form a *class*, which may hold a third of the corpus. Two representatives are compared
in a suffix array, and the windows of all members are removed only if the representatives' windows match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest as digest_of

from tilth.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    flatten_to_bytes,
    sizes_to_offsets,
    iter_text_slices,
    encode_utf8,
)
from tilth.llm.disk_queue import ScratchSpace
from tilth.llm.documents import identity
from tilth.llm.induced_sort import sort_suffixes
from tilth.operators.joins import join_on
from tilth.session import get_shared_dir, staged

# Location of a document segment: the document's identity and the segment's starting byte offset.
_LOCATION_SCHEMA = "struct<identity: struct<id: long, hash: long>, origin: int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_BYTES_AT_ONCE = 4 << 20
_WINDOWS_PER_BATCH = 1 << 18
_REFINEMENT_FACTOR = 8
# Adjacent class representatives are shuffled together, in segments of about this many window lengths.
_WINDOWS_PER_SEGMENT = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    shard_bytes: int = 3 << 20,
    block_items: int = 1 << 19,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs at another position, in any document.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Returns,
    per row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive ``end``) and the remaining
    bytes in ``kept``, which may begin or end mid-character.

    Shards hold about ``shard_bytes`` and are sorted ``block_items`` suffixes at a time; neither setting affects
    the result. Large arrays spill to ``spill_dir``, which must be mounted on the executors. It defaults to the
    shared directory if that is a mounted path; if neither is available, shards are sorted in memory.

    Null text is treated as empty, and text shorter than the window is kept. Very long texts are processed in full,
    with their fragments distributed across shards. Duplicate rows count as duplicate text, so it is removed from
    both. Null ids are preserved. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if min(window, shard_bytes, block_items) < 1:
        raise ValueError("window, shard_bytes and block_items must be at least 1")
    scratch = ScratchSpace(
        spill_dir or _get_mounted_shared_folder(docs.sparkSession), block_items
    )
    texts = docs.select(
        _whole(identity("text")),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"),
    )
    spans = (
        _find_repeated_spans(texts, window, math.ceil(window / 3), shard_bytes, scratch)
        .groupBy(_whole(F.col("identity")))
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    texts_with_spans = texts.join(spans, "place", "left").select(
        "place.identity.id", "data", "spans"
    )
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, _RESULT_SCHEMA)


def _whole(document: Column) -> Column:
    """Return the location of a whole document. A single location type lets both joins with the texts share a shuffle."""
    return F.struct(document, F.lit(0)).cast(_LOCATION_SCHEMA).alias("place")


def _find_repeated_spans(
    texts: DataFrame, window: int, stride: int, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return document spans (``identity, start, end``) that together cover the duplicate windows in ``texts``.

    A skewed core, with too many distinct fragments for one shard, is split recursively with a shorter ``stride``,
    which produces longer cores. At stride 1 a core equals its window and has only one distinct fragment.
    """
    schema = f"place {_LOCATION_SCHEMA}, start int, end int, last_end int, core long, digest long"
    fragments = staged(
        texts.mapInArrow(
            lambda batches: _extract_fragments(batches, window, stride), schema
        )
    )
    is_duplicate = (
        (F.count("*") > 1) | F.bool_or(F.col("last_end") > F.col("end"))
    ).alias("copied")
    candidates = staged(
        join_on(
            fragments,
            fragments.groupBy("core").agg(is_duplicate).filter("copied"),
            ["core"],
            "left_semi",
        )
    )
    first = F.min(F.struct("place", "start", "end"))
    last = F.max(F.struct("place", F.col("last_end").alias("end")))
    classes = staged(
        candidates.groupBy("core", "digest")
        .agg(is_duplicate, first.alias("first"), last.alias("last"))
        .select(
            "core",
            "digest",
            "copied",
            "first.*",
            F.when(F.col("copied"), F.col("last")).alias("last"),
        )
    )
    length = F.col("end") - F.col("start")
    unresolved_cores = staged(
        classes.groupBy("core")
        .agg(
            F.count("*").alias("variants"),
            F.every("copied").alias("all_copied"),
            F.sum(length).alias("bytes"),
        )
        .filter("variants > 1 AND NOT all_copied")
        .select(
            "core",
            "bytes",
            ((F.col("bytes") > shard_bytes) & F.lit(stride > 1)).alias("crowded"),
        )
    )
    bytes_to_sort, has_skew = unresolved_cores.agg(
        F.expr("sum(bytes) FILTER (WHERE NOT crowded)"), F.bool_or("crowded")
    ).first()
    start = F.col("place.origin") + F.col("start")
    fragment_texts = (
        classes.join(unresolved_cores, "core")
        .join(texts, "place")
        .select(
            "core",
            "crowded",
            F.struct("place.identity", start.alias("origin")).alias("place"),
            F.substring("data", F.col("start") + 1, length).alias("data"),
        )
    )
    repeated_classes = _find_repeated_classes(
        classes.filter("copied"), texts, window, shard_bytes, scratch
    )
    duplicates = candidates.join(repeated_classes, ["core", "digest"], "left_semi")
    spans = duplicates.selectExpr(
        "place.identity",
        "place.origin + start AS start",
        "place.origin + last_end AS end",
    )
    if has_skew:
        fragment_texts = staged(fragment_texts)
        skewed = fragment_texts.filter("crowded").select("place", "data")
        spans = spans.unionByName(
            _find_repeated_spans(
                skewed,
                window,
                max(1, stride // _REFINEMENT_FACTOR),
                shard_bytes,
                scratch,
            )
        )
    num_shards = max(1, math.ceil((bytes_to_sort or 0) / shard_bytes))
    return spans.unionByName(
        fragment_texts.filter("NOT crowded")
        .select(
            F.pmod("core", F.lit(num_shards)).cast("int").alias("shard"),
            "place.*",
            "data",
        )
        .repartitionById(num_shards, "shard")
        .distinct()
        .mapInArrow(
            lambda batches: _search_shard(batches, window, scratch),
            spans.schema.toNullable(),
        )
    )


def _find_repeated_classes(
    classes: DataFrame,
    texts: DataFrame,
    window: int,
    shard_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``core`` and ``digest`` for classes whose first and ``last`` members have equal windows in a suffix array.

    Fragments overlap by nearly a window, so representatives from the same pair of documents are first merged into two
    segments. A duplicated passage is then sorted about twice, regardless of how many fragments and copies it has.
    """
    shift = F.col("last.end") - F.col("end")
    bucket = F.floor(F.col("start") / (_WINDOWS_PER_SEGMENT * window))
    members = F.collect_list(F.struct("core", "digest", "start", "end")).alias(
        "members"
    )
    pairs = staged(
        classes.groupBy(
            "place",
            F.col("last.place").alias("other"),
            shift.alias("shift"),
            bucket.alias("part"),
        )
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start")).alias("length"),
            members,
        )
        .withColumn("pair", F.monotonically_increasing_id())
    )
    num_shards = max(
        1, math.ceil(2 * (pairs.agg(F.sum("length")).first()[0] or 0) / shard_bytes)
    )
    left = F.struct(F.lit(0), "place", "start", "members")
    right = F.struct(
        F.lit(1), "other", F.col("start") + F.col("shift"), F.slice("members", 1, 0)
    )
    side_schema = f"struct<side: int, place: {_LOCATION_SCHEMA}, start: int, members: {pairs.schema['members'].dataType.simpleString()}>"
    shard = F.pmod(F.xxhash64("pair"), F.lit(num_shards)).cast("int").alias("shard")
    data = F.substring("data", F.col("start") + 1, "length").alias("data")
    return (
        pairs.select(
            "pair",
            "length",
            F.inline(F.array(left.cast(side_schema), right.cast(side_schema))),
        )
        .join(texts, "place")
        .select(shard, "pair", "side", "start", "members", data)
        .repartitionById(num_shards, "shard")
        .distinct()
        .sortWithinPartitions("pair", "side")
        .mapInArrow(
            lambda batches: _search_pairs(batches, window, scratch),
            "core long, digest long",
        )
    )


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], window: int, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment with its core hash and content hash.

    Periodic text produces runs of identical fragments. Each run is collapsed into one row that extends to ``last_end``.
    """
    core_length = window - stride + 1
    for batch in batches:
        for row_slice in iter_text_slices(batch["data"], _BYTES_AT_ONCE):
            fragments = [
                (
                    row,
                    start,
                    end,
                    digest_of(text[core : core + core_length]),
                    digest_of(text[start:end]),
                )
                for row, text in enumerate(
                    encode_utf8(batch["data"][row_slice]), row_slice.start
                )
                for start, end, core in _split_at_cores(text, window, stride)
            ]
            row, start, end, core, digest = (
                np.array(fragments, np.uint64).reshape(-1, 5).view(np.int64).T
            )
            is_run_start = run_start_mask(row, core, digest)
            extents = [
                np.int32(bound)
                for bound in (
                    start[is_run_start],
                    end[is_run_start],
                    end[np.roll(is_run_start, -1)],
                )
            ]
            columns = [
                batch["place"].take(row[is_run_start]),
                *extents,
                core[is_run_start],
                digest[is_run_start],
            ]
            yield pa.record_batch(
                columns, names=["place", "start", "end", "last_end", "core", "digest"]
            )


def _split_at_cores(text: bytes, window: int, stride: int) -> Iterator[list[int]]:
    """Yield each fragment's start, end and core start offsets. Every window belongs to exactly one fragment.

    A window's anchor is its minimizer: the leftmost eight-byte n-gram with the smallest hash. Its core starts as many
    whole strides before the anchor as fit in the window, and therefore within one stride of the window's start.
    """
    ngram_size = min(8, window)
    for batch_start in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH):
        data = np.frombuffer(text, np.uint8)[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window - 1
        ]
        ngrams = sliding_uint64(data)[: len(data) - ngram_size + 1] & np.uint64(
            (1 << 8 * ngram_size) - 1
        )
        minimizers = ngrams * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
            len(ngrams), dtype=np.uint64
        )
        covered = ngram_size
        while covered < window:
            step = min(covered - ngram_size + 1, window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        anchors = minimizers.astype(np.int32)
        core_starts = (
            anchors
            - (anchors - np.arange(len(anchors), dtype=np.int32)) // stride * stride
        )
        starts = np.flatnonzero(run_start_mask(core_starts))
        ends = np.append(starts[1:], len(core_starts)) + window - 1
        yield from (
            np.array([starts, ends, core_starts[starts]]).T + batch_start
        ).tolist()


def _search_shard(
    batches: Iterator[pa.RecordBatch], window: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a shard's concatenated fragments and yield the spans of its duplicate windows."""
    text, fragments = _spool(batches, scratch)
    if fragments is None:
        return
    offsets = sizes_to_offsets(fragments["length"].to_numpy())
    labels = _label_duplicate_windows(text, offsets, window, scratch)
    for block in scratch.blocks(len(text)):
        positions = np.flatnonzero(labels[block]) + block.start
        fragment_idx = np.searchsorted(offsets, positions, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(positions - np.arange(len(positions)), fragment_idx)
        )
        run_fragments = fragments.take(fragment_idx[run_starts])
        start = (
            run_fragments["origin"].to_numpy()
            + positions[run_starts]
            - offsets[fragment_idx[run_starts]]
        )
        end = start + np.diff(run_starts, append=len(positions)) + window - 1
        yield pa.record_batch(
            {
                "identity": run_fragments["identity"],
                "start": np.int32(start),
                "end": np.int32(end),
            }
        )


def _search_pairs(
    batches: Iterator[pa.RecordBatch], window: int, scratch: ScratchSpace
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of consecutive segment pairs and yield the classes whose windows match on both sides."""
    text, segments = _spool(batches, scratch)
    if segments is None:
        return
    offsets = sizes_to_offsets(segments["length"].to_numpy())
    labels = _label_duplicate_windows(text, offsets, window, scratch)
    members = pa.RecordBatch.from_struct_array(segments["members"].flatten())
    segment_idx = segments["members"].value_parent_indices().to_numpy()
    # A fragment is shorter than two windows, so its first and last windows cover it.
    window_starts = np.array(
        [members["start"].to_numpy(), members["end"].to_numpy() - window]
    )
    relative_starts = window_starts - segments["start"].to_numpy()[segment_idx]
    left = labels[offsets[segment_idx] + relative_starts]
    right = labels[offsets[segment_idx + 1] + relative_starts]
    yield members.select(["core", "digest"]).filter(
        pa.array(((left > 0) & (left == right)).all(axis=0))
    )


def _label_duplicate_windows(
    text: np.ndarray, offsets: np.ndarray, window: int, scratch: ScratchSpace
) -> np.ndarray:
    """Label each start position with a group id shared only by equal windows, or 0 if its window has no duplicate."""
    # Windows that cross a boundary in offsets are artefacts of concatenation, not part of the corpus.
    is_valid_start = scratch.zeros(len(text), bool)
    labels = scratch.zeros(len(text), np.min_scalar_type(len(text)))
    for start, end in zip(offsets[:-1], offsets[1:]):
        is_valid_start[start : end - window + 1] = True
    last_suffix = np.zeros(0, np.int64)
    last_group = np.zeros(0, np.int64)
    group_offset = 0
    for suffixes, lcp in sort_suffixes(text, 256, scratch):
        groups = group_offset + np.cumsum(lcp < window)
        group_offset = groups[-1]
        is_valid = is_valid_start.take(suffixes)
        suffixes = np.concatenate([last_suffix, suffixes[is_valid]])
        groups = np.concatenate([last_group, groups[is_valid]])
        match_idx = np.flatnonzero(groups[1:] == groups[:-1])
        labels[suffixes[match_idx]] = labels[suffixes[match_idx + 1]] = groups[
            match_idx
        ]
        last_suffix = suffixes[-1:]
        last_group = groups[-1:]
    return labels


def _spool(
    batches: Iterator[pa.RecordBatch], scratch: ScratchSpace
) -> tuple[np.ndarray, pa.RecordBatch | None]:
    """Return a shard's concatenated ``data`` and its rows with ``data`` replaced by ``length``."""
    buffer = scratch.zeros(0, np.uint8)
    size = 0
    metadata_batches = []
    for batch in batches:
        data, offsets = flatten_to_bytes(batch["data"])
        if size + len(data) > len(buffer):
            buffer, old_buffer = scratch.zeros(2 * size + len(data), np.uint8), buffer
            buffer[:size] = old_buffer[:size]
        buffer[size : size + len(data)] = data
        size += len(data)
        # take() copies the rows, so the original batch and its buffers can be freed.
        metadata = batch.drop_columns("data").take(np.arange(len(batch)))
        metadata_batches.append(
            metadata.append_column("length", pa.array(np.diff(offsets)))
        )
    return buffer[:size], (
        pa.concat_batches(metadata_batches) if metadata_batches else None
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["data"], _BYTES_AT_ONCE):
            texts = encode_utf8(batch["data"][row_slice])
            removed_spans = [
                _merge_spans(spans or ())
                for spans in batch["spans"][row_slice].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["id"][row_slice],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(removed_spans, _SPANS_TYPE),
                    "kept": pa.array(
                        map(_remove_spans, texts, removed_spans), pa.binary()
                    ),
                }
            )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _get_mounted_shared_folder(spark: SparkSession) -> str | None:
    shared_uri = urlparse(get_shared_dir(spark))
    is_local = not shared_uri.scheme and spark.sparkContext.master.startswith("local")
    return shared_uri.path if shared_uri.scheme == "file" or is_local else None
