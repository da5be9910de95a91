"""Mix sources to target weights by sampling blocks of words, using only DataFrame operations.

Each source's documents are concatenated in pseudorandom order and split into fixed-size blocks. Every
output shard samples multinomial block counts from the sources. A source's draws are mapped through a pseudorandom
permutation of its block indexes, reshuffled each epoch, and joined to the blocks by index. Planning
uses only word offsets; document text is joined last, and only for outputs that need it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.documents import identity, replace_document_text, join_documents
from tilth.llm.offsets import with_offset
from tilth.session import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_CONTENT_COLUMNS = ("text", "source")
_SHUFFLE_ROUNDS = 48
_MIN_CELLS = 1024


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix, which can be output as word counts, word blocks or documents."""

    docs: DataFrame
    # Per document: row_no, identity, size, source_no, source_size, target and start (word offset within the source).
    layout: DataFrame
    # Per output block: shard, slot, source_no, epoch (the pass over the source), block and length.
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return each sampled document span (``first_word``, ``n_words``) with its shard, slot and ``offset``."""
        start = F.col("start")
        end = F.col("start") + F.col("size")
        block_start = F.col("block") * self.block_words
        overlapping_blocks = F.sequence(
            _div(start, self.block_words), _div(end - 1, self.block_words)
        )
        blocks = self.layout.filter("size > 0").withColumn(
            "block", F.explode(overlapping_blocks)
        )
        span_start = F.greatest(start, block_start)
        span_end = F.least(end, block_start + F.col("length"))
        return (
            blocks.join(self.slots, ["source_no", "block"])
            .withColumns(
                {
                    "offset": span_start - block_start,
                    "first_word": span_start - start,
                    "n_words": span_end - span_start,
                }
            )
            .filter("n_words > 0")
            .select(
                "shard",
                "slot",
                "offset",
                "row_no",
                "identity",
                "size",
                "epoch",
                "first_word",
                "n_words",
            )
        )

    def taken(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words sampled (``taken``)."""
        totals = self.spans().groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        return self.layout.join(totals, "row_no", "left").select(
            F.col("identity.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``source`` and ``words``, with ``shard`` and ``slot`` defining the training order."""
        spans = F.collect_list(
            F.struct("shard", "slot", "offset", "first_word", "n_words")
        ).alias("spans")
        doc_spans = join_documents(
            self.spans().groupBy("row_no", "identity").agg(spans),
            self.docs,
            *_CONTENT_COLUMNS,
        )
        span_words = doc_spans.select(
            "document.source",
            F.inline(
                F.arrays_zip(
                    "spans", _extract_span_matches(WORD_PATTERN).alias("words")
                )
            ),
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("spans.offset", "words")))
        return span_words.groupBy("spans.shard", "spans.slot", "source").agg(
            F.flatten(sorted_spans["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the words sampled in that epoch."""
        epoch_spans = (
            self.spans()
            .groupBy("row_no", "identity", "epoch")
            .agg(
                F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                    "spans"
                ),
                (F.sum("n_words") == F.max("size")).alias("whole"),
            )
        )
        partial_text = F.concat_ws(
            "", F.flatten(_extract_span_matches(_WORD_AND_SPACE_PATTERN))
        )
        text = F.when(F.col("whole"), F.col("document.text")).otherwise(partial_text)
        return replace_document_text(
            join_documents(epoch_spans, self.docs, *_CONTENT_COLUMNS), text
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: float = 3,
    share: float = 1.0,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated by a table of ``source`` and ``weight``.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.
    Targets are met to the nearest word, and words are sampled without replacement within each epoch.
    Shards hold about ``shard_blocks`` blocks. The mix is deterministic for a given input and ``seed``.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a source with several
    weights uses the maximum. Null, empty and blank texts have no words and are never sampled; long texts span
    multiple blocks. Duplicate rows and rows with a null id are separate documents. Other columns pass through
    regardless of name. Empty input produces an empty mix in every output form.
    """
    if block_words < 1 or shard_blocks < 1 or max_epochs < 0 or share < 0:
        raise ValueError(
            "block_words and shard_blocks must be positive, and max_epochs and share not negative"
        )
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    doc_sizes = staged(
        docs.select(
            identity(*_CONTENT_COLUMNS),
            "source",
            word_count,
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    doc_offsets = with_offset(
        doc_sizes,
        ["source", F.xxhash64("identity", F.lit(seed)), "identity"],
        F.col("size"),
        "position",
    )
    sources = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("position").alias("origin")
    )
    valid_weights = weights.filter(~F.isnan("weight") & (F.col("weight") > 0))
    source_weights = valid_weights.groupBy(F.col("source").alias("weighted")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = staged(
        sources.join(
            source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
        ).select(
            F.col("source").alias("name"),
            F.monotonically_increasing_id().alias("source_no"),
            F.xxhash64("source", F.lit(seed)).alias("key"),
            F.zeroifnull("weight").alias("weight"),
            "source_size",
            "origin",
        )
    )
    sources = _with_targets(sources, share, max_epochs)
    start = (F.col("position") - F.col("origin")).alias("start")
    layout = doc_offsets.join(
        sources, F.col("source").eqNullSafe(F.col("name"))
    ).select("row_no", "identity", "size", "source_no", "source_size", "target", start)
    return MixPlan(
        docs,
        layout,
        _assign_blocks_to_slots(sources, block_words, shard_blocks, seed),
        block_words,
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with null last."""
    ranked = with_offset(
        docs.select("source").distinct(),
        [F.isnull("source"), "source"],
        F.lit(1),
        "rank",
    )
    weight = F.get(
        F.lit([float(weight) for weight in pattern]),
        (F.col("rank") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``0 <= index < size`` through a pseudorandom permutation seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which is an exact permutation for any size.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - current, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` word counts by water-filling, redistributing the excess from capped sources by weight."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _assign_blocks_to_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a block to each slot. A source's partial block ends each epoch, and its last draw is truncated to fit."""
    size = F.col("source_size")
    target_words = F.round("target").cast("long")
    draw = F.col("draw")
    blocks_per_epoch = _div(size + block_words - 1, block_words)
    quota = _div(target_words, size) * blocks_per_epoch + _div(
        target_words % size + block_words - 1, block_words
    )
    active_sources = sources.filter(target_words > 0).withColumn("quota", quota)
    epoch = F.col("epoch")
    position = F.col("place")
    full_blocks = _div(size, block_words)
    block = F.when(
        position < full_blocks,
        permute_index(position, full_blocks, F.xxhash64("key", epoch)),
    ).otherwise(position)
    length = F.least(
        F.lit(block_words),
        F.least(size, target_words - epoch * size) - position * block_words,
    )
    slot = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(F.xxhash64("key", draw), "name", draw)
        )
        - 1
    )
    # A few counts explode into many slots, which Spark cannot estimate. Prevent partition coalescing and broadcasting.
    return staged(
        _sample_shard_counts(active_sources, shard_blocks, seed)
        .join(active_sources, "source_no")
        .repartition(
            int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "shard"
        )
        .withColumn("draw", F.explode(F.sequence("first_draw", F.col("end_draw") - 1)))
        .withColumns(
            {"epoch": _div(draw, blocks_per_epoch), "place": draw % blocks_per_epoch}
        )
        .select(
            "shard",
            slot.alias("slot"),
            "source_no",
            epoch,
            block.alias("block"),
            length.alias("length"),
        )
    )


def _sample_shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample multinomial counts per shard and source, returned as ranges of each source's draw indexes.

    Each slot samples an integer (``ticket``) below the total block count, and each source owns a range of ``quota``
    such values. A source's counts are then rescaled to sum to its quota, so sampling noise cannot miss a target or
    exceed a cap.
    """
    source_ranges = with_offset(
        sources.select("source_no", "name", "key", "quota"),
        ["name"],
        F.col("quota"),
        "first_ticket",
    )
    num_sources, num_blocks = source_ranges.agg(
        F.count("*"), F.zeroifnull(F.sum("quota"))
    ).first()
    # Bin the ranges so the range join runs as an equi-join on the bin (cell). Few bins overlap more than one source.
    bin_size = max(1, num_blocks // max(_MIN_CELLS, num_sources))
    num_shards = max(1, math.ceil(num_blocks / shard_blocks))
    lower = F.col("first_ticket")
    upper = F.col("first_ticket") + F.col("quota") - 1
    source_bins = source_ranges.withColumn(
        "cell", F.explode(F.sequence(_div(lower, bin_size), _div(upper, bin_size)))
    )
    random_index = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, num_blocks)))
    draws = (
        sources.sparkSession.range(num_blocks)
        .select(
            _div(F.col("id"), shard_blocks).alias("shard"), random_index.alias("ticket")
        )
        .join(
            source_bins,
            (_div(F.col("ticket"), bin_size) == F.col("cell"))
            & F.col("ticket").between(lower, upper),
        )
        .select("shard", "source_no", "quota")
    )
    # Add one guaranteed draw per source so that even the smallest is assigned to a shard.
    guaranteed_draws = source_ranges.select(
        F.pmod("key", F.lit(num_shards)).alias("shard"), "source_no", "quota"
    )
    counts = (
        draws.unionByName(guaranteed_draws)
        .groupBy("shard", "source_no", "quota")
        .count()
    )
    source_window = Window.partitionBy("source_no")
    cumulative = F.sum("count").over(source_window.orderBy("shard"))
    total = F.sum("count").over(source_window)
    first_draw, end_draw = (
        F.round(n / total * F.col("quota")).cast("long")
        for n in (cumulative - F.col("count"), cumulative)
    )
    draw_ranges = counts.select(
        "shard", "source_no", first_draw.alias("first_draw"), end_draw.alias("end_draw")
    )
    return draw_ranges.filter("end_draw > first_draw")


def _extract_span_matches(pattern: str) -> Column:
    """Extract the matches of ``pattern`` from the document text and return one slice for each of the row's ``spans``."""

    def slice_by_spans(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.slice(words, span["first_word"] + 1, span["n_words"]),
        )

    # Wrap the matches in a single-element array so the regex runs once per row instead of once per span.
    return F.transform(
        F.array(F.regexp_extract_all("document.text", F.lit(pattern), 0)),
        slice_by_spans,
    )[0]


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
