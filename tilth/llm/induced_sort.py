"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

A suffix is *S-type* (rising) if it is smaller than the next one, otherwise *L-type* (falling). An *LMS* suffix
(valley) is an S-type suffix preceded by an L-type one. Once the LMS suffixes are sorted, one ascending pass through a
priority queue places all L-type suffixes and one descending pass all S-type ones. The LMS suffixes are sorted by
naming the LMS substrings and recursing on the names. Every queued tuple carries its LCP with the preceding suffix,
from which the LCPs of the suffixes it induces are derived, at every level of the recursion.

See Nong, Zhang and Chan (2009) for induced sorting, Fischer (2011) for inducing the LCP array, and Bingmann, Fischer
and Osipov (2013) for the queues. With a mounted spill directory, the queues are paged to disk and the text and other
large arrays are memory-mapped, so a task holds a fixed number of blocks in memory regardless of shard size.
Without one, as when the shared directory is on HDFS or an object store, memory use grows with the shard.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np

from tilth.llm.arrays import run_start_mask, expand_runs
from tilth.llm.disk_queue import DiskQueue, ScratchSpace

# Suffix positions in pass order, and the LCP of each with its predecessor.
Tuples = tuple[np.ndarray, np.ndarray]

_MAX_POP_SIZE = 1 << 15
_SYMBOLS_PER_BATCH = 4096


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, scratch: ScratchSpace
) -> Iterator[Tuples]:
    """Yield all suffixes and their LCPs in batches, in descending order. Symbols must be below ``alphabet_size``."""
    if len(text):
        level = _Level(text, alphabet_size, scratch)
        yield from level.induce(level.sorted_valleys(), with_prefixes=True)


class _Level:
    """One level of the recursion.

    Suffixes share a *bucket* (stored in ``_kinds``) if they start with the same run of a symbol and have the same
    type. Buckets are numbered in suffix order, with odd numbers for S-type buckets.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, scratch: ScratchSpace):
        self._text, self._scratch = text, scratch
        self._index = np.int32 if len(text) < 1 << 30 else np.int64
        # For each position, the remaining length of its run and the length of the run that ends just
        # before it. Both are negative for an L-type run.
        self._ahead, self._behind = (
            scratch.zeros(len(text) + 1, self._index) for _ in range(2)
        )
        for block in reversed(scratch.blocks(len(text))):
            self._measure_runs(block)
        self._kinds, n_buckets = self._number_kinds(alphabet_size)
        # Bucket sizes for the descending and the ascending pass, respectively.
        self._all, self._falling_and_valleys = (
            scratch.zeros(n_buckets, self._index) for _ in range(2)
        )
        lms = scratch.zeros(len(text) // 2 + 1, self._index)
        count = 0
        for block in scratch.blocks(len(text)):
            block_lms = (
                np.flatnonzero((self._ahead[block] > 0) & (self._behind[block] < 0))
                + block.start
            )
            np.add.at(self._all, self._kinds[block], self._index(1))
            np.add.at(self._falling_and_valleys, self._kinds[block_lms], self._index(1))
            lms[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        self._falling_and_valleys[::2] = self._all[::2]
        lms[count] = len(text)
        self._valleys, self._valley_count = lms, count

    def sorted_valleys(self) -> Iterator[Tuples]:
        """Return the LMS suffixes in ascending order. The LCP computation skips LMS substrings known to be equal."""
        count = self._valley_count
        lms = self._valleys
        scratch = self._scratch
        order, names, n_distinct = self._name_stretches()
        reduced_lcp = scratch.zeros(count + 1, self._index)
        if n_distinct < count:
            end = count
            for suffixes, lcp in sort_suffixes(names, n_distinct, scratch):
                order[end - len(suffixes) : end] = suffixes[::-1]
                reduced_lcp[end - len(suffixes) + 1 : end + 1] = lcp[::-1]
                end -= len(suffixes)

        def map_to_text(block: slice) -> Tuples:
            curr = order[block]
            prev = order[np.arange(block.start, block.stop) - 1]
            n_shared = reduced_lcp[block]
            left = lms[curr + n_shared]
            right = lms[prev + n_shared]
            tail_lcp = _common_prefix_lengths(
                self._text, left, right, np.where(left == right, 0, len(self._text))
            )
            return lms[curr], left - lms[curr] + tail_lcp

        return map(map_to_text, scratch.blocks(count))

    def induce(
        self, lms_batches: Iterable[Tuples], with_prefixes: bool
    ) -> Iterator[Tuples]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        length, scratch = len(self._text), self._scratch
        l_suffixes = scratch.zeros(length, self._index)
        l_lcp = scratch.zeros(length + 1, self._index)
        count = 0
        # The suffixes of the last run are L-type, and each is the smallest in its bucket.
        last_run = np.arange(length + self._behind[length], length)
        seeds = itertools.chain([(last_run, np.zeros_like(last_run))], lms_batches)
        for suffixes, lcp in self._pass(seeds, False, with_prefixes):
            keep = np.flatnonzero(self._kinds.take(suffixes) & 1 == 0)
            l_suffixes[count : count + len(keep)], l_lcp[count : count + len(keep)] = (
                suffixes[keep],
                lcp[keep],
            )
            count += len(keep)
        blocks = reversed(scratch.blocks(count))
        seeds = ((l_suffixes[block][::-1], l_lcp[1:][block][::-1]) for block in blocks)
        return self._pass(seeds, True, with_prefixes)

    def _pass(
        self, seeds: Iterable[Tuples], descending: bool, with_prefixes: bool
    ) -> Iterator[Tuples]:
        """Pop suffixes in order, and push the run before each if it is S-type (descending) or L-type (ascending).

        A tuple's priority is the next free rank in its bucket. An induced LCP is only valid within a bucket, so it
        is recomputed for the first suffix of each bucket.
        """
        suffix_buckets = self._kinds
        scratch = self._scratch
        next_rank = scratch.zeros(len(self._all), self._index)
        if descending:
            total = self._sum_before(self._all[::-1], next_rank[::-1])
        else:
            total = self._sum_before(self._falling_and_valleys, next_rank)
        queue = DiskQueue(scratch, total, self._index)

        def push(
            suffixes: np.ndarray,
            lcp: np.ndarray,
            buckets: np.ndarray,
            starts: np.ndarray,
        ) -> None:
            unique_buckets = buckets[starts]
            counts = np.concatenate([starts[1:], [len(buckets)]]) - starts
            first_ranks = next_rank[unique_buckets]
            next_rank[unique_buckets] = first_ranks + counts
            queue.push(
                (first_ranks - starts).repeat(counts) + np.arange(len(buckets)),
                suffixes,
                lcp,
            )

        for suffixes, lcp in seeds:
            order, buckets, starts = _group_by_kind(suffix_buckets.take(suffixes))
            push(suffixes[order], lcp[order], buckets, starts)
        minima = _RangeMinima(scratch.zeros(len(next_rank), self._index))
        previous = None
        while queue:
            suffixes, lcp = queue.pop(_MAX_POP_SIZE)
            preceding_runs = self._behind.take(suffixes)
            inducing = (
                preceding_runs > 0 if descending else preceding_runs < 0
            ).nonzero()[0]
            run_ids, run_offsets = expand_runs(np.abs(preceding_runs[inducing]))
            inducing = inducing[run_ids]
            induced = suffixes[inducing] - run_offsets - 1
            order, buckets, starts = _group_by_kind(suffix_buckets.take(induced))
            induced_lcp = run_offsets[order] + 1
            if with_prefixes:
                self._mend_first_of_kind(suffixes, lcp, previous)
                induced_lcp += minima.since_last(lcp, inducing[order], buckets, starts)
                previous = suffixes[-1]
            push(induced[order], induced_lcp, buckets, starts)
            yield suffixes, lcp

    def _mend_first_of_kind(
        self, suffixes: np.ndarray, lcp: np.ndarray, previous: int | None
    ) -> None:
        """Set the LCP at each bucket boundary to the shorter leading run, or to 0 if the first symbols differ."""
        with_previous = np.concatenate([[previous or 0], suffixes])
        buckets = self._kinds.take(with_previous)
        boundaries = (buckets[1:] != buckets[:-1]).nonzero()[0]
        left = with_previous[boundaries]
        right = with_previous[boundaries + 1]
        shorter_run = np.minimum(np.abs(self._ahead[left]), np.abs(self._ahead[right]))
        lcp[boundaries] = shorter_run * (self._text[left] == self._text[right])
        if previous is None:
            lcp[0] = 0

    def _name_stretches(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Sort and name the LMS substrings. Return their order, their ranks, and the number of distinct ranks."""
        count = self._valley_count
        lms = self._valleys
        scratch = self._scratch
        order = scratch.zeros(count, self._index)
        names = scratch.zeros(count, self._index)
        lms_id_by_position = scratch.zeros(len(self._text), self._index)
        for block in scratch.blocks(count):
            lms_id_by_position[lms[block]] = np.arange(block.start, block.stop) + 1
        end = count
        unsorted = (
            (lms[block], np.zeros_like(lms[block])) for block in scratch.blocks(count)
        )
        for suffixes, _ in self.induce(unsorted, with_prefixes=False):
            ids = lms_id_by_position.take(suffixes)
            lms_ids = ids.compress(ids > 0)
            order[end - len(lms_ids) : end] = lms_ids[::-1] - 1
            end -= len(lms_ids)
        n_distinct = 0
        for block in scratch.blocks(count):
            curr = order[block]
            prev = order[np.arange(block.start, block.stop) - 1]
            length = lms[curr + 1] - lms[curr] + 1
            is_new = (
                _common_prefix_lengths(self._kinds, lms[curr], lms[prev], length)
                < length
            )
            is_new[0] |= block.start == 0
            names[curr] = n_distinct + np.cumsum(is_new) - 1
            n_distinct += int(is_new.sum())
        return order, names, n_distinct

    def _measure_runs(self, block: slice) -> None:
        """Compute the signed lengths of the runs overlapping ``block``. Later blocks must be processed first."""
        text = self._text
        starts = np.flatnonzero(run_start_mask(text[block])) + block.start
        ends = np.append(starts[1:], block.stop)
        lengths = ends - starts
        if block.stop < len(text) and text[block.stop] == text[block.stop - 1]:
            ends[-1] += abs(self._ahead[block.stop])
        signs = np.where(text[starts] < text.take(ends, mode="clip"), 1, -1)
        self._ahead[block] = (
            ends.repeat(lengths) - np.arange(block.start, block.stop)
        ) * signs.repeat(lengths)
        self._behind[ends] = (ends - starts) * signs

    def _number_kinds(self, alphabet_size: int) -> tuple[np.ndarray, int]:
        """Return each suffix's bucket id and the bucket count. Longer runs sort later if L-type, earlier if S-type."""
        scratch = self._scratch
        blocks = self._scratch.blocks(len(self._text))

        def encode_symbol_and_type(block: slice) -> np.ndarray:
            return 2 * self._text[block].astype(np.intp) + (self._ahead[block] > 0)

        max_run, offsets = (
            scratch.zeros(2 * alphabet_size, self._index) for _ in range(2)
        )
        for block in blocks:
            np.maximum.at(
                max_run, encode_symbol_and_type(block), np.abs(self._ahead[block])
            )
        total = self._sum_before(max_run, offsets)
        buckets = scratch.zeros(len(self._text), self._index)
        for block in blocks:
            symbol = encode_symbol_and_type(block)
            run = self._ahead[block]
            buckets[block] = 2 * (offsets[symbol] - run) + np.where(
                run > 0, 2 * max_run[symbol] + 1, -2
            )
        return buckets, 2 * total

    def _sum_before(self, counts: np.ndarray, prefix_sums: np.ndarray) -> int:
        """Write the exclusive prefix sums of ``counts`` to ``prefix_sums`` and return the total."""
        total = 0
        for block in self._scratch.blocks(len(counts)):
            prefix_sums[block] = total + np.cumsum(counts[block]) - counts[block]
            total += int(counts[block].sum())
        return total


class _RangeMinima:
    """Range minimum queries over the LCPs seen since a pass last induced a suffix into a given bucket.

    A monotonic stack keeps only the values smaller than all later ones, so its size is bounded by the maximum LCP.
    """

    def __init__(self, range_starts: np.ndarray):
        self._after_last = range_starts
        self._top = np.array([np.iinfo(range_starts.dtype).max - 1], range_starts.dtype)
        self._ranks, self._values, self._passed = np.zeros(0, np.int64), self._top, 0

    def since_last(
        self,
        lcp: np.ndarray,
        inducing: np.ndarray,
        buckets: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Consume a batch of LCPs and return the range minimum for each index in ``inducing``.

        The indices are sorted by their target ``buckets``, and ``starts`` holds the offset where each bucket begins.
        """
        minima = np.empty(len(inducing), lcp.dtype)
        minima[1:] = np.minimum.reduceat(
            np.concatenate([lcp, self._top]), inducing + 1
        )[:-1]
        prior_minima = self._values[
            self._ranks.searchsorted(self._after_last.take(buckets[starts]))
        ]
        minima[starts] = np.minimum(
            prior_minima, np.minimum.accumulate(lcp)[inducing[starts]]
        )
        np.maximum.at(
            self._after_last, buckets, (inducing + (self._passed + 1)).astype(lcp.dtype)
        )

        ranks = np.concatenate(
            [self._ranks, np.arange(self._passed, self._passed + len(lcp))]
        )
        reverse_cummin = np.minimum.accumulate(
            np.concatenate([self._values[:-1], lcp, self._top])[::-1]
        )[::-1]
        keep = np.flatnonzero(reverse_cummin[:-1] < reverse_cummin[1:])
        self._ranks, self._values = ranks[keep], np.concatenate(
            [reverse_cummin[keep], self._top]
        )
        self._passed += len(lcp)
        return minima


def _group_by_kind(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable-sort a batch by bucket. Return the sort order, the sorted bucket ids, and each bucket's start offset."""
    index_bits = len(buckets).bit_length()
    keys = buckets.astype(np.int64) << index_bits | np.arange(len(buckets))
    keys.sort()
    buckets = keys >> index_bits
    return keys & (1 << index_bits) - 1, buckets, run_start_mask(buckets).nonzero()[0]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, capped at ``max_lcp``."""
    max_lcp = np.minimum(max_lcp, len(text) - np.maximum(left, right))
    lcp = np.zeros(len(left), left.dtype)
    active = np.arange(len(left))
    start = 0
    while len(active):
        end = start + max(1, _SYMBOLS_PER_BATCH // len(active))
        offsets = np.arange(start, end)[:, None]
        is_equal = text.take(left[active] + offsets, mode="clip") == text.take(
            right[active] + offsets, mode="clip"
        )
        lcp[active] = n_matched = np.where(
            is_equal & (offsets < max_lcp[active]), end, offsets
        ).min(axis=0)
        active, start = active[n_matched == end], end
    return lcp
