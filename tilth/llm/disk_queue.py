"""Disk-backed arrays and a priority queue for use within a task."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt

from tilth.llm.arrays import sizes_to_offsets

_BLOCKS_IN_MEMORY = 8


@dataclass(frozen=True)
class ScratchSpace:
    """Scratch space for a task that processes ``block`` items at a time and memory-maps large arrays in ``folder``.

    The files are anonymous, so they are removed when their arrays are freed or the executor is lost. Without a folder,
    everything stays in memory.
    """

    folder: str | None
    block: int

    def zeros(self, length: int, dtype: npt.DTypeLike) -> np.ndarray:
        if self.folder is None or length <= _BLOCKS_IN_MEMORY * self.block:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class DiskQueue:
    """A monotone priority queue of ``(priority, suffix, common prefix)`` tuples, with priorities 0 to ``length - 1``.

    Only the page with the lowest priorities and one insertion buffer are kept in memory. A full buffer is flushed to
    the later pages on disk, and each page is loaded in full when the head of the queue reaches it.
    """

    def __init__(self, scratch: ScratchSpace, length: int, dtype: npt.DTypeLike):
        self._length = length
        self._page_size = min(scratch.block, length)
        self._disk = scratch.zeros(3 * (length - self._page_size), dtype).reshape(3, -1)
        self._on_disk = [0] * -(-length // self._page_size)
        self._buffer: list[np.ndarray] = []
        self._buffered = self._front = self._page_start = 0
        self._suffixes, self._common = np.empty((2, self._page_size), dtype)
        self._present = np.zeros(self._page_size + 1, bool)

    def __bool__(self) -> bool:
        return self._front < self._length

    def push(
        self, priorities: np.ndarray, suffixes: np.ndarray, common_prefixes: np.ndarray
    ) -> None:
        """Insert entries. No priority may precede the current head of the queue."""
        entries = np.array([priorities, suffixes, common_prefixes], self._disk.dtype)
        in_later_page = priorities >= self._page_start + self._page_size
        self._load(entries.compress(~in_later_page, axis=1))
        self._buffer.append(entries.compress(in_later_page, axis=1))
        self._buffered += self._buffer[-1].shape[1]
        if self._buffered >= self._page_size:
            self._flush()

    def pop(self, max_items: int) -> tuple[np.ndarray, np.ndarray]:
        """Pop up to ``max_items`` suffixes and common prefixes in order, stopping at the first missing priority."""
        if self._front == self._page_start + self._page_size:
            self._turn_page()
        start = self._front - self._page_start
        count = min(max_items, int(self._present[start:].argmin()))
        if count == 0:
            raise LookupError(f"Priority {self._front} has not been pushed")
        self._front += count
        return (
            self._suffixes[start : start + count].copy(),
            self._common[start : start + count].copy(),
        )

    def _load(self, entries: np.ndarray) -> None:
        offsets = np.subtract(entries[0], self._page_start, dtype=np.intp)
        self._suffixes[offsets], self._common[offsets], self._present[offsets] = (
            entries[1],
            entries[2],
            True,
        )

    def _flush(self) -> None:
        entries = np.concatenate([self._disk[:, :0], *self._buffer], axis=1)
        self._buffer, self._buffered = [], 0
        pages = (entries[0] // self._page_size).astype(
            np.min_scalar_type(len(self._on_disk))
        )
        entries = entries.take(np.argsort(pages, kind="stable"), axis=1)
        counts = np.bincount(pages)
        bounds = sizes_to_offsets(counts)
        for page in np.flatnonzero(counts):
            write_offset = (page - 1) * self._page_size + self._on_disk[page]
            self._disk[:, write_offset : write_offset + counts[page]] = entries[
                :, bounds[page] : bounds[page + 1]
            ]
            self._on_disk[page] += counts[page]

    def _turn_page(self) -> None:
        self._flush()
        page_slice = slice(
            self._page_start,
            self._page_start + self._on_disk[self._front // self._page_size],
        )
        self._page_start = self._front
        self._present[:] = False
        self._load(self._disk[:, page_slice])
