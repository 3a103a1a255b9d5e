"""Split texts into runs of consecutive windows that share a minimiser.

A window's minimiser is its leftmost n-gram with the smallest hash. Identical windows have the same
minimiser at the same offset, so partitioning runs by minimiser co-locates all duplicates of a
window, while adjacent windows in a run still share most of their bytes.
"""

from abc import ABC, abstractmethod
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabloom.llm.arrays import (
    to_arrow_strings,
    mark_run_starts,
    concat_slices,
    mix64,
    counts_to_offsets,
)
from tabloom.llm.texts import Texts

# Scan windows in blocks small enough to fit in the CPU cache.
_BLOCK_SIZE = 2**15


class Runs(NamedTuple):
    """Runs of `count` windows starting at unit `start`, with minimiser `key` at offset `lead`."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    lead: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Runs":
        return Runs(*(column[rows] for column in self))


class Windows(ABC):
    """Sliding windows of `size` units over a batch of texts, with units indexed across the batch.

    Subclasses define the unit and how duplicate windows are detected. Text i spans `lengths[i]`
    units starting at `firsts[i]`, and `data` holds their bytes. Earlier windows have lower indices.
    """

    GRAM: int
    data: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    def __init__(self, size: int) -> None:
        self.size = size
        self.gram = self.gram_size(size)

    @classmethod
    def gram_size(cls, size: int) -> int:
        return min(cls.GRAM, (size + 1) // 2)

    @classmethod
    def expansion(cls, size: int) -> float:
        """Return the expected total size of a text's runs relative to the text itself."""
        return 1 + 2 * (size - 1) / (size - cls.gram_size(size) + 2)

    @abstractmethod
    def gram_hashes(self, start: int, stop: int) -> np.ndarray:
        """Return the hashes of the n-grams contained in the unit range [start, stop)."""

    @abstractmethod
    def byte_offsets(self, units: np.ndarray) -> np.ndarray:
        """Return the byte offset of each unit in `data`."""

    @abstractmethod
    def later_copies(self, runs: Runs) -> np.ndarray:
        """Return a mask of runs that exactly duplicate an earlier run. May miss some duplicates."""

    @classmethod
    @abstractmethod
    def repeated_windows(
        cls, runs: pa.Table, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and offset of each window in the packed runs that also occurs earlier."""

    @classmethod
    @abstractmethod
    def locate(
        cls, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's unit count and the unit spans converted to spans of `texts.data`."""

    def byte_ranges(self, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and byte length of each run in `data`."""
        starts = self.byte_offsets(runs.start)
        return (
            starts,
            self.byte_offsets(runs.start + runs.count + self.size - 1) - starts,
        )

    def packed(self, runs: Runs) -> pa.Array:
        """Return an Arrow array with one string per run."""
        starts, lengths = self.byte_ranges(runs)
        return to_arrow_strings(
            concat_slices(self.data, starts, lengths), counts_to_offsets(lengths)
        )

    def rows_of(self, units: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, units, "right") - 1

    def runs(self) -> Runs:
        """Return runs that cover every window exactly once, in order."""
        has_window = self.lengths >= self.size
        text_starts = self.firsts[has_window]
        text_stops = text_starts + self.lengths[has_window] - self.size + 1
        if not len(text_starts):
            return Runs(
                text_starts, text_starts, text_starts.view(np.uint64), text_starts
            )
        total = int(text_stops[-1])
        blocks = [
            self._scan(i, min(i + _BLOCK_SIZE, total))
            for i in range(0, total, _BLOCK_SIZE)
        ]
        starts, minimisers, keys = map(np.concatenate, zip(*blocks))
        # A run is too short to span windows from two texts, so it can be clipped to a single text.
        text_idx = np.searchsorted(text_stops, starts, "right")
        stops = np.minimum(np.append(starts[1:], total), text_stops[text_idx])
        starts = np.maximum(starts, text_starts[text_idx])
        return Runs(starts, stops - starts, mix64(keys), minimisers - starts).take(
            stops > starts
        )

    def _scan(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = self.gram_hashes(start, stop + self.size - 1)
        # Store the position in the low bits so that ties resolve to the leftmost smallest hash.
        position_mask = np.uint64(2 ** (_BLOCK_SIZE + self.size).bit_length() - 1)
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered, width = 1, self.size - self.gram + 1
        while covered < width:
            shift = min(covered, width - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered += shift
        run_starts = np.flatnonzero(mark_run_starts(minima))
        positions = (minima[run_starts] & position_mask).view(np.int64)
        return start + run_starts, start + positions, hashes[positions]
