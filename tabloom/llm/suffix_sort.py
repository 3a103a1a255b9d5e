"""Merge sort for suffixes, using polynomial hashes for comparisons.

Precomputed prefix hashes allow two substrings to be compared in constant time. Binary search then
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
All merges at the same level are vectorized, so each comparison step is one array operation.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabloom.llm import arrays

CommonPrefixFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
PrecedesFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_COMPARISON_BATCH_BYTES = 2**21


class SuffixHashIndex:
    """Suffix index over a byte array, using prefix hashes with an odd `base`, modulo 2^64."""

    def __init__(
        self, data: np.ndarray, base: int = int(arrays.GOLDEN_RATIO_64)
    ) -> None:
        self._data = np.append(data, np.uint8(0))
        self._powers = np.full(len(self._data), base, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._prefixes = np.zeros(len(self._data), np.uint64)
        np.multiply(data, self._powers[:-1], out=self._prefixes[1:])
        np.cumsum(self._prefixes, out=self._prefixes)

    def sort(
        self, starts: np.ndarray, depths: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by group, then by their first `depths` bytes, then by start offset.

        Returns the sort order and a mask of the sorted entries that equal their predecessor.
        Adjacent entries are verified byte by byte. If a hash collision misplaced a suffix, the
        sort is retried with exact comparisons.
        """
        group_order = np.argsort(groups, kind="stable")
        is_group_start = arrays.mark_run_starts(groups[group_order])
        bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        non_first = np.flatnonzero(~is_group_start)
        for lcp_fn in (self.hashed_extension, self.plain_extension):
            compare = partial(self._compare, lcp_fn, starts, depths)
            order = merge_sort(
                group_order, bounds, lambda a, b, compare=compare: compare(a, b)[0]
            )
            is_ordered, is_equal = self._compare(
                self.plain_extension,
                starts,
                depths,
                order[non_first - 1],
                order[non_first],
            )
            if is_ordered.all():
                break
        equals_previous = np.zeros(len(order), bool)
        equals_previous[non_first] = is_equal
        return order, equals_previous

    def hashed_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP lengths of the suffixes at `a` and `b`, capped at `limits`.

        A hash collision can make a length too large.
        """
        prefixes, scale_a, scale_b = self._prefixes, self._powers[b], self._powers[a]
        start_diff = prefixes[a] * scale_a - prefixes[b] * scale_b
        end_diff = prefixes[a + limits] * scale_a - prefixes[b + limits] * scale_b
        mismatches = np.flatnonzero(end_diff != start_diff)
        a, b, scale_a, scale_b, start_diff, high = (
            values[mismatches]
            for values in (a, b, scale_a, scale_b, start_diff, limits)
        )
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=1) - 1).bit_length()):
            mid = (low + high) >> 1
            is_match = (
                prefixes[a + mid] * scale_a - prefixes[b + mid] * scale_b == start_diff
            )
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid)
        lcp_lengths = limits.copy()
        lcp_lengths[mismatches] = low
        return lcp_lengths

    def plain_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the exact LCP lengths of the suffixes at `a` and `b`, capped at `limits`."""
        width = int(limits.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self._data, (0, width)), width)
        lcp_lengths = np.empty_like(limits)
        batch_size = max(_COMPARISON_BATCH_BYTES // width, 1)
        for i in range(0, len(limits), batch_size):
            is_mismatch = (
                windows[a[i : i + batch_size]] != windows[b[i : i + batch_size]]
            )
            is_mismatch[:, -1] = True
            lcp_lengths[i : i + batch_size] = is_mismatch.argmax(axis=1)
        return np.minimum(lcp_lengths, limits)

    def _compare(
        self,
        lcp_fn: CommonPrefixFn,
        starts: np.ndarray,
        depths: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for whether `left` sorts before `right` and whether their bytes are equal."""
        a = starts[left]
        b = starts[right]
        depth_a = depths[left]
        depth_b = depths[right]
        limits = np.minimum(depth_a, depth_b)
        lcp_lengths = lcp_fn(a, b, limits)
        has_smaller_byte = self._data[a + lcp_lengths] < self._data[b + lcp_lengths]
        is_equal = (lcp_lengths == limits) & (depth_a == depth_b)
        is_less = np.where(lcp_lengths < limits, has_smaller_byte, depth_a < depth_b)
        return np.where(is_equal, a < b, is_less), is_equal


def merge_sort(
    items: np.ndarray, bounds: np.ndarray, precedes: PrecedesFn
) -> np.ndarray:
    """Sort each segment of `items` between consecutive `bounds` with a bottom-up merge sort."""
    items, width = items.copy(), 1
    starts, stops = bounds[:-1], bounds[1:]
    while (is_unsorted := stops - starts > width).any():
        starts = starts[is_unsorted]
        stops = stops[is_unsorted]
        merge_counts = (stops - starts + width - 1) // (2 * width)
        mids = (
            np.repeat(starts, merge_counts)
            + (2 * arrays.concat_ranges(0, merge_counts) + 1) * width
        )
        ends = np.minimum(mids + width, np.repeat(stops, merge_counts))
        needs_merge = precedes(items[mids], items[mids - 1])
        if width == 1:
            to_swap = mids[needs_merge]
            items[to_swap - 1], items[to_swap] = items[to_swap], items[to_swap - 1]
        elif needs_merge.any():
            _merge(items, mids[needs_merge], ends[needs_merge], width, precedes)
        width *= 2
    return items


def _merge(
    items: np.ndarray,
    mids: np.ndarray,
    ends: np.ndarray,
    width: int,
    precedes: PrecedesFn,
) -> None:
    """Merge each pair of sorted runs `[mid - width, mid)` and `[mid, end)` in place."""
    right_sizes = ends - mids
    right = arrays.concat_ranges(mids, right_sizes)
    left_starts = np.repeat(mids - width, right_sizes)
    low = left_starts.copy()
    high = left_starts + width
    while len(active := np.flatnonzero(low < high)):
        probe = (low[active] + high[active]) >> 1
        is_before = precedes(items[probe], items[right[active]])
        low[active[is_before]], high[active[~is_before]] = (
            probe[is_before] + 1,
            probe[~is_before],
        )
    # The running maximum is a no-op unless a hash collision made the comparisons inconsistent.
    targets = np.maximum.accumulate(low) + right - left_starts - width
    is_free = np.zeros(len(items), bool)
    is_free[arrays.concat_ranges(mids - width, right_sizes + width)] = True
    is_free[targets] = False
    left = arrays.concat_ranges(mids - width, np.full(len(mids), width))
    items[targets], items[is_free] = items[right], items[left]
