"""Find the members of a cell that match a query set, using two levels of skipping.

Index-level: each token's posting list is split into blocks of equal set size, each sorted by token
position. Once an entry's position is too late to reach the required overlap, the rest of its block
is skipped.

Answer-level: the first member is the pivot, and its distances to nearby members are precomputed.
For a query very similar to the pivot, distances are derived from these by adjusting only for the
tokens in which the query and the pivot differ.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from tabloom.llm import arrays
from tabloom.llm.jaccard.sets import Threshold


class SetIndex:
    """A similarity index over a cell's members, with tokens ranked rarest first within the cell."""

    def __init__(self, members: Sequence[np.ndarray], threshold: Threshold) -> None:
        self.threshold = threshold
        self.sizes = np.array([len(member) for member in members])
        self.offsets, self.owners = arrays.counts_to_offsets(
            self.sizes
        ), arrays.counts_to_group_ids(self.sizes)
        self._shingles, inverse, counts = np.unique(
            np.concatenate(members), return_inverse=True, return_counts=True
        )
        self._ranks = np.argsort(np.argsort(counts, kind="stable"))
        self.tokens = np.sort(self.owners << 32 | self._ranks[inverse]) & 0xFFFFFFFF
        self._pivot = _PivotCandidates(self)

    def partners(self, shingles: np.ndarray, among: int) -> np.ndarray:
        """Return the indices of the members that match `shingles`, out of the first `among`."""
        tokens = np.sort(self._ranks[arrays.lookup_sorted(self._shingles, shingles)[1]])
        size = len(shingles)
        candidates, overlaps = self._pivot.derive(tokens, size) or self._probe(
            tokens, size, among
        )
        is_match = overlaps >= self.threshold.least_overlap(
            size, self.sizes[candidates]
        )
        return candidates[is_match & (candidates < among)]

    def marks(self, tokens: np.ndarray) -> np.ndarray:
        """Return a boolean mask over the cell's vocabulary that is True for the given tokens."""
        mask = np.zeros(len(self._shingles), bool)
        mask[tokens] = True
        return mask

    @cached_property
    def _blocks(self) -> "_BlockLists":
        return _BlockLists(self)

    def _probe(
        self, tokens: np.ndarray, size: int, among: int
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = self._blocks.candidates(tokens, size)
        candidates = candidates[candidates < among]
        sizes = self.sizes[candidates]
        is_shared = self.marks(tokens)[
            self.tokens[arrays.concat_ranges(self.offsets[candidates], sizes)]
        ]
        return candidates, arrays.group_sums(is_shared, arrays.counts_to_offsets(sizes))


class _BlockLists:
    """An inverted index of the members' prefixes, sorted by token, set size and position."""

    def __init__(self, index: SetIndex) -> None:
        self._threshold = index.threshold
        sizes = index.sizes[index.owners]
        positions = arrays.concat_ranges(0, index.sizes)
        prefix_entries = np.flatnonzero(
            positions < index.threshold.prefix_length(sizes)
        )
        keys = index.tokens[prefix_entries] << 32 | sizes[prefix_entries]
        self._block_keys, blocks = np.unique(keys, return_inverse=True)
        entry_keys = blocks << 32 | positions[prefix_entries]
        order = np.argsort(entry_keys)
        self._entry_keys = entry_keys[order]
        self._members = index.owners[prefix_entries[order]]

    def candidates(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Return the members that may match a query, whose out-of-vocabulary tokens sort first."""
        threshold = self._threshold
        positions = np.arange(size - len(tokens), threshold.prefix_length(size))
        token_keys = tokens[: len(positions)] << 32
        max_sizes = np.minimum(threshold.largest_partner(size, positions), 0xFFFFFFFF)
        starts = np.searchsorted(
            self._block_keys, token_keys | threshold.smallest_partner(size)
        )
        stops = np.searchsorted(self._block_keys, token_keys | max_sizes, "right")
        blocks = arrays.concat_ranges(starts, stops - starts)

        sizes = self._block_keys[blocks] & 0xFFFFFFFF
        max_positions = sizes - threshold.least_overlap(size, sizes)
        starts = np.searchsorted(self._entry_keys, blocks << 32)
        stops = np.searchsorted(self._entry_keys, blocks << 32 | max_positions, "right")
        return np.flatnonzero(
            np.bincount(self._members[arrays.concat_ranges(starts, stops - starts)])
        )


class _PivotCandidates:
    """Precomputed candidates for queries within `_radius` of the pivot.

    Stores the tokens in which each candidate differs from the pivot. The distance between two sets
    is the size of their symmetric difference.
    """

    def __init__(self, index: SetIndex) -> None:
        threshold = index.threshold
        size = int(index.sizes[0])
        self._tokens = index.tokens[:size]
        self._is_in_pivot = index.marks(self._tokens)
        self._radius = min(threshold.reach(size), size // 4)
        is_shared = self._is_in_pivot[index.tokens]
        distances = size + index.sizes - 2 * arrays.group_sums(is_shared, index.offsets)
        self._members = np.flatnonzero(
            (distances <= self._radius + threshold.reach(size + self._radius))
            & (index.sizes >= threshold.smallest_partner(size - self._radius))
        )
        self._sizes, self._distances = (
            index.sizes[self._members],
            distances[self._members],
        )
        sets = (
            index.tokens[index.offsets[m] : index.offsets[m + 1]] for m in self._members
        )
        differences = np.concatenate([self._difference(tokens) for tokens in sets])
        order = np.argsort(differences)
        self._differences = differences[order]
        self._differing = arrays.counts_to_group_ids(self._distances)[order]

    def derive(
        self, tokens: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return a query's candidates and overlaps, or None if it is too far from the pivot."""
        distance = (
            size + len(self._tokens) - 2 * np.count_nonzero(self._is_in_pivot[tokens])
        )
        if distance > self._radius:
            return None
        difference = self._difference(tokens)
        starts = np.searchsorted(self._differences, difference)
        counts = np.searchsorted(self._differences, difference, "right") - starts
        candidate_ids = self._differing[arrays.concat_ranges(starts, counts)]
        n_shared_differences = np.bincount(candidate_ids, minlength=len(self._members))
        distances = self._distances + distance - 2 * n_shared_differences
        return self._members, (size + self._sizes - distances) // 2

    def _difference(self, tokens: np.ndarray) -> np.ndarray:
        is_shared = self._is_in_pivot[tokens]
        missing = np.delete(
            self._tokens, np.searchsorted(self._tokens, tokens[is_shared])
        )
        return np.concatenate((tokens[~is_shared], missing))
