"""Multi-probe LSH: hash tables of Gaussian (2-stable) projections and their probing sequences."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tabloom.llm import arrays


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantise `lines` random projections into slots of size `width`.

    A bucket is a combination of one slot per projection.
    """

    dimensions: int
    width: float
    tables: int
    lines: int
    seed: int = 0

    @cached_property
    def _draws(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.lines)
        directions = rng.standard_normal((self.dimensions, self.tables * self.lines))
        return (
            directions / self.width,
            rng.random(shape),
            rng.integers(2**63, size=shape),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in each table. Bucket ids are distinct across tables."""
        return self._bucket_of(self._project(points))

    def probes(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` buckets to probe for each point and table, most promising first.

        The closer a point is to a slot boundary, the more likely a neighbour lies across it.
        """
        projected = self._project(points)
        multipliers = self._draws[2]
        slot_offsets = projected - np.floor(projected)
        boundary_order = np.argsort(
            np.concatenate((slot_offsets, 1 - slot_offsets), axis=2), axis=2
        )
        deltas = np.concatenate((-multipliers, multipliers), axis=1)[None]
        deltas = np.moveaxis(np.take_along_axis(deltas, boundary_order, axis=2), 2, 0)
        base_buckets = self._bucket_of(projected)
        perturbations = generate_perturbations(self.lines, count)
        return np.stack(
            [
                sum((deltas[b] for b in boundaries), base_buckets)
                for boundaries in perturbations
            ],
            axis=2,
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        directions, shifts, _ = self._draws
        return (points @ directions).reshape(len(points), *shifts.shape) + shifts

    def _bucket_of(self, projected: np.ndarray) -> np.ndarray:
        multipliers = self._draws[2]
        slots = np.floor(projected).astype(np.int64)
        return (slots * multipliers).sum(axis=2) + np.arange(self.tables)


def generate_perturbations(lines: int, count: int) -> list[tuple[int, ...]]:
    """Return the first `count` perturbation sets, ordered by expected squared distance.

    Each set lists the slot boundaries to cross. Boundaries are indexed by distance from the point,
    nearest first, so b and 2 * lines - 1 - b are the two sides of the same slot.
    """
    n_boundaries = 2 * lines
    ranks = np.arange(1, lines + 1)
    near_costs = ranks * (ranks + 1) / (4 * (lines + 1) * (lines + 2))
    costs = np.concatenate(
        (near_costs, (1 - ranks / (lines + 1) + near_costs)[::-1])
    ).tolist()
    perturbations, heap = [()], [(costs[0], (0,))]
    while heap and len(perturbations) < count:
        cost, candidate = heapq.heappop(heap)
        last = candidate[-1]
        is_valid = n_boundaries - 1 - last not in candidate
        if is_valid:
            perturbations.append(candidate)
        if last + 1 < n_boundaries:
            expanded_cost = cost + costs[last + 1]
            heapq.heappush(
                heap, (expanded_cost - costs[last], (*candidate[:-1], last + 1))
            )
            if is_valid:
                heapq.heappush(heap, (expanded_cost, (*candidate, last + 1)))
    return perturbations


class BucketIndex:
    """Inverted index from bucket id to row indices, across all hash tables."""

    def __init__(self, buckets: np.ndarray) -> None:
        self._n_rows, n_tables = buckets.shape
        self._rows = np.argsort(buckets.ravel(), kind="stable") // n_tables
        self._buckets, self._counts = np.unique(buckets, return_counts=True)
        self._offsets = arrays.counts_to_offsets(self._counts)

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in any of the probed buckets."""
        _, matches = arrays.lookup_sorted(self._buckets, np.sort(probes, axis=None))
        is_candidate = np.zeros(self._n_rows, bool)
        is_candidate[
            self._rows[
                arrays.concat_ranges(self._offsets[matches], self._counts[matches])
            ]
        ] = True
        return np.flatnonzero(is_candidate)
