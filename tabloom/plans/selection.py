"""Exact order statistics over cached blocks, with multiple searches sharing each pass."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

from tabloom.plans.blocks import Block, CachedBlocks

NUM_BUCKETS = 64

ValueExtractor = Callable[[Block], np.ndarray]


def select_ranks(
    blocks: CachedBlocks, searches: Sequence[tuple[ValueExtractor, int]]
) -> np.ndarray:
    """Return the value at the 1-based rank for each (extractor, rank) pair. Values must be finite.

    Each pass builds a histogram of the candidate values and narrows the search to the min and max
    of the bucket containing the rank. No shuffle is needed, ties end a search early, and the
    number of passes is logarithmic in the number of distinct values.
    """
    ranks = np.array([rank for _, rank in searches], np.int64)
    lows = np.full(len(ranks), -np.inf)
    highs = np.full(len(ranks), np.inf)
    while len(pending := np.flatnonzero(lows < highs)):
        ranges = [(searches[i][0], lows[i], highs[i]) for i in pending]
        counts, mins, maxes = blocks.total(partial(_buckets, ranges), _merge)
        cum_counts = counts.cumsum(axis=1)
        if ((ranks[pending] < 1) | (ranks[pending] > cum_counts[:, -1])).any():
            raise ValueError("a rank lies outside the values")
        bucket_index = np.arange(len(ranges)), (cum_counts < ranks[pending, None]).sum(
            axis=1
        )
        ranks[pending] -= (cum_counts - counts)[bucket_index]
        lows[pending], highs[pending] = mins[bucket_index], maxes[bucket_index]
    return lows


def _buckets(
    ranges: list[tuple[ValueExtractor, float, float]], block: Block
) -> list[np.ndarray]:
    """Return the count, min and max for each search and bucket."""
    shape = (len(ranges), NUM_BUCKETS)
    fractions = np.linspace(0, 1, NUM_BUCKETS)
    counts = np.zeros(shape, int)
    mins = np.full(shape, np.inf)
    maxes = np.full(shape, -np.inf)
    for i, (extract_values, low, high) in enumerate(ranges):
        values = extract_values(block)
        if np.isinf(low):
            counts[i, 0] = len(values)
            mins[i, 0], maxes[i, 0] = values.min(initial=high), values.max(initial=low)
            continue
        values = np.sort(values[(values >= low) & (values <= high)])
        upper_bounds = np.maximum.accumulate(low * (1 - fractions) + high * fractions)
        ends = np.searchsorted(values, upper_bounds, "right")
        counts[i] = np.diff(ends, prepend=0)
        non_empty = np.flatnonzero(counts[i])
        mins[i, non_empty] = values[(ends - counts[i])[non_empty]]
        maxes[i, non_empty] = values[ends[non_empty] - 1]
    return [counts, mins, maxes]


def _merge(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    return [
        left[0] + right[0],
        np.minimum(left[1], right[1]),
        np.maximum(left[2], right[2]),
    ]
