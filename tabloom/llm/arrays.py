"""Vectorised steps on ragged arrays and 64-bit hashes, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups starts, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The number of its group for each element of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of `counts` whole numbers from `starts`, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the rows of each of consecutive groups; zero for an empty group."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return sums


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row and each row that differs in any column from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs more than once."""
    order = np.argsort(keys)
    again = np.flatnonzero(~mark_run_starts(keys[order]))
    repeated = np.zeros(len(keys), bool)
    repeated[order[again]] = repeated[order[again - 1]] = True
    return repeated


def lookup_sorted(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks the keys that a sorted array holds, and gives the first place of each marked one."""
    places = np.searchsorted(known, keys)
    found = places < len(known)
    found[found] = known[places[found]] == keys[found]
    return found, places[found]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `limit` or hold a single element."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite each owner's spans that touch or overlap, and sort them. All values are below 2^31."""
    base = owners.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    starts = starts[opens]
    ends = ends[np.roll(opens, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Log-odds as chances."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def gram_hashes(hashes: np.ndarray, size: int, step: int = 1) -> np.ndarray:
    """A hash of each `size` hashes that lie `step` apart, for every start that has as many."""
    count = max(len(hashes) - (size - 1) * step, 0)
    grams = hashes[:count].copy()
    for shift in range(step, size * step, step):
        grams *= GOLDEN_RATIO_64
        grams += hashes[shift : shift + count]
    return mix64(grams)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number; zeros follow the last byte."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, key: int | None = None
) -> np.ndarray:
    """A 64-bit hash of each non-empty slice of bytes, taken eight bytes at a time.

    Slices can be written so that they collide, unless there is a `key` that their author lacks.
    """
    counts = (lengths + 7) >> 3
    skipped = concat_ranges(0, counts) << 3
    left = (np.repeat(lengths, counts) - skipped).view(np.uint64)
    values = sliding_uint64(data)[np.repeat(starts, counts) + skipped]
    values <<= (8 - np.minimum(left, 8)) << 3
    values = (
        values + left * GOLDEN_RATIO_64
        if key is None
        else mix64(values ^ mix64(left + np.uint64(key)))
    )
    return np.add.reduceat(mix64(values), counts_to_offsets(counts)[:-1])


def to_arrow_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between consecutive offsets as Arrow strings, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Copy slices one after the other, without building an index for each element."""
    return pa.LargeListViewArray.from_arrays(starts, lengths, data).flatten().to_numpy()


def to_arrow_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Consecutive groups of values as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
