"""Deterministic pseudo-random values derived by hashing a row's key.

Spark's `rand` depends on partitioning and row order, so a retried task can produce different
values. Hashing the key gives each row the same value on any cluster and on every rerun. `purpose`
salts the hash so that two uses of one seed, such as a split and its folds, are independent.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 123

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_QUANTILES = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype("u1")


def random_sort_key(key: ColumnOrName, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed 64-bit sort key. Distinct integer keys never collide."""
    return F.xxhash64(F.lit(f"{purpose}/{seed}"), as_column(key))


def random_uniform(key: ColumnOrName, seed: int, purpose: str) -> Column:
    """Return a uniform random double in [0, 1)."""
    return F.shiftrightunsigned(random_sort_key(key, seed, purpose), 11) / float(2**53)


def random_index(
    key: ColumnOrName, size: Column | int, seed: int, purpose: str
) -> Column:
    """Return a uniform random integer in [0, `size`)."""
    return F.pmod(random_sort_key(key, seed, purpose), F.lit(size))


def derive_random_bits(
    row_hashes: np.ndarray, stream_id: np.ndarray | int
) -> np.ndarray:
    """Derive 16 random bits per row and stream from `random_sort_key` hashes. Runs on executors."""
    step = np.atleast_1d(stream_id).astype(np.uint64) + np.uint64(1)
    # The constants are the increment and multipliers of the SplitMix64 generator.
    bits = row_hashes.view(np.uint64) + step * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits >> np.uint64(48)).astype(np.uint16)


def bootstrap_counts(row_hashes: np.ndarray, sample_id: np.ndarray | int) -> np.ndarray:
    """Return each row's Poisson(1) count in the given bootstrap sample. Runs on executors."""
    return _POISSON_QUANTILES[derive_random_bits(row_hashes, sample_id)]
