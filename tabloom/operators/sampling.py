"""Exact-size random sampling, with and without replacement."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.randomness import random_index, random_sort_key
from tabloom.plans.ordering import values_at_ranks, number_rows


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows (all if fewer) without replacement, adding `sample_no` in draw order."""
    sort_key = random_sort_key(key, seed, "sample")
    (cutoff,) = values_at_ranks(df, sort_key, lambda n_rows: [min(size, n_rows)])
    return number_rows(df.filter(sort_key <= cutoff), [sort_key], "sample_no")[0]


def pilot_sample(
    df: DataFrame, key: str, n_rows: int, size: int, seed: int
) -> DataFrame:
    """Sample `size` of the `n_rows` rows, typically a few thousand, to initialise a model.

    A pre-filter keeps only slightly more than `size` rows, however many tasks scan the table.
    """
    sort_key = random_sort_key(key, seed, "pilot")
    fraction = (size + 8 * math.sqrt(size) + 32) / max(n_rows, 1)
    candidates = (
        df.filter(sort_key < int((fraction - 0.5) * 2**64)) if fraction < 1 else df
    )
    return candidates.orderBy(sort_key).limit(size)


def bootstrap(df: DataFrame, key: str, seed: int) -> tuple[DataFrame, int]:
    """Draw exactly n of the n rows with replacement. Return `df` with `times_drawn`, and n."""
    numbered, n = number_rows(df, [key], "_row_no")
    drawn_row_no = (random_index("id", max(n, 1), seed, "bootstrap") + 1).alias(
        "_row_no"
    )
    draws = (
        df.sparkSession.range(n)
        .groupBy(drawn_row_no)
        .agg(F.count("*").alias("times_drawn"))
    )
    return (
        numbered.join(draws, "_row_no", "left")
        .fillna(0, "times_drawn")
        .drop("_row_no"),
        n,
    )


def expected_left_out(n_rows: int) -> float:
    """Return the probability that a row is out-of-bag in a bootstrap sample: (1 - 1/n)^n."""
    return math.exp(n_rows * math.log1p(-1 / n_rows)) if n_rows > 1 else 0.0
