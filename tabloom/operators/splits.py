"""Train/test splits with exact sizes, and cross-validation folds.

Assignments depend only on each row's unique key and a seed, so they are reproducible on any
cluster and for any row order. A split only computes the boundary keys between subsets; the table
itself is neither sorted nor shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column, null_safe_join_key
from tabloom.functions.randomness import random_sort_key, random_uniform
from tabloom.plans.materialize import join_group_stats, broadcast_if_small
from tabloom.plans.ordering import values_at_ranks, number_rows

Share = float | Fraction

TRAIN = "train"
TEST = "test"
# Each stratum is counted in 2^14 buckets of the random sort key; only the cutoff bucket is sorted.
STRATUM_BUCKET_BITS = 14


def train_test_shares(train_share: Share) -> dict[str, Fraction]:
    """Return the train and test shares as exact fractions."""
    share = Fraction(str(train_share))
    return {TRAIN: share, TEST: 1 - share}


def training(df: DataFrame) -> DataFrame:
    """Return the training rows of a split DataFrame."""
    return df.filter(F.col("subset") == TRAIN)


def held_out(df: DataFrame) -> DataFrame:
    """Return the test rows of a split DataFrame."""
    return df.filter(F.col("subset") == TEST)


def ordered_split(
    df: DataFrame, order_col: ColumnOrName, shares: Mapping[str, Share]
) -> DataFrame:
    """Add `subset` by ranges of a unique integer, ending at rank floor(n x cumulative share)."""
    bounds = _cumulative_shares(shares)
    cutoffs = values_at_ranks(
        df, order_col, lambda n_rows: [math.floor(n_rows * bound) for bound in bounds]
    )
    return df.withColumn(
        "subset",
        _first_matching_label(
            [as_column(order_col) <= cutoff for cutoff in cutoffs], shares
        ),
    )


def random_split(
    df: DataFrame, key: str, shares: Mapping[str, Share], seed: int
) -> DataFrame:
    """Add a randomly assigned `subset`, with the same exact sizes as `ordered_split`."""
    return ordered_split(df, random_sort_key(key, seed, "split"), shares)


def weighted_split(
    df: DataFrame, key: str, weights: Mapping[str, Share], seed: int
) -> DataFrame:
    """Add `subset` by sampling each row independently. Needs no scan, but sizes are approximate."""
    draw = random_uniform(key, seed, "split")
    bounds = _cumulative_shares(weights)
    return df.withColumn(
        "subset",
        _first_matching_label([draw < float(bound) for bound in bounds], weights),
    )


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    train_share: float,
    seed: int,
    rounding: Callable[[Column], Column] = F.ceil,
) -> DataFrame:
    """Add `subset`, assigning `train_share` of each stratum, after `rounding`, to training."""
    share = F.lit(Decimal(str(train_share)))
    flagged_df = flag_stratified_sample(
        df, key, strata, lambda size: rounding(size * share), seed, "subset"
    )
    return flagged_df.withColumn(
        "subset", F.when(F.col("subset"), TRAIN).otherwise(TEST)
    )


def flag_stratified_sample(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    sample_size: Callable[[Column], Column],
    seed: int,
    output_col: str,
) -> DataFrame:
    """Add a flag that is true for exactly `sample_size(stratum_size)` random rows per stratum."""
    sort_key = random_sort_key(key, seed, "stratum")
    bucket = F.shiftright(sort_key, 64 - STRATUM_BUCKET_BITS)
    bucketed_df = df.select(
        null_safe_join_key(strata).alias("stratum"),
        sort_key.alias("draw"),
        bucket.alias("bucket"),
    )
    stratum_window = Window.partitionBy("stratum")
    rows_before = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count")
    cutoff_buckets_df = (
        bucketed_df.groupBy("stratum", "bucket")
        .count()
        .withColumn(
            "needed", sample_size(F.sum("count").over(stratum_window)) - rows_before
        )
        .filter(F.col("needed").between(1, F.col("count")))
    )
    cutoffs_df = (
        bucketed_df.join(broadcast_if_small(cutoff_buckets_df), ["stratum", "bucket"])
        .withColumn("place", F.row_number().over(stratum_window.orderBy("draw")))
        .filter(F.col("place") == F.col("needed"))
        .select(
            *[F.col("stratum")[s].alias(s) for s in strata],
            F.col("draw").alias("_last_draw")
        )
    )
    is_sampled = F.coalesce(sort_key <= F.col("_last_draw"), F.lit(False))
    return (
        join_group_stats(df, cutoffs_df, strata)
        .withColumn(output_col, is_sampled)
        .drop("_last_draw")
    )


def assign_folds(
    df: DataFrame, key: str, n_folds: int, seed: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `fold`, with fold sizes differing by at most 1 overall and in each stratum.

    Rows are ordered randomly within each stratum and assigned to folds round-robin.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    numbered_df, _ = number_rows(
        df, [*strata, random_sort_key(key, seed, "folds"), key], "fold"
    )
    return numbered_df.withColumn(
        "fold", ((F.col("fold") - 1) % n_folds + 1).cast("int")
    )


def _cumulative_shares(shares: Mapping[str, Share]) -> list[Fraction]:
    """Return the upper bound of each subset except the last, as an exact fraction of the total."""
    exact_shares = [Fraction(str(share)) for share in shares.values()]
    if min(exact_shares) < 0 or sum(exact_shares) == 0:
        raise ValueError("shares must not be negative, and one must be positive")
    return [bound / sum(exact_shares) for bound in accumulate(exact_shares[:-1])]


def _first_matching_label(
    conditions: Sequence[Column], names: Mapping[str, Share]
) -> Column:
    *labels, default_label = names
    branches = [
        F.when(condition, label)
        for condition, label in zip(conditions, labels, strict=True)
    ]
    return F.coalesce(*branches, F.lit(default_label))
