"""Balance class sizes by undersampling, oversampling or SMOTE."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.randomness import random_index, random_sort_key, random_uniform
from tabloom.functions.vectors import interpolate, assemble_vector
from tabloom.operators.neighbors import nearest_others
from tabloom.operators.scaling import RANGE, Scaler
from tabloom.operators.splits import flag_stratified_sample
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.materialize import collect_bounded
from tabloom.plans.ordering import number_rows

MAX_CLASSES = 256


class _ClassRange(NamedTuple):
    """A class's contiguous range of row numbers and its shortfall relative to the largest class."""

    label: Any
    first: int
    size: int
    shortfall: int

    def members(self, numbered: DataFrame) -> DataFrame:
        return numbered.filter(
            F.col("_row_no").between(self.first, self.first + self.size - 1)
        )


def undersample(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Add a `kept` flag marking a random sample of each class, sized to the smallest class."""
    min_class_size = df.groupBy(label).count().agg(F.min("count")).first()[0] or 0
    return flag_stratified_sample(
        df, key, [label], lambda _: F.lit(min_class_size), seed, "kept"
    )


def oversample(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Append rows sampled with replacement until each class is as large as the largest.

    Samples are generated by joining a distributed range to row numbers, so a tiny class can be
    replicated billions of times without a single task producing all the copies.
    """
    numbered, class_ranges = _number_rows_by_class(df, key, label, seed)

    def resample_class(group: _ClassRange) -> DataFrame:
        row_number = group.first + random_index(
            "id", group.size, seed, f"repeat/{group.label}"
        )
        sampled_row_numbers = df.sparkSession.range(group.shortfall).select(
            row_number.alias("_row_no")
        )
        return sampled_row_numbers.join(group.members(numbered), "_row_no")

    resampled_dfs = [resample_class(group) for group in class_ranges if group.shortfall]
    return reduce(DataFrame.unionByName, resampled_dfs, numbered).drop("_row_no")


def smote(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    seed: int,
    neighbors: int = 5,
) -> DataFrame:
    """Append synthetic rows until each class with at least two rows is as large as the largest.

    Each synthetic row is interpolated by a random `fraction` from a base row to `neighbor_id`, one
    of its nearest same-class neighbours on min-max scaled features (Chawla et al., 2002). Base rows
    are chosen round-robin within a class. The `features` column is an array in the original units.
    """
    numbered, class_ranges = _number_rows_by_class(
        df.select(key, label, *features), key, label, seed
    )
    numbered = numbered.withColumn("features", assemble_vector(features))
    knn_columns = [
        F.col(key).alias("id"),
        Scaler.fit(numbered, features).vector(RANGE).alias("vector"),
    ]

    def synthesize_rows(group: _ClassRange) -> DataFrame:
        class_rows = group.members(numbered)
        k = min(neighbors, group.size - 1)
        nearest_neighbors = nearest_others(class_rows.select(*knn_columns), k)
        neighbor_rank = random_index("id", k, seed, f"towards/{group.label}") + 1
        sampling_plan = df.sparkSession.range(group.shortfall).select(
            (group.first + F.col("id") % group.size).alias("_row_no"),
            neighbor_rank.alias("neighbor_rank"),
            random_uniform("id", seed, f"fraction/{group.label}").alias("fraction"),
        )
        neighbor_features = class_rows.select(
            F.col(key).alias("neighbor_id"), F.col("features").alias("target")
        )
        return (
            sampling_plan.join(class_rows, "_row_no")
            .join(
                nearest_neighbors.withColumnRenamed("id", key), [key, "neighbor_rank"]
            )
            .join(neighbor_features, "neighbor_id")
            .select(
                label,
                key,
                "neighbor_id",
                "fraction",
                interpolate("features", "target", "fraction"),
            )
        )

    original_rows = numbered.select(
        label,
        key,
        F.lit(None).cast("bigint").alias("neighbor_id"),
        F.lit(None).cast("double").alias("fraction"),
        "features",
    )
    tasks = [
        partial(synthesize_rows, group)
        for group in class_ranges
        if group.shortfall and group.size > 1
    ]
    return reduce(
        DataFrame.union, run_concurrently(df.sparkSession, tasks), original_rows
    )


def _number_rows_by_class(
    df: DataFrame, key: str, label: str, seed: int
) -> tuple[DataFrame, list[_ClassRange]]:
    class_sizes = collect_bounded(
        df.groupBy(label).count().orderBy(label), MAX_CLASSES, "classes"
    )
    numbered, _ = number_rows(
        df, [label, random_sort_key(key, seed, "balance"), key], "_row_no"
    )
    max_size = max((size for _, size in class_sizes), default=0)
    starts = accumulate((size for _, size in class_sizes), initial=1)
    return numbered, [
        _ClassRange(name, start, size, max_size - size)
        for (name, size), start in zip(class_sizes, starts)
    ]
