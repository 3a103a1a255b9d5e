"""k-nearest neighbors (k-NN) classification."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.operators.neighbors import nearest_neighbors


def find_labelled_neighbors(
    query_df: DataFrame,
    train_df: DataFrame,
    key: str,
    vector: Column,
    is_positive: Column,
    k: int,
) -> DataFrame:
    """Return the `neighbor_rank` and `positive` label of each query row's k nearest training rows.

    Group the result by `key` and aggregate with the functions below. One search can be reused for
    any smaller k.
    """
    point_dfs = [
        df.select(F.col(key).alias("id"), vector.alias("vector"))
        for df in (query_df, train_df)
    ]
    labels_df = train_df.select(
        F.col(key).alias("neighbor_id"), is_positive.alias("positive")
    )
    neighbors_df = nearest_neighbors(*point_dfs, k).join(labels_df, "neighbor_id")
    return neighbors_df.select(F.col("id").alias(key), "neighbor_rank", "positive")


def count_positive_votes(k: int) -> Column:
    """Return an aggregate expression counting the positives among the k nearest neighbors."""
    return F.count_if(F.col("positive") & (F.col("neighbor_rank") <= k)).cast("int")


def positive_share(weights: Sequence[float]) -> Column:
    """Return an aggregate expression for the positive vote share, weighted by neighbor rank."""
    weight = F.try_element_at(
        collection_literal(list(weights), "array<double>"), "neighbor_rank"
    )
    return F.sum(weight * F.col("positive").cast("int")) / F.sum(weight)


def optimal_neighbor_weights(k: int, dimensions: int) -> list[float]:
    """Return the weights from Samworth's "Optimal weighted nearest neighbour classifiers" (2012)."""
    increments = np.diff(np.arange(k + 1) ** (1 + 2 / dimensions))
    return (
        (1 + dimensions / 2 * (1 - increments / k ** (2 / dimensions))) / k
    ).tolist()
