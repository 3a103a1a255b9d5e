"""A committee of smoothed model trees with nearest-neighbour correction (Quinlan, 1993)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.functions.vectors import assemble_vector
from tabloom.models.moments import Moments
from tabloom.models.trees.model_tree import ModelTree
from tabloom.models.trees.training import MAX_BINS, TrainingSet
from tabloom.operators.neighbors import nearest_neighbors
from tabloom.plans.blocks import Block, with_computed_columns
from tabloom.plans.materialize import join_skewed, stage

SMOOTHING = 15.0
# Added to each distance, so that an exact match doesn't outweigh all other neighbours.
DISTANCE_OFFSET = 0.5


@dataclass(frozen=True)
class Committee:
    """An ensemble of model trees whose predictions are averaged."""

    members: list[ModelTree]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        target: str,
        members: int = 5,
        max_depth: int = 4,
        smoothing: float = SMOOTHING,
        max_bins: int = MAX_BINS,
    ) -> Self:
        """Fit the members sequentially, each compensating for the previous member's errors.

        The first member is fitted to the target, and each later one to twice the target minus the
        previous member's prediction. The predictors must be finite numbers. They are encoded and
        cached once, and only the targets change.
        """
        if members < 1:
            raise ValueError("a committee needs at least one member")
        options = {"max_bins": max_bins, "keep_values": True}
        trees = []
        with TrainingSet(df, key, predictors, as_column(target), **options) as training:
            while len(trees) < members:
                if trees:
                    training.blocks.update(_with_adjusted_target, trees[-1])
                trees.append(ModelTree.grow(training, max_depth, smoothing))
        return cls(trees)

    def with_predictions(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns plus the committee's predictions.

        `members` and `leaf_ids` hold each member's prediction and leaf, and `committee` holds the
        mean prediction.
        """

        def predict(block: Block) -> list[np.ndarray]:
            member_outputs = [
                member.predict(block["values"]) for member in self.members
            ]
            leaves, predictions = map(np.column_stack, zip(*member_outputs))
            return [predictions, leaves, predictions.mean(axis=1)]

        inputs = {"values": self.members[0].tree.coding.questions.values()}
        schema = "members array<double>, leaf_ids array<bigint>, committee double"
        return with_computed_columns(df, inputs, predict, schema, keep)

    def rule_table(self, spark: SparkSession) -> DataFrame:
        """Return the rules of each `member` (1-based) with conditions and smoothed coefficients."""
        rule_dfs = [
            member.rule_table(spark).select(F.lit(member_id).alias("member"), "*")
            for member_id, member in enumerate(self.members, start=1)
        ]
        return reduce(DataFrame.union, rule_dfs)


def compute_neighbor_corrections(
    query_df: DataFrame,
    train_df: DataFrame,
    key: str,
    predictors: Sequence[str],
    residual: str,
    k: int,
) -> DataFrame:
    """Return a `correction` per query `key`: the mean `residual` of its k nearest training rows.

    The mean is weighted by inverse distance. The search is exact and uses Manhattan distance, with
    each predictor scaled by its standard deviation in `train_df`. Constant predictors are ignored,
    and ties are broken by the lower key.
    """
    std_devs = Moments.of_table(
        train_df, assemble_vector(predictors), len(predictors)
    ).deviation()
    scales = zip(predictors, std_devs.tolist())
    scaled_cols = [as_column(name) / scale for name, scale in scales if scale > 0]
    point_cols = [
        as_column(key).alias("id"),
        F.array(*scaled_cols or [F.lit(0.0)]).alias("vector"),
    ]
    pairs_df = stage(
        nearest_neighbors(
            query_df.select(point_cols), train_df.select(point_cols), k, manhattan=True
        )
    )
    residuals_df = train_df.select(
        as_column(key).alias("neighbor_id"), as_column(residual).alias("gap")
    )
    neighbor_stats_df = (
        pairs_df.groupBy("neighbor_id").count().join(residuals_df, "neighbor_id")
    )
    weight = 1 / (F.col("distance") + DISTANCE_OFFSET)
    return (
        join_skewed(pairs_df, neighbor_stats_df, "neighbor_id", rows="count")
        .groupBy(F.col("id").alias(key))
        .agg((F.sum(weight * F.col("gap")) / F.sum(weight)).alias("correction"))
    )


def _with_adjusted_target(block: Block, previous: ModelTree) -> Block:
    y_true = block.get("truth", block["target"])
    return block | {
        "truth": y_true,
        "target": 2 * y_true - previous.predict(block["values"])[1],
    }
