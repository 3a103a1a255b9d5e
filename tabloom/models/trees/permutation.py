"""Permutation importance (Breiman, 2001): the drop in a tree's accuracy when a feature is permuted.

Each tree is scored on its out-of-bag (OOB) rows. A feature that only helps to overfit the training
rows, such as an ID, therefore scores near 0 even though it greatly reduces impurity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.models.trees.forest import Forest
from tabloom.plans.blocks import Block, to_block
from tabloom.plans.materialize import create_small_df
from tabloom.plans.shipping import ship_package

# Values are permuted within random groups of about this many rows. This is as effective as
# permuting the whole column and needs only one Spark shuffle for all trees and features.
ROWS_PER_GROUP = 4096
GROUPS_PER_TASK = 32


@dataclass(frozen=True)
class PermutationImportance:
    """Accuracy `drops` with shape (features, trees), computed on a dataset of `n` rows."""

    features: list[str]
    n: int
    drops: np.ndarray

    @classmethod
    def measure(cls, forest: Forest, df: DataFrame, is_positive: Column) -> Self:
        """Compute permutation importance for a bootstrapped forest on its training data.

        Groups and permutations derive from the row keys and the forest's seed, so the result is the
        same for any row order and on any cluster. A tree with no out-of-bag rows has a drop of 0.
        """
        spark, n_rows = df.sparkSession, df.count()
        ship_package(spark)
        n_groups = max(math.ceil(n_rows / ROWS_PER_GROUP), 1)
        n_tasks = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_groups / GROUPS_PER_TASK)
        )
        columns = forest.coding.inputs(df) | {"positive": is_positive}
        grouped_df = df.select(
            *[column.alias(name) for name, column in columns.items()]
        )
        grouped_df = grouped_df.withColumn("group", F.pmod("draw", F.lit(n_groups)))
        features = [predictor.name for predictor in forest.coding.questions.predictors]

        def score_group(group: pa.Table) -> pa.Table:
            n_oob, losses = zip(
                *_score_permutations(forest, to_block(group.sort_by("draw")))
            )
            oob_counts = np.repeat(n_oob, len(features))
            losses = np.ravel(losses)
            return pa.table(
                {"cell": np.arange(len(losses)), "unseen": oob_counts, "lost": losses}
            )

        drops = np.zeros((len(forest.left_out_folds), len(features)))
        drops_df = (
            grouped_df.repartition(n_tasks, "group")
            .groupBy("group")
            .applyInArrow(score_group, "cell bigint, unseen bigint, lost bigint")
            .groupBy("cell")
            .agg(F.sum("lost") / F.greatest(F.sum("unseen"), F.lit(1)))
        )
        for cell, drop in drops_df.collect():
            drops.flat[cell] = drop
        return cls(features, n_rows, drops.T)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its per-tree drops, mean drop, z-score and rank."""
        means = self.drops.mean(axis=1)
        n_trees = self.drops.shape[1]
        has_variance = np.ptp(self.drops, axis=1) > 0
        stds = np.where(
            has_variance, self.drops.std(axis=1, ddof=min(n_trees - 1, 1)), np.nan
        )
        stats = zip(
            self.features, self.drops.tolist(), means, means * n_trees**0.5 / stds
        )
        ranked = sorted(stats, key=lambda row: (-row[2], row[0]))
        rows = [
            (name, self.n, *rest, rank)
            for rank, (name, *rest) in enumerate(ranked, start=1)
        ]
        schema = (
            "feature string, n bigint, tree_drops array<double>, importance double, "
            "z_score double, importance_rank int"
        )
        return create_small_df(spark, rows, schema)


def generate_permutations(
    seed: int, group: int, tree: int, features: int, rows: int
) -> np.ndarray:
    """Return one permutation of a group's out-of-bag rows per feature, for the given tree."""
    rng = np.random.default_rng([seed % 2**32, group, tree])
    return rng.permuted(np.tile(np.arange(rows), (features, 1)), axis=1)


def _score_permutations(
    forest: Forest, block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's OOB row count and its drop in correct predictions per permuted feature."""
    codes = forest.coding.questions.encode(block["values"])
    predictions = forest.mean > 0.5
    features = np.arange(len(codes))
    group = int(block["group"][0])
    for tree in range(len(forest.left_out_folds)):
        oob_rows = np.flatnonzero(forest.times_sampled(tree, block) == 0)
        perms = generate_permutations(
            forest.coding.seed, group, tree, len(features), len(oob_rows)
        )
        # Variant 0 is the unpermuted baseline, and variant f + 1 has feature f permuted.
        variants = np.repeat(codes[:, None, oob_rows], len(features) + 1, axis=1)
        variants[features, features + 1] = codes[features[:, None], oob_rows[perms]]
        flat = variants.reshape(len(features), -1)
        leaves = forest.descend(tree, flat, np.arange(flat.shape[1])).reshape(
            variants.shape[1:]
        )
        n_correct = (predictions[leaves] == block["positive"][oob_rows]).sum(axis=1)
        yield len(oob_rows), n_correct[0] - n_correct[1:]
