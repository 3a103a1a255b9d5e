"""Boruta all-relevant feature selection using shadow features (Kursa and Rudnicki, 2010)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tabloom.functions.columns import as_column
from tabloom.functions.distributions import coin_tail
from tabloom.models.trees.forest import Forest
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.training import MAX_BINS, TrainingSet
from tabloom.plans.blocks import Block
from tabloom.plans.materialize import create_small_df

TREES_PER_FOREST = 20
MAX_DEPTH = 5
MIN_LEAF_FRACTION = 0.005
# Rounds are independent, so their forests are trained in batches of increasing size.
INITIAL_BATCH_SIZE = 16


class FeatureDecision(NamedTuple):
    """A feature's decision and its statistics up to the round in which it was decided."""

    feature: str
    rounds: int
    hits: int
    mean_importance: float
    decision: str


@dataclass(frozen=True)
class RelevanceResult:
    """Feature importances with one row per round: real features first, then shadow features."""

    features: list[str]
    importances: np.ndarray
    significance: float

    def verdicts(self) -> list[FeatureDecision]:
        """Decide each feature with a Bonferroni-corrected binomial test (p = 0.5) on its hits.

        A hit is a round in which the feature is more important than every shadow feature.
        """
        real, shadow = np.hsplit(self.importances, 2)
        cumulative_hits = np.cumsum(real > shadow.max(axis=1, keepdims=True), axis=0)
        alpha = self.significance / len(self.features)
        decisions = []
        for feature, feature_hits, importances in zip(
            self.features, cumulative_hits.T.tolist(), real.T
        ):
            for rounds, hits in enumerate(feature_hits, start=1):
                successes = {"confirmed": hits, "rejected": rounds - hits}
                significant = [
                    name
                    for name, k in successes.items()
                    if coin_tail(k, rounds) < alpha
                ]
                if significant or rounds == len(feature_hits):
                    decision = significant[0] if significant else "tentative"
                    decisions.append(
                        FeatureDecision(
                            feature, rounds, hits, importances[:rounds].mean(), decision
                        )
                    )
                    break
        return decisions

    def verdict_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its decision: `confirmed`, `rejected` or `tentative`."""
        schema = "feature string, rounds int, hits int, mean_importance double, decision string"
        return create_small_df(spark, self.verdicts(), schema)

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return the importance of each real and shadow feature per round, up to the last decision."""
        last_round = max(decision.rounds for decision in self.verdicts())
        columns = [
            (feature, is_shadow)
            for is_shadow in (False, True)
            for feature in self.features
        ]
        rows = [
            (round_no, *column, importance)
            for round_no, importances in enumerate(
                self.importances[:last_round], start=1
            )
            for column, importance in zip(columns, importances)
        ]
        schema = (
            "round_no int, feature string, is_shuffled_copy boolean, importance double"
        )
        return create_small_df(spark, rows, schema)


def find_relevant_features(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    is_positive: Column,
    seed: int,
    max_rounds: int = 100,
    significance: float = 0.01,
    min_leaf_share: float = MIN_LEAF_FRACTION,
    max_bins: int = MAX_BINS,
) -> RelevanceResult:
    """Fit random forests on real and shadow features until all are decided or `max_rounds` is hit.

    Shadow features are copies of the real features, permuted again in each round. Importance is a
    feature's fraction of the forest's total decrease in Gini impurity.
    """
    shadow_cols = {f"shuffled_{name}": as_column(name) for name in features}
    columns = [*features, *shadow_cols]
    features_per_split = math.isqrt(len(columns))
    params = GrowthParams(
        MAX_DEPTH,
        min_leaf_share=min_leaf_share,
        predictors_per_split=features_per_split,
    )
    result = RelevanceResult(list(features), np.zeros((0, len(columns))), significance)
    while (rounds_done := len(result.importances)) < max_rounds:
        num_trees = (
            min(max(rounds_done * 2, INITIAL_BATCH_SIZE), max_rounds - rounds_done)
            * TREES_PER_FOREST
        )
        with TrainingSet(
            df.withColumns(shadow_cols),
            key,
            columns,
            is_positive,
            seed=seed + rounds_done,
            trees_per_pass=num_trees,
            max_bins=max_bins,
        ) as training_set:
            codes_for = partial(_with_shadow_features, len(features))
            forest = grow(
                training_set,
                params,
                [0] * num_trees,
                bootstrap=True,
                codes_for=codes_for,
            )
        gains = (
            forest.error_falls().reshape(-1, TREES_PER_FOREST, len(columns)).sum(axis=1)
        )
        importances = gains / np.maximum(
            gains.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )
        result = replace(
            result, importances=np.vstack([result.importances, importances])
        )
        if all(entry.decision != "tentative" for entry in result.verdicts()):
            break
    return result


def _with_shadow_features(
    features: int, block: Block, _: Forest, tree: int
) -> np.ndarray:
    """Return the block's bin codes with the shadow features permuted for the tree's round.

    A block is a random sample of the table, so permuting within it is as good as permuting the
    whole column and avoids a Spark shuffle.
    """
    round_no = tree // TREES_PER_FOREST
    if block.get("round_no") != round_no:
        rng = np.random.default_rng([round_no, int(block["draw"][0]) % 2**64])
        real, shadow = np.vsplit(block["codes"][0], [features])
        # Cache the permutation in the task's copy of the block for the round's remaining trees.
        block["round_no"] = round_no
        block["shuffled"] = np.vstack([real, rng.permuted(shadow, axis=1)])
    return block["shuffled"]
