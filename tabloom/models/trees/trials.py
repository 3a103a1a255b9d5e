"""Boosted multiway trees: each trial fits a pruned tree with misclassified rows upweighted.

Weights follow the C5.0 update described by Kuhn and Johnson (2013, section 14.6). A quarter of the
difference between the total correct and misclassified weight moves to the misclassified rows.
Correct rows lose it proportionally and misclassified rows gain it equally, so a mislabelled row's
weight grows additively rather than multiplicatively. The ensemble averages the trees' predicted
probabilities.

The rows are cached once for winnowing and all trials, and their weights stay on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED, random_uniform
from tabloom.models.trees.multiway import (
    DEFAULT_PRUNING_Z,
    Arrival,
    GrowthLimits,
    MultiwayTree,
    equal_weights,
)
from tabloom.models.trees.raising import prune_and_raise
from tabloom.models.trees.value_scan import ExactSplitFinder
from tabloom.models.trees.winnowing import WinnowingResult
from tabloom.plans.blocks import Block, with_computed_columns
from tabloom.plans.materialize import create_small_df


@dataclass(frozen=True)
class BoostingParams:
    """The maximum number of `trees`, whether to `winnow` first, and growth and pruning settings."""

    trees: int = 10
    winnow: bool = False
    limits: GrowthLimits = GrowthLimits()
    z: float = DEFAULT_PRUNING_Z
    raise_subtrees: bool = True


@dataclass(frozen=True)
class TreeEnsemble:
    """An equally weighted ensemble of multiway trees that share the same features."""

    trees: list[MultiwayTree]

    def with_probability(
        self, df: DataFrame, output_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return `keep_cols` plus the trees' mean positive-class probability as `output_col`."""
        features = self.trees[0].features

        def predict_proba(block: Block) -> list[np.ndarray]:
            values = features.values(block)
            return [sum(tree.chances(values) for tree in self.trees) / len(self.trees)]

        return with_computed_columns(
            df, features.inputs(), predict_proba, f"{output_col} double", keep_cols
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes of all trees, each with its 1-based `trial` number."""
        node_dfs = [
            tree.node_table(spark).select(F.lit(trial).alias("trial"), "*")
            for trial, tree in enumerate(self.trees, start=1)
        ]
        return reduce(DataFrame.union, node_dfs)


class TrialMetrics(NamedTuple):
    """Training metrics for one tree, and the ensemble's error count after adding it."""

    errors: int
    wrong_weight: float
    right_weight: float
    vote_errors: int


@dataclass(frozen=True)
class BoostingResult:
    """A fitted ensemble, its per-trial metrics, and the fraction of rows that use each feature."""

    vote: TreeEnsemble
    outcomes: list[TrialMetrics]
    usage: np.ndarray
    winnowing: WinnowingResult | None

    def trial_table(self, spark: SparkSession) -> DataFrame:
        """Return each trial's leaf count, error count, weighted error and ensemble error count."""
        rows = [
            (
                trial,
                tree.n_leaves,
                errors,
                error_weight / (error_weight + correct_weight),
                ensemble_errors,
            )
            for trial, (
                tree,
                (errors, error_weight, correct_weight, ensemble_errors),
            ) in enumerate(zip(self.vote.trees, self.outcomes), start=1)
        ]
        schema = "trial int, leaves int, errors bigint, weighted_error double, vote_errors bigint"
        return create_small_df(spark, rows, schema)

    def usage_table(self, spark: SparkSession) -> DataFrame:
        """Return, per feature, the fraction of training rows split on it with a non-missing value."""
        rows = zip(self.vote.trees[0].features.names, self.usage)
        return create_small_df(spark, rows, "feature string, usage double")


def fit_boosting_trials(
    df: DataFrame,
    key: str,
    predictors: Sequence[str],
    is_positive: Column,
    setting: BoostingParams = BoostingParams(),
    seed: int = DEFAULT_SEED,
) -> BoostingResult:
    """Fit a boosted ensemble on all rows. The seed only affects the holdout split for winnowing.

    Boosting stops early after a tree with no errors, or before adding one with a weighted error of
    0.5 or more; the first tree is always kept. Empty input gives a single leaf that predicts the
    negative class.
    """
    if setting.trees < 1:
        raise ValueError("boosting needs at least one trial")
    winnowing_fold = F.when(random_uniform(key, seed, "winnowing") < 0.5, 1).otherwise(
        2
    )
    with ExactSplitFinder(df, key, predictors, is_positive, winnowing_fold) as finder:
        winnowing = (
            WinnowingResult.of(finder, setting.limits, setting.z)
            if setting.winnow
            else None
        )
        fit_tree = partial(
            _fit_tree, finder, setting, winnowing.dropped if winnowing else []
        )
        if not finder.rows:
            return BoostingResult(
                TreeEnsemble([fit_tree()]),
                [],
                np.full(len(predictors), np.nan),
                winnowing,
            )
        trees, trial_metrics = [], []
        while len(trees) < setting.trees:
            finder.blocks.update(_with_predictions, tree := fit_tree())
            metrics = TrialMetrics(*finder.blocks.total(_compute_trial_metrics))
            beats_chance = metrics.wrong_weight < metrics.right_weight
            if beats_chance or not trees:
                trees.append(tree)
                trial_metrics.append(metrics)
            if not beats_chance or not metrics.errors:
                break
            finder.blocks.update(_update_sample_weights, metrics)
        usage = finder.blocks.total(partial(_count_feature_usage, trees)) / finder.rows
        return BoostingResult(TreeEnsemble(trees), trial_metrics, usage, winnowing)


def _fit_tree(
    scan: ExactSplitFinder, setting: BoostingParams, ignored: Sequence[int]
) -> MultiwayTree:
    tree = MultiwayTree.grow_on(scan, setting.limits, _get_sample_weights, ignored)
    if setting.raise_subtrees:
        return prune_and_raise(tree, scan, _get_sample_weights, setting.z)
    return tree.pruned(setting.z)


def _get_sample_weights(block: Block) -> np.ndarray:
    return block["weight"] if "weight" in block else equal_weights(block)


def _with_predictions(block: Block, tree: MultiwayTree) -> Block:
    """Flag misclassified rows as `wrong` and add the tree's margin to the ensemble's `lead`."""
    margin = tree.chances(block["values"]) - 0.5
    return block | {
        "wrong": (margin > 0) != block["positive"],
        "lead": block.get("lead", 0) + margin,
    }


def _compute_trial_metrics(block: Block) -> TrialMetrics:
    is_error = block["wrong"]
    weights = _get_sample_weights(block)
    ensemble_errors = ((block["lead"] > 0) != block["positive"]).sum()
    return TrialMetrics(
        is_error.sum(),
        weights[is_error].sum(),
        weights[~is_error].sum(),
        ensemble_errors,
    )


def _update_sample_weights(block: Block, outcome: TrialMetrics) -> Block:
    delta = (outcome.right_weight - outcome.wrong_weight) / 4
    weights = _get_sample_weights(block)
    upweighted = weights + delta / outcome.errors
    downweighted = weights * (1 - delta / outcome.right_weight)
    return block | {"weight": np.where(block["wrong"], upweighted, downweighted)}


def _count_feature_usage(trees: Sequence[MultiwayTree], block: Block) -> np.ndarray:
    values = block["values"]
    is_used = np.zeros(values.shape, bool)
    for tree in trees:
        for node_idx, rows, _ in tree.walk(
            values, Arrival.at_root(equal_weights(block))
        ):
            if tree.nodes[node_idx].children:
                is_used[tree.nodes[node_idx].feature, rows] = True
    return (is_used & ~np.isnan(values)).sum(axis=1)
