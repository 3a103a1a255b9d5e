"""Model trees: a shallow regression tree with a linear model in every leaf."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.models.design import INTERCEPT, DesignSpec
from tabloom.models.linear import LinearModel
from tabloom.models.moments import Moments
from tabloom.models.trees.forest import LEAF, Forest
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.training import MAX_BINS, TrainingSet
from tabloom.plans.blocks import Block, with_computed_columns
from tabloom.plans.materialize import create_small_df

# Minimum number of training rows per coefficient of a leaf's linear model.
ROWS_PER_COEFFICIENT = 12


@dataclass(frozen=True)
class ModelTree:
    """A tree with per-node coefficients: an intercept followed by one slope per predictor."""

    tree: Forest
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        target: str,
        max_depth: int = 4,
        max_bins: int = MAX_BINS,
    ) -> Self:
        """Grow the tree on finite numeric predictors, then fit all leaf models in one more pass."""
        options = {"max_bins": max_bins, "keep_values": True}
        with TrainingSet(df, key, predictors, F.col(target), **options) as training:
            return cls.grow(training, max_depth)

    @classmethod
    def grow(
        cls, training: TrainingSet, max_depth: int, smoothing: float = 0.0
    ) -> Self:
        """Fit to the current targets of a training set created with `keep_values=True`.

        With `smoothing`, a leaf's model is blended with each ancestor's in turn, weighting the
        ancestor by `smoothing` and the node below it by its row count (Quinlan, 1992). This reduces
        discontinuities between adjacent leaves and still gives one linear model per leaf.
        """
        design = DesignSpec.of(
            [predictor.name for predictor in training.coding.questions.predictors]
        )
        n_coefs = len(design.terms) + 1
        tree = grow(
            training, GrowthParams(max_depth, min_leaf=ROWS_PER_COEFFICIENT * n_coefs)
        )

        def compute_moments(block: Block) -> dict[int, Moments]:
            leaf = _leaves(tree, block["values"])
            rows = np.column_stack([block["values"], block["target"]])
            return {
                node: Moments.of_matrix(rows[leaf == node]) for node in np.unique(leaf)
            }

        def merge(
            left: dict[int, Moments], right: dict[int, Moments]
        ) -> dict[int, Moments]:
            merged = {
                node: left[node].merge(right[node]) for node in left.keys() & right
            }
            return left | right | merged

        moments = training.blocks.total(compute_moments, merge) or {}
        parents = {}
        for node in np.flatnonzero(tree.question != LEAF)[::-1]:
            left_child = tree.yes_child[node]
            moments[node] = moments[left_child].merge(moments[left_child + 1])
            parents |= {left_child: node, left_child + 1: node}
        coefs = np.zeros((len(tree.tree), n_coefs))
        for node, node_moments in moments.items():
            coefs[node] = np.nan_to_num(
                LinearModel.from_moments(design, node_moments).estimates
            )
        smoothed = coefs.copy()
        for leaf in np.flatnonzero(tree.question == LEAF):
            node = leaf
            while node in parents:
                shrinkage, node = (
                    smoothing / (tree.weight[node] + smoothing),
                    parents[node],
                )
                smoothed[leaf] += shrinkage * (coefs[node] - smoothed[leaf])
        return cls(tree, smoothed)

    def predict(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the leaf ID and the prediction for each row of `values`."""
        leaf = _leaves(self.tree, values)
        coefs = self.coefficients[leaf]
        return [leaf, coefs[:, 0] + np.einsum("ij,ij->i", coefs[:, 1:], values)]

    def with_prediction(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns plus each row's leaf as `rule_id` and its `predicted` value."""
        inputs = {"values": self.tree.coding.questions.values()}
        schema = "rule_id bigint, predicted double"
        return with_computed_columns(
            df, inputs, lambda block: self.predict(block["values"]), schema, keep
        )

    def rule_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule and term, with the rule's conditions and training row count."""
        candidates = self.tree.coding.questions
        terms = [INTERCEPT, *(predictor.name for predictor in candidates.predictors)]
        rows = [
            (
                node,
                [candidates.wording(*step) for step in path],
                round(self.tree.weight[node]),
                *term,
            )
            for node, path in self.tree.paths()
            if self.tree.question[node] == LEAF
            for term in zip(terms, self.coefficients[node])
        ]
        schema = "rule_id bigint, conditions array<string>, size bigint, term string, estimate double"
        return create_small_df(spark, rows, schema)


def _leaves(tree: Forest, values: np.ndarray) -> np.ndarray:
    return tree.descend(0, tree.coding.questions.encode(values), np.arange(len(values)))
