"""Small gradient-boosted trees, trained in memory and evaluated as a Spark expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.llm.arrays import sigmoid

_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one array row per tree.

    Node n branches to 2n + 2 if its feature exceeds its threshold, and to 2n + 1 otherwise.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @property
    def depth(self) -> int:
        return self.features.shape[1].bit_length()

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of the feature matrix."""
        trees = np.arange(len(self.leaves))
        rows = np.arange(len(x))[:, None]
        nodes = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(self.depth):
            go_right = (
                x[rows, self.features[trees, nodes]] > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return self.leaves[trees, nodes - self.features.shape[1]].sum(axis=1)

    def margin(self, x: Column) -> Column:
        """Return the Spark expression equivalent of `margins` for a feature array column.

        `x` is referenced many times, so bind it first to avoid re-evaluating it.
        """
        field_names = ("features", "thresholds", "leaves")
        trees = collection_literal(
            [
                dict(zip(field_names, tree))
                for tree in zip(*(getattr(self, n).tolist() for n in field_names))
            ],
            "array<struct<features:array<int>,thresholds:array<double>,leaves:array<double>>>",
        )

        def add_tree(acc: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (x[tree.features[node]] > tree.thresholds[node]).cast("int")
                )

            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            return acc + tree.leaves[leaf - self.features.shape[1]]

        return F.aggregate(trees, F.lit(0.0), add_tree)


def fit_boosted_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using exact greedy split finding."""
    feature_bins = [np.unique(column, return_inverse=True) for column in x.T]
    n_internal = 2**depth - 1
    features = np.zeros((trees, n_internal), np.int64)
    thresholds = np.zeros((trees, n_internal))
    leaves = np.zeros((trees, n_internal + 1))
    margins = np.zeros(len(x))
    for tree in range(trees):
        probs = sigmoid(margins)
        gradients, hessians, node_ids = (
            y - probs,
            probs * (1 - probs),
            np.zeros(len(x), np.int64),
        )
        for n_nodes in 2 ** np.arange(depth):
            nodes = slice(n_nodes - 1, 2 * n_nodes - 1)
            feature, threshold = _best_splits(
                feature_bins, node_ids, n_nodes, gradients, hessians
            )
            features[tree, nodes], thresholds[tree, nodes] = feature, threshold
            node_ids = 2 * node_ids + (
                x[np.arange(len(x)), feature[node_ids]] > threshold[node_ids]
            )
        grad_sum, hess_sum = (
            np.bincount(node_ids, stat, n_internal + 1)
            for stat in (gradients, hessians)
        )
        leaves[tree] = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaves[tree, node_ids]
    return BoostedTrees(features, thresholds, leaves)


def _best_splits(
    feature_bins: list[tuple[np.ndarray, np.ndarray]],
    node_ids: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and threshold for each node at one tree level.

    A node with no split gain above `_MIN_GAIN` sends all of its rows to the left child.
    """
    features = np.zeros(n_nodes, np.int64)
    best_gains = np.full(n_nodes, _MIN_GAIN)
    thresholds = np.full(n_nodes, np.finfo(float).max)
    for feature, (values, codes) in enumerate(feature_bins):
        if len(values) < 2:
            continue
        bin_ids = node_ids * len(values) + codes
        cum_grad, cum_hess = (
            np.bincount(bin_ids, stat, n_nodes * len(values))
            .reshape(n_nodes, -1)
            .cumsum(axis=1)
            for stat in (gradients, hessians)
        )
        left_score = cum_grad**2 / (cum_hess + _L2_PENALTY)
        right_score = (cum_grad[:, -1:] - cum_grad) ** 2 / (
            cum_hess[:, -1:] - cum_hess + _L2_PENALTY
        )
        gains = (left_score + right_score - left_score[:, -1:])[:, :-1]
        is_better = gains.max(axis=1) > best_gains
        split_idx = gains.argmax(axis=1)
        features[is_better], best_gains[is_better] = (
            feature,
            gains.max(axis=1)[is_better],
        )
        thresholds[is_better] = ((values[split_idx] + values[split_idx + 1]) / 2)[
            is_better
        ]
    return features, thresholds


def calibrate_model(model: BoostedTrees, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Calibrate probabilities on held-out data by applying Platt scaling to the leaf values."""
    n_positives = y.sum()
    targets = np.where(
        y, (n_positives + 1) / (n_positives + 2), 1 / (len(y) - n_positives + 2)
    )
    design_matrix = np.column_stack((model.margins(x), np.ones(len(x))))
    weights = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        weights += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    leaves = weights[0] * model.leaves + weights[1] / len(model.leaves)
    return BoostedTrees(model.features, model.thresholds, leaves)
