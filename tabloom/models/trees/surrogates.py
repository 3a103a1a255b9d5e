"""A Gini decision tree that handles missing values with surrogate splits (Breiman et al., 1984).

A node's primary split is chosen on the rows where its feature is not missing. Each other feature
then gets the split that agrees most with it, and a row missing the primary feature follows the best
available surrogate. No rows are dropped and no values are imputed. Each tree level takes two passes
over the data, which are shared by all cross-validation trees.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from tabloom.models.trees.value_scan import (
    FeatureSplit,
    FeatureSchema,
    NodeRowsIterator,
    ExactSplitFinder,
)
from tabloom.plans.blocks import Block, with_computed_columns
from tabloom.plans.materialize import create_small_df

# Node IDs double with each level and must fit in 64 bits.
MAX_DEPTH = 62


@dataclass(frozen=True)
class Split:
    """A binary split that sends values below `threshold`, or in `levels`, to child `side`.

    Other non-missing values go to the other child. `score` is the total Gini impurity decrease for
    a primary split, or the agreement count for a surrogate.
    """

    feature: int
    threshold: float
    levels: list[int]
    side: int
    score: float

    @classmethod
    def of(cls, division: FeatureSplit, side: int = 0) -> Self:
        levels = division.groups[0] if division.groups else []
        return cls(division.feature, division.threshold, levels, side, division.score)

    def sides(self, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each row's child side (0 or 1), or -1 if its value is missing."""
        feature_values = values[self.feature, rows]
        matches = (
            np.isin(feature_values, self.levels)
            if self.levels
            else feature_values < self.threshold
        )
        return np.where(
            np.isnan(feature_values), -1, np.where(matches, self.side, 1 - self.side)
        )


@dataclass(frozen=True)
class InternalNode:
    """An internal node whose `splits` are the primary split followed by its surrogates.

    `known` counts the rows with a non-missing primary feature on each side.
    """

    node: int
    splits: list[Split]
    known: list[int]

    @classmethod
    def of(cls, node: int, division: FeatureSplit) -> Self:
        return cls(
            node, [Split.of(division)], division.sums.sum(axis=1).astype(int).tolist()
        )

    def sides(self, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Route each row by the first split it has a value for, defaulting to the majority side."""
        sides = np.full(len(rows), -1)
        for split in self.splits:
            if len(unassigned := np.flatnonzero(sides < 0)):
                sides[unassigned] = split.sides(values, rows[unassigned])
        return np.where(sides < 0, np.argmax(self.known), sides)


@dataclass(frozen=True)
class SurrogateTree:
    """A binary tree with surrogate splits. Node 1 is the root; node k has children 2k and 2k + 1.

    `counts` holds each node's total and positive training row counts, in the order of `nodes`.
    """

    features: FeatureSchema
    forks: list[InternalNode]
    counts: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        is_positive: Column,
        max_depth: int = 6,
        min_leaf: int = 20,
        min_gain: float = 1e-4,
        max_surrogates: int = 5,
    ) -> Self:
        """Fit the tree on all rows, searching every threshold and every grouping of levels.

        A split needs at least `min_leaf` non-missing rows on each side and must reduce the table's
        mean impurity by more than `min_gain`. A surrogate's agreement is the number of the node's
        rows with both values present that it routes the same way as the primary split. It is kept
        only if that beats sending all rows to the majority side.
        """
        with ExactSplitFinder(df, key, predictors, is_positive) as finder:
            return cls.fit_folds(
                finder, 0, max_depth, min_leaf, min_gain, max_surrogates
            )[0]

    @classmethod
    def fit_folds(
        cls,
        finder: ExactSplitFinder,
        folds: int,
        max_depth: int = 6,
        min_leaf: int = 20,
        min_gain: float = 1e-4,
        max_surrogates: int = 5,
    ) -> list[Self]:
        """Return the tree fitted on all rows, followed by one tree per held-out fold. See `fit`."""
        trees = [cls(finder.features, [], np.zeros((1, 2), int))] * (folds + 1)
        if not finder.rows:
            return trees
        train_sizes = finder.rows - (
            finder.blocks.total(partial(_fold_sizes, folds)) if folds else 0
        )
        min_gains = min_gain * np.atleast_1d(train_sizes)
        gini = _GiniCriterion(max(min_leaf, 1))
        level = [(fold, 1) for fold in range(folds + 1)]
        while level and level[0][1].bit_length() <= min(max_depth, MAX_DEPTH):
            candidates = finder.divisions(
                partial(_iter_rows_by_class, trees, level), len(level), gini
            )
            new_nodes = {
                (fold, node): InternalNode.of(node, best)
                for (fold, node), node_splits in zip(level, candidates)
                if node_splits
                and (best := max(node_splits, key=_get_split_score)).score
                > min_gains[fold]
            }
            candidates = [[]] * len(new_nodes)
            if new_nodes and max_surrogates:
                candidates = finder.divisions(
                    partial(_iter_rows_by_side, trees, new_nodes),
                    len(new_nodes),
                    _AgreementCriterion(),
                )
            nodes_by_fold = [list(tree.forks) for tree in trees]
            for ((fold, _), internal_node), node_splits in zip(
                new_nodes.items(), candidates
            ):
                nodes_by_fold[fold].append(
                    _with_surrogates(internal_node, node_splits, max_surrogates)
                )
            trees = [
                replace(tree, forks=nodes) for tree, nodes in zip(trees, nodes_by_fold)
            ]
            level = [
                (fold, 2 * node + side) for fold, node in new_nodes for side in (0, 1)
            ]

        def count_rows(block: Block) -> list[np.ndarray]:
            return [
                tree.count(block, block["fold"] != fold)
                for fold, tree in enumerate(trees)
            ]

        return [
            replace(tree, counts=counts)
            for tree, counts in zip(trees, finder.blocks.total(count_rows))
        ]

    @property
    def nodes(self) -> list[int]:
        """All node IDs in ascending order."""
        return [
            1,
            *(2 * parent.node + side for parent in self.forks for side in (0, 1)),
        ]

    def keeping(self, internal_ids: Collection[int]) -> Self:
        """Prune the tree to split only at `internal_ids`, which must include their ancestors."""
        pruned = replace(
            self, forks=[node for node in self.forks if node.node in internal_ids]
        )
        return replace(
            pruned, counts=self.counts[np.searchsorted(self.nodes, pruned.nodes)]
        )

    def count(self, block: Block, mask: np.ndarray) -> np.ndarray:
        """Return per-node total and positive counts for the block rows selected by `mask`."""
        node_rows = self._members(block["values"], np.flatnonzero(mask)).values()
        return np.array(
            [(len(rows), block["positive"][rows].sum()) for rows in node_rows]
        )

    def with_leaf(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus each row's `leaf` and that leaf's training `positive_share`."""
        positive_rates = self.counts[:, 1] / np.where(
            self.counts[:, 0] > 0, self.counts[:, 0], np.nan
        )

        def assign_leaves(block: Block) -> list[np.ndarray]:
            values = self.features.values(block)
            leaf_ids = np.ones(values.shape[1], np.int64)
            for node, rows in self._members(values, np.arange(len(leaf_ids))).items():
                leaf_ids[rows] = node
            return [leaf_ids, positive_rates[np.searchsorted(self.nodes, leaf_ids)]]

        schema = "leaf bigint, positive_share double"
        return with_computed_columns(
            df, self.features.inputs(), assign_leaves, schema, keep_cols
        )

    def split_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with its counts and any primary split, and one per surrogate."""
        splits_by_node = {node.node: node.splits for node in self.forks}

        def describe_split(node: int, split: Split) -> tuple:
            levels = self.features.level_names(split.feature, split.levels)
            name = self.features.names[split.feature]
            return name, split.threshold, levels, 2 * node + split.side

        def iter_rows() -> Iterator[tuple]:
            for node, counts in zip(self.nodes, self.counts.tolist()):
                primary, *surrogates = splits_by_node.get(node, [None])
                yield node, 0, *(
                    describe_split(node, primary) if primary else [None] * 4
                ), None, *counts
                for rank, split in enumerate(surrogates, start=1):
                    yield node, rank, *describe_split(node, split), round(
                        split.score
                    ), None, None

        schema = (
            "node bigint, split_rank int, feature string, threshold double, levels array<string>, "
            "to_node bigint, agreement bigint, n bigint, n_positive bigint"
        )
        return create_small_df(spark, iter_rows(), schema)

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance: its primary split gains plus its surrogate credit.

        A surrogate is credited with the primary split's gain times its adjusted agreement, which
        ranges from 0 for the majority-side baseline to 1 for perfect agreement.
        """
        importances = np.zeros(len(self.features.names))
        for node in self.forks:
            primary, *surrogates = node.splits
            importances[primary.feature] += primary.score
            for split in surrogates:
                adjusted_agreement = (split.score - max(node.known)) / min(node.known)
                importances[split.feature] += adjusted_agreement * primary.score
        rows = zip(self.features.names, importances)
        return create_small_df(spark, rows, "feature string, importance double")

    def _members(
        self, values: np.ndarray, root_rows: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map each node ID to the subset of `root_rows` that reaches it, parents first."""
        rows_by_node = {1: root_rows}
        for parent in self.forks:
            rows = rows_by_node[parent.node]
            sides = parent.sides(values, rows)
            rows_by_node |= {
                2 * parent.node + side: rows[sides == side] for side in (0, 1)
            }
        return rows_by_node


def _fold_sizes(folds: int, block: Block) -> np.ndarray:
    return np.bincount(block["fold"], minlength=folds + 1)


def _iter_training_rows(
    trees: list[SurrogateTree], level: Iterable[tuple[int, int]], block: Block
) -> Iterator[np.ndarray]:
    """For each (fold, node), yield the rows outside the fold that reach that node of its tree."""
    for fold, fold_nodes in groupby(level, lambda fold_node: fold_node[0]):
        rows_by_node = trees[fold]._members(
            block["values"], np.flatnonzero(block["fold"] != fold)
        )
        yield from (rows_by_node[node] for _, node in fold_nodes)


def _iter_rows_by_class(
    trees: list[SurrogateTree], level: list[tuple[int, int]], block: Block
) -> NodeRowsIterator:
    for node_idx, rows in enumerate(_iter_training_rows(trees, level, block)):
        yield node_idx, rows, block["positive"][rows] == [[False], [True]]


def _iter_rows_by_side(
    trees: list[SurrogateTree], forks: dict[tuple[int, int], InternalNode], block: Block
) -> NodeRowsIterator:
    for node_idx, (node, rows) in enumerate(
        zip(forks.values(), _iter_training_rows(trees, forks, block))
    ):
        yield node_idx, rows, node.splits[0].sides(block["values"], rows) == [[0], [1]]


def _get_split_score(division: FeatureSplit) -> float:
    return division.score


def _with_surrogates(
    node: InternalNode, candidates: list[FeatureSplit], max_surrogates: int
) -> InternalNode:
    primary = node.splits[0]
    eligible = [
        c
        for c in candidates
        if c.feature != primary.feature and c.score > max(node.known)
    ]
    best = sorted(eligible, key=_get_split_score, reverse=True)[:max_surrogates]
    surrogates = [
        Split.of(split, int(split.sums.trace() < split.score)) for split in best
    ]
    return replace(node, splits=[primary, *surrogates])


@dataclass(frozen=True)
class _GiniCriterion:
    min_leaf: int
    includes_threshold = False

    def score(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        n_lower = lower.sum(axis=0)
        n_upper = upper.sum(axis=0)
        gain = 2 * (lower[1] * n_upper - upper[1] * n_lower) ** 2
        gain /= np.maximum(n_lower * n_upper * (n_lower + n_upper), 1)
        return gain * (np.minimum(n_lower, n_upper) >= self.min_leaf)

    def group(self, sums: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Sort levels by positive rate and pick the best cut, which is optimal for two classes."""
        order = np.argsort(sums[1] / sums.sum(axis=0), kind="stable")
        lower = sums[:, order].cumsum(axis=1)
        scores = self.score(lower, lower[:, -1:] - lower)
        return scores.max(), np.split(order, [scores.argmax() + 1])


class _AgreementCriterion:
    """Scores agreement with the primary split, treating its two sides as the classes."""

    includes_threshold = False

    def score(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return np.maximum(lower[0] + upper[1], lower[1] + upper[0])

    def group(self, sums: np.ndarray) -> tuple[float, list[np.ndarray]]:
        goes_left = sums[0] >= sums[1]
        return sums.max(axis=0).sum(), [
            np.flatnonzero(goes_left),
            np.flatnonzero(~goes_left),
        ]
