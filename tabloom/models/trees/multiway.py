"""An interpretable C4.5-style classification tree (Quinlan, 1993 and 1996).

Splits are chosen by gain ratio, and a categorical split gets one branch per group of significantly
different levels. A row with a missing split value goes down every branch with a fractional weight.
Pessimistic error pruning replaces a subtree wherever a leaf is estimated to do as well. Each tree
level takes one pass.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple, Self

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

# Normal quantile for the standard confidence factor of 25%.
DEFAULT_PRUNING_Z = 0.6745
# Critical value of the information gain, in nats, at the 5% significance level.
GAIN_SIGNIFICANCE_THRESHOLD = 1.92
# A subtree is kept only if it reduces the estimated errors by more than this.
MIN_ERROR_REDUCTION = 0.1


def estimated_errors[T: (np.ndarray, float)](
    weight: T, errors: T, z: float = DEFAULT_PRUNING_Z
) -> T:
    """Return `weight` times the upper Wilson bound on the error rate."""
    variance = np.maximum(errors * (weight - errors), 0) / np.maximum(
        weight, np.finfo(float).tiny
    )
    return (
        weight
        * (errors + z * z / 2 + z * np.sqrt(variance + z * z / 4))
        / (weight + z * z)
    )


@dataclass(frozen=True)
class GrowthLimits:
    """Stopping criteria and branching options for `MultiwayTree.grow`."""

    min_cases: float = 2
    min_share: float = 0.002
    max_depth: int = 12
    group_levels: bool = True


class Arrival(NamedTuple):
    """The indices and weights of a block's rows that reach the node with ID `at`."""

    at: int
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def at_root(cls, weights: np.ndarray) -> "Arrival":
        rows = np.flatnonzero(weights)
        return cls(0, rows, weights[rows].astype(float))

    def by_class(self, block: Block) -> np.ndarray:
        """Return the weights as an array with one row per class."""
        return self.weights * (block["positive"][self.rows] == [[False], [True]])


def equal_weights(block: Block) -> np.ndarray:
    """Return a weight of 1 for every row."""
    return np.ones(len(block["positive"]))


@dataclass(frozen=True)
class Node:
    """A tree node with its per-class training weights and, if internal, its split.

    The `children` take the values up to and above `threshold`, or one of the `groups` of levels
    each. `shares` holds each child's fraction of the non-missing weight.
    """

    negative: float
    positive: float
    feature: int = -1
    threshold: float = math.nan
    groups: list[list[int]] = field(default_factory=list)
    shares: list[float] = field(default_factory=list)
    children: list[int] = field(default_factory=list)

    @property
    def weight(self) -> float:
        return self.negative + self.positive

    def errors(self, z: float) -> float:
        """Return the estimated errors if this node were a leaf."""
        return float(
            estimated_errors(self.weight, min(self.negative, self.positive), z)
        )

    def branches(self, values: np.ndarray) -> np.ndarray:
        """Return each value's branch index, or -1 if it is missing or matches no branch."""
        if self.groups:
            masks = [np.isin(values, group) for group in self.groups]
        else:
            masks = [values <= self.threshold, values > self.threshold]
        return sum(i * mask for i, mask in enumerate(masks, start=1)) - 1


@dataclass(frozen=True)
class MultiwayTree:
    """A tree stored root first, parents before children. `z` is the pruning z-score."""

    features: FeatureSchema
    nodes: list[Node]
    z: float = DEFAULT_PRUNING_Z

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        is_positive: Column,
        min_cases: float = GrowthLimits.min_cases,
        min_share: float = GrowthLimits.min_share,
        max_depth: int = GrowthLimits.max_depth,
        group_levels: bool = GrowthLimits.group_levels,
    ) -> Self:
        """Grow an unpruned tree on all rows, evaluating every threshold.

        At least two branches of a split must each have a non-missing weight of at least `min_cases`
        and `min_share` of the total. Among splits with at least average gain, the highest ratio of
        gain to the entropy of the branch sizes is chosen, with missing values counted as an extra
        branch. A numeric feature's gain is first penalized for its number of candidate thresholds.
        With `group_levels`, levels share a branch unless their class proportions differ
        significantly.
        """
        with ExactSplitFinder(df, key, predictors, is_positive) as finder:
            return cls.grow_on(
                finder, GrowthLimits(min_cases, min_share, max_depth, group_levels)
            )

    @classmethod
    def grow_on(
        cls,
        finder: ExactSplitFinder,
        limits: GrowthLimits,
        weigh: Callable[[Block], np.ndarray] = equal_weights,
        ignored: Collection[int] = (),
    ) -> Self:
        """Like `grow`, but use `finder`'s rows, weighted by `weigh`, without `ignored` features."""

        def sum_by_class(block: Block) -> np.ndarray:
            return np.bincount(block["positive"], weigh(block), 2)

        root = (
            Node(*finder.blocks.total(sum_by_class).tolist())
            if finder.rows
            else Node(0.0, 0.0)
        )
        min_weight = max(limits.min_cases, limits.min_share * root.weight)
        criterion, nodes, frontier = (
            _InformationGainCriterion(min_weight, limits.group_levels),
            [root],
            [0],
        )
        for _ in range(limits.max_depth):
            if not (
                frontier := [idx for idx in frontier if criterion.may_split(nodes[idx])]
            ):
                break
            route_rows = partial(cls(finder.features, nodes)._reach, frontier, weigh)
            first_child = len(nodes)
            for idx, splits in zip(
                frontier,
                finder.divisions(route_rows, len(frontier), criterion, ignored),
            ):
                if best := _best_split_by_gain_ratio(splits, nodes[idx].weight):
                    nodes[idx], children = _split_node(nodes[idx], best, len(nodes))
                    nodes += children
            frontier = range(first_child, len(nodes))
        return cls(finder.features, nodes)

    @property
    def n_leaves(self) -> int:
        return sum(not node.children for node in self.nodes)

    def pruned(self, z: float = DEFAULT_PRUNING_Z) -> Self:
        """Return a copy where subtrees that don't reduce the estimated errors become leaves."""
        nodes = list(self.nodes)
        errors = [node.errors(z) for node in self.nodes]
        for idx, node in reversed(list(enumerate(nodes))):
            subtree_errors = sum(errors[child] for child in node.children)
            if node.children and subtree_errors < errors[idx] - MIN_ERROR_REDUCTION:
                errors[idx] = subtree_errors
            else:
                nodes[idx] = Node(node.negative, node.positive)
        queue, reindexed = [nodes[0]], []
        for node in queue:
            child_ids = range(len(queue), len(queue) + len(node.children))
            reindexed.append(replace(node, children=list(child_ids)))
            queue += [nodes[child] for child in node.children]
        return replace(self, nodes=reindexed, z=z)

    def with_probability(
        self, df: DataFrame, name: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return the `keep` columns plus the positive-class probability as column `name`.

        The probability is a weighted average over all leaves a row reaches. A level that a node
        never saw in training is treated as missing.
        """

        def score(block: Block) -> list[np.ndarray]:
            return [self.chances(self.features.values(block))]

        return with_computed_columns(
            df, self.features.inputs(), score, f"{name} double", keep
        )

    def chances(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probabilities for one block of feature values."""
        probs = np.zeros(values.shape[1])
        for idx, rows, weights in self.walk(
            values, Arrival.at_root(np.ones(len(probs)))
        ):
            if not (node := self.nodes[idx]).children:
                probs[rows] += weights * node.positive / (node.weight or 1)
        return probs.clip(0, 1)

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with its branch condition, weights and estimated errors."""

        def get_stats(node: Node) -> tuple[float, float, float]:
            return node.weight, node.positive, node.errors(self.z)

        def generate_rows() -> Iterator[tuple]:
            yield 0, *[None] * 5, *get_stats(self.nodes[0])
            for idx, node in enumerate(self.nodes):
                levels = (
                    self.features.level_names(node.feature, group)
                    for group in node.groups
                )
                bounds = [(None, None, node.threshold), (None, node.threshold, None)]
                conditions = [(names, None, None) for names in levels] or bounds
                for child, condition in zip(node.children, conditions):
                    name = self.features.names[node.feature]
                    yield child, idx, name, *condition, *get_stats(self.nodes[child])

        schema = (
            "node_id bigint, parent_id bigint, feature string, levels array<string>, "
            "lower_bound double, upper_bound double, weight double, weight_positive double, "
            "estimated_errors double"
        )
        return create_small_df(spark, generate_rows(), schema)

    def walk(self, values: np.ndarray, start: Arrival) -> Iterator[Arrival]:
        """Yield the rows routed to `start` and to each descendant they reach, parents first."""
        stack = [start]
        while stack:
            idx, rows, weights = node_rows = stack.pop()
            yield node_rows
            if (node := self.nodes[idx]).children:
                branches = node.branches(values[node.feature, rows])
                for branch, (child, share) in enumerate(
                    zip(node.children, node.shares)
                ):
                    fractions = np.where(branches < 0, share, branches == branch)
                    if len(routed := np.flatnonzero(fractions)):
                        stack.append(
                            Arrival(
                                child, rows[routed], weights[routed] * fractions[routed]
                            )
                        )

    def _reach(
        self, frontier: list[int], weigh: Callable[[Block], np.ndarray], block: Block
    ) -> NodeRowsIterator:
        positions = {idx: position for position, idx in enumerate(frontier)}
        for node_rows in self.walk(block["values"], Arrival.at_root(weigh(block))):
            if node_rows.at in positions:
                yield positions[node_rows.at], node_rows.rows, node_rows.by_class(block)


def _best_split_by_gain_ratio(
    splits: list[FeatureSplit], weight: float
) -> FeatureSplit | None:
    """Return the split with the best gain ratio among those with at least average gain, if any.

    Gains are summed over the non-missing weight, which penalizes features with missing values.
    """
    penalties = [
        0 if split.groups else math.log(split.distinct - 1) for split in splits
    ]
    gains = [
        (split.score - penalty, split) for split, penalty in zip(splits, penalties)
    ]
    if not (gains := [(gain, split) for gain, split in gains if gain > 1e-9 * weight]):
        return None

    def gain_ratio(candidate: tuple[float, FeatureSplit]) -> float:
        sizes = candidate[1].sums.sum(axis=1)
        return candidate[0] / _weighted_entropy(
            np.append(sizes, max(weight - sizes.sum(), 0))
        )

    mean_gain = np.mean([gain for gain, _ in gains]) * (1 - 1e-9)
    return max(
        (candidate for candidate in gains if candidate[0] >= mean_gain), key=gain_ratio
    )[1]


def _split_node(
    node: Node, split: FeatureSplit, first_child: int
) -> tuple[Node, list[Node]]:
    shares = split.sums.sum(axis=1) / split.sums.sum()
    missing = np.maximum([node.negative, node.positive] - split.sums.sum(axis=0), 0)
    children = [
        Node(*sums) for sums in (split.sums + np.outer(shares, missing)).tolist()
    ]
    child_ids = list(range(first_child, first_child + len(children)))
    split_fields = (
        split.feature,
        split.threshold,
        list(split.groups),
        shares.tolist(),
        child_ids,
    )
    return Node(node.negative, node.positive, *split_fields), children


def _weighted_entropy(weights: np.ndarray) -> np.ndarray:
    """Return the entropy of the weights along the first axis, in nats, times their sum."""
    tiny = np.finfo(float).tiny
    return -(
        weights * np.log(np.maximum(weights / (weights.sum(axis=0) + tiny), tiny))
    ).sum(axis=0)


@dataclass(frozen=True)
class _InformationGainCriterion:
    min_weight: float
    group_levels: bool
    includes_threshold = True

    def may_split(self, node: Node) -> bool:
        return (
            node.weight >= 2 * self.min_weight and min(node.negative, node.positive) > 0
        )

    def score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        smaller_weight = np.minimum(left.sum(axis=0), right.sum(axis=0))
        return self._gain(left, right) * (smaller_weight >= max(self.min_weight, 1e-6))

    def group(self, sums: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Sort levels by positive rate and greedily merge the most similar adjacent groups."""
        order = np.argsort(sums[1] / sums.sum(axis=0), kind="stable")
        starts = np.arange(len(order))
        merged = sums[:, order]
        while self.group_levels and len(starts) > 2:
            losses = self._gain(merged[:, :-1], merged[:, 1:])
            # For high-cardinality features, merge several non-overlapping pairs per iteration.
            cheapest = np.argsort(losses, kind="stable")[: 1 + len(losses) // 32]
            disjoint = cheapest[cheapest % 2 == cheapest[0] % 2]
            if losses[disjoint[0]] >= GAIN_SIGNIFICANCE_THRESHOLD:
                break
            starts = np.delete(
                starts, disjoint[losses[disjoint] < GAIN_SIGNIFICANCE_THRESHOLD] + 1
            )
            merged = np.add.reduceat(sums[:, order], starts, axis=1)
        is_valid = (merged.sum(axis=0) >= self.min_weight).sum() >= 2
        gain = _weighted_entropy(merged.sum(axis=1)) - _weighted_entropy(merged).sum()
        return gain * is_valid, np.split(order, starts[1:])

    @staticmethod
    def _gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            _weighted_entropy(left + right)
            - _weighted_entropy(left)
            - _weighted_entropy(right)
        )
