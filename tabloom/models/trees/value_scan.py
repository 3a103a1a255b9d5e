"""Distributed exact split search over every numeric threshold and categorical level.

Histogram-based trees try only a few dozen thresholds. Here each block aggregates its rows by node
and distinct value, and the sums are shuffled by feature and value range (a slice). A block also
sends each slice its totals for the preceding slices, so the slice's task can score all of its
thresholds independently. Each task returns only the best split per node to the driver.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple, Protocol, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import as_column
from tabloom.functions.numbers import finite
from tabloom.operators.reshape import to_long
from tabloom.plans.blocks import Block, CachedBlocks
from tabloom.plans.materialize import collect_bounded

VALUES_PER_SLICE = 2**15
# A tree stores the levels of each branch explicitly, so their number must be bounded.
MAX_LEVELS = 2**20
ROWS_PER_TASK = 5000

# Yields (index among the active nodes, row indices in the block, row weights for both classes).
NodeRowsIterator = Iterator[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class FeatureSchema:
    """Predictor names, and the sorted levels of each categorical predictor."""

    names: list[str]
    levels: dict[str, list[str]]

    def inputs(self) -> dict[str, Column]:
        """Return the input columns required by `values`."""
        return {
            f"feature_{i}": as_column(name) if name in self.levels else finite(name)
            for i, name in enumerate(self.names)
        }

    def values(self, block: Block) -> np.ndarray:
        """Return a matrix with one row per feature.

        Levels are encoded by index, or as -1 if unseen. Missing values are NaN.
        """
        feature_arrays = []
        for i, name in enumerate(self.names):
            column = block[f"feature_{i}"]
            if name in self.levels:
                column = np.where(
                    pd.isna(column), np.nan, self._indexes[name].get_indexer(column)
                )
            feature_arrays.append(column)
        return np.array(feature_arrays, float)

    def level_names(self, feature: int, places: Sequence[int]) -> list[str] | None:
        """Return the level names at the given indices, or None for a numeric feature."""
        levels = self.levels.get(self.names[feature])
        return levels and [levels[i] for i in places]

    @cached_property
    def _indexes(self) -> dict[str, pd.Index]:
        return {name: pd.Index(levels, object) for name, levels in self.levels.items()}


class FeatureSplit(NamedTuple):
    """The best split of a node on one feature, based on its non-missing values.

    `sums` holds both class weights for each branch, and `distinct` is the feature's distinct value
    count at the node. A numeric split has a `threshold` with a lower and an upper branch; a
    categorical split has one entry in `groups` per branch, listing its levels.
    """

    feature: int
    score: float
    sums: np.ndarray
    threshold: float = math.nan
    groups: tuple[list[int], ...] = ()
    distinct: int = 0


class SplitCriterion(Protocol):
    """Scores candidate splits. A split without a positive score is rejected."""

    # True if the threshold is the lower branch's maximum, False if it is the upper's minimum.
    includes_threshold: bool

    def score(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Score binary splits, given each branch's weights with one row per class."""

    def group(self, sums: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Return the best score and grouping of levels, given weights with one row per class."""


class ExactSplitFinder:
    """Finds exact splits on cached, labelled rows with unbinned values. Use as a context manager."""

    def __init__(
        self,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        is_positive: Column,
        fold: Column | None = None,
    ):
        """Cache the rows. String predictors are categorical; null and non-finite mean missing.

        Each block holds the feature `values`, the `positive` label and the 1-based `fold`.
        """
        dtypes = dict(df.dtypes)
        categorical_cols = [name for name in predictors if dtypes[name] == "string"]
        numeric_cols = [name for name in predictors if name not in categorical_cols]
        self.features = FeatureSchema(
            list(predictors), _collect_levels(df, categorical_cols)
        )
        distinct_exprs = [
            F.approx_count_distinct(finite(name)) for name in numeric_cols
        ]
        self.rows, *distinct_counts = df.agg(F.count("*"), *distinct_exprs).first()
        boundaries = {
            name: _borders(df, name, count)
            for name, count in zip(numeric_cols, distinct_counts)
        }
        self._borders = [boundaries.get(name, np.zeros(0)) for name in predictors]

        columns = {
            "key": as_column(key),
            "positive": is_positive,
            **self.features.inputs(),
        }
        columns["fold"] = F.lit(1) if fold is None else fold
        input_df = df.select(*[column.alias(name) for name, column in columns.items()])
        prepare = partial(_prepare_block, self.features)
        self.blocks = CachedBlocks(input_df, "key", self.rows, ROWS_PER_TASK, prepare)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.close()

    def divisions(
        self,
        reach: Callable[[Block], NodeRowsIterator],
        nodes: int,
        criterion: SplitCriterion,
        ignored: Collection[int] = (),
    ) -> list[list[FeatureSplit]]:
        """Find each active node's best split on every feature that has one, in a single pass.

        Ties go to the lowest threshold. Features in `ignored` are skipped.
        """
        slice_features = [
            feature
            for feature, bounds in enumerate(self._borders)
            for _ in range(len(bounds) + 1)
        ]
        is_categorical = [name in self.features.levels for name in self.features.names]

        def search_slice(
            key: int, cells: _Cells
        ) -> tuple[np.ndarray, dict[int, FeatureSplit]]:
            find_splits = (
                _best_categorical_splits
                if is_categorical[slice_features[key]]
                else _best_numeric_splits
            )
            slice_splits = dict(find_splits(slice_features[key], cells, criterion))
            return np.bincount(cells.node, minlength=nodes), slice_splits

        aggregate = partial(
            _aggregate_value_weights, reach, nodes, self._borders, ignored
        )
        slice_results = self.blocks.exchange(
            aggregate, _merge, search_slice, len(slice_features)
        )
        distinct_counts = np.zeros((len(is_categorical), nodes), int)
        best_splits: list[dict[int, FeatureSplit]] = [{} for _ in range(nodes)]
        for key, (counts, slice_splits) in slice_results.items():
            distinct_counts[slice_features[key]] += counts
            for node, split in slice_splits.items():
                current_best = best_splits[node].get(split.feature)
                if split.score > (current_best.score if current_best else 0):
                    best_splits[node][split.feature] = split
        return [
            [
                split._replace(distinct=int(distinct_counts[split.feature, node]))
                for split in node_splits.values()
            ]
            for node, node_splits in enumerate(best_splits)
        ]


class _Cells(NamedTuple):
    """A slice's class weight sums, grouped and sorted by (node, value).

    `before` holds the per-node totals of the preceding slices, and `known` those of all slices.
    """

    node: np.ndarray
    value: np.ndarray
    sums: np.ndarray
    before: np.ndarray
    known: np.ndarray

    def compressed(self) -> "_Cells":
        order = np.lexsort((self.value, self.node))
        node, value = self.node[order], self.value[order]
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = (node[1:] != node[:-1]) | (value[1:] != value[:-1])
        sums = np.add.reduceat(
            self.sums[:, order], np.flatnonzero(is_group_start), axis=1
        )
        return self._replace(
            node=node[is_group_start], value=value[is_group_start], sums=sums
        )

    def by_node(self) -> Iterator[tuple[int, slice]]:
        starts = np.flatnonzero(np.diff(self.node, prepend=-1))
        for start, end in pairwise([*starts, len(self.node)]):
            yield int(self.node[start]), slice(start, end)


def _aggregate_value_weights(
    reach: Callable[[Block], NodeRowsIterator],
    nodes: int,
    borders: list[np.ndarray],
    ignored: Collection[int],
    block: Block,
) -> Iterator[tuple[int, _Cells]]:
    node_indices, node_rows, weights = zip(
        (0, np.zeros(0, int), np.zeros((2, 0))), *reach(block)
    )
    node = np.repeat(node_indices, list(map(len, node_rows)))
    rows, weights, key = np.concatenate(node_rows), np.hstack(weights), 0
    for feature, (column, bounds) in enumerate(zip(block["values"], borders)):
        if feature in ignored:
            key += len(bounds) + 1
            continue
        values = column[rows]
        non_missing = np.flatnonzero(~np.isnan(values))
        non_missing = non_missing[np.argsort(values[non_missing])]
        slice_indices = np.split(
            non_missing, np.searchsorted(values[non_missing], bounds)
        )
        sums = [
            [
                np.bincount(node[idx], class_weights[idx], nodes)
                for class_weights in weights
            ]
            for idx in slice_indices
        ]
        totals = np.array(sums, float)
        for idx, prefix_sums in zip(slice_indices, totals.cumsum(axis=0) - totals):
            cells = _Cells(
                node[idx], values[idx], weights[:, idx], prefix_sums, totals.sum(axis=0)
            )
            yield key, cells.compressed()
            key += 1


def _merge(left: _Cells, right: _Cells) -> _Cells:
    concatenated = (np.concatenate(pair, axis=-1) for pair in zip(left[:3], right[:3]))
    return _Cells(
        *concatenated, left.before + right.before, left.known + right.known
    ).compressed()


def _best_numeric_splits(
    feature: int, cells: _Cells, criterion: SplitCriterion
) -> Iterator[tuple]:
    for node, span in cells.by_node():
        lower = cells.before[:, [node]] + cells.sums[:, span].cumsum(axis=1)
        if not criterion.includes_threshold:
            lower -= cells.sums[:, span]
        upper = np.maximum(cells.known[:, [node]] - lower, 0)
        scores = criterion.score(lower, upper)
        best_idx = scores.argmax()
        sums = np.array([lower[:, best_idx], upper[:, best_idx]])
        yield node, FeatureSplit(
            feature, float(scores[best_idx]), sums, float(cells.value[span][best_idx])
        )


def _best_categorical_splits(
    feature: int, cells: _Cells, criterion: SplitCriterion
) -> Iterator[tuple]:
    for node, span in cells.by_node():
        sums, levels = cells.sums[:, span], cells.value[span].astype(int)
        if len(levels) > 1:
            score, groups = criterion.group(sums)
            branch_sums = np.array([sums[:, group].sum(axis=1) for group in groups])
            level_groups = tuple(sorted(levels[group].tolist()) for group in groups)
            yield node, FeatureSplit(
                feature, float(score), branch_sums, groups=level_groups
            )


def _prepare_block(features: FeatureSchema, block: Block) -> Block:
    positive = block["positive"].astype(bool)
    return {
        "values": features.values(block),
        "positive": positive,
        "fold": block["fold"],
    }


def _collect_levels(
    df: DataFrame, categorical_cols: Sequence[str]
) -> dict[str, list[str]]:
    if not categorical_cols:
        return {}
    levels_df = (
        to_long(df, {name: as_column(name) for name in categorical_cols})
        .dropna()
        .distinct()
    )
    rows = collect_bounded(levels_df, MAX_LEVELS, "levels")
    return {
        name: sorted(row.value for row in rows if row.variable == name)
        for name in categorical_cols
    }


def _borders(df: DataFrame, col_name: str, distinct: int) -> np.ndarray:
    """Return the slice boundaries for a numeric column.

    They only partition the work, so approximate quantiles are sufficient.
    """
    if (num_slices := math.ceil(distinct / VALUES_PER_SLICE)) < 2:
        return np.zeros(0)
    values_df = df.select(finite(col_name).alias("value")).distinct()
    probabilities = [i / num_slices for i in range(1, num_slices)]
    return np.unique(
        values_df.approxQuantile("value", probabilities, 0.25 / num_slices)
    )
