"""Sparsity-aware gradient boosting for any number of features (Chen and Guestrin, 2016).

Input rows have the array columns `indices` and `values`. Each pass visits only the stored entries,
and each split learns a default direction for missing values. Unless the tasks' histograms are small
enough in total to collect, the executors aggregate and search them in shards of columns and return
only the best splits to the driver. Of two sibling nodes, only the one with the smaller hessian sum
is scanned; the other's histogram is derived by subtraction from their parent's.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabloom.functions.numbers import logistic
from tabloom.functions.randomness import (
    DEFAULT_SEED,
    random_sort_key,
    derive_random_bits,
)
from tabloom.models.trees.boosting_pass import UNIT
from tabloom.models.trees.forest import LEAF
from tabloom.models.trees.levels import ROUNDING
from tabloom.models.trees.losses import LogisticLoss
from tabloom.models.trees.sequence import Boosting
from tabloom.models.trees.sparse_blocks import (
    CODE_BITS,
    CODE_MASK,
    NODE_BITS,
    Histogram,
    Splits,
    bin_lower_bound,
    to_sparse_block,
)
from tabloom.plans.blocks import Block, CachedBlocks, IncrementalSums, map_batches
from tabloom.plans.materialize import create_small_df

CELLS_PER_BAND = 2**16
# Maximum number of histogram cells collected to the driver in one pass, across all tasks.
MAX_GATHERED_CELLS = 2**16
ENTRIES_PER_TASK = 40_000
ENTRIES_PER_BLOCK = 2**20
LOSS_EVAL_INTERVAL = 10

_LOSS = LogisticLoss()


@dataclass(frozen=True)
class SparseTree:
    """A tree stored as per-node arrays. A node's high child is at index `low_child + 1`."""

    depth: np.ndarray
    cell: np.ndarray
    absent_high: np.ndarray
    gain: np.ndarray
    low_child: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, depth: int, values: np.ndarray) -> Self:
        zeros = np.zeros(len(values), np.int64)
        return cls(zeros + depth, zeros, zeros > 0, zeros * 0.0, zeros + LEAF, values)

    def leaves(self, block: Block) -> np.ndarray:
        """Return each row's leaf index.

        At each level, all rows take the default direction, then rows with a stored value in the
        split column are rerouted by that value.
        """
        node = np.zeros(len(block["margin"]), np.int64)
        is_split = self.low_child != LEAF
        default_child = np.where(
            is_split, self.low_child + self.absent_high, np.arange(len(is_split))
        )
        starts = np.searchsorted(block["cell"], self.cell & ~CODE_MASK)
        sizes = np.searchsorted(block["cell"], self.cell | CODE_MASK, "right") - starts
        for depth in range(self.depth[-1]):
            level_nodes = np.flatnonzero(is_split & (self.depth == depth))
            entry_nodes = level_nodes.repeat(sizes[level_nodes])
            offsets = sizes[level_nodes].cumsum() - sizes[level_nodes]
            entries = (starts[level_nodes] - offsets).repeat(
                sizes[level_nodes]
            ) + np.arange(len(entry_nodes))
            is_at_node = node[block["row"][entries]] == entry_nodes
            entry_nodes = entry_nodes[is_at_node]
            entries = entries[is_at_node]
            node = default_child[node]
            is_high = block["cell"][entries] > self.cell[entry_nodes]
            node[block["row"][entries]] = self.low_child[entry_nodes] + is_high
        return node

    def divided(
        self, nodes: np.ndarray, splits: Splits, child_values: np.ndarray
    ) -> Self:
        """Return a new tree with `splits` applied to `nodes`, which are leaves at the deepest level."""
        children = self.of_leaves(self.depth[-1] + 1, child_values)
        tree = SparseTree(*map(np.append, vars(self).values(), vars(children).values()))
        tree.cell[nodes], tree.absent_high[nodes] = splits.cell, splits.absent_high
        tree.gain[nodes] = splits.gain
        tree.low_child[nodes] = len(self.depth) + 2 * np.arange(len(nodes))
        return tree


@dataclass(frozen=True)
class SparseBoostedTrees:
    """Boosted trees whose leaf values sum to log odds, with the mean training loss at intervals."""

    trees: list[SparseTree]
    losses: list[tuple[float, float]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        is_positive: Column,
        params: Boosting,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit boosted trees with logistic loss, using one pass per level of each tree.

        Ties between splits go to the lower column index, regardless of partitioning.
        """
        if params.max_depth > NODE_BITS:
            raise ValueError(f"trees can't be deeper than {NODE_BITS}")
        num_rows, num_entries = rows.agg(F.count("*"), F.sum(F.size("indices"))).first()
        if not num_rows:
            return cls([], [])
        entries_df = rows.select(
            F.explode(F.arrays_zip("indices", "values")).alias("cell")
        )
        num_cells = entries_df.agg(F.approx_count_distinct(F.xxhash64("cell"))).first()[
            0
        ]
        num_shards = max(math.ceil(num_cells / CELLS_PER_BAND), 1)
        sort_key = random_sort_key(key, seed, "resample")
        target = is_positive.cast("double")
        training_df = rows.select(
            sort_key.alias("draw"), target.alias("target"), "indices", "values"
        )
        rows_per_task = math.ceil(
            ENTRIES_PER_TASK * num_rows / (num_rows + (num_entries or 0))
        )
        trees, losses = [], []
        block_rows = rows_per_task * ENTRIES_PER_BLOCK // ENTRIES_PER_TASK
        block_options = {"convert": to_sparse_block, "block_rows": block_rows}
        with CachedBlocks(
            training_df, "draw", num_rows, rows_per_task, **block_options
        ) as blocks:
            max_cells_sent = min(
                num_entries or 0, num_cells * blocks.tasks * 2 ** (params.max_depth - 1)
            )
            collect_to_driver = num_shards == 1 and max_cells_sent <= MAX_GATHERED_CELLS
            for tree_no in range(1, params.trees + 1):
                with IncrementalSums(
                    blocks, Histogram.merge, num_shards, collect_to_driver
                ) as histograms:
                    trees.append(
                        _BoostingRound(
                            params, seed % 2**31 + tree_no, num_shards
                        ).grow(histograms)
                    )
                blocks.update(_update_margins, trees[-1])
                if tree_no % LOSS_EVAL_INTERVAL == 0 or tree_no == params.trees:
                    losses.append(
                        (tree_no, float(blocks.total(_total_log_loss)) / num_rows)
                    )
        return cls(trees, losses)

    def with_probability(
        self, rows: DataFrame, output_col: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return `keep_cols` and the positive-class probability as `output_col`, without a shuffle."""

        def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
            block = to_sparse_block(batch.select(["indices", "values"]))
            yield [
                *batch.columns[: len(keep_cols)],
                reduce(_update_margins, self.trees, block)["margin"],
            ]

        schema = StructType(
            [*rows.select(*keep_cols).schema, StructField(output_col, DoubleType())]
        )
        scored_df = map_batches(
            rows.select(*keep_cols, "indices", "values"), score_batch, schema
        )
        return scored_df.withColumn(output_col, logistic(F.col(output_col)))

    def split_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per split. Stored values at or above `threshold` go to the high child."""
        rows = [
            (
                tree_no,
                node,
                tree.cell[node] >> CODE_BITS,
                threshold,
                tree.absent_high[node],
                gain,
            )
            for tree_no, tree in enumerate(self.trees, start=1)
            for node, (threshold, gain) in enumerate(
                zip(bin_lower_bound((tree.cell & CODE_MASK) + 1), tree.gain)
            )
            if tree.low_child[node] != LEAF
        ]
        schema = "tree int, node int, index bigint, threshold double, absent_high boolean, gain double"
        return create_small_df(spark, rows, schema)

    def loss_table(self, spark: SparkSession) -> DataFrame:
        """Return the mean training log loss after every ten trees and after the last tree."""
        return create_small_df(spark, self.losses, "trees int, log_loss double")


@dataclass(frozen=True)
class _BoostingRound:
    """Grows a single tree; `stream` seeds its row and column subsampling."""

    setting: Boosting
    stream: int
    bands: int

    def grow(self, histograms: IncrementalSums) -> SparseTree:
        tree = SparseTree.of_leaves(0, np.zeros(1))
        active_nodes = np.zeros(1, int)
        nodes_to_scan, derive_fn = active_nodes, None
        while len(active_nodes) and tree.depth[-1] < self.setting.max_depth:
            shard_splits = histograms.advance(
                partial(self._by_band, tree, nodes_to_scan), derive_fn, self._search
            )
            best_splits = reduce(Splits.better, shard_splits)
            if not tree.depth[-1]:
                tree = replace(tree, value=self._values(best_splits.whole))
            is_split = best_splits.gain > self.setting.min_gain + ROUNDING
            splits = Splits(*(field[..., is_split] for field in best_splits))
            child_sums = np.stack(
                [splits.low, splits.whole - splits.low], axis=2
            ).reshape(2, -1)
            is_active = child_sums[1] >= 2 * self._least
            first_child = len(tree.depth)
            nodes_to_scan, derive_fn = _plan_histogram_subtraction(
                is_split, first_child, child_sums[1], is_active
            )
            tree = tree.divided(
                active_nodes[is_split], splits, self._values(child_sums)
            )
            active_nodes = first_child + np.flatnonzero(is_active)
        return tree

    @property
    def _least(self) -> float:
        return max(self.setting.min_leaf / 4, UNIT)

    def _values(self, sums: np.ndarray) -> np.ndarray:
        return self.setting.learning_rate * sums[0] / (sums[1] + _LOSS.ridge)

    def _by_band(
        self, tree: SparseTree, nodes: np.ndarray, block: Block
    ) -> Iterator[tuple[int, Histogram]]:
        histogram = self._histogram(tree, nodes, block)
        shard_ids = histogram.column % self.bands
        ends = np.bincount(shard_ids, minlength=self.bands).cumsum()
        shard_indices = np.split(np.argsort(shard_ids, kind="stable"), ends[:-1])
        return enumerate(map(histogram.select, shard_indices))

    def _histogram(
        self, tree: SparseTree, nodes: np.ndarray, block: Block
    ) -> Histogram:
        """Build a histogram with one slot per element of `nodes`; `LEAF` slots stay empty."""
        node_slots = np.full(len(tree.depth), len(nodes))
        node_slots[nodes[nodes != LEAF]] = np.flatnonzero(nodes != LEAF)
        is_sampled = (
            derive_random_bits(block["draw"], self.stream)
            < self.setting.row_share * 2**16
        )
        row_slots = np.where(is_sampled, node_slots[tree.leaves(block)], len(nodes))
        grad_hess = (
            np.rint(_LOSS.derivatives(block["margin"], block["target"]) / UNIT) * UNIT
        )
        return Histogram.of(block, row_slots, len(nodes), grad_hess)

    def _search(self, histogram: Histogram) -> Splits:
        is_sampled = (
            derive_random_bits(histogram.column, self.stream)
            < self.setting.column_share * 2**16
        )
        return histogram.select(is_sampled).best_splits(self._least, _LOSS.ridge)


def _plan_histogram_subtraction(
    is_split: np.ndarray, first_child: int, hessians: np.ndarray, is_active: np.ndarray
) -> tuple[np.ndarray, Callable[[Histogram, Histogram], Histogram]]:
    """Return each node's child to scan (or `LEAF`) and a function deriving the child histograms.

    `hessians` and `is_active` describe the children, two for each node where `is_split` is true.
    The derived histogram covers only the active children.
    """
    smaller_child = 2 * np.arange(is_split.sum()) + hessians.reshape(-1, 2).argmin(
        axis=1
    )
    slots = np.where(is_active, is_active.cumsum() - 1, -1)
    nodes_to_scan, smaller_slots, larger_slots = np.full((3, len(is_split)), LEAF)
    nodes_to_scan[is_split] = np.where(
        is_active[smaller_child ^ 1], first_child + smaller_child, LEAF
    )
    smaller_slots[is_split], larger_slots[is_split] = (
        slots[smaller_child],
        slots[smaller_child ^ 1],
    )

    def derive_child_histograms(
        parent_hist: Histogram, smaller_hist: Histogram
    ) -> Histogram:
        larger_hist = parent_hist.less(smaller_hist).moved(
            larger_slots, is_active.sum()
        )
        return larger_hist.merge(smaller_hist.moved(smaller_slots, is_active.sum()))

    return nodes_to_scan, derive_child_histograms


def _update_margins(block: Block, tree: SparseTree) -> Block:
    return block | {"margin": block["margin"] + tree.value[tree.leaves(block)]}


def _total_log_loss(block: Block) -> float:
    return np.logaddexp(0, block["margin"] * (1 - 2 * block["target"])).sum()
