"""Grow decision trees level by level from histograms aggregated by Spark.

One pass covers the active nodes of every tree, so ten folds or five hundred bootstrap samples take
as many passes as a single tree. MLlib's trees can't share passes between folds, don't expose their
bootstrap samples, can't be pruned and reject missing values.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np

from tabloom.models.trees.forest import LEAF, Forest
from tabloom.models.trees.gains import squared_error_fall
from tabloom.models.trees.joint_codes import JointCodes
from tabloom.models.trees.questions import CandidateSplits
from tabloom.models.trees.training import TrainingSet
from tabloom.plans.blocks import MERGE_FAN_IN, Block, CachedBlocks, add

# Maximum number of histogram cells per pass; a wider level takes several passes.
MAX_CELLS = 2**21
# Maximum number of cells collected to the driver across all tasks of a pass. Larger histograms are
# aggregated and searched on the executors, and only each node's best split is collected.
MAX_GATHERED_CELLS = 2**18

BinCodesFn = Callable[[Block, Forest, int], np.ndarray]


@dataclass(frozen=True)
class GrowthParams:
    """Split and stopping criteria. Ties go to the earlier predictor, then the lower threshold.

    A leaf needs at least `min_leaf` rows and `min_leaf_share` of the training set. A split's gain
    must exceed `min_gain`.
    """

    max_depth: int
    gain: Callable[[np.ndarray, np.ndarray], np.ndarray] = squared_error_fall
    min_split: int = 2
    min_leaf: int = 1
    min_leaf_share: float = 0.0
    min_gain: float = 0.0
    predictors_per_split: int | None = None


def own_codes(block: Block, forest: Forest, tree: int) -> np.ndarray:
    """Return the block's bin codes, using thresholds fitted without the tree's held-out fold."""
    return block["codes"][forest.left_out_folds[tree]]


def grow(
    training: TrainingSet,
    params: GrowthParams,
    left_out_folds: Sequence[int] = (0,),
    bootstrap: bool = False,
    codes_for: BinCodesFn = own_codes,
) -> Forest:
    """Grow one tree per entry of `left_out_folds`, optionally each on its own bootstrap sample."""
    candidates = training.coding.questions
    rng = np.random.default_rng(training.coding.seed % 2**32)
    min_leaf = max(params.min_leaf, math.ceil(params.min_leaf_share * training.rows), 1)
    params = replace(
        params, min_leaf=min_leaf, min_split=max(params.min_split, 2 * min_leaf)
    )

    frontier = np.arange(len(left_out_folds))
    roots = _create_leaf_nodes(frontier, 0, np.zeros((2, len(frontier))))
    forest = Forest(training.coding, np.array(left_out_folds), bootstrap, **roots)
    while training.rows and len(frontier):
        first_child = len(forest.tree)
        shuffled = rng.random((len(frontier), len(candidates.predictors))).argsort(
            axis=1
        )
        tried = np.sort(shuffled[:, : params.predictors_per_split], axis=1).astype(
            np.int16
        )
        pass_ids = candidates.widths[tried].sum(axis=1).cumsum() // MAX_CELLS
        for mask in (pass_ids == pass_id for pass_id in np.unique(pass_ids)):
            structure = replace(forest, weight=np.zeros(0), total=np.zeros(0))
            hist_fn = partial(
                _build_histograms, structure, frontier[mask], tried[mask], codes_for
            )
            splits = _search(training.blocks, hist_fn, tried[mask], candidates, params)
            forest = _apply_splits(forest, frontier[mask], *splits)
        can_split = (forest.weight >= params.min_split) & (
            forest.depth < params.max_depth
        )
        frontier = first_child + np.flatnonzero(can_split[first_child:])
    return forest


def _search(
    blocks: CachedBlocks,
    hist_fn: Callable[[Block], list[np.ndarray]],
    tried: np.ndarray,
    candidates: CandidateSplits,
    params: GrowthParams,
) -> Sequence[np.ndarray]:
    """Aggregate the histograms from `hist_fn` in one pass and return their `_best_splits`."""
    offsets = np.append(0, candidates.widths[tried].sum(axis=1).cumsum())
    if offsets[-1] * min(blocks.tasks, MERGE_FAN_IN) <= MAX_GATHERED_CELLS:
        return _best_splits(
            np.array(blocks.total(hist_fn), float), tried, candidates, params
        )
    n_batches = min(blocks.cores, len(tried))
    bounds = np.arange(n_batches + 1) * len(tried) // n_batches

    def partition_histograms(block: Block) -> Iterator[tuple[int, tuple]]:
        return enumerate(
            zip(*(np.split(hist, offsets[bounds[1:-1]]) for hist in hist_fn(block)))
        )

    def search_batch(
        batch_id: int, hist: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        batch_predictors = tried[bounds[batch_id] : bounds[batch_id + 1]]
        return _best_splits(np.array(hist, float), batch_predictors, candidates, params)

    splits_by_batch = blocks.exchange(
        partition_histograms, add, search_batch, n_batches
    )
    return [np.concatenate(parts, axis=-1) for parts in zip(*splits_by_batch.values())]


def _build_histograms(
    forest: Forest,
    nodes: np.ndarray,
    tried: np.ndarray,
    codes_for: BinCodesFn,
    block: Block,
) -> list[np.ndarray]:
    """Return the block's row counts and target sums per node, candidate predictor and bin.

    The nodes are ordered by tree, so each tree fills a contiguous range of histogram cells.
    """
    widths = forest.coding.questions.widths[tried]
    tree_starts = np.flatnonzero(np.diff(forest.tree[nodes], prepend=-1))
    positions = np.full(len(forest.tree), -1)
    positions[nodes] = np.arange(len(nodes))
    tree_hists, is_positive = [], block["target"] == 1
    is_unweighted_binary = "weight" not in block and np.array_equal(
        is_positive, block["target"]
    )
    for start, end in pairwise([*tree_starts, len(nodes)]):
        tree = forest.tree[nodes[start]]
        sample_counts = forest.times_sampled(tree, block)
        codes = codes_for(block, forest, tree)
        rows = np.flatnonzero(sample_counts > 0)
        node_idx = positions.take(forest.descend(tree, codes, rows)) - start
        active_idx = np.flatnonzero(node_idx >= 0)
        rows = rows.take(active_idx)
        node_idx = node_idx.take(active_idx)

        if is_unweighted_binary and tried.shape[1] == len(codes):
            # Per-class counts give both sums, and one bincount covers several predictors.
            n_groups, stats = (
                2 * (end - start),
                sample_counts.take(rows).astype(float)[None],
            )
            joint = JointCodes(widths[0], codes, len(rows) // n_groups)
            (counts,) = joint.sums(
                rows, 2 * node_idx + is_positive.take(rows), stats, n_groups
            )
            tree_hists.append(
                [(counts[::2] + counts[1::2]).ravel(), counts[1::2].ravel()]
            )
            continue
        tree_widths = widths[start:end]
        cell_offsets = tree_widths.cumsum().reshape(tree_widths.shape) - tree_widths
        code_offsets = tried[start:end].astype(np.intp) * codes.shape[1]
        bins = codes.ravel().take(code_offsets.T.take(node_idx, axis=1) + rows)
        cell_idx = (cell_offsets.T.take(node_idx, axis=1) + bins).ravel()

        weight = block["weight"].take(rows) if "weight" in block else np.ones(len(rows))
        stats = np.tile(
            sample_counts.take(rows) * [weight, block["target"].take(rows)], len(bins)
        )
        tree_hists.append(
            [np.bincount(cell_idx, stat, tree_widths.sum()) for stat in stats]
        )
    return [_downcast_counts(np.concatenate(parts)) for parts in zip(*tree_hists)]


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast to uint16 if lossless, since histograms dominate a pass's network traffic."""
    downcast = values.clip(0, 2**16 - 1).astype(np.uint16)
    return downcast if np.array_equal(downcast, values) else values


def _best_splits(
    hist: np.ndarray,
    tried: np.ndarray,
    candidates: CandidateSplits,
    params: GrowthParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split ID (or `LEAF`), its sums and its left ("yes") child's sums.

    The sums are the row count and the target sum.
    """
    node_sums, node, split, left = _enumerate_splits(hist, tried, candidates)
    right = node_sums[:, node] - left
    valid = (np.minimum(left[0], right[0]) >= params.min_leaf) & (
        left[0] + right[0] >= params.min_split
    )
    node, split, left, right = (
        values[..., valid] for values in (node, split, left, right)
    )

    gains = params.gain(left, right)
    max_gains = np.zeros(len(tried))
    np.maximum.at(max_gains, node, gains)
    tied = np.flatnonzero(
        (gains > params.min_gain) & (gains >= max_gains[node] * (1 - 1e-12))
    )
    best_idx = tied[np.unique(node[tied], return_index=True)[1]]
    best_split = np.full(len(tried), LEAF)
    best_left = np.zeros_like(node_sums)
    best_split[node[best_idx]] = split[best_idx]
    best_left[:, node[best_idx]] = left[:, best_idx]
    return best_split, node_sums, best_left


def _enumerate_splits(
    hist: np.ndarray, tried: np.ndarray, candidates: CandidateSplits
) -> tuple[np.ndarray, ...]:
    """Return the node sums, plus each candidate split's node, split ID and left-child sums."""
    widths = candidates.widths[tried].ravel()
    ends = widths.cumsum()
    prefix_sums = np.hstack([np.zeros((2, 1)), hist.cumsum(axis=1)])
    # Every predictor's bins sum to the node total, so use the first predictor.
    node_starts = (ends - widths)[:: tried.shape[1]]
    first_ends = ends[:: tried.shape[1]]
    node_sums = prefix_sums[:, first_ends] - prefix_sums[:, node_starts]

    cell = np.arange(hist.shape[1])
    split = cell + np.repeat(candidates.widths.cumsum()[tried].ravel() - ends, widths)
    # Skip empty bins, which would only duplicate the previous bin's split.
    cell = cell[(hist[0] > 0) & candidates.askable[split]]
    left_start = cell - (candidates.highest - candidates.lowest)[split[cell]]
    node = np.searchsorted(node_starts, cell, "right") - 1
    return (
        node_sums,
        node,
        split[cell],
        prefix_sums[:, cell + 1] - prefix_sums[:, left_start],
    )


def _apply_splits(
    forest: Forest,
    nodes: np.ndarray,
    question: np.ndarray,
    node_sums: np.ndarray,
    yes: np.ndarray,
) -> Forest:
    is_split = question != LEAF
    parents = nodes[is_split]
    sums = np.stack([yes[:, is_split], (node_sums - yes)[:, is_split]], axis=2).reshape(
        2, -1
    )
    children = _create_leaf_nodes(
        forest.tree[parents].repeat(2), forest.depth[nodes[0]] + 1, sums
    )
    arrays = {
        name: np.concatenate([getattr(forest, name), children[name]])
        for name in children
    }
    arrays["question"][nodes] = question
    arrays["weight"][nodes], arrays["total"][nodes] = node_sums
    arrays["yes_child"][parents] = len(forest.tree) + 2 * np.arange(len(parents))
    return replace(forest, **arrays)


def _create_leaf_nodes(
    trees: np.ndarray, depth: int, sums: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "tree": trees.astype(np.int32),
        "depth": np.full(len(trees), depth, np.int16),
        "question": np.full(len(trees), LEAF, np.int32),
        "yes_child": np.zeros(len(trees), np.int32),
        "weight": sums[0],
        "total": sums[1],
    }
