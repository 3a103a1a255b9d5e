"""Column-major blocks of sparse rows, and gradient histograms over their stored entries only.

An entry's `cell` packs its column index followed by a bin code for its value, and a block's entries
are sorted by cell. The bin code is the leading bits of the value, so binning needs no pass over the
table. It preserves order and distinguishes all integers up to 4,096, as well as other values that
differ by one part in 2,048.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabloom.plans.blocks import Block, to_block

CODE_BITS, COLUMN_BITS, NODE_BITS = 20, 31, 12
CODE_MASK = 2**CODE_BITS - 1
_NODE_SHIFT = CODE_BITS + COLUMN_BITS


def to_sparse_block(batch: pa.RecordBatch) -> Block:
    """Convert a batch like `to_block`, encoding `indices` and `values` as per-entry `cell` and `row`.

    Zero, null and NaN values are not stored.
    """
    indices = batch["indices"]
    values = batch["values"].flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(
        np.arange(len(batch), dtype=np.int32), indices.value_lengths().fill_null(0)
    )
    columns = indices.flatten().to_numpy().astype(np.int64)
    if len(columns) != len(values) or (columns >> COLUMN_BITS).any():
        raise ValueError(f"each value needs one index from 0 to below 2^{COLUMN_BITS}")
    float32_max = np.finfo(np.float32).max
    bits = values.clip(-float32_max, float32_max).astype(np.float32).view(np.uint32)
    codes = np.where(bits >> 31, ~bits, bits | 2**31) >> (32 - CODE_BITS)
    cells = columns << CODE_BITS | codes
    nonzero = np.flatnonzero(np.abs(values) > 0)
    nonzero = nonzero[np.argsort(cells[nonzero], kind="stable")]
    dense_block = to_block(batch.drop_columns(["indices", "values"]))
    return dense_block | {
        "cell": cells[nonzero],
        "row": rows[nonzero],
        "margin": np.zeros(len(batch)),
    }


def bin_lower_bound(codes: np.ndarray) -> np.ndarray:
    """Return the smallest value that maps to each bin code."""
    bits = codes.astype(np.uint32) << (32 - CODE_BITS)
    return np.where(bits >> 31, bits ^ 2**31, ~bits).view(np.float32).astype(float)


class Splits(NamedTuple):
    """One split per node: its loss reduction, last low-side `cell` and missing-value direction.

    `low` and `whole` hold the gradient and hessian sums of the low child and of the whole node.
    """

    gain: np.ndarray
    cell: np.ndarray
    absent_high: np.ndarray
    low: np.ndarray
    whole: np.ndarray

    def better(self, other: "Splits") -> "Splits":
        """Return the higher-gain split for each node, breaking ties by the lower cell."""
        is_better = (self.gain > other.gain) | (
            (self.gain == other.gain) & (self.cell < other.cell)
        )
        return Splits(*(np.where(is_better, a, b) for a, b in zip(self, other)))


class Histogram(NamedTuple):
    """Gradient and hessian sums for each observed (node, cell) `key`, sorted by key.

    `whole` holds the totals for each node.
    """

    key: np.ndarray
    sums: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(
        cls, block: Block, row_slots: np.ndarray, num_nodes: int, grad_hess: np.ndarray
    ) -> "Histogram":
        """Build the histogram of a block.

        `row_slots` is each row's index among the active nodes, or `num_nodes` to skip the row.
        Sorting by node is a radix sort that preserves cell order, so the cost is linear in entries.
        """
        entry_slots = row_slots.astype(np.uint16).take(block["row"])
        entries = np.flatnonzero(entry_slots < num_nodes)
        order = entries[np.argsort(entry_slots[entries], kind="stable")]
        key = entry_slots[order].astype(np.int64) << _NODE_SHIFT | block["cell"][order]
        totals = np.array(
            [
                np.bincount(row_slots, weights, num_nodes + 1)[:num_nodes]
                for weights in grad_hess
            ]
        )
        return cls(
            key, grad_hess.take(block["row"][order], axis=1), totals
        )._compressed()

    @property
    def column(self) -> np.ndarray:
        return self.key >> CODE_BITS & 2**COLUMN_BITS - 1

    def select(self, selection: np.ndarray) -> "Histogram":
        return self._replace(key=self.key[selection], sums=self.sums[:, selection])

    def merge(self, other: "Histogram") -> "Histogram":
        key = np.append(self.key, other.key)
        sums = np.hstack([self.sums, other.sums])
        order = np.argsort(key, kind="stable")
        merged = Histogram(
            key[order], sums.take(order, axis=1), self.whole + other.whole
        )
        return merged._compressed()

    def less(self, subset: "Histogram") -> "Histogram":
        """Subtract the histogram of a subset of rows. Sums are exact, so emptied cells are dropped."""
        difference = self.merge(Histogram(subset.key, -subset.sums, -subset.whole))
        return difference.select(difference.sums.any(axis=0))

    def moved(self, new_slots: np.ndarray, num_nodes: int) -> "Histogram":
        """Reindex the nodes to ascending `new_slots` out of `num_nodes`; -1 drops a node."""
        key_slots = new_slots[self.key >> _NODE_SHIFT]
        totals = np.zeros((2, num_nodes))
        totals[:, new_slots[new_slots >= 0]] = self.whole[:, new_slots >= 0]
        key = key_slots << _NODE_SHIFT | self.key & 2**_NODE_SHIFT - 1
        return Histogram(key, self.sums, totals).select(key_slots >= 0)

    def best_splits(self, min_hessian: float, l2_reg: float) -> Splits:
        """Find each node's best split, trying every cell with missing entries on either side.

        Both children need a hessian sum of at least `min_hessian`. The sums for missing entries are
        the node totals minus the sums for stored entries.
        """

        def leaf_score(sums: np.ndarray) -> np.ndarray:
            return sums[0] * sums[0] / (sums[1] + l2_reg)

        starts = np.flatnonzero(np.diff(self.key >> CODE_BITS, prepend=-1))
        sizes = np.diff(starts, append=len(self.key))
        stored_sums = np.add.reduceat(self.sums, starts, axis=1).repeat(sizes, axis=1)
        cumulative = self.sums.cumsum(axis=1)
        prefix_sums = cumulative - (cumulative - self.sums)[:, starts].repeat(
            sizes, axis=1
        )
        # One child always contains only stored entries, so this filters out most rare columns early.
        candidates = np.flatnonzero(stored_sums[1] >= min_hessian)
        node = self.key[candidates] >> _NODE_SHIFT
        prefix_sums = prefix_sums[:, candidates]
        stored_sums = stored_sums[:, candidates]
        low = np.stack(
            [prefix_sums, prefix_sums + self.whole[:, node] - stored_sums], axis=2
        ).reshape(2, -1)
        node = node.repeat(2)
        totals = self.whole[:, node]
        is_valid = np.minimum(low[1], totals[1] - low[1]) >= min_hessian
        gains = (
            (leaf_score(low) + leaf_score(totals - low) - leaf_score(totals))
            / 2
            * is_valid
        )

        num_nodes = self.whole.shape[1]
        zeros = np.zeros(num_nodes, int)
        best = Splits(
            np.zeros(num_nodes), zeros, zeros > 0, np.zeros((2, num_nodes)), self.whole
        )
        np.maximum.at(best.gain, node, gains)
        tied = np.flatnonzero(gains == best.gain[node])
        node_ids, first_idx = np.unique(node[tied], return_index=True)
        best_idx = tied[first_idx]
        best.cell[node_ids] = self.key[candidates[best_idx // 2]] & 2**_NODE_SHIFT - 1
        best.absent_high[node_ids], best.low[:, node_ids] = (
            best_idx % 2 == 0,
            low[:, best_idx],
        )
        return best

    def _compressed(self) -> "Histogram":
        starts = np.flatnonzero(np.diff(self.key, prepend=-1))
        return self._replace(
            key=self.key[starts], sums=np.add.reduceat(self.sums, starts, axis=1)
        )
