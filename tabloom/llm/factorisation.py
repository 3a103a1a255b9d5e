"""A factorisation machine for binary classification of sparse rows.

Each feature has a weight and a latent vector, and the interaction of two features is the dot
product of their vectors. The sum over all pairs equals (square of the sum - sum of the squares)
/ 2, so scoring a row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabloom.llm.arrays import (
    group_sums,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    sigmoid,
)

_BATCH_ROWS = 64
_VALIDATION_INTERVAL = 50
_MAX_VALIDATION_ROWS = 2000


class SparseRows(NamedTuple):
    """Rows in CSR format: row i is `features` and `values` at `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        counts = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], counts)
        return SparseRows(
            counts_to_offsets(counts), self.features[entries], self.values[entries]
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of `parameters` per feature: its weight, then its latent vector."""

    parameters: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in `rows` and the gradient of the mean log loss for each."""
        margins, terms, sums = self._forward(rows)
        row_ids = counts_to_group_ids(np.diff(rows.offsets))
        grads = sums[row_ids] - terms
        grads[:, 0] = 1
        grads *= ((sigmoid(margins) - labels)[row_ids] * rows.values / len(labels))[
            :, None
        ]
        feature_ids, inverse = np.unique(rows.features, return_inverse=True)
        return feature_ids, np.column_stack(
            [np.bincount(inverse, column) for column in grads.T]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = group_sums(terms, rows.offsets)
        squares = group_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        margins = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
        return margins.astype(np.float64), terms, sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int = 600,
    learning_rate: float = 0.1,
    l2_penalty: float = 2e-3,
    seed: int = 0,
) -> FactorisationMachine:
    """Train with mini-batch AdaGrad and return the model with the lowest validation loss.

    With no training rows, the model predicts a probability of 0.5 for every row.
    """
    if not len(labels):
        return FactorisationMachine(np.zeros((n_features, rank + 1), np.float32))
    rng = np.random.default_rng(seed)
    shuffled = rng.permutation(len(labels))
    val_ids, train_ids = np.split(
        shuffled, [min(len(labels) // 5, _MAX_VALIDATION_ROWS)]
    )
    val_ids = val_ids if len(val_ids) else train_ids
    val_rows = rows.take(val_ids)
    val_signs = 1 - 2.0 * labels[val_ids]
    parameters = rng.normal(0, 0.01, (n_features, rank + 1)).astype(np.float32)
    model = FactorisationMachine(parameters)
    grad_sq_sums = np.full_like(parameters, 1e-3)
    best_parameters, best_loss = parameters, np.inf
    for step in range(1, steps + 1):
        batch = rng.choice(train_ids, min(_BATCH_ROWS, len(train_ids)), replace=False)
        feature_ids, gradient = model.gradient(rows.take(batch), labels[batch])
        gradient += l2_penalty * parameters[feature_ids]
        grad_sq_sums[feature_ids] += np.square(gradient)
        parameters[feature_ids] -= (
            learning_rate * gradient / np.sqrt(grad_sq_sums[feature_ids])
        )
        if step % _VALIDATION_INTERVAL == 0:
            loss = np.logaddexp(0, val_signs * model.margins(val_rows)).mean()
            if loss < best_loss:
                best_parameters = parameters.copy()
                best_loss = loss
    return FactorisationMachine(best_parameters)
