"""Multiclass support vector classifiers with a linear or Gaussian (RBF) kernel.

One binary SVM is trained per class (one-vs-rest), each minimising half its squared weight norm
plus the cost times its squared hinge loss. The SVMs for all classes and costs share the same
passes, whereas MLlib's `OneVsRest` would scan the table separately for each. The kernel is
approximated by the Nystrom method (Williams and Seeger, 2001), so the model's size doesn't grow
with the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tabloom.functions.categories import ordinal_rank
from tabloom.functions.geometry import move_to_means, squared_distances
from tabloom.models.quasi_newton import minimize_columns
from tabloom.operators.sampling import pilot_sample
from tabloom.operators.scaling import ZSCORE, Scaler
from tabloom.plans.blocks import Block, CachedBlocks, to_block, with_computed_columns
from tabloom.plans.materialize import collect_bounded

LINEAR = "linear"
GAUSSIAN = "gaussian"

MAX_CLASSES = 1000
NUM_LANDMARKS = 256
PILOT_ROWS_PER_LANDMARK = 8
# Approximate fraction of rows inside an SVM's margin, used to estimate the Hessian of the loss.
MARGIN_FRACTION = 0.05
ROWS_PER_TASK = 4000


@dataclass(frozen=True)
class FeatureMap:
    """Maps standardised inputs to model features, followed by a constant intercept column.

    The features are the Gaussian kernel values against each landmark, or the inputs themselves if
    there are no landmarks.
    """

    scaler: Scaler
    landmarks: np.ndarray
    sigma: float

    def apply(self, standardised: np.ndarray) -> np.ndarray:
        """Return the feature matrix for a block of standardised inputs."""
        features = standardised
        if len(self.landmarks):
            landmarks = self.landmarks.astype(features.dtype)
            features = np.exp(
                -np.minimum(self.sigma * squared_distances(features, landmarks), 30)
            )
        return np.column_stack([features, np.ones(len(features), features.dtype)])

    def whitening(self) -> np.ndarray:
        """Return the basis in which the L2 norm of an SVM's weights equals its kernel norm."""
        if not len(self.landmarks):
            return np.eye(len(self.scaler.columns) + 1)
        kernel = np.eye(len(self.landmarks) + 1)
        kernel[:-1, :-1] = self.apply(self.landmarks)[:, :-1]
        eigenvalues, eigenvectors = np.linalg.eigh(kernel)
        return eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
            eigenvalues[eigenvalues > 1e-5]
        )


@dataclass(frozen=True)
class SupportVectorClassifier:
    """A classifier with one column of weights per class; predicts the highest-scoring class."""

    features: FeatureMap
    classes: list[str]
    cost: float
    weights: np.ndarray


def fit_classifiers(
    df: DataFrame,
    key: str,
    label: str,
    predictors: Sequence[str],
    kernel: str,
    costs: Sequence[float],
    seed: int,
    sigma: float | None = None,
) -> list[SupportVectorClassifier]:
    """Fit one classifier per cost on the standardised predictors.

    The Gaussian kernel is exp(-sigma x squared distance). By default sigma is the inverse of the
    mean squared distance between two standardised rows.
    """
    if kernel not in (LINEAR, GAUSSIAN):
        raise ValueError(f"unknown kernel {kernel!r}: use {LINEAR!r} or {GAUSSIAN!r}")
    class_counts = dict(
        collect_bounded(df.groupBy(label).count(), MAX_CLASSES, "classes")
    )
    classes = sorted(class_counts)
    num_rows = sum(class_counts.values())
    scaler = Scaler.fit(df, predictors)
    features = FeatureMap(
        scaler, np.zeros((0, len(predictors))), sigma or 0.5 / len(predictors)
    )
    if not num_rows:
        return [
            SupportVectorClassifier(features, [], cost, np.zeros((0, 0)))
            for cost in costs
        ]
    train_df = df.select(
        key,
        (ordinal_rank(label, classes) - 1).alias("class"),
        scaler.vector(ZSCORE).alias("vector"),
    )
    if kernel == GAUSSIAN:
        pilot_df = pilot_sample(
            train_df, key, num_rows, NUM_LANDMARKS * PILOT_ROWS_PER_LANDMARK, seed
        )
        sample = to_block(pilot_df.toArrow())["vector"]
        distinct = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        features = replace(
            features, landmarks=move_to_means(sample, distinct[:NUM_LANDMARKS], steps=3)
        )
    with CachedBlocks(train_df, key, num_rows, ROWS_PER_TASK) as blocks:
        weights = _fit_weights(blocks, features, len(classes), costs)
    return [
        SupportVectorClassifier(features, classes, cost, model_weights)
        for cost, model_weights in zip(costs, np.hsplit(weights, len(costs)))
    ]


def with_predictions(
    df: DataFrame, classifiers: dict[str, SupportVectorClassifier], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns plus one column of predicted classes per named classifier.

    All classifiers must come from the same `fit_classifiers` call.
    """
    first = next(iter(classifiers.values()))

    def predict(block: Block) -> list[np.ndarray]:
        if not first.classes:
            return [np.full(len(block["vector"]), None)] * len(classifiers)
        features = first.features.apply(block["vector"])
        classes = np.array(first.classes, object)
        return [
            classes[(features @ clf.weights).argmax(axis=1)]
            for clf in classifiers.values()
        ]

    schema = ", ".join(f"`{name}` string" for name in classifiers)
    inputs = {"vector": first.features.scaler.vector(ZSCORE)}
    return with_computed_columns(df, inputs, predict, schema, keep)


def _fit_weights(
    blocks: CachedBlocks, features: FeatureMap, num_classes: int, costs: Sequence[float]
) -> np.ndarray:
    """Fit the feature weights of all binary SVMs, ordered by cost and then by class."""
    basis = features.whitening()
    svm_costs = np.repeat(np.array(costs, float), num_classes)

    def compute_gram_matrix(block: Block) -> np.ndarray:
        whitened = features.apply(block["vector"]) @ basis
        return whitened.T @ whitened

    # The Hessian is nearly diagonal along the features' principal axes, so it is cheap to invert.
    eigenvalues, eigenvectors = np.linalg.eigh(blocks.total(compute_gram_matrix))
    rotated_basis = basis @ eigenvectors

    def objective(
        weights: np.ndarray, svm_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        raw_weights = (rotated_basis @ weights).astype(np.float32)
        loss_fn = partial(
            _hinge_loss_and_gradient,
            features=features,
            weights=raw_weights,
            own_class=svm_ids % num_classes,
        )
        loss, gradient = blocks.total(loss_fn)
        value = np.square(weights).sum(axis=0) / 2 + svm_costs[svm_ids] * loss
        return value, weights + svm_costs[svm_ids] * (rotated_basis.T @ gradient)

    hessian_diag = 1 + 2 * MARGIN_FRACTION * np.outer(
        np.maximum(eigenvalues, 0), svm_costs
    )
    return rotated_basis @ minimize_columns(
        objective, hessian_diag, first_step=MARGIN_FRACTION
    )


def _hinge_loss_and_gradient(
    block: Block, features: FeatureMap, weights: np.ndarray, own_class: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each binary SVM's squared hinge loss and its gradient on the block."""
    feature_matrix = features.apply(block["vector"].astype(np.float32))
    signs = np.where(
        block["class"][:, None] == own_class, np.float32(1), np.float32(-1)
    )
    slack = np.maximum(1 - signs * (feature_matrix @ weights), 0)
    return np.square(slack).sum(axis=0, dtype=float), -2 * (
        feature_matrix.T @ (slack * signs)
    )
