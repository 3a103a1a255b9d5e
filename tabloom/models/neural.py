"""Neural network regression with one hidden layer of logistic units and a linear output.

MLlib has no multilayer perceptron regressor. The networks are small, so they are trained with
Levenberg-Marquardt: each pass aggregates a square matrix with one row and column per weight, and
training converges in a few dozen passes.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.scaling import RANGE, Scaler
from tabloom.plans.blocks import Block, CachedBlocks, with_computed_columns

NUM_STARTS = 4
# After this many passes, only the best run of each network continues training.
TRIAL_PASSES = 15
# A run has converged when a lightly damped step reduces its objective by less than this fraction.
TOLERANCE = 1e-4
ROWS_PER_TASK = 5000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Architecture:
    """The number of hidden units and the L2 regularisation strength."""

    hidden_units: int
    penalty: float = 0.0


@dataclass(frozen=True)
class NeuralNetwork:
    """A fitted network: the min-max input scaler and both layers' weights, each with its bias last.

    `converged` is false if training reached the iteration limit before converging.
    """

    scaler: Scaler
    hidden_weights: np.ndarray
    output_weights: np.ndarray
    converged: bool = True


def fit_networks(
    df: DataFrame,
    key: str,
    target: str,
    scaler: Scaler,
    architectures: Mapping[str, Architecture],
    max_iterations: int,
    seed: int,
) -> dict[str, NeuralNetwork]:
    """Fit each architecture from several random initialisations, sharing passes over the data."""
    num_rows, mean, stddev = df.agg(
        F.count("*"), F.avg(target), F.stddev_pop(target)
    ).first()
    rng = np.random.default_rng(seed % 2**32)
    num_inputs = len(scaler.columns)
    runs_by_name = {
        name: [
            _TrainingRun.at_random(
                architecture, num_inputs, mean or 0, stddev or 0, rng
            )
            for _ in range(NUM_STARTS)
        ]
        for name, architecture in architectures.items()
    }
    train_df = df.select(
        key, scaler.vector(RANGE).alias("inputs"), F.col(target).alias("target")
    )
    with CachedBlocks(train_df, key, num_rows, ROWS_PER_TASK) as blocks:
        for iteration in range(1, max_iterations + 1):
            active_runs = [
                run for runs in runs_by_name.values() for run in runs if not run.done
            ]
            if not (active_runs and num_rows):
                break
            trial_weights = [
                _unpack_weights(run.trial, num_inputs) for run in active_runs
            ]
            run_stats = blocks.total(
                partial(_compute_gauss_newton_stats, networks=trial_weights)
            )
            for run, stats in zip(active_runs, run_stats):
                run.advance(*stats)
            if iteration == TRIAL_PASSES:
                runs_by_name = {
                    name: [_select_best_run(runs)]
                    for name, runs in runs_by_name.items()
                }
    best_runs = {name: _select_best_run(runs) for name, runs in runs_by_name.items()}
    if unconverged := [name for name, run in best_runs.items() if not run.done]:
        log.warning(
            "the fit of %s hasn't converged in %d passes", unconverged, max_iterations
        )
    return {
        name: NeuralNetwork(
            scaler, *_unpack_weights(run.weights, num_inputs), bool(run.done)
        )
        for name, run in best_runs.items()
    }


def with_predictions(
    df: DataFrame, networks: Mapping[str, NeuralNetwork], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and a prediction column per network; all must share one scaler."""

    def predict(block: Block) -> list[np.ndarray]:
        inputs = _append_bias(block["inputs"])
        return [
            _hidden_activations(inputs, net.hidden_weights) @ net.output_weights
            for net in networks.values()
        ]

    inputs = {"inputs": next(iter(networks.values())).scaler.vector(RANGE)}
    return with_computed_columns(
        df, inputs, predict, ", ".join(f"{n} double" for n in networks), keep
    )


@dataclass
class _TrainingRun:
    """State of one run: the best `weights` so far, their statistics and the next `trial` weights."""

    penalty: float
    weights: np.ndarray
    trial: np.ndarray
    objective: float = np.inf
    descent: np.ndarray | None = None
    curvature: np.ndarray | None = None
    damping: float = 0.1
    done: bool = False

    @classmethod
    def at_random(
        cls,
        architecture: Architecture,
        num_inputs: int,
        target_mean: float,
        target_stddev: float,
        rng: np.random.Generator,
    ) -> Self:
        hidden_weights = rng.normal(size=(num_inputs, architecture.hidden_units))
        output_weights = rng.normal(scale=target_stddev, size=architecture.hidden_units)
        # The biases centre each hidden unit on the input range and the output on the target mean.
        hidden_biases = -hidden_weights.sum(axis=0) / 2
        output_bias = target_mean - output_weights.sum() / 2
        weights = np.hstack(
            [hidden_weights.ravel(), hidden_biases, output_weights, output_bias]
        )
        return cls(architecture.penalty, weights, weights)

    def advance(
        self, squared_error: float, descent: np.ndarray, curvature: np.ndarray
    ) -> None:
        objective = squared_error + self.penalty * self.trial @ self.trial
        if objective < self.objective:
            self.done = (
                self.objective - objective < TOLERANCE * objective
                and self.damping < 1e-3
            )
            self.weights, self.objective, self.damping = (
                self.trial,
                objective,
                self.damping / 5,
            )
            self.descent = descent - self.penalty * self.weights
            self.curvature = curvature + self.penalty * np.eye(len(curvature))
        else:
            self.damping *= 4
            self.done = self.damping > 1e6 or self.curvature is None
        if not self.done:
            diagonal = self.curvature.diagonal()
            damped = self.curvature + np.diag(
                self.damping * diagonal + 1e-12 * diagonal.max()
            )
            self.trial = self.weights + np.linalg.solve(damped, self.descent)


def _select_best_run(runs: Sequence[_TrainingRun]) -> _TrainingRun:
    return min(runs, key=lambda run: run.objective)


def _unpack_weights(
    weights: np.ndarray, num_inputs: int
) -> tuple[np.ndarray, np.ndarray]:
    num_hidden = (len(weights) - 1) // (num_inputs + 2)
    return (
        weights[: -num_hidden - 1].reshape(num_inputs + 1, num_hidden),
        weights[-num_hidden - 1 :],
    )


def _append_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _hidden_activations(inputs: np.ndarray, hidden_weights: np.ndarray) -> np.ndarray:
    """Return the logistic activations plus a bias column, computed via tanh to avoid overflow."""
    return _append_bias(0.5 + 0.5 * np.tanh(inputs @ hidden_weights / 2))


def _compute_gauss_newton_stats(
    block: Block, networks: list[tuple[np.ndarray, np.ndarray]]
) -> list:
    """Compute r'r, J'r and J'J for each network, with residuals r and prediction Jacobian J."""
    inputs, stats = _append_bias(block["inputs"]), []
    for hidden_weights, output_weights in networks:
        hidden = _hidden_activations(inputs, hidden_weights)
        residuals = block["target"] - hidden @ output_weights
        preactivation_grads = (hidden * (1 - hidden) * output_weights)[:, :-1]
        hidden_jacobian = (
            inputs[:, :, None] * preactivation_grads[:, None, :]
        ).reshape(len(inputs), -1)
        jacobian = np.hstack([hidden_jacobian, hidden])
        stats.append(
            (residuals @ residuals, jacobian.T @ residuals, jacobian.T @ jacobian)
        )
    return stats
