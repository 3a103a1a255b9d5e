"""Unpenalised logistic regression by Newton's method, and stepwise selection by AIC."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.distributions import normal_p_value
from tabloom.functions.numbers import logistic
from tabloom.models.design import INTERCEPT, DesignSpec
from tabloom.models.moments import Moments
from tabloom.plans.blocks import Block, CachedBlocks
from tabloom.plans.materialize import checkpoint, create_small_df

MAX_ITERATIONS = 50
# A fit has converged when a Newton step would reduce the deviance by less than this fraction.
TOLERANCE = 1e-15
ROWS_PER_TASK = 20_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds estimates and standard errors, intercept first; NaN for collinear terms."""

    design: DesignSpec
    estimates: np.ndarray
    std_errors: np.ndarray
    n: int
    positives: int
    deviance: float
    converged: bool = True

    @property
    def null_deviance(self) -> float:
        """The deviance of the intercept-only model."""
        counts = (self.positives, self.n - self.positives)
        return (
            sum(-2.0 * count * np.log(count / self.n) for count in counts if count)
            + 0.0
        )

    @property
    def aic(self) -> float:
        """The deviance plus twice the number of independent coefficients."""
        return self.deviance + 2 * int(np.isfinite(self.estimates).sum())

    def probability(self) -> Column:
        """Return the positive-class probability from raw columns; null for invalid rows."""
        return logistic(self.design.weighted_sum(self.estimates))


def coefficient_table(
    spark: SparkSession, models: Mapping[str, LogisticModel]
) -> DataFrame:
    """Return one row per model and term, with its Wald test and the model's deviances and AIC."""
    rows = []
    for name, model in models.items():
        fit_stats = (model.n, model.deviance, model.null_deviance, model.aic)
        z_values = model.estimates / np.where(
            model.std_errors > 0, model.std_errors, np.nan
        )
        terms = zip(
            [INTERCEPT, *model.design.terms],
            model.estimates,
            model.std_errors,
            z_values,
        )
        rows += [(name, *term, normal_p_value(term[-1]), *fit_stats) for term in terms]
    schema = (
        "model string, term string, estimate double, std_error double, z_value double, "
        "p_value double, n bigint, deviance double, null_deviance double, aic double"
    )
    return create_small_df(spark, rows, schema)


@dataclass
class _NewtonState:
    """Optimiser state for one model: its standardised columns, weights and last accepted iterate."""

    columns: list[int]
    weights: np.ndarray
    accepted: np.ndarray | None = None
    covariance: np.ndarray | None = None
    deviance: float = np.inf
    done: bool = False

    def advance(
        self, deviance: float, gradient: np.ndarray, information: np.ndarray
    ) -> None:
        if deviance > self.deviance * (1 + 1e-10):
            self.weights = (self.weights + self.accepted) / 2
            return
        self.accepted, self.deviance = self.weights, deviance
        self.covariance = np.linalg.pinv(information, hermitian=True)
        step = self.covariance @ gradient
        self.weights = self.weights + step
        self.done = step @ gradient < TOLERANCE * (deviance + 1)


class LogisticFitter:
    """Fits multiple models on subsets of a design's terms, sharing passes over the data.

    Rows with identical term values are pre-aggregated, so for low-cardinality data such as flags
    and small counts each pass only scans a few distinct covariate patterns.
    """

    def __init__(self, df: DataFrame, is_positive: Column, design: DesignSpec):
        """Aggregate and cache rows that are valid for the design and have a non-null label."""
        patterns_df = checkpoint(
            df.filter(design.is_usable() & is_positive.isNotNull())
            .groupBy(design.vector().alias("terms"))
            .agg(F.count("*").alias("rows"), F.count_if(is_positive).alias("positives"))
        )
        totals_df = patterns_df.agg(F.count("*"), F.sum("rows"), F.sum("positives"))
        num_patterns, num_rows, num_positives = totals_df.first()
        self.design = design
        self.rows = num_rows or 0
        self.positives = num_positives or 0
        self._blocks = CachedBlocks(patterns_df, "terms", num_patterns, ROWS_PER_TASK)
        self._moments = self._blocks.total(
            lambda b: Moments.of_matrix(b["terms"]), Moments.merge
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.close()

    def fit(
        self,
        designs: Sequence[DesignSpec],
        warm_starts: Sequence[LogisticModel] | None = None,
    ) -> list[LogisticModel]:
        """Fit each design, optionally warm-starting from the estimates of a similar model."""
        if not self.rows:
            nan_arrays = [
                np.full((2, len(design.terms) + 1), np.nan) for design in designs
            ]
            return [
                LogisticModel(d, *nans, 0, 0, np.nan)
                for d, nans in zip(designs, nan_arrays)
            ]
        states = list(map(self._start, designs, warm_starts or [None] * len(designs)))
        for _ in range(MAX_ITERATIONS):
            if not (active_states := [state for state in states if not state.done]):
                break
            iterates = [(state.columns, state.weights) for state in active_states]
            model_stats = self._blocks.total(
                partial(_compute_newton_stats, moments=self._moments, points=iterates)
            )
            for state, stats in zip(active_states, model_stats):
                state.advance(*stats)
        return list(map(self._finish, designs, states))

    def _to_raw_units(self, columns: list[int]) -> np.ndarray:
        """Return the matrix that maps standardised weights back to the original scale."""
        term_moments = self._moments.select(columns)
        transform = np.diag([1.0, *(1 / term_moments.deviation())])
        transform[0, 1:] = -term_moments.mean / term_moments.deviation()
        return transform

    def _start(
        self, design: DesignSpec, warm_start: LogisticModel | None
    ) -> _NewtonState:
        term_indices = self.design.positions(design.terms)
        columns = [
            term_indices[i]
            for i in self._moments.select(term_indices).independent_columns()
        ]
        if warm_start is None:
            return _NewtonState(columns, np.zeros(len(columns) + 1))
        slopes = np.zeros(len(self.design.terms))
        slopes[self.design.positions(warm_start.design.terms)] = np.nan_to_num(
            warm_start.estimates[1:]
        )
        intercept = warm_start.estimates[0] + slopes @ self._moments.mean
        return _NewtonState(
            columns,
            np.array([intercept, *(slopes * self._moments.deviation())[columns]]),
        )

    def _finish(self, design: DesignSpec, state: _NewtonState) -> LogisticModel:
        term_indices = self.design.positions(design.terms)
        transform = self._to_raw_units(state.columns)
        coef_indices = [
            0,
            *(term_indices.index(column) + 1 for column in state.columns),
        ]
        estimates, std_errors = np.full((2, len(term_indices) + 1), np.nan)
        estimates[coef_indices] = transform @ (
            state.weights if state.done else state.accepted
        )
        covariance = transform @ state.covariance @ transform.T
        std_errors[coef_indices] = np.sqrt(np.abs(covariance.diagonal()))
        if not state.done:
            log.warning("a logistic fit hasn't converged in %d passes", MAX_ITERATIONS)
        fit_stats = self.rows, self.positives, state.deviance, bool(state.done)
        return LogisticModel(design, estimates, std_errors, *fit_stats)


def _compute_newton_stats(
    block: Block, moments: Moments, points: list[tuple[list[int], np.ndarray]]
) -> list:
    """Compute each model's deviance, gradient and Fisher information matrix on one block."""
    standardised = (block["terms"] - moments.mean) / np.maximum(
        moments.deviation(), 1e-300
    )
    counts = block["rows"]
    positives = block["positives"]
    stats = []
    for columns, weights in points:
        design_matrix = np.column_stack(
            [np.ones(len(counts)), standardised[:, columns]]
        )
        log_odds = design_matrix @ weights
        log_p_pos = -np.logaddexp(0, -log_odds)
        log_p_neg = -np.logaddexp(0, log_odds)
        p_pos = np.exp(log_p_pos)
        p_neg = np.exp(log_p_neg)
        deviance = -2 * (positives @ log_p_pos + (counts - positives) @ log_p_neg)
        gradient = design_matrix.T @ (positives * p_neg - (counts - positives) * p_pos)
        stats.append(
            (
                deviance,
                gradient,
                (design_matrix.T * (counts * p_pos * p_neg)) @ design_matrix,
            )
        )
    return stats


def fit_logistic_model(
    df: DataFrame, is_positive: Column, design: DesignSpec
) -> LogisticModel:
    """Fit one model on rows that are valid for the design and have a non-null label."""
    with LogisticFitter(df, is_positive, design) as fitter:
        return fitter.fit([design])[0]


class SelectionStep(NamedTuple):
    """A stepwise selection step: the predictor added or removed, the new set and its model."""

    changed: str | None
    predictors: frozenset[str]
    model: LogisticModel


def stepwise_selection(
    df: DataFrame,
    is_positive: Column,
    predictors: Sequence[str],
    levels: Mapping[str, Sequence[str]],
) -> dict[str, list[SelectionStep]]:
    """Run `forward` selection and `backward` elimination until the AIC stops improving.

    All levels of a categorical predictor are added or removed together, and ties go to the earlier
    predictor. At each step, the candidates for both directions are fitted in one batch, each
    warm-started from the model it would replace.
    """

    def build_design(subset: frozenset[str]) -> DesignSpec:
        return DesignSpec.of([name for name in predictors if name in subset], levels)

    initial = {"forward": frozenset(), "backward": frozenset(predictors)}
    with LogisticFitter(df, is_positive, build_design(initial["backward"])) as fitter:
        models = fitter.fit([build_design(subset) for subset in initial.values()])
        paths = {
            direction: [SelectionStep(None, initial[direction], model)]
            for direction, model in zip(initial, models)
        }
        active = list(paths)
        while candidates := [
            (direction, name, paths[direction][-1].predictors ^ {name})
            for direction in active
            for name in predictors
            if (name in paths[direction][-1].predictors) == (direction == "backward")
        ]:
            models = fitter.fit(
                [build_design(subset) for _, _, subset in candidates],
                [paths[direction][-1].model for direction, _, _ in candidates],
            )
            best = {direction: paths[direction][-1] for direction in active}
            for (direction, name, subset), model in zip(candidates, models):
                if model.aic < best[direction].model.aic * (1 - 1e-12):
                    best[direction] = SelectionStep(name, subset, model)
            active = [
                direction
                for direction in active
                if best[direction] is not paths[direction][-1]
            ]
            for direction in active:
                paths[direction].append(best[direction])
    return paths
