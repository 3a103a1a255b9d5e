"""Naive Bayes with Gaussian kernel density estimates (KDE) as likelihoods for numeric predictors.

Summing kernels over all training rows for every scored row would be quadratic. Instead, values are
binned and each bin stores a truncated power series of its kernels, expanded about the bin centre
(Yang et al., 2003). The coefficients are plain sums and only non-empty bins are stored. Scoring a
row reads about 20 bins per density regardless of training set size. Relative error is about 1e-4.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabloom.functions.numbers import finite
from tabloom.functions.vectors import assemble_vector
from tabloom.operators.quantiles import quantile, value_distribution
from tabloom.plans.blocks import Block, to_block, with_computed_columns
from tabloom.plans.materialize import create_small_df, stage

SERIES_TERMS = 12
# The bin width is chosen so the series argument stays below this within the cutoff radius.
MAX_SERIES_ARGUMENT = 2.0
# Kernels beyond the cutoff radius sum to less than this fraction of the density floor.
TRUNCATION_TOLERANCE = 1e-4
MAX_BINS = 2**20


@dataclass(frozen=True)
class KernelDensity:
    """A Gaussian KDE with kernel standard deviation `bandwidth`, bounded below by `floor`.

    `bins` holds ascending bin indices relative to `origin`. `series` holds the series
    coefficients, with one row per power and one column per bin.
    """

    origin: float
    bandwidth: float
    floor: float
    bins: np.ndarray
    series: np.ndarray

    @property
    def reach(self) -> float:
        """The cutoff radius, in bandwidths, beyond which kernels are negligible."""
        log_threshold = (
            math.log(TRUNCATION_TOLERANCE)
            + math.log(self.floor)
            + math.log(self.bandwidth)
        )
        return math.sqrt(max(-2 * log_threshold, 16))

    @property
    def step(self) -> float:
        """The bin width, in bandwidths."""
        return 2 * MAX_SERIES_ARGUMENT / self.reach

    def __call__(self, values: np.ndarray) -> np.ndarray:
        """Evaluate the density at the given values, which must be finite."""
        positions = ((values - self.origin) / (self.bandwidth * self.step)).clip(
            -1e300, 1e300
        )
        radius = self.reach / self.step + 0.5
        bin_idx = np.searchsorted(self.bins, positions - radius)
        end_idx = np.searchsorted(self.bins, positions + radius, "right")
        sums = np.zeros(len(values))
        while len(rows := np.flatnonzero(bin_idx < end_idx)):
            offsets = (positions[rows] - self.bins[bin_idx[rows]]) * self.step
            series = np.polynomial.polynomial.polyval(
                offsets, self.series[:, bin_idx[rows]], tensor=False
            )
            sums[rows] += np.exp(-offsets * offsets / 2) * series
            bin_idx += 1
        return np.maximum(sums / (self.bandwidth * math.sqrt(2 * math.pi)), self.floor)


@dataclass(frozen=True)
class ClassConditionalDensities:
    """Negative and positive class densities for predictor index `column` at one `smoothness`."""

    column: int
    smoothness: float
    densities: list[KernelDensity]


@dataclass(frozen=True)
class KernelBayes:
    """One classifier per `smoothness`; `prior` is the prior log odds, or NaN if a class is empty."""

    predictors: list[str]
    smoothness: list[float]
    prior: float
    evidence: list[ClassConditionalDensities]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        predictors: Sequence[str],
        is_positive: Column,
        smoothness: Sequence[float] = (1.0,),
        floor: float = 0.001,
    ) -> Self:
        """Fit the densities on all finite values, scaling Silverman's bandwidth by `smoothness`.

        Densities are bounded below by `floor` divided by the predictor's range, so that a single
        outlier cannot dominate a prediction. Predictors with fewer than two distinct values in
        either class are dropped.
        """
        factors = list(dict.fromkeys(map(float, smoothness)))
        if min(factors, default=0) <= 0 or floor <= 0:
            raise ValueError("the smoothness and the floor must be positive")
        class_counts = df.agg(F.count_if(~is_positive), F.count_if(is_positive)).first()
        if not all(class_counts):
            return cls(list(predictors), factors, math.nan, [])
        exploded = F.posexplode(F.array(*map(finite, predictors))).alias(
            "column", "value"
        )
        values_df = df.select(is_positive.alias("positive"), exploded).dropna()
        counts_df = stage(
            value_distribution(values_df, "value", ["column", "positive"])
        )
        stats = {(row.column, row.positive): row for row in _describe(counts_df)}
        conditionals = [
            ClassConditionalDensities(
                column, factor, _init_densities(class_stats, factor, floor)
            )
            for column, factor in product(range(len(predictors)), factors)
            if all(
                class_stats := [
                    stats.get((column, positive)) for positive in (False, True)
                ]
            )
        ]
        prior = math.log(class_counts[1] / class_counts[0])
        return cls(
            list(predictors), factors, prior, _populate_bins(conditionals, counts_df)
        )

    def with_log_odds(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns and the positive-class `log_odds` for each `smoothness`.

        Non-finite values are ignored. The result is empty if a class was missing in training.
        """

        def score(block: Block) -> list[np.ndarray]:
            log_odds = np.full((len(block["values"]), len(self.smoothness)), self.prior)
            for conditional in self.evidence:
                rows = np.flatnonzero(
                    np.isfinite(block["values"][:, conditional.column])
                )
                values, inverse = np.unique(
                    block["values"][rows, conditional.column], return_inverse=True
                )
                log_neg, log_pos = (
                    np.log(density(values)) for density in conditional.densities
                )
                smoothness_idx = self.smoothness.index(conditional.smoothness)
                log_odds[rows, smoothness_idx] += (log_pos - log_neg)[inverse]
            return [log_odds]

        input_df = df.filter(F.lit(math.isfinite(self.prior)))
        features = assemble_vector(self.predictors)
        scored_df = with_computed_columns(
            input_df, {"values": features}, score, "log_odds array<double>", keep
        )
        zipped = F.arrays_zip(F.lit(self.smoothness).alias("smoothness"), "log_odds")
        return scored_df.select(*keep, F.inline(zipped))


def _describe(counts_df: DataFrame) -> list[Row]:
    """Collect summary statistics per predictor and class, skipping constant groups."""
    sum_of_squares = F.sum(F.expr("count * pow(value - total_sum / total_n, 2)"))
    stats_df = counts_df.groupBy("column", "positive").agg(
        F.sum("count").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        quantile(0.5).alias("median"),
        (quantile(0.75) - quantile(0.25)).alias("iqr"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("count") - 1)).alias("sd"),
    )
    return stats_df.filter("low < high").collect()


def _init_densities(
    class_stats: list[Row], factor: float, floor: float
) -> list[KernelDensity]:
    min_density = (
        floor
        / 2
        / (max(c.high for c in class_stats) / 2 - min(c.low for c in class_stats) / 2)
    )
    bandwidths = [
        0.9 * min(c.iqr / 1.34 or math.inf, c.sd) * c.n**-0.2 for c in class_stats
    ]
    return [
        KernelDensity(
            c.median,
            factor * bandwidth,
            min_density,
            np.zeros(0),
            np.zeros((SERIES_TERMS, 0)),
        )
        for c, bandwidth in zip(class_stats, bandwidths)
    ]


def _populate_bins(
    conditionals: list[ClassConditionalDensities], counts_df: DataFrame
) -> list[ClassConditionalDensities]:
    """Compute the bins and series coefficients of all densities in a single aggregation."""
    if not conditionals:
        return []
    grids = [
        (
            2 * i + positive,
            conditional.column,
            bool(positive),
            d.origin,
            d.bandwidth * d.step,
            d.step,
        )
        for i, conditional in enumerate(conditionals)
        for positive, d in enumerate(conditional.densities)
    ]
    schema = "density int, column int, positive boolean, origin double, width double, step double"
    terms = ", ".join(
        f"sum(mass * pow(gap, {k})) / {math.factorial(k)}" for k in range(SERIES_TERMS)
    )
    grids_df = F.broadcast(create_small_df(counts_df.sparkSession, grids, schema))
    binned_df = (
        counts_df.join(grids_df, ["column", "positive"])
        .withColumn(
            "place",
            F.expr("greatest(least((value - origin) / width, 1e300D), -1e300D)"),
        )
        .withColumn("gap", F.expr("(place - rint(place)) * step"))
        .withColumn("mass", F.expr("count / total_n * exp(-gap * gap / 2)"))
        .groupBy("density", F.rint("place").alias("bin"))
        .agg(F.expr(f"array({terms}) AS series"))
    )
    if len(table := binned_df.limit(MAX_BINS + 1).toArrow()) > MAX_BINS:
        raise ValueError(
            f"the densities need more than {MAX_BINS} bins; raise the smoothness"
        )
    bins = to_block(table.sort_by([("density", "ascending"), ("bin", "ascending")]))

    def attach_bins(density_id: int, density: KernelDensity) -> KernelDensity:
        bin_slice = slice(
            *np.searchsorted(bins["density"], [density_id, density_id + 1])
        )
        return replace(
            density,
            bins=bins["bin"][bin_slice],
            series=bins["series"][bin_slice].T.copy(),
        )

    return [
        replace(
            conditional,
            densities=[
                attach_bins(*item) for item in enumerate(conditional.densities, 2 * i)
            ],
        )
        for i, conditional in enumerate(conditionals)
    ]
