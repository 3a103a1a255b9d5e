"""Test kernel density estimation and local regression against exact NumPy references."""

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tabloom.jobs.biopsies import biopsy_kernel_naive_bayes
from tabloom.jobs.insurance import policies_lowess_trends
from tabloom.models.kernel_bayes import KernelBayes
from tabloom.operators.local_regression import lowess_trends
from tabloom.plans.materialize import create_small_df
from tabloom.sources.tables import BIOPSY_FEATURES
from tests.support import frame


def reference_log_odds(train, is_positive, test, smoothness):
    log_odds = np.full(len(test), np.log(is_positive.sum() / (~is_positive).sum()))
    for train_col, test_col in zip(train.T, test.T):
        class_values = [
            train_col[np.isfinite(train_col) & (is_positive == label)]
            for label in (False, True)
        ]
        if min(len(set(values)) for values in class_values) < 2:
            continue
        min_density = 0.001 / np.ptp(np.concatenate(class_values))
        is_finite = np.isfinite(test_col)
        for sign, values in zip((-1, 1), class_values):
            iqr = np.subtract(*np.percentile(values, [75, 25])) or np.inf
            bandwidth = (
                smoothness
                * 0.9
                * min(values.std(ddof=1), iqr / 1.34)
                * len(values) ** -0.2
            )
            kernels = np.exp(
                -(((test_col[is_finite, None] - values) / bandwidth) ** 2) / 2
            )
            density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
            log_odds[is_finite] += sign * np.log(np.maximum(density, min_density))
    return log_odds


def reference_lowess(x, y):
    grid = np.linspace(x.min(), x.max(), 101)
    robustness_weights = np.ones(len(x))
    distances = np.abs(x - grid[:, None])
    radii = np.sort(distances)[:, [2 * len(x) // 3 - 1]]
    tricube_weights = (1 - np.minimum(distances / radii, 1) ** 3) ** 3
    for _ in range(4):
        weights = np.sqrt(tricube_weights * robustness_weights)
        curve = [np.polyfit(x - point, y, 1, w=w)[1] for point, w in zip(grid, weights)]
        residuals = np.abs(y - np.interp(x, grid, curve))
        robustness_weights = (
            1 - np.minimum(residuals / (6 * np.median(residuals)), 1) ** 2
        ) ** 2
    return grid, curve


def test_posteriors_match_exact_kernel_sums(spark, sample):
    result = frame(
        biopsy_kernel_naive_bayes(spark, sample.folder), "smoothness", "biopsy_id"
    )
    biopsies = (
        sample.frame("biopsies")
        .query("diagnosis in ['B', 'M']")
        .sort_values("biopsy_id")
    )
    train, test = np.split(
        biopsies[BIOPSY_FEATURES].to_numpy(), [len(biopsies) * 3 // 4]
    )
    is_malignant = (biopsies.diagnosis == "M").to_numpy()[: len(train)]
    for smoothness in (0.5, 1.0, 2.0):
        expected = reference_log_odds(train, is_malignant, test, smoothness)
        assert np.allclose(result.log_odds[smoothness], expected, rtol=0, atol=1e-3)
    assert (result.log_odds[0.5] - result.log_odds[2.0]).abs().mean() > 0.5
    assert (result.actual == result.predicted).mean() > 0.85


def test_kernel_bayes_handles_outliers_ties_constants_and_missing_values(spark):
    rng = np.random.default_rng(5)
    is_positive = np.arange(300) % 3 == 0
    values = np.column_stack(
        [rng.standard_cauchy(300) + is_positive, rng.random(300) < 0.1, is_positive]
    )
    values[:5, 0] = [1e15, np.nan, np.inf, -1e9, -1e9 + 0.5]
    schema = "id int, y boolean, wild double, tied double, fixed double"
    df = create_small_df(spark, zip(range(300), is_positive, *values.T), schema)
    model = KernelBayes.fit(df.filter("id != 4"), df.columns[2:], F.col("y"))
    expected = reference_log_odds(
        np.delete(values, 4, 0), np.delete(is_positive, 4), values, 1
    )
    assert np.allclose(
        frame(model.with_log_odds(df, ["id"]), "id").log_odds, expected, atol=2e-3
    )
    single_class_model = KernelBayes.fit(df.filter("y"), ["wild"], F.col("y"))
    assert single_class_model.with_log_odds(df, ["id"]).isEmpty()


def test_trends_match_reference_lowess(spark, sample):
    result = frame(
        policies_lowess_trends(spark, sample.folder),
        "variable_x",
        "variable_y",
        "point_no",
    )
    policies = sample.frame("policies")
    for pair in combinations(["age", "est_value", "miles_driven", "expenses"], 2):
        x, y = policies[list(pair)].dropna().to_numpy(float).T
        (grid, curve), actual = reference_lowess(x, y), result.loc[pair]
        assert (actual.n == len(x)).all() and np.allclose(actual.x, grid)
        assert np.abs(actual.trend - curve).max() <= 1e-6 * y.std()


def test_trends_are_robust_to_outliers_and_tied_values(spark):
    df = spark.range(400).selectExpr(
        "id",
        "1 AS constant",
        "if(id < 350, 0, id) AS crowded",
        "if(id = 9, double('inf'), id) AS x",
        "if(id % 20 = 3, 1e4, 5 + 2 * id + sin(id)) AS y",
    )
    result = frame(
        lowess_trends(df, "id", df.columns[1:]), "variable_x", "variable_y", "point_no"
    )
    assert len(result) == 303 and np.isfinite(result.trend).all()
    curve = result.loc["x", "y"]
    assert (curve.n == 399).all() and np.allclose(
        curve.trend, 5 + 2 * curve.x, atol=0.2
    )
