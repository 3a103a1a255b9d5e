"""Edge-case tests for the regression models and the optimiser."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.models.design import DesignSpec
from tabloom.models.linear import fit_linear_model
from tabloom.models.logistic import fit_logistic_model
from tabloom.models.quasi_newton import minimize_columns

DESIGN = DesignSpec.of(["x"]).extended(
    constant="0.1", shifted="3 * x - 7", other="id % 3"
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(3000, numPartitions=3).withColumn("x", F.expr("1e9D + id % 10"))


def test_least_squares_drops_collinear_terms_and_keeps_precision_with_large_offset(
    rows,
):
    model = fit_linear_model(
        rows.withColumn("y", F.expr("2 * (id % 10) + id % 3")), "y", DESIGN
    )
    np.testing.assert_allclose(model.estimates, [-2e9, 2, np.nan, np.nan, 1], rtol=1e-8)
    assert model.r_squared == pytest.approx(1)


def test_logistic_fit_drops_collinear_terms_and_matches_positive_rate(rows):
    is_positive = F.pmod(F.xxhash64("id"), 12) < F.col("id") % 10
    model = fit_logistic_model(rows, is_positive, DESIGN)
    assert list(np.isnan(model.estimates)) == [False, False, True, True, False]
    assert model.aic == pytest.approx(model.deviance + 6)
    assert rows.agg(F.avg(model.probability())).first()[0] == pytest.approx(
        model.positives / 3000
    )


def test_logistic_fit_terminates_on_separable_classes(rows):
    assert fit_logistic_model(rows, F.col("id") % 10 > 4, DESIGN).deviance < 1e-6


def test_columns_are_minimised_independently():
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(40, 6)) * np.arange(1, 7)
    targets = rng.normal(size=(40, 3))

    def objective(points, column_indices):
        residuals = matrix @ points - targets[:, column_indices]
        return np.square(residuals).sum(axis=0), 2 * matrix.T @ residuals

    solution = minimize_columns(objective, np.ones((6, 3)), first_step=1.0)
    assert objective(solution, range(3))[0] == pytest.approx(
        np.linalg.lstsq(matrix, targets)[1], rel=0.01
    )
