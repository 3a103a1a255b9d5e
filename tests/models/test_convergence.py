"""Tests that iterative fits reach their tolerance or report non-convergence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.models import kmeans, logistic
from tabloom.models.design import DesignSpec
from tabloom.models.neural import Architecture, fit_networks
from tabloom.models.quasi_newton import minimize_columns
from tabloom.operators.scaling import Scaler


def test_quasi_newton_converges_on_ill_conditioned_problem():
    curvature = np.geomspace(1, 1e5, 200)[:, None]
    evaluations = []

    def objective(points, _):
        evaluations.append(points)
        return 1e-3 + (curvature * (points - 1) ** 2).sum(axis=0) / 2, curvature * (
            points - 1
        )

    solution = minimize_columns(objective, np.ones_like(curvature), first_step=1.0)
    assert len(evaluations) > 200 and np.allclose(solution, 1, atol=0.02)


@pytest.mark.parametrize("passes, converged", [(1, False), (50, True)])
def test_kmeans_and_logistic_report_convergence(
    spark, monkeypatch, caplog, passes, converged
):
    for module in (kmeans, logistic):
        monkeypatch.setattr(module, "MAX_ITERATIONS", passes)
    df = spark.range(200).selectExpr("id", "double(id) AS x", "id % 7 < id / 30 AS y")
    (clustering,) = kmeans.fit_clusterings(df, "id", F.array("x"), [2], seed=1)
    model = logistic.fit_logistic_model(df, F.col("y"), DesignSpec.of(["x"]))
    assert clustering.converged == model.converged == converged
    assert caplog.text.count("hasn't converged") == (0 if converged else 2)


@pytest.mark.parametrize("passes, converged", [(2, False), (100, True)])
def test_neural_network_reports_convergence(spark, caplog, passes, converged):
    df = spark.range(200).selectExpr(
        "id", "double(id) AS x", "tanh(id / 50 - 2) + sin(id) AS y"
    )
    architectures = {"small": Architecture(1, penalty=0.1)}
    networks = fit_networks(
        df, "id", "y", Scaler.fit(df, ["x"]), architectures, passes, seed=1
    )
    assert networks["small"].converged == converged
    assert ("hasn't converged" in caplog.text) != converged
