"""Expense and churn models for insurance policies."""

from tabloom.jobs.insurance.churn import churn_logistic_model, churn_risk_ranking
from tabloom.jobs.insurance.expenses import (
    auto_expenses_fit_metrics,
    auto_expenses_regression,
    auto_expenses_scoring,
    medical_expenses_regression,
)
from tabloom.jobs.insurance.exploration import (
    policies_correlation_matrix,
    policies_lowess_trends,
    policies_pairs_grid,
)

__all__ = [
    "auto_expenses_fit_metrics",
    "auto_expenses_regression",
    "auto_expenses_scoring",
    "churn_logistic_model",
    "churn_risk_ranking",
    "medical_expenses_regression",
    "policies_correlation_matrix",
    "policies_lowess_trends",
    "policies_pairs_grid",
]
