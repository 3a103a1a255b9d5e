"""Evaluation, comparison and daily monitoring of spam filters from their score logs."""

from tabloom.jobs.filters.evaluation import (
    filter_auc_comparison,
    filter_evaluation_report,
    filter_review_queue,
    filter_roc_curve,
)
from tabloom.jobs.filters.monitoring import (
    filter_daily_auc_approx,
    filter_daily_metrics_stream,
)

__all__ = [
    "filter_auc_comparison",
    "filter_daily_auc_approx",
    "filter_daily_metrics_stream",
    "filter_evaluation_report",
    "filter_review_queue",
    "filter_roc_curve",
]
