"""Helpers for the spam filter score log, in which redelivered rows are exact duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.operators.reports import ClassificationSpec

SPAM = ClassificationSpec(
    "ham", "spam", "prob_spam", actual="actual_type", predicted="predict_type"
)
LABELS = (SPAM.negative, SPAM.positive)


def has_valid_prediction() -> Column:
    """Check that both the actual and predicted labels are valid."""
    return F.col(SPAM.actual).isin(*LABELS) & F.col(SPAM.predicted).isin(*LABELS)


def has_valid_score() -> Column:
    """Check that the actual label is valid and the score is in [0, 1]."""
    return F.col(SPAM.actual).isin(*LABELS) & F.col(SPAM.score).between(0, 1)


def scored_on() -> Column:
    """Return the date on which the case was scored."""
    return F.col("scored_at").cast("date").alias("scored_on")


def deduplicate_cases(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the case id, model, actual label and `columns`, and drop duplicate rows."""
    return log.select("case_id", "model", SPAM.actual, *columns).distinct()
