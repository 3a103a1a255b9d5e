"""Standard evaluation tables that a modelling job writes alongside its predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.operators import evaluation
from tabloom.plans.materialize import checkpoint
from tabloom.sources.runs import Run


@dataclass(frozen=True)
class ClassificationSpec:
    """The class labels and prediction column names of a binary classifier."""

    negative: str | int
    positive: str | int
    score: str | None = None
    actual: str = "actual"
    predicted: str = "predicted"

    def label(self, is_positive: Column) -> Column:
        """Map a boolean column to class labels, preserving nulls."""
        return F.when(is_positive, self.positive).when(~is_positive, self.negative)

    def with_verdict(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the predicted label: positive where the score exceeds the threshold."""
        return df.withColumn(self.predicted, self.label(F.col(self.score) > threshold))

    def truth(self) -> Column:
        """Return a boolean column that is true where the actual label is positive."""
        return F.col(self.actual) == self.positive

    def counts(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute the confusion counts for a DataFrame of predictions."""
        predicted_positive = F.col(self.predicted) == self.positive
        return evaluation.confusion_counts(df, self.truth(), predicted_positive, by)


def report_classifier(
    run: Run,
    predictions: DataFrame,
    spec: ClassificationSpec,
    measured_on: str = "test",
    by: Sequence[str] = (),
) -> None:
    """Write the confusion matrix and class metrics, plus the ROC curve and AUC if there is a score.

    `measured_on` prefixes each table name and is added as a column, so that training metrics
    can't be mistaken for out-of-sample estimates.
    """

    def report_label_metrics() -> None:
        report_confusion_counts(
            run, spec.counts(predictions, by), spec, measured_on, by
        )

    def report_score_metrics() -> None:
        ranking = evaluation.ScoreRanking(predictions, spec.truth(), spec.score, by)
        _write_report_tables(
            run, measured_on, roc_curve=ranking.roc_curve(), auc=ranking.auc()
        )

    run.in_background(report_label_metrics)
    if spec.score:
        run.in_background(report_score_metrics)


def report_confusion_counts(
    run: Run,
    counts: DataFrame,
    spec: ClassificationSpec,
    measured_on: str,
    by: Sequence[str] = (),
) -> None:
    """Write the confusion matrix and class metrics of `report_classifier` from confusion counts."""
    counts = checkpoint(counts)
    matrix = evaluation.binary_confusion_matrix(
        counts, spec.negative, spec.positive, by
    )
    metrics = evaluation.with_class_metrics(counts)
    _write_report_tables(
        run, measured_on, confusion_matrix=matrix, class_metrics=metrics
    )


def _write_report_tables(run: Run, measured_on: str, **tables: DataFrame) -> None:
    split_col = F.lit(measured_on).alias("measured_on")
    run.report(
        **{
            f"{measured_on}_{name}": df.select("*", split_col)
            for name, df in tables.items()
        }
    )
