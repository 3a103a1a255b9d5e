"""Classify biopsies using per-class kernel density estimates of their features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import logistic
from tabloom.jobs.biopsies.neighbors import DIAGNOSES
from tabloom.models.kernel_bayes import KernelBayes
from tabloom.operators.reports import ClassificationSpec, report_classifier
from tabloom.operators.splits import (
    held_out,
    ordered_split,
    train_test_shares,
    training,
)
from tabloom.plans.materialize import spread
from tabloom.sources.runs import Run
from tabloom.sources.tables import BIOPSY_FEATURES, read_table

DIAGNOSIS_CLASSES = ClassificationSpec(*DIAGNOSES)


def biopsy_kernel_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    *,
    smoothness: Sequence[float] = (0.5, 1.0, 2.0),
    output_dir: str | None = None,
) -> DataFrame:
    """Classify held-out biopsies with kernel naive Bayes for each smoothness value.

    The model is trained on the first 75% of labelled samples by id. Low smoothness overfits and
    high smoothness underfits. A test report for each value is written to the run directory.
    """
    biopsies_df = read_table(spark, data_dir, "biopsies").withColumnRenamed(
        "diagnosis", "actual"
    )
    labelled_df = biopsies_df.filter(F.col("actual").isin(*DIAGNOSES))
    samples = ordered_split(labelled_df, "biopsy_id", train_test_shares(0.75))
    model = KernelBayes.fit(
        training(samples), BIOPSY_FEATURES, DIAGNOSIS_CLASSES.truth(), smoothness
    )
    scored_df = model.with_log_odds(
        spread(held_out(samples), "biopsy_id"), ["biopsy_id", "actual"]
    )
    classified_df = scored_df.select(
        "biopsy_id",
        "smoothness",
        "actual",
        "log_odds",
        logistic(F.col("log_odds")).alias("prob_malignant"),
        DIAGNOSIS_CLASSES.label(F.col("log_odds") > 0).alias("predicted"),
    )
    with Run(spark, "biopsy_kernel_naive_bayes", output_dir) as run:
        run.save_model("model", model)
        predictions_df = run.write("predictions", classified_df)
        report_classifier(run, predictions_df, DIAGNOSIS_CLASSES, by=["smoothness"])
    return predictions_df
