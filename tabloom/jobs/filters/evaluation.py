"""Evaluate and compare spam filters using their logged scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.jobs.filters.score_log import (
    LABELS,
    SPAM,
    has_valid_score,
    has_valid_prediction,
    deduplicate_cases,
)
from tabloom.operators import evaluation
from tabloom.plans.materialize import checkpoint, create_small_df
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table


def filter_evaluation_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute confusion counts and all classification metrics for each filter.

    Spam is the positive class. Duplicates and rows with an invalid actual or predicted label are
    dropped.
    """
    log = read_table(spark, data_dir, "filter_scores")
    counts = checkpoint(
        SPAM.counts(
            deduplicate_cases(log.filter(has_valid_prediction()), SPAM.predicted),
            ["model"],
        )
    )
    n = evaluation.total_count().alias("n")
    metrics = evaluation.with_class_metrics(
        counts.select("model", n, *evaluation.CONFUSION_COLUMNS)
    )
    with Run(spark, "filter_evaluation_report", output_dir) as run:
        run.report(
            confusion_matrix=evaluation.binary_confusion_matrix(
                counts, *LABELS, by=["model"]
            )
        )
        return run.write("class_metrics", metrics)


def filter_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each filter.

    Each point counts the spam (`tp`) and ham (`fp`) cases scoring at or above its threshold,
    showing what that threshold would block correctly and incorrectly.
    """
    scores = deduplicate_cases(
        read_table(spark, data_dir, "filter_scores").filter(has_valid_score()),
        SPAM.score,
    )
    return evaluation.ScoreRanking(
        scores, SPAM.truth(), SPAM.score, ["model"]
    ).roc_curve()


def filter_auc_comparison(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = ("bayes", "knn")
) -> DataFrame:
    """Compute each filter's exact AUC on all its cases and on the cases scored by every filter.

    Only the paired AUC is a fair comparison, since the filters did not all score the same cases.
    """
    log = read_table(spark, data_dir, "filter_scores")
    scored_by_all = F.count("*").over(Window.partitionBy("case_id")) == len(models)
    scopes = F.when(scored_by_all, F.lit([False, True])).otherwise(F.lit([False]))
    scores = (
        deduplicate_cases(
            log.filter(has_valid_score() & F.col("model").isin(*models)), SPAM.score
        )
        .withColumn("scopes", scopes)
        .withColumn("paired", F.explode("scopes"))
    )
    auc_df = evaluation.ScoreRanking(
        scores, SPAM.truth(), SPAM.score, ["model", "paired"]
    ).auc()
    models_df = create_small_df(spark, zip(models), "model string")
    is_paired = F.col("paired")
    n_cases = F.col("n_positive") + F.col("n_negative")
    return (
        auc_df.unionByName(models_df, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            F.max(F.when(~is_paired, F.col("n_positive")).otherwise(0)).alias("n_spam"),
            F.max(F.when(~is_paired, F.col("n_negative")).otherwise(0)).alias("n_ham"),
            F.max(F.when(~is_paired, F.col("auc"))).alias("auc"),
            F.max(F.when(is_paired, n_cases).otherwise(0)).alias("n_paired"),
            F.max(F.when(is_paired, F.col("auc"))).alias("auc_paired"),
        )
    )


def filter_review_queue(
    spark: SparkSession, data_dir: str, *, uncertain: tuple[float, float] = (0.4, 0.6)
) -> DataFrame:
    """Return cases for manual review: misclassified, or with a rounded score within `uncertain`."""
    rounded_score = F.bround(SPAM.score, 2)
    is_uncertain = rounded_score.between(*uncertain)
    is_misclassified = F.col(SPAM.actual) != F.col(SPAM.predicted)
    log = read_table(spark, data_dir, "filter_scores").filter(
        has_valid_prediction() & has_valid_score()
    )
    return deduplicate_cases(
        log.filter(is_misclassified | is_uncertain),
        SPAM.predicted,
        rounded_score.alias("prob_rounded"),
        is_uncertain.alias("is_uncertain"),
        is_misclassified.alias("is_wrong"),
    )
