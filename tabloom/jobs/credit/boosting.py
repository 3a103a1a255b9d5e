"""Predict loan default with gradient-boosted trees and AdaBoost."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit import loans as credit
from tabloom.jobs.credit.loans import (
    DEFAULT_CLASSES,
    NUM_FOLDS,
    SPLIT_COLUMNS,
    UNSCORED_CLASSES,
)
from tabloom.models.trees.boosting import boost, held_out_scores
from tabloom.models.trees.ensembles import BoostedTrees
from tabloom.models.trees.losses import AdaBoostLoss
from tabloom.models.trees.sequence import Boosting
from tabloom.models.trees.training import MAX_BINS, Resamples
from tabloom.operators.evaluation import (
    CONFUSION_COLUMNS,
    total_count,
    confusion_counts,
)
from tabloom.operators.reports import ClassificationSpec, report_confusion_counts
from tabloom.operators.splits import training
from tabloom.plans.materialize import create_small_df, spread, stage
from tabloom.sources.runs import Run

SMALL_BOOSTING_PARAMS = Boosting(trees=10, max_depth=4, learning_rate=0.5, min_leaf=20)


def credit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = SMALL_BOOSTING_PARAMS.trees,
    min_node_size: int = SMALL_BOOSTING_PARAMS.min_leaf,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a small boosted model on 90% of the loans and predict each loan's default probability."""
    loans = credit.split_loans(spark, data_dir, seed)
    params = replace(SMALL_BOOSTING_PARAMS, trees=trees, min_leaf=min_node_size)
    with Run(spark, "credit_boosted_trees", output_dir) as run:
        model = fit_and_save(run, training(loans), params, seed, max_bins)
        scored = model.with_probability(loans, DEFAULT_CLASSES.score, SPLIT_COLUMNS)
        return credit.write_holdout_results(run, scored)


def credit_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    row_share: float = 1.0,
    min_gain: float = 3.0,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit gradient-boosted trees on a 0/1 default label, reporting training loss every ten trees.

    A split must reduce the total loss by `min_gain`, which keeps deep trees from overfitting.
    """
    loans = credit.split_loans(spark, data_dir, seed)
    params = Boosting(
        trees, max_depth, learning_rate, row_share, min_gain=min_gain, min_leaf=20
    )
    classes = ClassificationSpec(0, 1, score="prob_default")
    with Run(spark, "credit_gradient_boosting", output_dir) as run:
        model = fit_and_save(run, training(loans), params, seed, max_bins)
        loans = spread(loans, "loan_id")
        run.report(
            training_loss=_compute_log_loss(
                model, training(loans), [*range(10, trees, 10), trees]
            )
        )
        scored = model.with_probability(loans, classes.score, SPLIT_COLUMNS)
        encoded = scored.withColumn("actual", DEFAULT_CLASSES.truth().cast("int"))
        return credit.write_holdout_results(run, encoded, classes)


def credit_adaboost(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    max_depth: int = 1,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit AdaBoost.M1 and return each round's weighted error, alpha and ensemble confusion counts.

    Also writes a 10-fold cross-validation report.
    """
    loans = credit.in_folds(credit.read_labelled_loans(spark, data_dir), seed)
    params = Boosting(trees, max_depth, min_leaf=0)
    loss = AdaBoostLoss()
    with credit.build_training_set(loans, seed, max_bins, NUM_FOLDS) as train:
        model = boost(train, params, loss)
        cv_signs = stage(
            held_out_scores(train, [params], Resamples(NUM_FOLDS), loss, np.sign)
        )
    scored = model.with_probability(loans, DEFAULT_CLASSES.score, ["loan_id", "actual"])
    cv_confusion = confusion_counts(
        cv_signs, F.col("positive"), F.col("score") > 0, weight="n"
    )
    with Run(spark, "credit_adaboost", output_dir) as run:
        run.save_model("model", model)
        run.report(predictions=DEFAULT_CLASSES.with_verdict(scored))
        report_confusion_counts(run, cv_confusion, UNSCORED_CLASSES, "cross_validated")
        return run.write("trace", _summarize_rounds(model, loans))


def _summarize_rounds(model: BoostedTrees, loans: DataFrame) -> DataFrame:
    errors = model.errors
    rounds = range(1, len(errors) + 1)
    alphas = 0.5 * np.log((1 - errors) / errors)
    schema = "trees int, weighted_error double, alpha double"
    round_stats = create_small_df(
        loans.sparkSession, zip(rounds, errors, alphas), schema
    )
    staged_margins = _predict_staged_margins(model, spread(loans, "loan_id"), rounds)
    confusion = confusion_counts(
        staged_margins, DEFAULT_CLASSES.truth(), F.col("margin") > 0, ["trees"]
    )
    return confusion.join(round_stats, "trees").select(
        F.col("trees").alias("round_no"),
        total_count().alias("n"),
        "weighted_error",
        "alpha",
        *CONFUSION_COLUMNS,
    )


def fit_and_save(
    run: Run, loans: DataFrame, params: Boosting, seed: int, max_bins: int
) -> BoostedTrees:
    """Fit boosted trees on labelled loans and save them with their category levels as `model`."""
    with credit.build_training_set(loans, seed, max_bins) as train:
        model = boost(train, params)
    run.save_model("model", model)
    return model


def _predict_staged_margins(
    model: BoostedTrees, loans: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Return each loan's `actual` label and its `margin` at each ensemble size in `tree_counts`."""
    scored = model.with_margins(loans, tree_counts, ["actual"])
    margins = scored.select("actual", F.posexplode("margins").alias("place", "margin"))
    return margins.withColumn(
        "trees", collection_literal(list(tree_counts), "array<int>")[F.col("place")]
    )


def _compute_log_loss(
    model: BoostedTrees, loans: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    neg_signed_margin = F.when(DEFAULT_CLASSES.truth(), -F.col("margin")).otherwise(
        F.col("margin")
    )
    loss = F.avg(F.log1p(F.exp(neg_signed_margin))).alias("log_loss")
    return _predict_staged_margins(model, loans, tree_counts).groupBy("trees").agg(loss)
