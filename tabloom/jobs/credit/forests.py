"""Predict loan default with random forests and bagged trees.

Each leaf must contain at least ten loans and at least `min_leaf_share` of all loans. Pass
`min_leaf_share=0` to allow the smallest leaves.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit import loans as credit
from tabloom.jobs.credit.loans import (
    DEFAULT_CLASSES,
    NUM_FOLDS,
    PREDICTORS,
    SPLIT_COLUMNS,
    UNSCORED_CLASSES,
)
from tabloom.models.trees.forest import Forest
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.training import MAX_BINS
from tabloom.operators.reports import report_classifier
from tabloom.operators.splits import training
from tabloom.plans.materialize import create_small_df, spread
from tabloom.sources.runs import Run

MIN_LEAF_FRACTION = 0.002
BAGGED_TREE_PARAMS = GrowthParams(max_depth=10, min_leaf=10)
FOREST_TREE_PARAMS = replace(
    BAGGED_TREE_PARAMS, predictors_per_split=math.isqrt(len(PREDICTORS))
)


def credit_random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    min_leaf_share: float = MIN_LEAF_FRACTION,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a random forest on 90% of the loans and predict each loan's default probability."""
    loans = credit.split_loans(spark, data_dir, seed)
    forest = _fit_random_forest(training(loans), trees, min_leaf_share, max_bins, seed)
    votes = forest.with_votes(spread(loans, "loan_id"), SPLIT_COLUMNS)
    scored = votes.select(*SPLIT_COLUMNS, F.col("mean").alias(DEFAULT_CLASSES.score))
    with Run(spark, "credit_random_forest", output_dir) as run:
        run.save_model("forest", forest)
        return credit.write_holdout_results(run, scored)


def credit_forest_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    min_leaf_share: float = MIN_LEAF_FRACTION,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank predictors by random forest feature importance (normalised Gini impurity decrease)."""
    loans = credit.split_loans(spark, data_dir, seed)
    forest = _fit_random_forest(training(loans), trees, min_leaf_share, max_bins, seed)
    impurity_decrease = forest.error_falls().sum(axis=0)
    importances = dict(
        zip(PREDICTORS, impurity_decrease / (impurity_decrease.sum() or 1))
    )
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank) for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def credit_forest_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 500,
    min_leaf_share: float = MIN_LEAF_FRACTION,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate a random forest on out-of-bag predictions, without a separate test set."""
    loans = credit.read_labelled_loans(spark, data_dir)
    forest = _fit_random_forest(loans, trees, min_leaf_share, max_bins, seed)
    is_default = F.when(F.col("voters") > 0, 2 * F.col("votes_yes") > F.col("voters"))
    oob_votes = forest.with_votes(
        spread(loans, "loan_id"), ["loan_id", "actual"], unseen=True
    ).select(
        "loan_id",
        "actual",
        F.col("voters").alias("oob_trees"),
        "votes_yes",
        DEFAULT_CLASSES.label(is_default).alias("predicted"),
    )
    with Run(spark, "credit_forest_out_of_bag", output_dir) as run:
        predictions = run.write("predictions", oob_votes)
        report_classifier(run, predictions, UNSCORED_CLASSES, "out_of_bag")
    return predictions


def credit_bagged_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 25,
    min_leaf_share: float = MIN_LEAF_FRACTION,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit bagged trees and return both in-sample and cross-validated predictions.

    In-sample predictions overstate performance. Compare them with the out-of-fold predictions in
    `cv_predicted` to measure the gap.
    """
    loans = credit.in_folds(credit.read_labelled_loans(spark, data_dir), seed)
    held_out_folds = [fold for fold in range(NUM_FOLDS + 1) for _ in range(trees)]
    params = replace(BAGGED_TREE_PARAMS, min_leaf_share=min_leaf_share)
    with credit.build_training_set(
        loans, seed, max_bins, len(held_out_folds), folds=NUM_FOLDS
    ) as train:
        forest = grow(train, params, held_out_folds, bootstrap=True)
    majority_label = DEFAULT_CLASSES.label(2 * F.col("votes_yes") > trees)
    passthrough_cols = ["loan_id", "actual", "fold", "cv_predicted"]
    cv_votes = forest.with_votes(spread(loans, "loan_id"), loans.columns, unseen=True)
    train_votes = forest.with_votes(
        cv_votes.withColumn("cv_predicted", majority_label), passthrough_cols
    )
    votes = train_votes.select(
        "loan_id",
        "actual",
        "votes_yes",
        majority_label.alias("predicted"),
        "fold",
        "cv_predicted",
    )
    with Run(spark, "credit_bagged_trees", output_dir) as run:
        predictions = run.write("predictions", votes)
        cv_classes = replace(UNSCORED_CLASSES, predicted="cv_predicted")
        report_classifier(run, predictions, UNSCORED_CLASSES, "training")
        report_classifier(run, predictions, cv_classes, "cross_validated")
    return predictions


def _fit_random_forest(
    loans: DataFrame, trees: int, min_leaf_share: float, max_bins: int, seed: int
) -> Forest:
    params = replace(FOREST_TREE_PARAMS, min_leaf_share=min_leaf_share)
    with credit.build_training_set(loans, seed, max_bins, trees) as train:
        return grow(train, params, [0] * trees, bootstrap=True)
