"""Decision tree jobs for loan default classification: training, cross-validation and tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit import loans as credit
from tabloom.jobs.credit.loans import DEFAULT_CLASSES, NUM_FOLDS
from tabloom.models.trees.forest import Forest
from tabloom.models.trees.gains import information_gain
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.pruning_search import PruningSearch, PruningParams
from tabloom.models.trees.training import MAX_BINS
from tabloom.operators.evaluation import (
    CONFUSION_COLUMNS,
    ScoreRanking,
    total_count,
    with_class_metrics,
)
from tabloom.operators.reports import report_classifier
from tabloom.operators.splits import held_out, stratified_split, training
from tabloom.operators.tuning import Scores, random_grid, regular_grid, summarize_folds
from tabloom.plans.materialize import checkpoint
from tabloom.sources.runs import Run

TREE_PARAMS = GrowthParams(max_depth=8, gain=information_gain, min_leaf=50)
TREE_GRID = regular_grid(
    cost_complexity=[1e-10, 1e-7, 1e-4, 0.1],
    tree_depth=[1, 5, 10, 15],
    min_n=[2, 14, 27, 40],
)
TREE_RANGES = {"cost_complexity": (1e-10, 0.1), "tree_depth": (1, 15), "min_n": (2, 40)}
BASELINE_TREE_SIZE = PruningParams(cost_complexity=0.01, tree_depth=15, min_n=20)


def credit_decision_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = TREE_PARAMS.max_depth,
    min_leaf: int = TREE_PARAMS.min_leaf,
    min_leaf_share: float = 0.0,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a tree on 90% of the loans and predict each loan's leaf and default probability.

    The probability is the default rate among the leaf's training loans. The run's `nodes` table
    records the tree structure so that a loan rejection can be explained.
    """
    loans = credit.split_loans(spark, data_dir, seed)
    params = replace(
        TREE_PARAMS,
        max_depth=max_depth,
        min_leaf=min_leaf,
        min_leaf_share=min_leaf_share,
    )
    with credit.build_training_set(training(loans), seed, max_bins) as train:
        tree = grow(train, params)
    with Run(spark, "credit_decision_tree", output_dir) as run:
        run.save_model("tree", tree)
        run.report(
            nodes=DEFAULT_CLASSES.with_verdict(
                tree.node_table(spark, prediction=DEFAULT_CLASSES.score)
            )
        )
        return credit.write_holdout_results(run, _score_with_tree(tree, loans))


def credit_tree_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate out-of-fold predictions for the training loans, holding out 10% of all loans.

    Holdout loans have a null fold and prediction. The run reports accuracy and AUC per fold, with
    their means and standard errors.
    """
    loans = credit.split_loans(spark, data_dir, seed)
    out_of_fold = _predict_out_of_fold(
        credit.in_folds(training(loans), seed), seed, max_bins
    )
    holdout = held_out(loans).select("loan_id", "actual")
    all_loans = out_of_fold.unionByName(holdout, allowMissingColumns=True)
    with Run(spark, "credit_tree_cross_validation", output_dir) as run:
        predictions = run.write("predictions", all_loans)
        scored = predictions.dropna(subset="fold")
        accuracy = with_class_metrics(
            DEFAULT_CLASSES.counts(scored, ["fold"]), ["accuracy"]
        )
        fold_auc = ScoreRanking(
            scored, DEFAULT_CLASSES.truth(), DEFAULT_CLASSES.score, ["fold"]
        ).auc()
        fold_metrics = run.write(
            "fold_metrics", accuracy.join(fold_auc.select("fold", "auc"), "fold")
        )
        run.report(metric_summary=summarize_folds(fold_metrics, ["accuracy", "auc"]))
    return predictions


def credit_fold_kappa(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return Cohen's kappa for each of ten stratified folds, with its mean and standard deviation."""
    loans = credit.in_folds(
        credit.read_labelled_loans(spark, data_dir), seed, strata=["actual"]
    )
    counts = DEFAULT_CLASSES.counts(
        _predict_out_of_fold(loans, seed, max_bins), ["fold"]
    )
    fold_metrics = checkpoint(with_class_metrics(counts, ["kappa"]))
    n, mean, sd = fold_metrics.agg(
        F.sum(total_count()), F.avg("kappa"), F.stddev("kappa")
    ).first()
    return fold_metrics.select(
        "fold",
        F.lit(n).cast("bigint").alias("n"),
        *CONFUSION_COLUMNS,
        "kappa",
        F.lit(mean).cast("double").alias("mean_kappa"),
        F.lit(sd).cast("double").alias("sd_kappa"),
    )


def credit_tree_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Grid-search the pruning parameters by cross-validated accuracy and evaluate the best tree.

    Returns one row per candidate. Only the best has a `test_accuracy`, measured on a stratified
    10% holdout set that is excluded from the search.
    """
    with Run(spark, "credit_tree_grid_search", output_dir) as run:
        return _search(run, data_dir, TREE_GRID, seed, max_bins)


def credit_tree_random_search(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: int = 4,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune the tree by random search on cross-validated accuracy and evaluate the best candidate."""
    with Run(spark, "credit_tree_random_search", output_dir) as run:
        return _search(
            run, data_dir, random_grid(candidates, seed, **TREE_RANGES), seed, max_bins
        )


def _score_with_tree(tree: Forest, loans: DataFrame) -> DataFrame:
    return tree.with_leaf(loans, credit.SPLIT_COLUMNS).withColumnRenamed(
        "leaf_mean", DEFAULT_CLASSES.score
    )


def _predict_out_of_fold(loans: DataFrame, seed: int, max_bins: int) -> DataFrame:
    with credit.build_training_set(
        loans, seed, max_bins, NUM_FOLDS, folds=NUM_FOLDS
    ) as train:
        trees = grow(train, TREE_PARAMS, left_out_folds=range(1, NUM_FOLDS + 1))
    passthrough_cols = ["loan_id", "actual", "fold"]
    votes = trees.with_votes(loans, passthrough_cols, unseen=True)
    return DEFAULT_CLASSES.with_verdict(
        votes.select(*passthrough_cols, F.col("mean").alias(DEFAULT_CLASSES.score))
    )


def _search(
    run: Run, data_dir: str, grid: Sequence[Mapping], seed: int, max_bins: int
) -> DataFrame:
    """Cross-validate the candidates, then evaluate the best and baseline trees on the holdout set."""
    labelled = credit.read_labelled_loans(run.spark, data_dir)
    loans = stratified_split(
        labelled, "loan_id", ["actual"], credit.TRAIN_FRACTION, seed, F.floor
    )
    param_sets = [PruningParams(**candidate) for candidate in grid]
    loans_with_folds = credit.in_folds(training(loans), seed)
    with credit.build_training_set(
        loans_with_folds, seed, max_bins, NUM_FOLDS + 1, folds=NUM_FOLDS
    ) as train:
        search = PruningSearch.fit(train, [*param_sets, BASELINE_TREE_SIZE])
    scores = Scores(np.array([search.fold_accuracies(params) for params in param_sets]))

    trees = {
        "tuned": search.refit(param_sets[scores.best()]),
        "untuned": search.refit(BASELINE_TREE_SIZE),
    }
    tuned_df, untuned_df = (
        _score_with_tree(trees[name], held_out(loans)).withColumn("tree", F.lit(name))
        for name in trees
    )
    run.save_model("tree", trees["tuned"])
    predictions = run.write(
        "test_predictions", DEFAULT_CLASSES.with_verdict(tuned_df.union(untuned_df))
    )
    report_classifier(run, predictions, DEFAULT_CLASSES, by=["tree"])

    is_correct = (F.col("predicted") == F.col("actual")).cast("double")
    accuracy = (
        predictions.filter(F.col("tree") == "tuned").agg(F.avg(is_correct)).scalar()
    )
    results = scores.table(run.spark, grid).select(
        "candidate",
        *PruningParams._fields,
        F.lit(train.rows).cast("bigint").alias("n_train"),
        *["fold_scores", "mean_score", "is_best"],
        F.when(F.col("is_best"), accuracy).alias("test_accuracy"),
    )
    return run.write("tuning_results", results)
