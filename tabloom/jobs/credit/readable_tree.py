"""Explain loan default with small, interpretable decision trees."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit.loans import (
    DEFAULT_CLASSES,
    PREDICTORS,
    SPLIT_COLUMNS,
    write_holdout_results,
    split_loans,
)
from tabloom.models.trees.multiway import DEFAULT_PRUNING_Z, GrowthLimits, MultiwayTree
from tabloom.models.trees.trials import BoostingParams, fit_boosting_trials
from tabloom.operators.reports import report_classifier
from tabloom.operators.splits import held_out, training
from tabloom.plans.concurrency import run_concurrently
from tabloom.sources.runs import Run


def credit_multiway_pruned_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.002,
    group_levels: bool = True,
    pessimism: float = DEFAULT_PRUNING_Z,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a pruned multiway tree on all labelled loans and return its nodes.

    Loans with a missing value are distributed across branches, so weights can be fractional. Also
    fits a second tree on 90% of the loans and writes its evaluation report on the rest.
    """
    loans = split_loans(spark, data_dir, seed)

    def fit(df: DataFrame) -> MultiwayTree:
        options = {"min_share": min_share, "group_levels": group_levels}
        unpruned_tree = MultiwayTree.grow(
            df, "loan_id", PREDICTORS, DEFAULT_CLASSES.truth(), **options
        )
        return unpruned_tree.pruned(pessimism)

    tree, eval_tree = run_concurrently(
        spark, [partial(fit, df) for df in (loans, training(loans))]
    )
    scored = eval_tree.with_probability(
        held_out(loans), DEFAULT_CLASSES.score, ["loan_id", "actual"]
    )
    with Run(spark, "credit_multiway_pruned_tree", output_dir) as run:
        run.save_model("tree", tree)
        report_classifier(
            run,
            run.write("test_predictions", DEFAULT_CLASSES.with_verdict(scored)),
            DEFAULT_CLASSES,
        )
        nodes = tree.node_table(spark).withColumnRenamed(
            "weight_positive", "weight_yes"
        )
        return run.write("nodes", nodes)


def credit_boosted_multiway_trees(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = 10,
    winnow: bool = False,
    min_share: float = 0.01,
    max_depth: int = 6,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each loan's default probability with a boosted ensemble of pruned multiway trees.

    Trains on 90% of the loans. Also writes the test set report, each tree's nodes, the tree and
    ensemble errors per trial, and predictor usage.
    """
    loans = split_loans(spark, data_dir, seed)
    params = BoostingParams(
        trials, winnow, GrowthLimits(min_share=min_share, max_depth=max_depth)
    )
    with Run(spark, "credit_boosted_multiway_trees", output_dir) as run:
        _write_boosting_trials(run, loans, params, seed)
        return run.read("predictions")


def credit_winnowed_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.002,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a tree with winnowing (feature selection) and return each predictor's status and usage.

    A preliminary tree is fitted on half of the training set and evaluated on the other half with
    each predictor masked in turn. The final tree uses the selected predictors and allows subtree
    raising. Also writes its nodes, each loan's default probability and the test set report.
    """
    params = BoostingParams(
        trees=1, winnow=True, limits=GrowthLimits(min_share=min_share)
    )
    with Run(spark, "credit_winnowed_tree", output_dir) as run:
        _write_boosting_trials(run, split_loans(spark, data_dir, seed), params, seed)
        return run.read("winnowing").join(run.read("usage"), "feature")


def _write_boosting_trials(
    run: Run, loans: DataFrame, params: BoostingParams, seed: int
) -> None:
    result = fit_boosting_trials(
        training(loans), "loan_id", PREDICTORS, DEFAULT_CLASSES.truth(), params, seed
    )
    nodes = result.vote.node_table(run.spark).withColumnRenamed(
        "weight_positive", "weight_yes"
    )
    run.save_model("model", result.vote)
    run.report(
        nodes=nodes,
        trials=result.trial_table(run.spark),
        usage=result.usage_table(run.spark),
    )
    if result.winnowing:
        run.report(winnowing=result.winnowing.table(run.spark))
    write_holdout_results(
        run, result.vote.with_probability(loans, DEFAULT_CLASSES.score, SPLIT_COLUMNS)
    )
