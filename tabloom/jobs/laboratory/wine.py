"""Predict wine quality from laboratory measurements."""

from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs.ingest.layouts import LAYOUTS, load_valid_lines
from tabloom.models.trees.committee import Committee, compute_neighbor_corrections
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.model_tree import ModelTree
from tabloom.models.trees.training import MAX_BINS, TrainingSet
from tabloom.operators.evaluation import regression_metric_exprs
from tabloom.operators.reshape import to_long
from tabloom.operators.splits import (
    Share,
    held_out,
    ordered_split,
    train_test_shares,
    training,
)
from tabloom.operators.summaries import correlations_with
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.materialize import stage
from tabloom.sources.runs import Run

FOLDERS = {"red": "redwines", "white": "whitewines"}
PREDICTORS = [name for name in LAYOUTS["whitewines"] if name != "quality"]
WHITE_TRAIN_FRACTION = Fraction(3750, 4898)
TREE_PARAMS = GrowthParams(max_depth=8, min_leaf=30)

_PASSTHROUGH_COLUMNS = ["line_id", "subset", "quality"]


def wine_quality_correlations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the correlation of each laboratory measurement with quality, by wine colour."""
    with Run(spark, "wine_quality_correlations", output_dir) as run:
        load_tasks = [
            partial(load_valid_lines, run, data_dir, folder)
            for folder in FOLDERS.values()
        ]
        tables = run_concurrently(spark, load_tasks)
    red, white = (
        wines.withColumn("color", F.lit(color)) for color, wines in zip(FOLDERS, tables)
    )
    return correlations_with(red.union(white), "quality", PREDICTORS, by=["color"])


def wine_regression_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bins: int = MAX_BINS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each white wine's quality as the mean of the training rows in its leaf.

    Rows are split in file order: earlier rows form the training set and later rows the test set.
    The run reports test errors alongside a baseline that always predicts the mean.
    """
    with Run(spark, "wine_regression_tree", output_dir) as run:
        wines = _split_wines(run, data_dir, "white", WHITE_TRAIN_FRACTION)
        return _fit_and_evaluate(run, wines, "white", "regression_tree", max_bins)[0]


def wine_model_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bins: int = MAX_BINS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each white wine's quality with the linear model of the rule it matches."""
    with Run(spark, "wine_model_tree", output_dir) as run:
        wines = _split_wines(run, data_dir, "white", WHITE_TRAIN_FRACTION)
        return _fit_and_evaluate(run, wines, "white", "model_tree", max_bins)[0]


def wine_model_committee(
    spark: SparkSession,
    data_dir: str,
    *,
    members: int = 5,
    neighbors: int = 9,
    max_bins: int = MAX_BINS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each white wine's quality with a boosting-style committee of model trees.

    Unless `neighbors` is 0, each test prediction is then adjusted by the committee's residuals on
    its nearest training neighbours. The run reports the rules and the test errors before and after
    the adjustment.
    """
    with Run(spark, "wine_model_committee", output_dir) as run:
        wines = _split_wines(run, data_dir, "white", WHITE_TRAIN_FRACTION)
        options = {"members": members, "max_bins": max_bins}
        committee = Committee.fit(
            training(wines), "line_id", PREDICTORS, "quality", **options
        )
        run.save_model("committee", committee)
        run.report(rules=committee.rule_table(spark))
        scored = stage(
            committee.with_predictions(wines, [*_PASSTHROUGH_COLUMNS, *PREDICTORS])
        )
        corrections = held_out(scored).select("line_id", F.lit(0.0).alias("correction"))
        if neighbors:
            train_residuals = training(scored).withColumn(
                "residual", F.expr("quality - committee")
            )
            knn_args = (
                held_out(scored),
                train_residuals,
                "line_id",
                PREDICTORS,
                "residual",
                neighbors,
            )
            corrections = compute_neighbor_corrections(*knn_args)
        corrected = scored.join(corrections, "line_id", "left").selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "members",
            "leaf_ids",
            "committee",
            "committee + correction AS predicted",
        )
        predictions = run.write("predictions", corrected)
        estimate_cols = {name: F.col(name) for name in ("committee", "predicted")}
        estimates = to_long(
            held_out(predictions), estimate_cols, ["quality"], "estimate"
        )
        metric_exprs = regression_metric_exprs("quality", "value").values()
        run.report(test_errors=estimates.groupBy("estimate").agg(*metric_exprs))
    return predictions


def wine_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    color: str | None = None,
    model: str | None = None,
    max_bins: int = MAX_BINS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return test errors by colour and model type, alongside a mean-prediction baseline.

    Pass `color` or `model` to restrict the comparison to that value.
    """
    colors = _resolve_choices(color, FOLDERS, "colour")
    kinds = _resolve_choices(model, _LEARNERS, "kind of model")
    with Run(spark, "wine_model_comparison", output_dir) as run:

        def compare_models(color: str) -> DataFrame:
            wines = _split_wines(run, data_dir, color, 0.75)
            fit_tasks = [
                partial(_fit_and_evaluate, run, wines, color, kind, max_bins)
                for kind in kinds
            ]
            return reduce(
                DataFrame.union,
                [errors for _, errors in run_concurrently(spark, fit_tasks)],
            )

        errors = reduce(
            DataFrame.union,
            run_concurrently(spark, [partial(compare_models, c) for c in colors]),
        )
    return errors.drop("correlation")


def _resolve_choices(name: str | None, choices: dict, option_label: str) -> list[str]:
    if name is not None and name not in choices:
        raise ValueError(
            f"unknown {option_label} {name!r}: use one of {', '.join(choices)}"
        )
    return [name] if name else list(choices)


def _split_wines(run: Run, data_dir: str, color: str, train_share: Share) -> DataFrame:
    complete_df = load_valid_lines(run, data_dir, FOLDERS[color]).dropna()
    return ordered_split(complete_df, "line_id", train_test_shares(train_share))


def _fit_predict_regression_tree(
    run: Run, wines: DataFrame, name: str, max_bins: int
) -> DataFrame:
    quality = F.col("quality")
    with TrainingSet(
        training(wines), "line_id", PREDICTORS, quality, max_bins=max_bins
    ) as train:
        tree = grow(train, TREE_PARAMS)
    run.save_model(name, tree)
    run.report(**{f"{name}_nodes": tree.node_table(run.spark)})
    return tree.with_leaf(wines, _PASSTHROUGH_COLUMNS).withColumnRenamed(
        "leaf_mean", "predicted"
    )


def _fit_predict_model_tree(
    run: Run, wines: DataFrame, name: str, max_bins: int
) -> DataFrame:
    tree = ModelTree.fit(
        training(wines), "line_id", PREDICTORS, "quality", max_bins=max_bins
    )
    run.save_model(name, tree)
    run.report(**{f"{name}_rules": tree.rule_table(run.spark)})
    return tree.with_prediction(wines, _PASSTHROUGH_COLUMNS)


_LEARNERS = {
    "regression_tree": _fit_predict_regression_tree,
    "model_tree": _fit_predict_model_tree,
}


def _fit_and_evaluate(
    run: Run, wines: DataFrame, color: str, kind: str, max_bins: int
) -> tuple[DataFrame, DataFrame]:
    """Fit a model, then write and return all predictions and a single row of test errors."""
    name = f"{color}_{kind}"
    predictions = run.write(
        f"{name}_predictions", _LEARNERS[kind](run, wines, name, max_bins)
    )
    n_train, mean_quality = (
        training(predictions).agg(F.count("*"), F.avg("quality")).first()
    )
    metric_exprs = regression_metric_exprs("quality", "predicted")
    errors = held_out(predictions).agg(
        F.lit(color).alias("color"),
        F.lit(kind).alias("model"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        metric_exprs["n"].alias("n_test"),
        regression_metric_exprs("quality", F.lit(mean_quality))["mae"].alias(
            "baseline_mae"
        ),
        *[metric_exprs[metric] for metric in ("mae", "rmse", "rsq", "correlation")],
    )
    return predictions, run.write(f"{name}_test_errors", errors)
