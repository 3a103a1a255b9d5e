"""Recognise scanned capital letters with support vector classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.models import svm
from tabloom.operators.evaluation import agreement, confusion_matrix
from tabloom.operators.rows import top_n_with_ties
from tabloom.operators.splits import (
    held_out,
    ordered_split,
    train_test_shares,
    training,
)
from tabloom.plans.materialize import collect_bounded, create_small_df
from tabloom.sources.runs import Run
from tabloom.sources.tables import GLYPH_FEATURES, read_table

TRAIN_FRACTION = 0.8
COSTS = (1, 5, 10, 15, 20, 25, 30, 35, 40)


def letter_svm_linear(
    spark: SparkSession,
    data_dir: str,
    *,
    cost: float = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a linear SVM on the first 80% of the glyphs and classify the rest."""
    with Run(spark, "letter_svm_linear", output_dir) as run:
        test_df, (classifier,) = _fit_classifiers(spark, data_dir, svm.LINEAR, [cost])
        return _write_predictions(run, classifier, test_df)


def letter_svm_rbf(
    spark: SparkSession,
    data_dir: str,
    *,
    cost: float = 1,
    sigma: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an RBF-kernel SVM on the first 80% of the glyphs and classify the rest."""
    with Run(spark, "letter_svm_rbf", output_dir) as run:
        test_df, (classifier,) = _fit_classifiers(
            spark, data_dir, svm.GAUSSIAN, [cost], sigma
        )
        return _write_predictions(run, classifier, test_df)


def letter_svm_cost_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    costs: Sequence[int] = COSTS,
    sigma: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return RBF-kernel SVM test accuracy per cost and save the best model (lowest cost on ties)."""
    costs = sorted(set(costs))
    test_df, classifiers = _fit_classifiers(spark, data_dir, svm.GAUSSIAN, costs, sigma)
    classifiers_by_col = {
        f"cost_{i}": classifier for i, classifier in enumerate(classifiers)
    }
    correct_exprs = [
        F.count_if(F.col(name) == F.col("letter")) for name in classifiers_by_col
    ]
    predictions = svm.with_predictions(test_df, classifiers_by_col, ["letter"])
    n_test, *correct_counts = predictions.agg(F.count("*"), *correct_exprs).first()
    rows = [
        (cost, n_test, n, n / n_test if n_test else None, n == max(correct_counts))
        for cost, n in zip(costs, correct_counts)
    ]
    schema = (
        "cost int, n_test bigint, n_correct bigint, accuracy double, is_best boolean"
    )
    sweep = create_small_df(spark, rows, schema)
    with Run(spark, "letter_svm_cost_sweep", output_dir) as run:
        run.report(
            sweep=sweep, best_costs=top_n_with_ties(sweep, "n_correct", places=1)
        )
        _write_predictions(
            run, classifiers[correct_counts.index(max(correct_counts))], test_df
        )
    return sweep


def _fit_classifiers(
    spark: SparkSession,
    data_dir: str,
    kernel: str,
    costs: Sequence[float],
    sigma: float | None = None,
) -> tuple[DataFrame, list[svm.SupportVectorClassifier]]:
    """Return the test set and one fitted classifier per cost."""
    complete_df = read_table(spark, data_dir, "glyphs").dropna()
    glyphs = ordered_split(complete_df, "glyph_id", train_test_shares(TRAIN_FRACTION))
    return held_out(glyphs), svm.fit_classifiers(
        training(glyphs),
        "glyph_id",
        "letter",
        GLYPH_FEATURES,
        kernel,
        costs,
        DEFAULT_SEED,
        sigma,
    )


def _write_predictions(
    run: Run, classifier: svm.SupportVectorClassifier, test_df: DataFrame
) -> DataFrame:
    run.save_model("classifier", classifier)
    scored = svm.with_predictions(
        test_df, {"predicted": classifier}, ["glyph_id", "letter"]
    )
    is_correct = F.col("letter").eqNullSafe(F.col("predicted"))
    predictions = run.write("predictions", scored.withColumn("agrees", is_correct))
    run.report(agreement=agreement(predictions, "letter", "predicted"))
    label_rows = collect_bounded(
        predictions.select("letter").distinct(), svm.MAX_CLASSES, "letters"
    )
    letters = sorted({*classifier.classes, *(row.letter for row in label_rows)})
    run.report(
        letter_table=confusion_matrix(predictions, "letter", "predicted", letters)
    )
    return predictions
