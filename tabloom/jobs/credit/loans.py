"""Shared helpers for the credit jobs: loading labelled loans, splitting and evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tabloom.functions.categories import is_in_levels
from tabloom.models.trees.training import TrainingSet
from tabloom.operators.frequencies import count_with_proportions
from tabloom.operators.reports import ClassificationSpec, report_classifier
from tabloom.operators.splits import (
    assign_folds,
    held_out,
    random_split,
    train_test_shares,
)
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

PREDICTORS = (
    "checking_balance months_loan_duration credit_history purpose amount savings_balance "
    "employment_duration percent_of_income years_at_residence age other_credit housing "
    "existing_loans_count job dependents phone"
).split()
DEFAULT_CLASSES = ClassificationSpec("no", "yes", score="prob_yes")
# For voting models that predict a class without a score.
UNSCORED_CLASSES = ClassificationSpec("no", "yes")
TRAIN_FRACTION = 0.9
NUM_FOLDS = 10
# The trees across all folds have so many nodes that small blocks would mostly write zeros.
CV_BLOCK_ROWS = 2**16
# The ID, subset and label columns carried through alongside each prediction.
SPLIT_COLUMNS = ("loan_id", "subset", "actual")


def has_label() -> Column:
    """Return a non-null boolean column that is true where `defaulted` holds a valid label."""
    return is_in_levels(
        "defaulted", [DEFAULT_CLASSES.negative, DEFAULT_CLASSES.positive]
    )


def filter_labelled(loans: DataFrame) -> DataFrame:
    """Keep loans with a valid label and rename `defaulted` to `actual`."""
    return loans.filter(has_label()).withColumnRenamed(
        "defaulted", DEFAULT_CLASSES.actual
    )


def read_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans table and apply `filter_labelled`. Rows with missing predictors are kept."""
    return filter_labelled(read_table(spark, data_dir, "loans"))


def split_loans(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Read the labelled loans and assign a random 90/10 train/test split."""
    return random_split(
        read_labelled_loans(spark, data_dir),
        "loan_id",
        train_test_shares(TRAIN_FRACTION),
        seed,
    )


def in_folds(loans: DataFrame, seed: int, strata: Sequence[str] = ()) -> DataFrame:
    """Assign each loan to one of ten cross-validation folds."""
    return assign_folds(loans, "loan_id", NUM_FOLDS, seed, strata)


def build_training_set(
    loans: DataFrame, seed: int, max_bins: int, trees_per_pass: int = 1, folds: int = 0
) -> TrainingSet:
    """Build the training set for default prediction, with `max_bins` bins per numeric predictor."""
    options = {
        "seed": seed,
        "folds": folds,
        "trees_per_pass": trees_per_pass,
        "max_bins": max_bins,
    }
    options["block_rows"] = CV_BLOCK_ROWS if folds else 0
    return TrainingSet(loans, "loan_id", PREDICTORS, DEFAULT_CLASSES.truth(), **options)


def write_holdout_results(
    run: Run, scored: DataFrame, classes: ClassificationSpec = DEFAULT_CLASSES
) -> DataFrame:
    """Write the predictions, the class proportions per subset and the test set report."""
    predictions = run.write("predictions", classes.with_verdict(scored))
    report_classifier(run, held_out(predictions), classes)
    run.report(
        class_shares=count_with_proportions(
            predictions, [classes.actual], within=["subset"]
        )
    )
    return predictions
