"""Prepare the loans for modelling: splits, folds, a bootstrap sample and a design matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit.loans import NUM_FOLDS, PREDICTORS
from tabloom.operators.encoding import design_matrix
from tabloom.operators.frequencies import count_with_proportions
from tabloom.operators.sampling import bootstrap, expected_left_out
from tabloom.operators.splits import assign_folds, random_split, stratified_split
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table


def credit_holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: tuple[float, float, float] = (0.5, 0.25, 0.25),
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Randomly split the loans into training, validation and test sets of exact sizes."""
    split_fractions = dict(zip(("train", "validate", "test"), shares, strict=True))
    loans = random_split(
        read_table(spark, data_dir, "loans"), "loan_id", split_fractions, seed
    )
    with Run(spark, "credit_holdout_split", output_dir) as run:
        return run.write("loans", loans, partition_by=["subset"]).select(
            "loan_id", "subset"
        )


def credit_stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = 0.75,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Split the loans into training and test sets, stratified to preserve the default rate.

    Each distinct `defaulted` value, including null, is a stratum. The number of training rows per
    stratum is rounded up.
    """
    loans = read_table(spark, data_dir, "loans")
    split_df = stratified_split(loans, "loan_id", ["defaulted"], train_share, seed)
    with Run(spark, "credit_stratified_split", output_dir) as run:
        written_df = run.write("loans", split_df, partition_by=["subset"])
        run.report(
            class_shares=count_with_proportions(
                written_df, ["defaulted"], within=["subset"]
            )
        )
    return written_df.select("loan_id", "defaulted", "subset")


def credit_stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign the loans to equal-sized cross-validation folds, stratified by label."""
    loans = read_table(spark, data_dir, "loans").select("loan_id", "defaulted")
    return assign_folds(loans, "loan_id", folds, seed, strata=["defaulted"])


def credit_bootstrap_sample(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each loan's bootstrap draw count, along with the expected out-of-bag fraction."""
    draw_counts, num_rows = bootstrap(
        read_table(spark, data_dir, "loans").select("loan_id"), "loan_id", seed
    )
    return draw_counts.select(
        "loan_id",
        F.col("times_drawn").cast("int"),
        (F.col("times_drawn") == 0).alias("left_out"),
        F.lit(expected_left_out(num_rows)).alias("expected_left_out"),
    )


def credit_design_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a sparse design matrix for the loans and write its column metadata to `columns`.

    Categorical predictors are dummy-encoded with the first level dropped. Loans with a missing
    predictor are excluded.
    """
    matrix = design_matrix(read_table(spark, data_dir, "loans"), "loan_id", PREDICTORS)
    with Run(spark, "credit_design_matrix", output_dir) as run:
        run.report(columns=matrix.columns)
    return matrix.rows
