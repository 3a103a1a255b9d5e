"""Exploratory analysis of the loans table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs.credit.loans import PREDICTORS, read_labelled_loans
from tabloom.operators.frequencies import count_with_proportions
from tabloom.operators.reshape import to_long


def credit_outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class proportions per level of each categorical predictor, for stacked bar charts."""
    loans = read_labelled_loans(spark, data_dir)
    categorical_cols = {
        name: F.col(name) for name in PREDICTORS if dict(loans.dtypes)[name] == "string"
    }
    long_df = to_long(loans, categorical_cols, ["actual"], "predictor", "level")
    return count_with_proportions(long_df, ["actual"], within=["predictor", "level"])
