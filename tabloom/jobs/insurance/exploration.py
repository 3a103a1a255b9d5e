"""Explore relationships between the numeric features of auto insurance policies."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.operators.local_regression import lowess_trends
from tabloom.operators.plot_data import scatter_matrix_counts
from tabloom.operators.summaries import correlation_matrix
from tabloom.sources.tables import read_table

BIN_WIDTHS = {"age": 5, "est_value": 5000, "miles_driven": 5000, "expenses": 5000}


def policies_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate age, vehicle value, mileage and expenses using pairwise-complete observations."""
    return correlation_matrix(read_table(spark, data_dir, "policies"), list(BIN_WIDTHS))


def policies_pairs_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned counts for a scatter plot matrix of all policies, plottable at any size."""
    return scatter_matrix_counts(read_table(spark, data_dir, "policies"), BIN_WIDTHS)


def policies_lowess_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust LOWESS trend at 101 points for each panel of the scatter plot matrix."""
    return lowess_trends(
        read_table(spark, data_dir, "policies"), "member_id", list(BIN_WIDTHS)
    )
