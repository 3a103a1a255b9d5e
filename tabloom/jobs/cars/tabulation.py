"""Frequency tables for used-car listings and a test of independence between colour and model."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.categories import is_in_levels
from tabloom.operators.frequencies import chi_square_test, crosstab, frequency_tables
from tabloom.operators.reshape import count_all_combinations
from tabloom.sources.tables import read_table

CONSERVATIVE_COLORS = ("Black", "Gray", "Silver", "White")


def used_cars_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency table with percentages and ranks for each categorical column.

    Values are not normalised, so inconsistent spellings stay visible. Null is counted as a level,
    but is unranked and excluded from `percent_valid`.
    """
    cars = read_table(spark, data_dir, "used_cars")
    return frequency_tables(cars, ["model_year", "model", "color", "transmission"])


def used_cars_three_way_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by year, model and colour, filling unobserved combinations with 0."""
    cars = read_table(spark, data_dir, "used_cars")
    return count_all_combinations(cars, ["model_year", "model", "color"])


def used_cars_color_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate model and conservative colour with proportions and chi-square contributions.

    A null `model` or `conservative` marks a marginal total. Listings without a model are excluded.
    """
    return crosstab(
        _load_with_conservative_flag(spark, data_dir),
        "model",
        "conservative",
        [False, True],
    )


def used_cars_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between model and conservative colour."""
    return chi_square_test(
        _load_with_conservative_flag(spark, data_dir), "model", "conservative"
    )


def _load_with_conservative_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    cars = read_table(spark, data_dir, "used_cars")
    return cars.withColumn("conservative", is_in_levels("color", CONSERVATIVE_COLORS))
