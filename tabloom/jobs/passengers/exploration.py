"""Exploratory analysis of passengers: column profiles, age distributions and survival rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import finite
from tabloom.jobs.passengers.features import is_child, filter_labelled
from tabloom.operators.frequencies import with_group_total
from tabloom.operators.plot_data import boxplot, density, histogram
from tabloom.operators.summaries import profile_structure
from tabloom.plans.ordering import number_rows
from tabloom.sources.tables import read_table


def passenger_structure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, missing and distinct counts, and most frequent string value."""
    return profile_structure(read_table(spark, data_dir, "passengers"))


def passenger_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and survival rates by sex, class, class and sex, and child flag in one pass.

    `breakdown` identifies the grouping set, and columns outside that set are null. The child
    breakdown excludes passengers with a missing age.
    """
    passengers = filter_labelled(read_table(spark, data_dir, "passengers"))
    grouping_sets = [["sex"], ["pclass"], ["pclass", "sex"], ["child"]]
    group_cols = ["pclass", "sex", "child"]
    breakdown = F.concat_ws(
        "_", *[F.when(F.grouping(name) == 0, name) for name in group_cols]
    )
    counts = (
        passengers.withColumn("child", is_child().cast("int"))
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            breakdown.alias("breakdown"),
            F.count("*").alias("n"),
            F.sum("survived").alias("n_survived"),
        )
        .filter((F.col("breakdown") != "child") | F.col("child").isNotNull())
    )
    return with_group_total(counts, "n", "total", ["breakdown"]).select(
        "breakdown",
        *group_cols,
        "n",
        "n_survived",
        (F.col("n_survived") / F.col("n")).alias("survival_rate"),
        (F.col("n") / F.col("total")).alias("share"),
    )


def passenger_age_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute age histograms for survivors and non-survivors using shared bins."""
    passengers = filter_labelled(read_table(spark, data_dir, "passengers"))
    return histogram(passengers, "age", bins, ["survived"])


def passenger_age_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of age for all passengers, survivors and non-survivors."""
    outcome = F.when(F.col("survived") == 1, "survived").when(
        F.col("survived") == 0, "died"
    )
    cohorts = F.explode(F.array(F.lit("all"), outcome)).alias("cohort")
    ages = read_table(spark, data_dir, "passengers").select("age", cohorts).dropna()
    return boxplot(ages, "age", ["cohort"])


def passenger_age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age density for survivors and non-survivors on a shared grid."""
    return density(
        filter_labelled(read_table(spark, data_dir, "passengers")), "age", ["survived"]
    )


def passenger_sorted_roster(
    spark: SparkSession, data_dir: str, *, sex: str = "female"
) -> DataFrame:
    """Return passengers of the given sex with consecutive row numbers in name order."""
    passengers = read_table(spark, data_dir, "passengers").filter(F.col("sex") == sex)
    passengers = passengers.select(
        "passenger_id", "full_name", finite("age").alias("age")
    )
    roster, _ = number_rows(
        passengers, [F.asc_nulls_last("full_name"), "passenger_id"], "line_no"
    )
    return roster.select("passenger_id", "line_no", "full_name", "age")
