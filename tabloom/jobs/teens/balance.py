"""Balance profiles by gender so that models aren't biased towards the majority class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import recode
from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.teens.profiles import plausible_age, read_profiles
from tabloom.operators.balancing import oversample, smote, undersample
from tabloom.operators.frequencies import count_with_proportions
from tabloom.operators.imputation import fill_with_median
from tabloom.sources.runs import Run
from tabloom.sources.tables import INTEREST_TERMS, read_table

GENDERS = {"F": "Female", "M": "Male"}
SMOTE_FEATURES = ["friends", "gradyear", "age", *INTEREST_TERMS]


def teen_undersample(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Randomly undersample each gender to the minority class size; flag and write the kept rows."""
    profiles = _with_gender_class(read_table(spark, data_dir, "teen_profiles"))
    flagged = undersample(profiles, "profile_id", "gender", seed)
    with Run(spark, "teen_undersample", output_dir) as run:
        _write_balance_results(run, profiles, flagged.filter("kept").drop("kept"))
    return flagged.select("profile_id", "gender", "kept")


def teen_oversample(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Randomly oversample until the genders are balanced, and return each profile's copy count."""
    profiles = _with_gender_class(read_table(spark, data_dir, "teen_profiles"))
    with Run(spark, "teen_oversample", output_dir) as run:
        balanced = _write_balance_results(
            run, profiles, oversample(profiles, "profile_id", "gender", seed)
        )
    return balanced.groupBy("profile_id", "gender").agg(F.count("*").alias("copies"))


def teen_smote(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbors: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Balance the genders with SMOTE, interpolating new profiles between nearest neighbours.

    All features except age are counts or years, so their synthetic values are rounded to integers.
    """
    valid_df = _with_gender_class(
        read_profiles(spark, data_dir).dropna(subset=["gradyear", "friends"])
    )
    imputed = fill_with_median(
        valid_df.withColumn("age", plausible_age()), "age", into="by_all"
    )
    imputed = fill_with_median(imputed, "age", ["gradyear"], into="by_year")
    profiles = imputed.withColumn("age", F.coalesce("by_year", "by_all"))
    age_index = SMOTE_FEATURES.index("age")
    rounded = F.transform(
        "features",
        lambda value, index: F.when(index == age_index, value).otherwise(F.rint(value)),
    )
    balanced = smote(profiles, "profile_id", "gender", SMOTE_FEATURES, seed, neighbors)
    with Run(spark, "teen_smote", output_dir) as run:
        return _write_balance_results(
            run, valid_df, balanced.withColumn("features", rounded)
        )


def _with_gender_class(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn(
        "gender", recode("gender", GENDERS, "Unknown", "Unknown")
    )


def _write_balance_results(
    run: Run, original_df: DataFrame, resampled_df: DataFrame
) -> DataFrame:
    run.report(classes_before=count_with_proportions(original_df, ["gender"]))
    balanced = run.write("balanced", resampled_df)
    run.report(classes_after=count_with_proportions(balanced, ["gender"]))
    return balanced
