"""Turn raw passenger records into model features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import fill_blank, collapse_levels
from tabloom.functions.numbers import cut, finite, indicator, ntile_bucket
from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.functions.text import extract_first_match
from tabloom.operators import recipes
from tabloom.operators.frequencies import count_with_proportions
from tabloom.operators.imputation import fill_with_mean, flag_missing
from tabloom.operators.lumping import LumpingRule, lump_levels
from tabloom.operators.quantiles import quantile, value_distribution
from tabloom.operators.reshape import to_long
from tabloom.operators.scaling import ZSCORE
from tabloom.operators.splits import random_split, train_test_shares, training
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.ordering import number_rows
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

ADULT_AGE = 18
ELDERLY_AGE = 65
FIRST_CLASS_FARE = 31
SECOND_CLASS_FARE = 15
EQUAL_WIDTH_FARE_BREAKS = range(0, 551, 50)

# Title groups: synonyms of the common titles, then titles of rank or profession.
COMMON_TITLES = {
    "Mr": ["Mr"],
    "Mrs": ["Mrs"],
    "Master": ["Master"],
    "Miss": ["Miss", "Mlle", "Mme", "Ms"],
}
RANK_TITLES = {
    "Noble": ["Don", "Sir", "Jonkheer", "Lady"],
    "Military": ["Capt", "Col", "Major"],
    "Doctor": ["Dr"],
    "Clergy": ["Rev"],
}


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Keep passengers with a valid `survived` label (0 or 1)."""
    return passengers.filter(F.col("survived").isin(0, 1))


def is_child() -> Column:
    """Return whether the passenger is younger than `ADULT_AGE`, or null if age is missing."""
    return finite("age") < ADULT_AGE


def title() -> Column:
    """Extract the title from a name formatted as "Surname, Title. Given"."""
    return extract_first_match("full_name", r", ([A-Za-z]+)\.").alias("title")


def passenger_feature_engineering(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Derive title, title group, cabin deck and age flags; report survival by group and deck."""
    derived_cols = {
        "title_group": collapse_levels(
            "title", COMMON_TITLES, other="Other", missing="Other"
        ),
        "cabin_code": fill_blank(F.substring("cabin", 1, 1), None),
        "elderly": indicator(finite("age") >= ELDERLY_AGE),
        "child": indicator(is_child()),
    }
    features_df = (
        read_table(spark, data_dir, "passengers")
        .select("*", title())
        .withColumns(derived_cols)
    )
    survival_aggs = [F.count("*").alias("n"), F.avg("survived").alias("survival_rate")]
    with Run(spark, "passenger_feature_engineering", output_dir) as run:
        passengers = run.write("passengers", features_df)
        labelled = filter_labelled(passengers)
        run.report(
            class_by_cabin_code=passengers.groupBy("pclass", "cabin_code").agg(
                survival_aggs[0]
            ),
            survival_by_cabin_code=labelled.groupBy("cabin_code").agg(*survival_aggs),
            survival_by_title_group=labelled.groupBy("title_group").agg(*survival_aggs),
        )
    return passengers.select("passenger_id", "title", *derived_cols)


def passenger_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute cabin and port with constants, and age with the mean plus a missing-value flag."""
    passengers = flag_missing(read_table(spark, data_dir, "passengers"), "age")
    return fill_with_mean(passengers, "age").select(
        "passenger_id",
        fill_blank("cabin", "X").alias("cabin"),
        fill_blank("embarked", "Unknown").alias("embarked"),
        "age",
        "age_mvi",
    )


def passenger_title_lumping(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group rare titles four ways: by explicit mapping, top N, minimum share and minimum count."""
    titles = read_table(spark, data_dir, "passengers").select("passenger_id", title())
    rules = {
        "lump_top3": LumpingRule(top=3),
        "lump_share": LumpingRule(min_share=0.01),
        "lump_min": LumpingRule(min_rows=5),
    }
    collapsed = collapse_levels(
        "title", COMMON_TITLES | RANK_TITLES, other="Other", missing="Unknown"
    )
    with Run(spark, "passenger_title_lumping", output_dir) as run:
        run.report(
            title_counts=count_with_proportions(titles, ["title"]).orderBy(
                F.desc("n"), "title"
            )
        )
        lumped = lump_levels(titles, "title", rules)
    return lumped.select("passenger_id", "title", collapsed.alias("collapsed"), *rules)


def passenger_fare_binning(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Bin the skewed fares by fixed thresholds, equal width, quintiles and equal frequency.

    Bins are left-closed and right-open, so the maximum fare falls outside every quintile. A missing
    fare is treated as third class and is not assigned to any other bin.
    """
    fare = F.col("fare")
    passengers = read_table(spark, data_dir, "passengers")
    fares = passengers.select("passenger_id", finite(fare).alias("fare"))
    agg_exprs = [F.max("total_n"), *(quantile(i / 5) for i in range(6))]
    tasks = [
        lambda: number_rows(fares, [fare.asc_nulls_last(), "passenger_id"])[0],
        lambda: value_distribution(fares, fare).agg(*agg_exprs).first(),
    ]
    ranked, (n_non_null, *quintiles) = run_concurrently(spark, tasks)
    bin_exprs = {
        "fare_firstclass": indicator(fare >= FIRST_CLASS_FARE, missing=0),
        "fare_class": F.when(fare >= FIRST_CLASS_FARE, "1st Class")
        .when(fare >= SECOND_CLASS_FARE, "2nd Class")
        .otherwise("3rd Class"),
        "even_bin": cut(fare, EQUAL_WIDTH_FARE_BREAKS),
        "quintile_bin": cut(fare, quintiles),
        "tile5": ntile_bucket("row_no", n_non_null or 0, 5),
        "tile11": ntile_bucket("row_no", n_non_null or 0, 11),
    }
    binned = ranked.withColumns(bin_exprs).select("passenger_id", *bin_exprs)
    bins = to_long(
        binned,
        {name: F.col(name).cast("string") for name in bin_exprs},
        [],
        "binning",
        "bin",
    )
    with Run(spark, "passenger_fare_binning", output_dir) as run:
        run.report(
            bin_counts=bins.groupBy("binning", "bin").agg(F.count("*").alias("n"))
        )
    return binned


def passenger_prepared_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = 0.75,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Split into train and test sets and preprocess both, fitting on the training set only.

    Missing values are imputed, numeric columns standardized and categorical columns dummy-encoded.
    The saved `recipe` applies the same preprocessing to new passengers.
    """
    numeric_cols = ["pclass", "age", "sibsp", "parch", "fare"]
    categorical_cols = ["sex", "embarked"]
    labelled = filter_labelled(read_table(spark, data_dir, "passengers"))
    split_df = random_split(
        labelled, "passenger_id", train_test_shares(train_share), seed
    )
    selected_cols = {
        "passenger_id",
        "subset",
        "survived",
        *numeric_cols,
        *categorical_cols,
    }
    steps = [
        recipes.remove(
            [name for name in split_df.columns if name not in selected_cols]
        ),
        recipes.derive(age_mvi="if(abs(age) < double('inf'), 0, 1)"),
        recipes.impute_mean(numeric_cols),
        recipes.impute_level(categorical_cols, "unknown"),
        recipes.rescale(numeric_cols, ZSCORE),
        recipes.dummy_code(categorical_cols),
    ]
    recipe = recipes.PreparedRecipe.learn(training(split_df), steps)
    with Run(spark, "passenger_prepared_holdout", output_dir) as run:
        run.save_model("recipe", recipe)
        return run.write("passengers", recipe.apply(split_df))
