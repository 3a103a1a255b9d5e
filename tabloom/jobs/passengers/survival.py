"""Model passenger survival and identify the features that predict it."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import fill_blank
from tabloom.functions.columns import collection_literal
from tabloom.functions.numbers import all_finite
from tabloom.functions.randomness import DEFAULT_SEED, random_uniform
from tabloom.jobs.passengers.features import is_child, filter_labelled
from tabloom.models.logistic import coefficient_table, stepwise_selection
from tabloom.models.trees.complexity import PruningPath
from tabloom.models.trees.growing import GrowthParams, grow
from tabloom.models.trees.permutation import PermutationImportance
from tabloom.models.trees.relevance import MIN_LEAF_FRACTION, find_relevant_features
from tabloom.models.trees.surrogates import SurrogateTree
from tabloom.models.trees.training import MAX_BINS, TrainingSet
from tabloom.operators.encoding import observed_levels
from tabloom.operators.imputation import fill_with_mean, flag_missing
from tabloom.operators.splits import assign_folds
from tabloom.plans.materialize import checkpoint, create_small_df
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

STEPWISE_TERMS = ("age", "age_mvi", "embarked", "sex", "pclass", "sibsp", "fare")
TREE_PREDICTORS = ("pclass", "age", "sibsp", "parch", "fare", "sex", "embarked")
SCREENED_FEATURES = ("passenger_id", "age", "sex", "pclass", "sibsp", "rand_vals")


def passenger_survival_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    cost_complexity: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a pruned regression tree and predict survival for each class, sex and age group.

    Passengers are first aggregated by predictor combination, and the tree is fit on the counts.
    """
    predictors = ["pclass", "sex", "age_group"]
    group_counts = checkpoint(
        filter_labelled(read_table(spark, data_dir, "passengers"))
        .filter(all_finite(["age", "pclass"]) & F.col("sex").isin("male", "female"))
        .withColumn("age_group", F.when(is_child(), "Child").otherwise("Adult"))
        .groupBy(*predictors)
        .agg(F.count("*").alias("n"), F.sum("survived").alias("survivors"))
        .withColumn("key", F.xxhash64(*predictors))
    )
    options = {"weight": F.col("n"), "max_bins": None}
    with TrainingSet(
        group_counts, "key", predictors, F.col("survivors"), **options
    ) as training_set:
        full_tree = grow(
            training_set, GrowthParams(max_depth=30, min_split=20, min_leaf=7)
        )
    tree = full_tree.pruned(full_tree.squared_errors(), cost_complexity)
    with Run(spark, "passenger_survival_tree", output_dir) as run:
        run.report(nodes=tree.node_table(spark))
    leaf_size = collection_literal(tree.weight.astype(int).tolist(), "array<bigint>")[
        F.col("leaf_id")
    ]
    return tree.with_leaf(group_counts, [*predictors, "n"]).select(
        *predictors,
        "n",
        leaf_size.alias("leaf_size"),
        F.col("leaf_mean").alias("predicted"),
    )


def passenger_surrogate_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = 6,
    min_leaf: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a survival tree that uses surrogate splits to route passengers with missing values.

    Returns one row per node and one per surrogate. The run also records feature importances and
    the leaf and leaf survival rate of every passenger, including unlabelled ones.
    """
    passengers = read_table(spark, data_dir, "passengers")
    labelled = filter_labelled(passengers)
    survived = F.col("survived") == 1
    tree = SurrogateTree.fit(
        labelled, "passenger_id", TREE_PREDICTORS, survived, max_depth, min_leaf
    )
    with Run(spark, "passenger_surrogate_tree", output_dir) as run:
        return _write_tree(run, tree, passengers)


def passenger_tree_complexity(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 10,
    max_depth: int = 10,
    min_leaf: int = 7,
    std_errors: float = 1.0,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the cross-validated error of each tree size on the survival tree's pruning path.

    Selects the smallest tree within `std_errors` standard errors of the minimum error. The run
    records its splits, surrogates, passenger leaf assignments and feature importances.
    """
    passengers = read_table(spark, data_dir, "passengers")
    labelled = assign_folds(
        filter_labelled(passengers), "passenger_id", folds, seed, ["survived"]
    )
    survived = F.col("survived") == 1
    tree_params = {"max_depth": max_depth, "min_leaf": min_leaf}
    path = PruningPath.fit(
        labelled, "passenger_id", TREE_PREDICTORS, survived, folds, **tree_params
    )
    with Run(spark, "passenger_tree_complexity", output_dir) as run:
        _write_tree(run, path.pruned(path.chosen(std_errors)), passengers)
        return run.write("path", path.table(spark, std_errors))


def _write_tree(run: Run, tree: SurrogateTree, passengers: DataFrame) -> DataFrame:
    leaves = tree.with_leaf(passengers, ["passenger_id", "survived"])
    run.save_model("tree", tree)
    run.report(leaves=leaves.withColumnRenamed("positive_share", "survival_rate"))
    run.report(importances=tree.importance_table(run.spark))
    splits = tree.split_table(run.spark).withColumnRenamed("n_positive", "n_survived")
    return run.write("splits", splits)


def passenger_stepwise_selection(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run forward and backward stepwise selection by AIC for a logistic survival model.

    Returns one row per step with the term added or removed; step 0 is the initial model.
    """
    valid_df = filter_labelled(read_table(spark, data_dir, "passengers")).filter(
        all_finite(["fare", "pclass", "sibsp"]) & F.col("sex").isNotNull()
    )
    passengers = _impute_ages(valid_df).withColumn(
        "embarked", fill_blank("embarked", "X")
    )
    levels = observed_levels(passengers, ["embarked", "sex"])
    paths = stepwise_selection(
        passengers, F.col("survived") == 1, STEPWISE_TERMS, levels
    )
    final_models = {direction: steps[-1].model for direction, steps in paths.items()}
    with Run(spark, "passenger_stepwise_selection", output_dir) as run:
        run.report(final_coefficients=coefficient_table(spark, final_models))
    rows = [
        (direction, step_no, step.changed, step.model.aic)
        for direction, steps in paths.items()
        for step_no, step in enumerate(steps)
    ]
    return create_small_df(
        spark, rows, "direction string, step_no int, term string, aic double"
    )


def passenger_relevant_features(
    spark: SparkSession,
    data_dir: str,
    *,
    max_rounds: int = 100,
    min_leaf_share: float = MIN_LEAF_FRACTION,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Confirm or reject features by comparing their forest importance with shuffled copies (Boruta).

    A random column is included as a control.
    """
    passengers = _load_screening_data(spark, data_dir, seed)
    options = {
        "max_rounds": max_rounds,
        "min_leaf_share": min_leaf_share,
        "max_bins": max_bins,
    }
    relevance = find_relevant_features(
        passengers,
        "passenger_id",
        SCREENED_FEATURES,
        F.col("survived") == 1,
        seed,
        **options,
    )
    with Run(spark, "passenger_relevant_features", output_dir) as run:
        run.report(importances=relevance.importance_table(spark))
    return relevance.verdict_table(spark)


def passenger_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 500,
    max_depth: int = 7,
    max_bins: int = MAX_BINS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank features by the drop in a random forest's out-of-bag accuracy when each is permuted.

    The passenger ID and a random column are included as controls and should score 0.
    """
    passengers = _load_screening_data(spark, data_dir, seed)
    survived = F.col("survived") == 1
    params = GrowthParams(
        max_depth, min_leaf=5, predictors_per_split=math.isqrt(len(SCREENED_FEATURES))
    )
    options = {"seed": seed, "trees_per_pass": trees, "max_bins": max_bins}
    with TrainingSet(
        passengers, "passenger_id", SCREENED_FEATURES, survived, **options
    ) as training_set:
        forest = grow(training_set, params, [0] * trees, bootstrap=True)
    return PermutationImportance.measure(forest, passengers, survived).table(spark)


def _load_screening_data(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    passengers = filter_labelled(read_table(spark, data_dir, "passengers"))
    return _impute_ages(
        passengers.dropna(subset=["sex", "pclass", "sibsp"])
    ).withColumn("rand_vals", 1 + 99 * random_uniform("passenger_id", seed, "control"))


def _impute_ages(passengers: DataFrame) -> DataFrame:
    """Flag and mean-impute missing ages, using an arbitrary constant if all are missing."""
    return fill_with_mean(flag_missing(passengers, "age"), "age").fillna(0.0, "age")
