"""End-to-end pipeline: load CSV files, preprocess, then fit and evaluate an MLlib random forest."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.credit.loans import DEFAULT_CLASSES, SPLIT_COLUMNS, filter_labelled
from tabloom.models.trees.training import MAX_BINS
from tabloom.operators import recipes
from tabloom.operators.evaluation import ScoreRanking
from tabloom.operators.splits import TEST, TRAIN, held_out, training, weighted_split
from tabloom.plans.materialize import checkpoint, create_small_df, spread
from tabloom.sources.csv_files import export_csv, import_csv
from tabloom.sources.runs import Run
from tabloom.sources.tables import SCHEMAS, read_table


def credit_forest_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    line_breaks: bool = False,
    weights: tuple[float, float] = (0.75, 0.25),
    trees: int = 20,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Read loans from CSV, split them by `weights`, fit a random forest and report its test AUC.

    If `csv_path` is not given, the loans table is first exported to CSV and then read back.
    Large files are split across tasks, unless `line_breaks` is set to allow multiline values.
    """
    split_weights = dict(zip((TRAIN, TEST), weights, strict=True))
    with Run(spark, "credit_forest_from_csv", output_dir) as run:
        if csv_path is None:
            csv_path, line_breaks = run.path("loans_csv"), True
            export_csv(
                spread(read_table(spark, data_dir, "loans"), "loan_id"), csv_path
            )
        raw_loans = checkpoint(
            import_csv(spark, csv_path, SCHEMAS["loans"], line_breaks)
        )
        loans = weighted_split(
            filter_labelled(raw_loans), "loan_id", split_weights, seed
        )
        count_exprs = [
            F.count_if(F.col("subset") == subset).alias(subset)
            for subset in split_weights
        ]
        counts = loans.agg(F.count("*"), F.sum("amount"), *count_exprs).first()
        auc = None
        if counts[TRAIN]:
            predictions = run.write(
                "test_predictions", _predict_test_set(loans, trees, seed)
            )
            auc = (
                ScoreRanking(
                    predictions, DEFAULT_CLASSES.truth(), DEFAULT_CLASSES.score
                )
                .auc()
                .first()
                .auc
            )
    schema = (
        "n_read bigint, n_used bigint, amount_total bigint, n_train bigint, n_test bigint, "
        "auc double"
    )
    return create_small_df(spark, [(raw_loans.count(), *counts, auc)], schema)


def _predict_test_set(loans: DataFrame, trees: int, seed: int) -> DataFrame:
    numeric_cols = recipes.numeric(*SPLIT_COLUMNS)(loans)
    categorical_cols = recipes.nominal(*SPLIT_COLUMNS)(loans)
    recipe = recipes.PreparedRecipe.learn(
        training(loans), [recipes.impute_mean(numeric_cols)]
    )
    # StringIndexer marks its output columns as nominal, so the trees don't treat them as ordered.
    index_cols = [f"{name}_code" for name in categorical_cols]
    indexer = StringIndexer(
        inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
    )
    imputed = (
        recipe.apply(loans)
        .fillna(0, numeric_cols)
        .fillna("(missing)", categorical_cols)
    )
    indexer_model = indexer.fit(
        training(imputed).replace("", "(missing)", categorical_cols)
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *index_cols], outputCol="features"
    )
    features_df = assembler.transform(indexer_model.transform(imputed)).select(
        *SPLIT_COLUMNS,
        "features",
        DEFAULT_CLASSES.truth().cast("double").alias("label"),
    )
    max_bins = max(MAX_BINS, *(len(labels) + 1 for labels in indexer_model.labelsArray))
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=7, maxBins=max_bins, seed=seed
    )
    forest = classifier.fit(training(features_df))
    # If the training set contains no defaults, the probability vector has no positive-class entry.
    probability = F.coalesce(
        F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
    )
    return forest.transform(held_out(features_df)).select(
        *SPLIT_COLUMNS, probability.alias(DEFAULT_CLASSES.score)
    )
