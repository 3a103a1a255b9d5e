"""Classify biopsies with k-nearest neighbours (k-NN)."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import recode
from tabloom.functions.numbers import all_finite
from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.biopsies.neighbors import DIAGNOSES
from tabloom.models import knn
from tabloom.operators.reports import ClassificationSpec, report_classifier
from tabloom.operators.reshape import to_long
from tabloom.operators.scaling import RANGE, ZSCORE, Scaler, validate_scaling_method
from tabloom.operators.splits import held_out, random_split, train_test_shares, training
from tabloom.plans.concurrency import run_concurrently
from tabloom.sources.csv_files import read_csv
from tabloom.sources.runs import Run
from tabloom.sources.tables import BIOPSY_FEATURES, read_table

TRAIN_FRACTION = Fraction(469, 569)


def biopsy_knn_diagnosis(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 21,
    scaling: str = RANGE,
    weighted: bool = False,
    csv_path: str | None = None,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify a random test split with k-NN and evaluate the predictions.

    Vote weights are uniform, or decrease with neighbour rank if `weighted` is set. If `csv_path` is
    given, samples are read from headerless CSV files containing the id, diagnosis and 30 features.
    """
    validate_scaling_method(scaling)
    if csv_path:
        biopsies_df = _read_headerless(spark, csv_path)
    else:
        biopsies_df = read_table(spark, data_dir, "biopsies")
    samples, scaler = _split_and_fit_scaler(biopsies_df, seed)
    spec = ClassificationSpec(*DIAGNOSES.values(), score="prob_malignant")
    weights = (
        knn.optimal_neighbor_weights(k, len(BIOPSY_FEATURES)) if weighted else [1] * k
    )
    prob_malignant = knn.positive_share(weights).alias(spec.score)
    votes_df = _group_nearest_neighbors(samples, scaler, scaling, k).agg(prob_malignant)
    label_df = samples.select(
        "biopsy_id", "subset", recode("diagnosis", DIAGNOSES).alias("actual")
    )
    scored_df = label_df.join(votes_df, "biopsy_id", "left")
    with Run(spark, "biopsy_knn_diagnosis", output_dir) as run:
        predictions_df = run.write("predictions", spec.with_verdict(scored_df))
        report_classifier(run, held_out(predictions_df), spec)
    return predictions_df


def biopsy_knn_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = (5, 21),
    scalings: Sequence[str] = (RANGE, ZSCORE),
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Count each test sample's malignant neighbours for every combination of scaling and k.

    All settings share one train/test split. Count columns such as `range_5` are null for training
    samples. One confusion matrix per setting is written to the run directory for model selection.
    """
    for scaling in scalings:
        validate_scaling_method(scaling)
    samples, scaler = _split_and_fit_scaler(
        read_table(spark, data_dir, "biopsies"), seed
    )
    spec = ClassificationSpec(*DIAGNOSES)
    prediction_cols = {}
    votes_df = samples.select("biopsy_id", "subset", F.col("diagnosis").alias("actual"))
    searches = [
        partial(_group_nearest_neighbors, samples, scaler, scaling, max(ks))
        for scaling in scalings
    ]
    for scaling, grouped_neighbors in zip(scalings, run_concurrently(spark, searches)):
        aggs = []
        for k in ks:
            setting = f"{scaling}_{k}"
            prediction = spec.label(knn.positive_share([1] * k) > 0.5)
            aggs += [
                knn.count_positive_votes(k).alias(setting),
                prediction.alias(f"verdict_{setting}"),
            ]
            prediction_cols[setting] = F.col(f"verdict_{setting}")
        votes_df = votes_df.join(grouped_neighbors.agg(*aggs), "biopsy_id", "left")
    with Run(spark, "biopsy_knn_sweep", output_dir) as run:
        votes_df = run.write("votes", votes_df)
        long_df = to_long(
            held_out(votes_df), prediction_cols, ["actual"], "setting", "predicted"
        )
        report_classifier(run, long_df, spec, by=["setting"])
    return votes_df.select("biopsy_id", "subset", "actual", *prediction_cols)


def _read_headerless(spark: SparkSession, path: str) -> DataFrame:
    column_names = ["biopsy_id", "diagnosis", *BIOPSY_FEATURES]
    raw_df = read_csv(spark, path, "cf" + "d" * len(BIOPSY_FEATURES), column_names)
    return raw_df.withColumn("biopsy_id", F.col("biopsy_id").cast("bigint"))


def _split_and_fit_scaler(
    biopsies_df: DataFrame, seed: int
) -> tuple[DataFrame, Scaler]:
    valid_df = biopsies_df.filter(
        F.col("diagnosis").isin(*DIAGNOSES) & all_finite(BIOPSY_FEATURES)
    )
    split_df = random_split(
        valid_df, "biopsy_id", train_test_shares(TRAIN_FRACTION), seed
    )
    return split_df, Scaler.fit(valid_df, BIOPSY_FEATURES)


def _group_nearest_neighbors(
    samples: DataFrame, scaler: Scaler, scaling: str, k: int
) -> GroupedData:
    """Return each test sample's k nearest training samples, grouped by `biopsy_id`."""
    vector = scaler.vector(scaling)
    is_malignant = F.col("diagnosis") == "M"
    neighbors_df = knn.find_labelled_neighbors(
        held_out(samples), training(samples), "biopsy_id", vector, is_malignant, k
    )
    return neighbors_df.groupBy("biopsy_id")
