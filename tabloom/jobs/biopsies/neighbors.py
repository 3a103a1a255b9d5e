"""Feature scaling and nearest-neighbour search for biopsies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import is_in_levels
from tabloom.functions.columns import collection_literal
from tabloom.functions.numbers import all_finite
from tabloom.functions.vectors import assemble_vector
from tabloom.operators.neighbor_descent import approximate_others
from tabloom.operators.neighbors import nearest_neighbors
from tabloom.operators.scaling import RANGE, ZSCORE, Scaler
from tabloom.sources.runs import Run
from tabloom.sources.tables import BIOPSY_FEATURES, read_table

DIAGNOSES = {"B": "Benign", "M": "Malignant"}


def biopsy_feature_scaling(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the min-max scaled value and z-score for every sample and feature.

    The saved `scaler` can apply either transform to new samples, or invert it.
    """
    biopsies_df = read_table(spark, data_dir, "biopsies")
    scaler = Scaler.fit(biopsies_df, BIOPSY_FEATURES)
    with Run(spark, "biopsy_feature_scaling", output_dir) as run:
        run.save_model("scaler", scaler)
        run.report(scaling_figures=scaler.table(spark))
    value = F.col("value")
    position = F.col("position")
    exploded_features = F.posexplode(assemble_vector(BIOPSY_FEATURES)).alias(
        "position", "value"
    )
    return biopsies_df.select("biopsy_id", exploded_features).select(
        "biopsy_id",
        collection_literal(BIOPSY_FEATURES, "array<string>")[position].alias("measure"),
        scaler.scale(value, position, RANGE).alias("range_scaled"),
        scaler.scale(value, position, ZSCORE).alias("z_score"),
    )


def biopsy_nearest_neighbors(
    spark: SparkSession, data_dir: str, *, k: int = 21
) -> DataFrame:
    """Find the exact k nearest labelled neighbours of each unlabelled sample.

    Only samples with all 30 features are compared. Features are min-max scaled so that none
    dominates the distance because of its units. Ties are broken by the lower id.
    """
    vectors_df = _load_scaled_vectors(spark, data_dir)
    is_labelled = is_in_levels("diagnosis", list(DIAGNOSES))
    labelled_df = vectors_df.filter(is_labelled)
    label_df = labelled_df.select("id", "diagnosis").toDF(
        "neighbor_id", "neighbor_diagnosis"
    )
    knn_df = nearest_neighbors(vectors_df.filter(~is_labelled), labelled_df, k).join(
        label_df, "neighbor_id"
    )
    return knn_df.withColumnRenamed("id", "biopsy_id").select(
        "biopsy_id", "neighbor_rank", "neighbor_id", "distance", "neighbor_diagnosis"
    )


def biopsy_neighbors_approx(
    spark: SparkSession, data_dir: str, *, k: int = 21, recall: float = 0.9
) -> DataFrame:
    """Find k approximate nearest neighbours of each sample, with a recall of at least `recall`.

    Use this when exact search is too expensive. The returned distances are exact.
    """
    knn_df = approximate_others(_load_scaled_vectors(spark, data_dir), k, recall)
    return knn_df.withColumnRenamed("id", "biopsy_id")


def _load_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = read_table(spark, data_dir, "biopsies").filter(
        all_finite(BIOPSY_FEATURES)
    )
    vector = Scaler.fit(valid_df, BIOPSY_FEATURES).vector(RANGE)
    return valid_df.select(
        F.col("biopsy_id").alias("id"), vector.alias("vector"), "diagnosis"
    )
