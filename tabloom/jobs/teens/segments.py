"""Cluster profiles into market segments with k-means on their standardised interests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import indicator
from tabloom.functions.randomness import DEFAULT_SEED
from tabloom.jobs.teens.profiles import plausible_age, read_profiles
from tabloom.models import kmeans
from tabloom.operators.imputation import fill_with_mean
from tabloom.operators.scaling import ZSCORE, Scaler
from tabloom.sources.runs import Run
from tabloom.sources.tables import INTEREST_TERMS


def teen_market_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each profile's segment and its squared distance to the segment centroid.

    Clusters on the interest terms only, z-scored so that common words don't outweigh rare ones.
    """
    with Run(spark, "teen_market_segments", output_dir) as run:
        _, assignments = _segment_profiles(
            run, read_profiles(spark, data_dir), segments, seed
        )
    return assignments.select("profile_id", "segment", "sq_distance")


def teen_segment_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarise each segment: size, centroid, within-cluster sum of squares and demographics."""
    with Run(spark, "teen_segment_profiles", output_dir) as run:
        clustering, assignments = _segment_profiles(
            run, read_profiles(spark, data_dir), segments, seed
        )
    imputed = fill_with_mean(
        assignments.withColumn("age", plausible_age()), "age", ["gradyear"]
    )
    demographics = imputed.groupBy("segment").agg(
        F.avg("age").alias("mean_age"),
        F.avg(indicator(F.col("gender") == "F", missing=0)).alias("female_share"),
        F.avg("friends").alias("mean_friends"),
    )
    clusters = kmeans.cluster_summary(spark, [clustering]).select(
        F.col("cluster").alias("segment"),
        F.lit(int(clustering.sizes.sum())).cast("bigint").alias("n_total"),
        F.col("size").alias("n_profiles"),
        "center",
        "within_ss",
    )
    return clusters.join(demographics, "segment")


def teen_elbow_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    max_k: int = 9,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the sums of squares for 1 to `max_k` clusters, to choose k by the elbow method."""
    profiles = read_profiles(spark, data_dir)
    k_values = range(1, max_k + 1)
    with Run(spark, "teen_elbow_curve", output_dir) as run:
        clusterings, assignments = _fit_clusterings(
            run, profiles, k_values, seed, ["profile_id"]
        )
        run.report(profile_clusters=assignments)
    return kmeans.sums_of_squares(spark, clusterings)


def _segment_profiles(
    run: Run, profiles: DataFrame, k: int, seed: int
) -> tuple[kmeans.Clustering, DataFrame]:
    (clustering,), assignments = _fit_clusterings(
        run, profiles, [k], seed, profiles.columns
    )
    segmented = assignments.withColumnRenamed("cluster", "segment").drop("k")
    return clustering, run.write("segmented_profiles", segmented)


def _fit_clusterings(
    run: Run,
    profiles: DataFrame,
    k_values: Sequence[int],
    seed: int,
    keep_columns: Sequence[str],
) -> tuple[list[kmeans.Clustering], DataFrame]:
    """Fit and save one clustering per k, and return them with the cluster assignments."""
    scaler = Scaler.fit(profiles, INTEREST_TERMS)
    interests = scaler.vector(ZSCORE)
    clusterings = kmeans.fit_clusterings(
        profiles, "profile_id", interests, k_values, seed
    )
    run.save_model("scaler", scaler)
    run.save_model("clusterings", clusterings)
    run.report(
        centres=kmeans.cluster_summary(run.spark, clusterings),
        sums_of_squares=kmeans.sums_of_squares(run.spark, clusterings),
    )
    return clusterings, kmeans.with_clusters(
        profiles, interests, clusterings, keep_columns
    )
