"""Reduce the 36 interest terms of the profiles to a few principal components."""

from pyspark.sql import DataFrame, SparkSession

from tabloom.jobs.teens.profiles import read_profiles
from tabloom.models.design import DesignSpec
from tabloom.models.linear import coefficient_table, fit_linear_models
from tabloom.models.pca import PrincipalComponents
from tabloom.operators.plot_data import scatter_matrix_counts
from tabloom.sources.runs import Run
from tabloom.sources.tables import INTEREST_TERMS


def teen_pca_loadings(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 10,
    top: int = 15,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the explained variance and term loadings of each principal component.

    Returns one row per component and term; `is_top` flags the largest absolute loadings.
    """
    pca = PrincipalComponents.fit(
        read_profiles(spark, data_dir), INTEREST_TERMS, components
    )
    with Run(spark, "teen_pca_loadings", output_dir) as run:
        run.save_model("components", pca)
        return pca.loading_table(spark, top)


def teen_pca_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace each profile's term counts with its principal component scores."""
    profiles = read_profiles(spark, data_dir)
    pca = PrincipalComponents.fit(profiles, INTEREST_TERMS, components)
    scored = pca.with_scores(
        profiles, ["profile_id", "gradyear", "gender", "age", "friends"]
    )
    with Run(spark, "teen_pca_scores", output_dir) as run:
        return run.write("scores", scored).select("profile_id", *pca.score_names)


def teen_interest_map(
    spark: SparkSession, data_dir: str, *, cell_width: float = 0.25
) -> DataFrame:
    """Compute a 2D histogram of the profiles over the first two principal components."""
    profiles = read_profiles(spark, data_dir)
    pca = PrincipalComponents.fit(profiles, INTEREST_TERMS, components=2)
    cells = scatter_matrix_counts(
        pca.with_scores(profiles, []), dict.fromkeys(pca.score_names, cell_width)
    )
    return cells.select("x_start", "y_start", "n").toDF("pc1_from", "pc2_from", "n")


def teen_pca_regression(
    spark: SparkSession, data_dir: str, *, components: int = 5
) -> DataFrame:
    """Regress friend count on the scores of the leading principal components."""
    profiles = read_profiles(spark, data_dir)
    pca = PrincipalComponents.fit(profiles, INTEREST_TERMS, components)
    scores = pca.with_scores(profiles, ["friends"])
    models = fit_linear_models(
        scores, "friends", {"components": DesignSpec.of(pca.score_names)}
    )
    coefficients = coefficient_table(spark, models)
    return coefficients.select("term", "estimate", "std_error", "n", "r_squared")
