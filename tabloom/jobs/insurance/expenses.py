"""Explain and predict annual insurance expenses with linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.numbers import finite
from tabloom.jobs.ingest.layouts import load_valid_lines
from tabloom.models.design import DesignSpec
from tabloom.models.linear import (
    LinearModel,
    coefficient_table,
    fit_linear_model,
    fit_linear_models,
    row_usage,
)
from tabloom.operators.evaluation import regression_metrics
from tabloom.operators.reshape import to_long
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

AUTO_PREDICTORS = (
    "age geo_area vehicle_type est_value miles_driven college_grad_ind speeding_ticket_ind "
    "hard_braking_ind late_driving_ind clean_driving_ind"
).split()
AUTO_LEVELS = {
    "geo_area": ("rural", "suburban", "urban"),
    "vehicle_type": ("car", "minivan", "suv", "truck"),
}
AUTO_BASE = DesignSpec.of(AUTO_PREDICTORS, AUTO_LEVELS)
AUTO_DESIGNS = {
    "base": AUTO_BASE,
    "augmented": AUTO_BASE.extended(
        age2="pow(age, 2)", braking_x_late="double(hard_braking_ind) * late_driving_ind"
    ),
}

MEDICAL_LEVELS = {
    "sex": ("female", "male"),
    "smoker": ("no", "yes"),
    "region": ("northeast", "northwest", "southeast", "southwest"),
}
MEDICAL_BASE = DesignSpec.of(
    ["age", "sex", "bmi", "children", "smoker", "region"], MEDICAL_LEVELS
)
MEDICAL_DESIGNS = {
    "base": MEDICAL_BASE,
    "augmented": MEDICAL_BASE.extended(
        age2="pow(age, 2)",
        bmi30="bmi >= 30",
        bmi30_x_smoker_yes="bmi >= 30 AND smoker = 'yes'",
    ),
}


def auto_expenses_regression(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit base and augmented models of auto insurance expenses and test each term's significance.

    The augmented model adds age squared and the interaction of hard braking and late driving.
    Policies with missing values or unknown levels are excluded and counted in `row_usage`.
    """
    policies = read_table(spark, data_dir, "policies")
    with Run(spark, "auto_expenses_regression", output_dir) as run:
        run.report(
            row_usage=row_usage(policies, AUTO_BASE, finite("expenses").isNotNull())
        )
        models = fit_linear_models(policies, "expenses", AUTO_DESIGNS)
        return _write_model_results(run, models).drop("rmse")


def auto_expenses_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-sample regression metrics for both models and an intercept-only baseline."""
    policies = read_table(spark, data_dir, "policies")
    valid_policies = policies.filter(
        AUTO_BASE.is_usable() & finite("expenses").isNotNull()
    )
    models = fit_linear_models(
        valid_policies, "expenses", {"mean": DesignSpec.of([]), **AUTO_DESIGNS}
    )
    predictions = {name: model.prediction() for name, model in models.items()}
    long_df = to_long(valid_policies, predictions, ["expenses"], "model", "predicted")
    return regression_metrics(long_df, "expenses", "predicted", ["model"])


def auto_expenses_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    extra_miles: int = 10_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict missing expenses under three scenarios.

    The scenarios are the unchanged policy, no clean driving record, and no clean record plus
    `extra_miles`. The model is fitted on policies with known expenses. A policy with a missing
    predictor or an unknown level gets null predictions.
    """
    policies = read_table(spark, data_dir, "policies")
    prediction = fit_linear_model(
        policies, "expenses", AUTO_DESIGNS["augmented"]
    ).prediction()
    scored = (
        policies.filter(finite("expenses").isNull())
        .withColumn("predicted", prediction)
        .withColumn(
            "clean_driving_ind", F.when(F.col("clean_driving_ind").isNotNull(), 0)
        )
        .withColumn("predicted_not_clean", prediction)
        .withColumn("miles_driven", F.col("miles_driven").cast("double") + extra_miles)
        .withColumn("predicted_more_miles", prediction)
        .select("member_id", "predicted", "predicted_not_clean", "predicted_more_miles")
    )
    with Run(spark, "auto_expenses_scoring", output_dir) as run:
        return run.write("predictions", scored)


def medical_expenses_regression(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit base and augmented models of medical expenses from CSV files.

    The augmented model adds age squared, an obesity indicator and its interaction with smoking.
    The `predictions` table scores every valid line, including those with missing expenses.
    """
    with Run(spark, "medical_expenses_regression", output_dir) as run:
        persons = load_valid_lines(run, data_dir, "medical")
        models = fit_linear_models(persons, "expenses", MEDICAL_DESIGNS)
        predictions = {
            f"predicted_{name}": model.prediction() for name, model in models.items()
        }
        run.report(predictions=persons.withColumns(predictions))
        return _write_model_results(run, models).drop("p_value")


def score_persons(persons: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Add `predicted_expenses` from the six raw fields using the latest published medical model."""
    run = Run.latest(persons.sparkSession, "medical_expenses_regression", output_dir)
    model = run.load_model("augmented_model", LinearModel)
    return persons.withColumn("predicted_expenses", model.prediction())


def _write_model_results(run: Run, models: dict[str, LinearModel]) -> DataFrame:
    coefficients = coefficient_table(run.spark, models)
    run.report(coefficients=coefficients)
    for name, model in models.items():
        run.save_model(f"{name}_model", model)
    return coefficients
