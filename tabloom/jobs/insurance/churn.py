"""Predict insurance member churn with logistic regression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.categories import null_if_unknown_level
from tabloom.models.design import DesignSpec
from tabloom.models.linear import row_usage
from tabloom.models.logistic import coefficient_table, fit_logistic_model
from tabloom.operators.rows import with_top_rank
from tabloom.operators.summaries import describe
from tabloom.plans.materialize import checkpoint, create_small_df
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

CHURN_PREDICTORS = (
    "loyalty_years vehicles_covered premium_plan_ind mobile_app_user home_auto_bundle auto_pay_ind "
    "recent_rate_increase"
).split()
CHURN_DESIGN = DesignSpec.of(CHURN_PREDICTORS)


def churn_logistic_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit the churn model and return its coefficients with significance tests, deviance and AIC."""
    policies = read_table(spark, data_dir, "policies")
    with Run(spark, "churn_logistic_model", output_dir) as run:
        run.report(
            row_usage=row_usage(policies, CHURN_DESIGN, _is_churned().isNotNull())
        )
        model = fit_logistic_model(policies, _is_churned(), CHURN_DESIGN)
        coefficients = coefficient_table(spark, {"churn": model}).drop("model")
        churn_stats = (
            model.n,
            model.positives,
            model.positives / model.n if model.n else None,
        )
        run.save_model("model", model)
        run.report(
            coefficients=coefficients,
            churn_rate=create_small_df(
                spark, [churn_stats], "n bigint, n_left bigint, churn_rate double"
            ),
        )
    return coefficients


def churn_risk_ranking(
    spark: SparkSession, data_dir: str, *, top: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Predict the churn probability of each unlabelled member and rank the `top` highest risks.

    The model is fitted on members with a known churn outcome. A member with a missing predictor
    gets a null probability and rank.
    """
    policies = read_table(spark, data_dir, "policies")
    model = fit_logistic_model(policies, _is_churned(), CHURN_DESIGN)
    unlabelled = policies.filter(F.col("churn").isNull())
    scored = checkpoint(
        unlabelled.select("member_id", model.probability().alias("churn_prob"))
    )
    with Run(spark, "churn_risk_ranking", output_dir) as run:
        run.in_background(
            lambda: run.write("risk_summary", describe(scored, "churn_prob"))
        )
        return run.write(
            "scored_members", with_top_rank(scored, "member_id", "churn_prob", top)
        )


def _is_churned() -> Column:
    return null_if_unknown_level("churn", [0, 1]) == 1
