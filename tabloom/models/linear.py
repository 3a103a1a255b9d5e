"""Ordinary least squares with classical coefficient t-tests.

MLlib's solver does not provide standard errors when terms are collinear. This implementation drops
collinear terms and reports them as NaN, and fits nested models in a single pass over the data.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.distributions import student_p_value
from tabloom.functions.numbers import finite
from tabloom.models.design import INTERCEPT, DesignSpec
from tabloom.models.moments import Moments
from tabloom.plans.materialize import create_small_df


@dataclass(frozen=True)
class LinearModel:
    """Coefficient estimates and standard errors, intercept first; NaN for dropped terms."""

    design: DesignSpec
    estimates: np.ndarray
    std_errors: np.ndarray
    n: int
    r_squared: float
    rmse: float

    @classmethod
    def from_moments(cls, design: DesignSpec, moments: Moments) -> Self:
        """Fit from the moments of the design's terms, with the target as the last column."""
        num_terms, n = len(design.terms), moments.count
        estimates, std_errors = np.full((2, num_terms + 1), np.nan)
        if n == 0:
            return cls(design, estimates, std_errors, 0, np.nan, np.nan)
        independent = moments.select(list(range(num_terms))).independent_columns()
        x_moments = moments.select(independent)
        xy_scatter = moments.scatter[independent, num_terms]
        norms = np.sqrt(x_moments.scatter.diagonal())
        inverse = np.linalg.inv(x_moments.correlation()) / np.outer(norms, norms)
        slopes = inverse @ xy_scatter
        total_ss = moments.scatter[num_terms, num_terms]
        residual_ss = max(total_ss - slopes @ xy_scatter, 0.0)
        dof = n - len(independent) - 1
        coef_indices = [0, *(column + 1 for column in independent)]
        estimates[coef_indices] = [
            moments.mean[num_terms] - slopes @ x_moments.mean,
            *slopes,
        ]
        if dof > 0:
            unscaled_var = np.array(
                [1 / n + x_moments.mean @ inverse @ x_moments.mean, *inverse.diagonal()]
            )
            std_errors[coef_indices] = np.sqrt(unscaled_var * residual_ss / dof)
        r_squared = 1 - residual_ss / total_ss if total_ss > 0 else np.nan
        return cls(
            design, estimates, std_errors, n, r_squared, np.sqrt(residual_ss / n)
        )

    def prediction(self) -> Column:
        """Return the prediction from raw columns; null for missing predictors or unknown levels."""
        return self.design.weighted_sum(self.estimates)

    def tests(self) -> list[tuple[str, float, float, float, float]]:
        """Return each term's name, estimate, standard error, t-statistic and two-sided p-value."""
        dof = self.n - int(np.isfinite(self.estimates).sum())
        t_values = self.estimates / np.where(
            self.std_errors > 0, self.std_errors, np.nan
        )
        p_values = [
            np.nan if np.isnan(t) else student_p_value(t, dof) for t in t_values
        ]
        names = [INTERCEPT, *self.design.terms]
        return list(zip(names, self.estimates, self.std_errors, t_values, p_values))


def fit_linear_models(
    df: DataFrame, target: str, designs: Mapping[str, DesignSpec]
) -> dict[str, LinearModel]:
    """Fit several models in one pass, on rows with a finite target that are valid for all designs."""
    valid_df, terms = df.filter(finite(target).isNotNull()), {}
    for design in designs.values():
        valid_df = valid_df.filter(design.is_usable())
        terms |= {expression: expression for expression in design.terms.values()}
    joint_design = DesignSpec(terms, [], {})
    moments = Moments.of_table(valid_df, joint_design.vector(target), len(terms) + 1)
    return {
        name: LinearModel.from_moments(
            design,
            moments.select(
                [*joint_design.positions(design.terms.values()), len(terms)]
            ),
        )
        for name, design in designs.items()
    }


def fit_linear_model(df: DataFrame, target: str, design: DesignSpec) -> LinearModel:
    """Fit one model on rows that are valid for the design and have a finite target."""
    return fit_linear_models(df, target, {target: design})[target]


def coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return one row per model and term, with the term's t-test and the model's fit statistics."""
    rows = [
        (name, *test, model.n, model.r_squared, model.rmse)
        for name, model in models.items()
        for test in model.tests()
    ]
    schema = (
        "model string, term string, estimate double, std_error double, t_value double, "
        "p_value double, n bigint, r_squared double, rmse double"
    )
    return create_small_df(spark, rows, schema)


def row_usage(df: DataFrame, design: DesignSpec, has_target: Column) -> DataFrame:
    """Count the rows used in a fit and the rows excluded for each reason."""
    usage = (
        F.when(~F.coalesce(has_target, F.lit(False)), "missing_target")
        .when(~design.is_complete(), "missing_predictor")
        .when(~design.is_usable(), "unknown_level")
        .otherwise("used")
    )
    return df.groupBy(usage.alias("usage")).agg(F.count("*").alias("n"))
