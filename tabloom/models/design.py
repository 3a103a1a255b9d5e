"""Regression design matrix terms, defined as SQL expressions over raw columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.categories import is_in_levels
from tabloom.functions.columns import quoted, sql_string_literal
from tabloom.functions.numbers import all_finite

INTERCEPT = "intercept"


@dataclass(frozen=True)
class DesignSpec:
    """Named SQL terms, the raw numeric columns they need, and each categorical column's levels.

    The spec is saved with the model, so scoring derives terms and validates levels as training did.
    """

    terms: dict[str, str]
    numbers: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def of(
        cls,
        predictors: Sequence[str],
        levels: Mapping[str, Sequence[str]] | None = None,
    ) -> Self:
        """Build a spec with one term per numeric predictor and dummy-coded categorical predictors.

        Each level except the first (the reference level) gets a 0/1 term `<column>_<level>`.
        """
        categorical_levels = {
            name: list(levels[name]) for name in predictors if name in (levels or {})
        }
        terms = {}
        for name in predictors:
            if name not in categorical_levels:
                terms[name] = f"double({quoted(name)})"
            for level in categorical_levels.get(name, [])[1:]:
                terms[f"{name}_{level}"] = (
                    f"double({quoted(name)} = {sql_string_literal(level)})"
                )
        return cls(
            terms,
            [name for name in predictors if name not in categorical_levels],
            categorical_levels,
        )

    def extended(self, **derived_terms: str) -> Self:
        """Return a copy with additional terms, such as squares, thresholds and interactions."""
        terms = {
            name: f"double({expression})" for name, expression in derived_terms.items()
        }
        return DesignSpec(self.terms | terms, self.numbers, self.levels)

    def positions(self, names: Iterable[str]) -> list[int]:
        """Return the indices of the named terms."""
        return [list(self.terms).index(name) for name in names]

    def is_complete(self) -> Column:
        """Check that a row has a non-null value for every predictor, finite if numeric."""
        not_null_checks = [F.col(quoted(name)).isNotNull() for name in self.levels]
        return reduce(
            and_,
            not_null_checks,
            all_finite(self.numbers) if self.numbers else F.lit(True),
        )

    def is_usable(self) -> Column:
        """Check that a row is complete and contains only declared categorical levels."""
        level_checks = [
            is_in_levels(name, levels) for name, levels in self.levels.items()
        ]
        return reduce(and_, level_checks, self.is_complete())

    def vector(self, *extra_columns: str) -> Column:
        """Assemble the terms, followed by the numeric `extra_columns`, into one array column."""
        expressions = [
            *self.terms.values(),
            *[f"double({quoted(name)})" for name in extra_columns],
        ]
        return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")

    def weighted_sum(self, coefficients: np.ndarray) -> Column:
        """Compute the linear predictor, or null for unusable rows. The intercept comes first."""
        if np.isnan(coefficients[0]):
            return F.lit(None).cast("double")
        weighted_terms = [
            f"double('{coefficient}') * {term}"
            for coefficient, term in zip(
                coefficients, ["1", *self.terms.values()], strict=True
            )
            if not np.isnan(coefficient)
        ]
        return F.when(self.is_usable(), F.expr(" + ".join(weighted_terms)))
