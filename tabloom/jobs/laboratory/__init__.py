"""Models for the wine, concrete and mushroom CSV datasets."""

from tabloom.jobs.laboratory.concrete import concrete_neural_network
from tabloom.jobs.laboratory.mushrooms import (
    mushroom_boosted_rule_sets,
    mushroom_rule_learner,
)
from tabloom.jobs.laboratory.wine import (
    wine_model_committee,
    wine_model_comparison,
    wine_model_tree,
    wine_quality_correlations,
    wine_regression_tree,
)

__all__ = [
    "concrete_neural_network",
    "mushroom_boosted_rule_sets",
    "mushroom_rule_learner",
    "wine_model_committee",
    "wine_model_comparison",
    "wine_model_tree",
    "wine_quality_correlations",
    "wine_regression_tree",
]
