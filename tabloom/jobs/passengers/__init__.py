"""Ship passenger jobs: exploratory analysis, feature engineering and survival models."""

from tabloom.jobs.passengers.exploration import (
    passenger_age_boxplot,
    passenger_age_density,
    passenger_age_histogram,
    passenger_sorted_roster,
    passenger_structure_profile,
    passenger_survival_rates,
)
from tabloom.jobs.passengers.features import (
    passenger_fare_binning,
    passenger_feature_engineering,
    passenger_imputation,
    passenger_prepared_holdout,
    passenger_title_lumping,
)
from tabloom.jobs.passengers.survival import (
    passenger_permutation_importance,
    passenger_relevant_features,
    passenger_stepwise_selection,
    passenger_surrogate_tree,
    passenger_survival_tree,
    passenger_tree_complexity,
)
from tabloom.jobs.passengers.workbooks import load_passenger_workbooks

__all__ = [
    "load_passenger_workbooks",
    "passenger_age_boxplot",
    "passenger_age_density",
    "passenger_age_histogram",
    "passenger_fare_binning",
    "passenger_feature_engineering",
    "passenger_imputation",
    "passenger_permutation_importance",
    "passenger_prepared_holdout",
    "passenger_relevant_features",
    "passenger_sorted_roster",
    "passenger_stepwise_selection",
    "passenger_structure_profile",
    "passenger_surrogate_tree",
    "passenger_survival_rates",
    "passenger_survival_tree",
    "passenger_title_lumping",
    "passenger_tree_complexity",
]
