"""Loan default prediction jobs: data splits, decision trees, ensembles and hyperparameter tuning."""

from tabloom.jobs.credit.boosting import (
    credit_adaboost,
    credit_boosted_trees,
    credit_gradient_boosting,
)
from tabloom.jobs.credit.exploration import credit_outcome_shares
from tabloom.jobs.credit.forests import (
    credit_bagged_trees,
    credit_forest_importance,
    credit_forest_out_of_bag,
    credit_random_forest,
)
from tabloom.jobs.credit.from_files import credit_forest_from_csv
from tabloom.jobs.credit.preparation import (
    credit_bootstrap_sample,
    credit_design_matrix,
    credit_holdout_split,
    credit_stratified_folds,
    credit_stratified_split,
)
from tabloom.jobs.credit.readable_tree import (
    credit_boosted_multiway_trees,
    credit_multiway_pruned_tree,
    credit_winnowed_tree,
)
from tabloom.jobs.credit.scoring import credit_new_loan_scoring
from tabloom.jobs.credit.sparse_matrix import credit_sparse_boosting
from tabloom.jobs.credit.trees import (
    credit_decision_tree,
    credit_fold_kappa,
    credit_tree_cross_validation,
    credit_tree_grid_search,
    credit_tree_random_search,
)

__all__ = [
    "credit_adaboost",
    "credit_bagged_trees",
    "credit_boosted_multiway_trees",
    "credit_boosted_trees",
    "credit_bootstrap_sample",
    "credit_decision_tree",
    "credit_design_matrix",
    "credit_fold_kappa",
    "credit_forest_from_csv",
    "credit_forest_importance",
    "credit_forest_out_of_bag",
    "credit_gradient_boosting",
    "credit_holdout_split",
    "credit_multiway_pruned_tree",
    "credit_new_loan_scoring",
    "credit_outcome_shares",
    "credit_random_forest",
    "credit_sparse_boosting",
    "credit_stratified_folds",
    "credit_stratified_split",
    "credit_tree_cross_validation",
    "credit_tree_grid_search",
    "credit_tree_random_search",
    "credit_winnowed_tree",
]
