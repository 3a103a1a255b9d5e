"""Biopsy jobs: feature scaling, similarity search and diagnosis classification."""

from tabloom.jobs.biopsies.densities import biopsy_kernel_naive_bayes
from tabloom.jobs.biopsies.diagnosis import biopsy_knn_diagnosis, biopsy_knn_sweep
from tabloom.jobs.biopsies.neighbors import (
    biopsy_feature_scaling,
    biopsy_nearest_neighbors,
    biopsy_neighbors_approx,
)

__all__ = [
    "biopsy_feature_scaling",
    "biopsy_kernel_naive_bayes",
    "biopsy_knn_diagnosis",
    "biopsy_knn_sweep",
    "biopsy_nearest_neighbors",
    "biopsy_neighbors_approx",
]
