"""Social network profile jobs: cleaning, class balancing, PCA and segmentation."""

from tabloom.jobs.teens.balance import teen_oversample, teen_smote, teen_undersample
from tabloom.jobs.teens.components import (
    teen_interest_map,
    teen_pca_loadings,
    teen_pca_regression,
    teen_pca_scores,
)
from tabloom.jobs.teens.segments import (
    teen_elbow_curve,
    teen_market_segments,
    teen_segment_profiles,
)

__all__ = [
    "teen_elbow_curve",
    "teen_interest_map",
    "teen_market_segments",
    "teen_oversample",
    "teen_pca_loadings",
    "teen_pca_regression",
    "teen_pca_scores",
    "teen_segment_profiles",
    "teen_smote",
    "teen_undersample",
]
