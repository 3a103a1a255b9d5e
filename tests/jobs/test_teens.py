"""Tests for resampling, class balancing, PCA and clustering of the teen profiles."""

import numpy as np
import pytest
from tabloom.jobs import teens
from tabloom.plans.materialize import create_small_df
from tabloom.sources.runs import Run
from tabloom.sources.tables import INTEREST_TERMS
from tests.support import frame, least_squares


def load(tables):
    profiles = tables.frame("teen_profiles").set_index("profile_id").sort_index()
    profiles["class"] = profiles.gender.map({"F": "Female", "M": "Male"}).fillna(
        "Unknown"
    )
    profiles["age"] = profiles.age.filter(profiles.age.between(13, 20))
    return profiles.fillna(dict.fromkeys(INTEREST_TERMS, 0))


def standardise_interests(profiles):
    counts = profiles[INTEREST_TERMS]
    return ((counts - counts.mean()) / counts.std()).fillna(0)


@pytest.fixture(scope="module")
def profiles(odd):
    return load(odd)


@pytest.fixture(scope="module")
def loadings(profiles):
    vectors = np.linalg.svd(standardise_interests(profiles), full_matrices=False).Vh[
        :10
    ]
    return np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
    )


def test_pca_loadings_match_svd(spark, odd, profiles, loadings):
    result = frame(teens.teen_pca_loadings(spark, odd.folder), "component", "term")
    variances = (standardise_interests(profiles) @ loadings.T).var().to_numpy()
    np.testing.assert_allclose(
        result.loading.unstack()[INTEREST_TERMS], loadings, atol=1e-9
    )
    np.testing.assert_allclose(result.component_sd[:, "drugs"], np.sqrt(variances))
    np.testing.assert_allclose(
        result.cumulative_share[:, "drugs"], variances.cumsum() / 36
    )
    assert (result.is_top.groupby("component").sum() == 15).all()


def test_pca_scores_regression_and_interest_map(spark, odd, profiles, loadings):
    scores = frame(teens.teen_pca_scores(spark, odd.folder), "profile_id")
    np.testing.assert_allclose(
        scores, standardise_interests(profiles) @ loadings.T, atol=1e-9
    )
    friends = profiles.friends.dropna()
    expected = least_squares(
        scores.loc[friends.index, :"pc5"].assign(intercept=1.0), friends
    )
    fitted = frame(teens.teen_pca_regression(spark, odd.folder), "term")
    np.testing.assert_allclose(fitted[expected.columns], expected)
    bins = frame(teens.teen_interest_map(spark, odd.folder), "pc1_from", "pc2_from")
    assert (
        bins.n.to_dict()
        == (scores[["pc1", "pc2"]] // 0.25 * 0.25).value_counts().to_dict()
    )


def test_segments_converge_and_reduce_within_cluster_variance(spark, sample):
    result = frame(teens.teen_market_segments(spark, sample.folder), "profile_id")
    points = standardise_interests(load(sample))
    centroids = points.groupby(result.segment).mean()
    distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(
        result.sq_distance, distances[np.arange(len(points)), result.segment - 1]
    )
    assert (distances.argmin(axis=1) == result.segment - 1).mean() >= 0.98
    assert result.sq_distance.sum() <= 0.92 * np.square(points).sum().sum()


@pytest.mark.parametrize("outliers", [2, 6])
def test_rare_profiles_form_their_own_segments(spark, built, outliers):
    outlier_rows = [{"profile_id": -i, "chess": i} for i in range(1, outliers + 1)]
    built.write(
        "teen_profiles", [*({"profile_id": i} for i in range(9000)), *outlier_rows]
    )
    result = frame(teens.teen_market_segments(spark, built.folder), "profile_id")
    assert set(result.segment) == set(range(1, min(outliers + 1, 5) + 1))


def test_segment_profiles_match_persisted_assignments(spark, odd, profiles, output):
    result = frame(
        teens.teen_segment_profiles(spark, odd.folder, output_dir=output), "segment"
    )
    segmented_df = Run.latest(spark, "teen_segment_profiles", output).read(
        "segmented_profiles"
    )
    segment = frame(segmented_df, "profile_id").segment
    points = standardise_interests(profiles)
    ages = profiles.age.fillna(
        profiles.groupby("gradyear", dropna=False).age.transform("mean")
    )
    assert result.n_profiles.to_dict() == segment.value_counts().to_dict()
    assert np.allclose(np.stack(result.center), points.groupby(segment).mean())
    assert np.allclose(
        result.within_ss,
        points.groupby(segment).var(ddof=0).sum(axis=1) * result.n_profiles,
    )
    assert np.allclose(result.mean_age, ages.groupby(segment).mean())
    assert np.allclose(
        result.female_share, (profiles.gender == "F").groupby(segment).mean()
    )


def test_elbow_curve_decreases(spark, sample):
    result = frame(teens.teen_elbow_curve(spark, sample.folder), "k")
    n = len(load(sample))
    ss_ratios = result.within_ss / result.total_ss
    assert np.allclose(result.total_ss, 36 * (n - 1))
    assert (result.sizes.map(len) == result.index).all() and (
        result.sizes.map(sum) == n
    ).all()
    assert ss_ratios[1] == 1 and ss_ratios[5] <= 0.92 and ss_ratios[9] <= 0.82


def test_undersampling_matches_minority_class_size(spark, odd, profiles):
    result = frame(teens.teen_undersample(spark, odd.folder), "profile_id")
    assert list(result.gender) == list(profiles["class"])
    assert set(result.groupby("gender").kept.sum()) == {
        profiles["class"].value_counts().min()
    }


def test_oversampling_matches_majority_class_size(spark, odd, profiles):
    result = frame(teens.teen_oversample(spark, odd.folder), "profile_id")
    class_sizes = profiles["class"].value_counts()
    assert list(result.index) == list(profiles.index)
    assert set(result.groupby("gender").copies.sum()) == {class_sizes.max()}
    assert (result.copies[result.gender == class_sizes.idxmax()] == 1).all()


def test_smote_interpolates_between_same_class_neighbors(spark, odd, profiles):
    result = frame(teens.teen_smote(spark, odd.folder))
    valid_pdf = profiles.dropna(subset=["gradyear", "friends"])
    ages = valid_pdf.age.fillna(
        valid_pdf.groupby("gradyear").age.transform("median")
    ).fillna(valid_pdf.age.median())
    features = valid_pdf.assign(age=ages)[
        ["friends", "gradyear", "age", *INTEREST_TERMS]
    ]
    points = (features / (features.max() - features.min())).fillna(0)
    synthetic = result.dropna()
    assert set(result.gender.value_counts()) == {
        valid_pdf["class"].value_counts().max()
    }
    assert sorted(result.profile_id[result.fraction.isna()]) == list(valid_pdf.index)
    for gender, rows in synthetic.groupby("gender"):
        class_points = points[valid_pdf["class"] == gender]
        assert (
            np.ptp(
                rows.profile_id.value_counts().reindex(class_points.index, fill_value=0)
            )
            <= 1
        )
        for row in rows.itertuples():
            candidates = class_points.drop(row.profile_id)
            sq_distances = np.square(candidates - points.loc[row.profile_id]).sum(
                axis=1
            )
            assert (
                sq_distances[row.neighbor_id] <= sq_distances.nsmallest(5).max() + 1e-9
            )
            base = features.loc[row.profile_id]
            neighbor = features.loc[row.neighbor_id]
            interpolated = base + row.fraction * (neighbor - base)
            assert np.allclose(
                row.features,
                interpolated.round().mask(interpolated.index == "age", interpolated),
            )
