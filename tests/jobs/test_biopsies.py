"""Test the k-nearest-neighbor jobs against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest

from tabloom.jobs import biopsies
from tabloom.models.knn import optimal_neighbor_weights
from tabloom.sources.runs import Run
from tabloom.sources.tables import BIOPSY_FEATURES
from tests.support import area_under_curve, frame


def load_biopsy_samples(tables, diagnosed_only):
    samples = tables.frame("biopsies").set_index("biopsy_id").sort_index()
    samples = samples[np.isfinite(samples[BIOPSY_FEATURES]).all(axis=1)]
    return samples[samples.diagnosis.isin(["B", "M"])] if diagnosed_only else samples


def scale_features(samples, method):
    features = samples[BIOPSY_FEATURES]
    return features / (
        features.max() - features.min() if method == "range" else features.std()
    )


def knn_malignant_votes(samples, subset, method, k, weights=1):
    features = scale_features(samples, method)
    train = features[subset == "train"]
    test = features[subset == "test"]
    distances = np.linalg.norm(test.to_numpy()[:, None] - train.to_numpy(), axis=2)
    is_malignant = (samples.diagnosis[train.index] == "M").to_numpy()
    votes = is_malignant[distances.argsort(kind="stable")[:, :k]]
    return pd.Series((votes * weights).sum(axis=1), test.index)


def test_diagnosis_matches_knn_majority_vote(spark, odd, output):
    result = frame(
        biopsies.biopsy_knn_diagnosis(spark, odd.folder, output_dir=output), "biopsy_id"
    )
    samples = load_biopsy_samples(odd, True)
    test = result[result.subset == "test"]
    assert list(result.index) == list(samples.index)
    assert len(result) - len(test) == len(samples) * 469 // 569
    assert np.allclose(
        test.prob_malignant * 21,
        knn_malignant_votes(samples, result.subset, "range", 21),
    )
    assert ((test.predicted == "Malignant") == (test.prob_malignant > 0.5)).all()
    assert result[result.subset == "train"].predicted.isna().all()
    reported_auc = (
        Run.latest(spark, "biopsy_knn_diagnosis", output).read("test_auc").first().auc
    )
    assert reported_auc == pytest.approx(
        area_under_curve(test.actual == "Malignant", test.prob_malignant)
    )


def test_weighted_knn_gives_closer_neighbors_more_weight(spark, tiny):
    weights = np.array(optimal_neighbor_weights(9, len(BIOPSY_FEATURES)))
    assert weights.sum() == pytest.approx(1) and (np.diff(weights, append=0) < 0).all()
    result_df = biopsies.biopsy_knn_diagnosis(spark, tiny.folder, k=9, weighted=True)
    result = frame(result_df, "biopsy_id")
    expected = knn_malignant_votes(
        load_biopsy_samples(tiny, True), result.subset, "range", 9, weights
    )
    assert np.allclose(result.prob_malignant.dropna(), expected)


def test_diagnosis_from_headerless_csv_with_fewer_samples_than_k(spark, tiny, tmp_path):
    samples = load_biopsy_samples(tiny, True).head(12)
    samples.to_csv(path := tmp_path / "samples.csv", header=False)
    result_df = biopsies.biopsy_knn_diagnosis(
        spark, "unused", csv_path=str(path), scaling="zscore"
    )
    result = frame(result_df, "biopsy_id")
    malignant_rate = (result[result.subset == "train"].actual == "Malignant").mean()
    assert np.allclose(
        result[result.subset == "test"].prob_malignant, [malignant_rate] * 3
    )


def test_sweep_vote_counts_match_brute_force(spark, odd, output):
    result = frame(
        biopsies.biopsy_knn_sweep(spark, odd.folder, output_dir=output), "biopsy_id"
    )
    for method in ("range", "zscore"):
        for k in (5, 21):
            expected = knn_malignant_votes(
                load_biopsy_samples(odd, True), result.subset, method, k
            )
            assert result[f"{method}_{k}"].dropna().to_dict() == expected.to_dict()
    assert (
        Run.latest(spark, "biopsy_knn_sweep", output)
        .read("test_confusion_matrix")
        .count()
        == 16
    )


def test_sweep_rejects_unknown_scaling(spark, tiny):
    with pytest.raises(ValueError, match="unknown scaling"):
        biopsies.biopsy_knn_sweep(spark, tiny.folder, scalings=["robust"])


def test_approximate_neighbors_meet_recall_target(spark, sample):
    result = frame(biopsies.biopsy_neighbors_approx(spark, sample.folder))
    features = scale_features(load_biopsy_samples(sample, False), "range")
    distances = np.array(
        [
            np.linalg.norm(features.to_numpy() - row, axis=1)
            for row in features.to_numpy()
        ]
    )
    query_idx, neighbor_idx = (
        features.index.get_indexer(result[name])
        for name in ("biopsy_id", "neighbor_id")
    )
    assert (query_idx != neighbor_idx).all()
    assert np.allclose(result.distance, distances[query_idx, neighbor_idx])
    hits = result.distance <= np.sort(distances)[query_idx, 21] + 1e-12
    assert hits.sum() >= 0.9 * 21 * len(features)
    ordered = result.sort_values(["biopsy_id", "distance", "neighbor_id"])
    assert (ordered.groupby("biopsy_id").cumcount() + 1 == ordered.neighbor_rank).all()
