"""Test boosting and PCA on sparse matrices against dense reference implementations."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabloom.jobs.credit import credit_sparse_boosting
from tabloom.jobs.credit.loans import read_labelled_loans
from tabloom.jobs.messages import sms_sparse_boosting, sms_vocabulary_pca
from tabloom.models import truncated_pca
from tabloom.models.trees.sparse_blocks import Histogram, to_sparse_block
from tabloom.models.trees.sparse_boosting import SparseBoostedTrees
from tabloom.models.truncated_pca import TruncatedComponents
from tabloom.operators.sparse_coding import SparseEncoder
from tabloom.plans.materialize import create_small_df
from tabloom.sources.runs import Run
from tests.support import area_under_curve, frame, losing_executors


def create_sparse_df(spark, dense, labels=None):
    labels = np.zeros(len(dense), bool) if labels is None else labels
    rows = [
        (row_id, np.flatnonzero(row), row[row != 0], label)
        for row_id, (row, label) in enumerate(zip(dense, labels))
    ]
    return create_small_df(
        spark, rows, "id bigint, indices array<bigint>, values array<double>, y boolean"
    )


def reference_dense_boosting(dense, labels, n_trees, max_depth):
    """Return boosted probabilities, trying each nonzero threshold with zeros on either side."""
    left_masks = np.array(
        [
            np.where(column == 0, zeros_go_left, column <= value)
            for column in dense.T
            for value in np.unique(column[column != 0])
            for zeros_go_left in (False, True)
        ]
    )

    def grow(node_mask, residuals, hessians, remaining_depth):
        child_masks = np.array([left_masks & node_mask, ~left_masks & node_mask])
        parent_score = (residuals @ node_mask) ** 2 / (hessians @ node_mask + 1)
        gains = ((child_masks @ residuals) ** 2 / (child_masks @ hessians + 1)).sum(
            axis=0
        ) - parent_score
        gains[(child_masks @ hessians).min(axis=0) < 1] = 0
        if not remaining_depth or gains.max() < 1e-8:
            return node_mask * (residuals @ node_mask) / (hessians @ node_mask + 1)
        best_split = np.argmax(gains > gains.max() - 1e-9)
        return sum(
            grow(mask, residuals, hessians, remaining_depth - 1)
            for mask in child_masks[:, best_split]
        )

    probs = np.full(len(dense), 0.5)
    for _ in range(n_trees):
        step = grow(
            np.ones(len(dense), bool), labels - probs, probs * (1 - probs), max_depth
        )
        probs = 1 / (1 + (1 / probs - 1) * np.exp(-0.3 * step))
    return probs


def words_by_message(tables):
    stop_words = set(tables.frame("lexicon").query("is_stop").word)
    messages = (
        tables.frame("sms_messages")
        .drop_duplicates("message_id")
        .set_index("message_id")
    )
    words = messages.body.fillna("").map(
        lambda body: re.findall(r"[^\W\d_]+", body.lower())
    )
    return words.map(
        lambda tokens: [word for word in tokens if word not in stop_words]
    ).sort_index()


def test_histogram_size_is_bounded_by_stored_entries():
    batch = pa.record_batch(
        {"indices": [[5, 2**31 - 1], [], [5, 7]], "values": [[1.0, 2], [], [1, 0]]}
    )
    histogram = Histogram.of(
        to_sparse_block(batch), np.zeros(3, int), 1, np.ones((2, 3))
    )
    assert histogram.column.tolist() == [5, 2**31 - 1]
    assert histogram.sums.tolist() == [[2, 1], [2, 1]] and histogram.whole.tolist() == [
        [3],
        [3],
    ]


def test_encoder_omits_only_missing_and_unseen_values(spark):
    schema = "id int, level string, `a.b` double, never string"
    train_df = create_small_df(
        spark, [(1, "b", 0.0, None), (2, "a", 2.5, None)], schema
    )
    unseen_df = spark.sql("VALUES (3, 'c', double('NaN'), 'x'), (4, NULL, -1D, NULL)")
    encoder = SparseEncoder.fit(train_df, ["level", "a.b", "never"])
    expected_columns = [(0, "level", "a"), (1, "level", "b"), (2, "a.b", None)]
    assert sorted(encoder.columns.collect()) == expected_columns
    expected_rows = [
        (1, [1, 2], [1, 0]),
        (2, [0, 2], [1, 2.5]),
        (3, [], []),
        (4, [2], [-1]),
    ]
    for max_bytes in (0, 2**20):
        assert (
            sorted(
                encoder.encode(train_df.union(unseen_df), ["id"], max_bytes).collect()
            )
            == expected_rows
        )


def test_saved_encoder_and_model_reproduce_loan_scores(spark, sample, output):
    scored_df = credit_sparse_boosting(
        spark, sample.folder, trees=10, max_depth=3, output_dir=output
    )
    result = frame(scored_df, "loan_id")
    test = result[result.subset == "test"]
    assert area_under_curve(test.actual == "yes", test.prob_yes) >= 0.78
    run = Run.latest(spark, "credit_sparse_boosting", output)
    encoder = SparseEncoder(run.read("matrix_columns"))
    matrix = encoder.encode(read_labelled_loans(spark, sample.folder), ["loan_id"])
    model = run.load_model("model", SparseBoostedTrees)
    rescored = frame(model.with_probability(matrix, "chance", ["loan_id"]), "loan_id")
    assert rescored.chance.to_dict() == result.prob_yes.to_dict()


def test_spam_classifier_on_full_vocabulary(spark, sample, output):
    result = frame(
        sms_sparse_boosting(spark, sample.folder, trees=30, output_dir=output),
        "message_id",
    )
    test = result[result.subset == "test"]
    words = words_by_message(sample)[result.index].map(set)
    assert area_under_curve(test.actual_type == "spam", test.prob_spam) >= 0.92
    assert (test.actual_type == test.predicted_type).mean() >= 0.94
    vocabulary = set().union(*words[result.subset == "train"])
    assert list(result.n_terms) == [len(tokens & vocabulary) for tokens in words]
    run = Run.latest(spark, "sms_sparse_boosting", output)
    sizes = frame(run.read("matrix_sizes"), "subset")
    assert tuple(sizes.loc["train"])[:2] == (len(result) * 3 // 4, len(vocabulary))
    assert frame(run.read("training_loss"), "trees").log_loss.is_monotonic_decreasing
    assert len(run.load_model("model", SparseBoostedTrees).trees) == 30


@pytest.mark.parametrize("scale", [False, True])
def test_restarted_pca_matches_dense_svd(spark, monkeypatch, scale):
    monkeypatch.setattr(truncated_pca, "STEPS_PER_RESTART", 3)
    rng = np.random.default_rng(2)
    nonzero_probs = np.where(
        rng.integers(0, 4, (400, 1)) == np.arange(120) % 9, 0.5, 0.03
    )
    dense = rng.exponential(size=(400, 120)) * (rng.random((400, 120)) < nonzero_probs)
    dense[:, 7], dense[:, 8] = 0, 0.3
    with losing_executors(spark, pause=1.5):
        pca = TruncatedComponents.fit(
            create_sparse_df(spark, dense), "id", 120, 3, scale, 1e-6
        )
    centred = dense - dense.mean(axis=0)
    centred /= np.where(
        scale & (np.ptp(dense, axis=0) > 0), dense.std(axis=0, ddof=1), 1
    )
    _, singular_values, components = np.linalg.svd(
        centred / 399**0.5, full_matrices=False
    )
    expected = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components[:3]]
    ).T
    assert pca.steps > 3 and pca.total_variance == pytest.approx(
        (singular_values**2).sum()
    )
    assert pca.variances == pytest.approx(singular_values[:3] ** 2)
    assert np.allclose(
        np.stack(frame(pca.loadings, "index").loadings), expected, atol=1e-4
    )
    assert np.allclose(
        np.stack(frame(pca.scores, "id").scores), centred @ expected, atol=1e-3
    )


@pytest.mark.parametrize(
    ("dense", "rank"), [(np.tile(np.eye(4), (5, 1)), 3), (np.ones((5, 3)), 0)]
)
def test_pca_finds_repeated_eigenvalues_up_to_matrix_rank(spark, dense, rank):
    pca = TruncatedComponents.fit(
        create_sparse_df(spark, dense), "id", dense.shape[1], 10
    )
    assert pca.variances == pytest.approx([5 / 19] * rank)


def test_vocabulary_pca_matches_dense_tf_idf_reference(spark, odd):
    result = frame(sms_vocabulary_pca(spark, odd.folder), "component", "word")
    words = words_by_message(odd).explode().dropna()
    counts = pd.crosstab(words.index, words.to_numpy())
    doc_freq = (counts > 0).sum()
    tf_idf = counts.div(counts.sum(axis=1), axis=0) * np.log(len(counts) / doc_freq)
    centred = (tf_idf - tf_idf.mean()).to_numpy() / (len(counts) - 1) ** 0.5
    variances = np.linalg.svd(centred, compute_uv=False) ** 2
    assert result.n_messages[1][counts.columns].tolist() == doc_freq.tolist()
    for component, variance in enumerate(variances[:10], start=1):
        actual = result.loc[component].loc[counts.columns]
        vector = actual.loading.to_numpy()
        assert tuple(actual.iloc[0])[2:] == pytest.approx(
            (variance, variance / variances.sum()), 1e-4
        )
        assert vector @ vector == pytest.approx(1) and vector.max() >= -vector.min()
        assert (
            np.linalg.norm(centred.T @ (centred @ vector) - variance * vector)
            <= 3e-4 * variance
        )
