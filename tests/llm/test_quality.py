"""Tests for the quality classifier's held-out accuracy and its factorisation machine."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tabloom.llm.quality import fit_quality_model, with_quality_score
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, random_text, table

LABEL_SCHEMA = "doc_id bigint, quality int"


def dense_to_sparse_rows(values):
    n_rows, n_features = values.shape
    feature_indices = np.tile(np.arange(n_features), n_rows)
    return SparseRows(
        np.arange(n_rows + 1) * n_features, feature_indices, values.ravel()
    )


def test_linear_time_score_matches_naive_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(6, 4))
    values = rng.normal(size=(5, 6))
    weights = parameters[:, 0]
    factors = parameters[:, 1:]
    pairs = list(combinations(range(6), 2))
    interactions = sum(
        factors[i] @ factors[j] * values[:, i] * values[:, j] for i, j in pairs
    )
    expected = values @ weights + interactions
    assert FactorisationMachine(parameters).margins(
        dense_to_sparse_rows(values)
    ) == pytest.approx(expected)


def test_learns_nonlinear_feature_interaction():
    values = np.random.default_rng(2).choice([-1.0, 1.0], (600, 4))
    labels = values[:, 0] == values[:, 1]
    model = fit_factorisation_machine(
        dense_to_sparse_rows(values[:400]), labels[:400], n_features=4, rank=3
    )
    assert (
        (model.margins(dense_to_sparse_rows(values[400:])) > 0) == labels[400:]
    ).all()


def test_held_out_accuracy_and_edge_case_rows(spark):
    rng = random.Random(3)
    # Synthetic corruptions that produce low-quality text.
    corruptions = [str.upper, lambda t: t.replace(" ", "## "), lambda t: t[:12] * 40]
    texts = [random_text(rng, rng.randint(30, 200)) for _ in range(600)]
    rows = [
        (n, text if n % 4 else rng.choice(corruptions)(text))
        for n, text in enumerate(texts)
    ]
    rows += [(700, random_text(rng, 50) + " ## spam" * 400_000), *EDGE_CASE_DOCUMENTS]
    stars = F.element_at(
        F.lit([1.0, None, float("nan")]), F.pmod(F.hash("text"), F.lit(3)) + 1
    )
    docs = documents(spark, rows).withColumn("stars", stars)
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (None, 1),
        (401, None),
        (402, 7),
    ]

    model = fit_quality_model(
        docs, table(spark, labels, LABEL_SCHEMA), ["stars"], max_rows=300
    )
    scored_df = with_quality_score(docs, model)

    scored_rows = scored_df.collect()
    assert scored_df.columns == docs.columns and len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert np.mean([(scores[n] > 0.5) == (n % 4 > 0) for n in range(400, 600)]) > 0.98
    assert scores[700] < 0.5
    single_row = with_quality_score(docs.filter("doc_id = 5"), model).first()
    assert single_row.score == scores[5]


def test_empty_tables(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert with_quality_score(documents(spark, []), model).collect() == []
    scored_df = with_quality_score(documents(spark, EDGE_CASE_DOCUMENTS), model)
    assert {row.score for row in scored_df.collect()} == {0.5}
