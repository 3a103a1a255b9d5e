"""The products A.T @ V and A @ A.T @ V for a wide sparse matrix A, checked against dense NumPy."""

import numpy as np
import pytest

from tabloom.plans import sparse
from tabloom.plans.materialize import create_small_df
from tests.support import frame
from tests.traffic import traffic_of


def wide(spark, n_rows, n_cols, vector_dim):
    rng = np.random.default_rng(9)
    dense = np.zeros((n_rows, n_cols))
    vectors = rng.random((n_rows, vector_dim), np.float32)
    dense[rng.integers(0, n_rows, (3, n_cols)), np.arange(n_cols)] = rng.random(n_cols)
    entries = zip(*dense.nonzero(), dense[dense > 0])
    entries_df = create_small_df(
        spark, entries, "row bigint, column bigint, value double"
    )
    vectors_df = create_small_df(spark, enumerate(vectors), sparse.VECTOR_SCHEMA)
    return sparse.SparseMatrix(entries_df, n_cols), vectors_df, dense, vectors


@pytest.mark.parametrize("values_per_task", [2**24, 100])
def test_round_trip_products_match_dense_products(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(sparse, "TILE_SIDE", 16)
    monkeypatch.setattr(sparse, "VALUES_PER_TASK", values_per_task)
    matrix, vectors_df, dense, vectors = wide(spark, 30, 100, 7)
    transpose_product, gram_product = (
        np.stack(frame(df, "id").vector) for df in matrix.round_trip(vectors_df, 7)
    )
    assert np.allclose(transpose_product, dense.T @ vectors) and np.allclose(
        gram_product, dense @ dense.T @ vectors
    )


def test_intermediate_column_vectors_are_not_shuffled(spark):
    matrix, vectors_df, dense, vectors = wide(spark, 50, 20_000, 200)
    with traffic_of(spark) as traffic:
        gram_product = np.stack(
            frame(matrix.round_trip(vectors_df, 200)[1], "id").vector
        )
    assert np.allclose(gram_product, dense @ dense.T @ vectors)
    assert traffic.shuffled < 20_000 * 200
