"""Compare LSH nearest-neighbor search with brute-force inner product search."""

import math

import numpy as np
import pytest

from tabloom.llm import neighbors
from tabloom.llm.multiprobe import BucketIndex, HashTables, generate_perturbations
from tabloom.llm.neighbors import nearest_by_inner_product
from tests.llm.support import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def search(spark, rows, query_filter="true", **options):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    return sorted(
        nearest_by_inner_product(
            vectors_df, vectors_df.filter(query_filter), **options
        ).collect()
    )


def test_recall_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 1.5, (3000, 1))
    points[::3] = 2 * points[1]
    scores = np.einsum("ik,jk->ij", points, points)
    np.fill_diagonal(scores, -np.inf)

    results = search(
        spark, enumerate(points.tolist()), "vec_id % 5 = 0", k=10, tile_bytes=80_000
    )

    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 3000, 5) for r in range(1, 11)
    ]
    exact_scores = [scores[row.query_id, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(exact_scores)
    ground_truth = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    # Near-perfect recall would mean that far more buckets were probed than requested.
    assert (
        0.9
        <= np.mean([row.vec_id in ground_truth[row.query_id] for row in results])
        < 0.995
    )
    assert [row.vec_id for row in results[:10]] == list(range(3, 33, 3))


def test_replication_of_clustered_vectors_does_not_grow_with_table_size(
    spark, monkeypatch
):
    search_cells = neighbors._search_cells
    shuffled_row_counts = []

    def search_cells_spy(members, visits, k, probing, rows_per_tile):
        member_counts, visit_counts = (
            df.groupBy("cell").count() for df in (members, visits)
        )
        cell_sizes = member_counts.toDF("cell", "a").join(
            visit_counts.toDF("cell", "b"), "cell"
        )
        row_count_expr = (
            f"sum(a * ceil(b / {rows_per_tile}) + b * ceil(a / {rows_per_tile}))"
        )
        shuffled_row_counts.append(cell_sizes.selectExpr(row_count_expr).first()[0])
        return search_cells(members, visits, k, probing, rows_per_tile)

    monkeypatch.setattr(neighbors, "_search_cells", search_cells_spy)
    for size in (2000, 8000):
        rng = np.random.default_rng(3)
        points = rng.normal(size=(size // 50, 24)).repeat(50, 0) + rng.normal(
            0, 0.03, (size, 24)
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        results = search(
            spark,
            enumerate(points.tolist()),
            "vec_id % 20 = 0",
            k=10,
            tile_bytes=20_000,
        )
        ground_truth = np.argsort(-points[::20] @ points.T, axis=1)[:, 1:11]
        assert (
            np.mean([row.vec_id in ground_truth[row.query_id // 20] for row in results])
            >= 0.9
        )
    assert shuffled_row_counts[1] / 8000 <= 1.1 * shuffled_row_counts[0] / 2000 < 2


def test_skips_invalid_rows_and_returns_all_neighbors_when_fewer_than_k(spark):
    rows = [(1, [1, 0]), (2, [-1, 0]), (2, [-1, 0]), (3, [2, 5]), (None, [1, 1])]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [math.inf, 1.0], [1.0, 1.0, 1.0]], 4
    )
    rows += [(10, [0.0, 2.0, 1.0]), (11, [1.0] * 4)]
    assert search(spark, rows, "vec_id != 3", k=5) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -2.0),
        (9, 1, 10, 3.0),
        (10, 1, 9, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbors(spark, rows):
    assert search(spark, rows) == []


def test_generates_each_perturbation_exactly_once():
    perturbations = generate_perturbations(lines=4, count=1000)
    assert len(set(perturbations)) == len(perturbations) == 3**4
    assert perturbations[:4] == [(), (0,), (1,), (0, 1)]


def test_earlier_probes_find_more_neighbors_with_few_false_positives():
    rng = np.random.default_rng(2)
    tables = HashTables(16, width=3.0, tables=8, lines=10)
    points = rng.normal(size=(2000, 16))
    buckets = tables.buckets(points + rng.normal(size=points.shape) / 4)
    probes = tables.probes(points, 60)

    hits = (probes == buckets[..., None]).sum(axis=(0, 1)).reshape(3, 20).sum(axis=1)

    assert hits[0] > hits[1] > hits[2] > 0
    index = BucketIndex(buckets)
    assert (
        np.mean([len(index.candidates(query_probes)) for query_probes in probes[:100]])
        < 20
    )
