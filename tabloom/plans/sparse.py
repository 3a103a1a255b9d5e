"""Distributed multiplication of a sparse matrix by a tall dense matrix, both stored as DataFrames."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.blocks import to_batch, to_block
from tabloom.plans.materialize import stage
from tabloom.plans.shipping import ship_package

TILE_SIDE = 2**14
# Approximate per-task targets for `round_trip`: sparse entries, and dense values on each side.
ENTRIES_PER_TASK = 2**21
VALUES_PER_TASK = 2**24
ENTRIES_PER_CHUNK = 2**11
VECTOR_SCHEMA = "id bigint, vector array<float>"
_VECTOR_ARROW_SCHEMA = pa.schema({"id": pa.int64(), "vector": pa.list_(pa.float32())})


class SparseMatrix:
    """A square matrix in coordinate format (`row`, `column`, `value`), partitioned into tiles.

    Indices are assigned to tiles by modulo, which limits skew from a few dense rows or columns.
    """

    def __init__(self, entries: DataFrame, size: int):
        ship_package(entries.sparkSession)
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        num_bands = max(math.ceil(size / TILE_SIDE), math.isqrt(parallelism) + 1)
        band_cols = {
            f"{name}_band": F.col(name) % num_bands for name in ("row", "column")
        }
        self._entries = stage(entries.withColumns(band_cols))
        self._bands, self._side = num_bands, size

    def times(self, vectors: DataFrame, transposed: bool = False) -> DataFrame:
        """Multiply by dense (`id`, `vector`) rows and return the same schema. Zero rows may be omitted."""
        output_key, join_key = ("column", "row") if transposed else ("row", "column")
        tile_keys = ["row_band", "column_band"]
        entries = self._entries.select(*tile_keys, output_key, join_key, "value").toDF(
            *tile_keys, "own", "id", "value"
        )
        tile_vectors = stage(entries.select(*tile_keys, "id").distinct()).join(
            vectors, "id"
        )
        tiles = entries.groupBy(*tile_keys).cogroup(tile_vectors.groupBy(*tile_keys))
        partials = tiles.applyInArrow(_multiply_tile, VECTOR_SCHEMA)
        banded = partials.withColumn("band", F.col("id") % self._bands**2)
        return stage(
            banded.groupBy("band").applyInArrow(_sum_partial_products, VECTOR_SCHEMA)
        )

    def round_trip(self, vectors: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
        """Return `A.T @ X` and `A @ A.T @ X` for this matrix A and vectors X of length `width`.

        If the matrix is wider than one tile, each task takes whole columns and computes both
        products, so the large intermediate result is only shuffled if the caller reads it. If the
        input vectors are too large for one task, each task takes a slice of their dimensions.
        """
        if self._side <= TILE_SIDE:
            transposed_product = self.times(vectors, transposed=True)
            return transposed_product, self.times(transposed_product)
        num_slices = max(math.ceil(vectors.count() * width / VALUES_PER_TASK), 1)
        slice_width = math.ceil(width / num_slices)
        task_estimates = (
            self._entries.count() / ENTRIES_PER_TASK,
            self._side * slice_width / VALUES_PER_TASK,
        )
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_bands = max(math.ceil(max(task_estimates)), math.isqrt(parallelism) + 1)
        band = (F.col("column") % num_bands).alias("band")
        slice_start = F.explode(
            F.sequence(F.lit(0), F.lit(width - 1), F.lit(slice_width))
        ).alias("start")
        entries = self._entries.select(band, slice_start, "row", "column", "value")
        band_vectors = stage(
            self._entries.select(band, F.col("row").alias("id")).distinct()
        )
        band_vectors = band_vectors.join(vectors, "id").select("*", slice_start)
        band_vectors = band_vectors.withColumn(
            "vector", F.slice("vector", F.col("start") + 1, slice_width)
        )
        entries, band_vectors = (
            df.repartition(num_bands * num_slices, "band", "start").groupBy(
                "band", "start"
            )
            for df in (entries, band_vectors)
        )

        def product(and_back: bool) -> DataFrame:
            partials = entries.cogroup(band_vectors).applyInArrow(
                lambda sparse, dense: _multiply_slice(sparse, dense, and_back),
                f"{VECTOR_SCHEMA}, start int",
            )
            banded = partials.withColumn(
                "band", F.col("id") % (4 * num_bands * num_slices)
            )
            banded = banded.repartition(num_bands * num_slices, "band").groupBy("band")
            return banded.applyInArrow(
                lambda group: _sum_slices(group, width), VECTOR_SCHEMA
            )

        return product(and_back=False), stage(product(and_back=True))


def _multiply_slice(entries: pa.Table, vectors: pa.Table, and_back: bool) -> pa.Table:
    product = _multiply_tile(
        entries.rename_columns({"column": "own", "row": "id"}), vectors
    )
    if and_back:
        product = _multiply_tile(
            entries.rename_columns({"row": "own", "column": "id"}), product
        )
    return product.append_column("start", pa.repeat(entries["start"][0], len(product)))


def _sum_slices(parts: pa.Table, width: int) -> pa.Table:
    ids = np.unique(parts["id"])
    starts = parts["start"].to_numpy()
    sums = np.zeros((len(ids), width), np.float32)
    for start in np.unique(starts):
        block = to_block(_sum_partial_products(parts.filter(starts == start)))
        sums[
            ids.searchsorted(block["id"]), start : start + block["vector"].shape[1]
        ] = block["vector"]
    return pa.Table.from_batches([to_batch([ids, sums], _VECTOR_ARROW_SCHEMA)])


def _multiply_tile(entries: pa.Table, vectors: pa.Table) -> pa.Table:
    if not len(vectors):
        return _VECTOR_ARROW_SCHEMA.empty_table()
    dense = to_block(vectors.sort_by("id"))
    sparse = to_block(entries)
    vector_indices = np.searchsorted(dense["id"], sparse["id"]) % len(vectors)
    weights = (sparse["value"] * (dense["id"][vector_indices] == sparse["id"])).astype(
        np.float32
    )
    return _weighted_sums(sparse["own"], vector_indices, weights, dense["vector"])


def _sum_partial_products(parts: pa.Table) -> pa.Table:
    block = to_block(parts)
    ones = np.ones(len(parts), np.float32)
    return _weighted_sums(block["id"], np.arange(len(parts)), ones, block["vector"])


def _weighted_sums(
    ids: np.ndarray, places: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    unique_ids, segment_ids = np.unique(ids, return_inverse=True)
    sums = weighted_segment_sums(segment_ids, places, weights, vectors, len(unique_ids))
    return pa.Table.from_batches([to_batch([unique_ids, sums], _VECTOR_ARROW_SCHEMA)])


def weighted_segment_sums(
    segment_ids: np.ndarray,
    places: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> np.ndarray:
    """Compute the weighted sum of `vectors[places]` for each of `count` segments, within a task.

    Segments with the same number of entries are summed together as one batched product.
    """
    order = np.argsort(segment_ids, kind="stable")
    sizes = np.bincount(segment_ids, minlength=count)
    sums = np.zeros((count, vectors.shape[1]), vectors.dtype)
    offsets = sizes.cumsum() - sizes
    for batch in _batch_segments_by_size(sizes):
        entry_indices = order[offsets[batch, None] + np.arange(sizes[batch[0]])]
        sums[batch] = np.einsum(
            "oe,oed->od", weights[entry_indices], vectors[places[entry_indices]]
        )
    return sums


def _batch_segments_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    for size in np.unique(sizes[sizes > 0]):
        segment_ids = np.flatnonzero(sizes == size)
        batch_size = max(ENTRIES_PER_CHUNK // size, 1)
        yield from np.split(
            segment_ids, range(batch_size, len(segment_ids), batch_size)
        )
