"""A distributed sparse matrix with many rows and columns, for iterative solvers.

Rows are cached in blocks. Vectors with one entry per column are cached in partitions called bands;
columns are assigned to bands round-robin so that frequent columns don't cause skew. During a
multiplication, a band sends each block only the entries for the columns that the block uses, and
receives the same number back. Neither a task nor the driver ever holds a full vector.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.plans.blocks import (
    Block,
    add,
    map_partitions_to_rdd,
    materialize_columns,
    tree_merge,
)
from tabloom.plans.materialize import get_shared_dir

# Entries per block: the minimum that justifies a task's overhead, and the maximum on average.
MIN_BLOCK_ENTRIES = 2**17
MAX_BLOCK_ENTRIES = 2**23
COLUMNS_PER_BAND = 2**16
PRODUCTS_PER_CHECKPOINT = 6


class SparseRowBlock(NamedTuple):
    """A block in COO format; `row` and `column` index into its `keys` and used `columns`."""

    keys: np.ndarray
    columns: np.ndarray
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the block by each vector, which has one entry per column."""
        products = (self.value * vector.take(self.column) for vector in vectors)
        return np.array(
            [np.bincount(self.row, terms, len(self.keys)) for terms in products], float
        )

    def transposed_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the transposed block by each vector, which has one entry per row."""
        products = (self.value * vector.take(self.row) for vector in vectors)
        return np.array([np.bincount(self.column, terms) for terms in products], float)


class BandedMatrix:
    """A sparse matrix of rows with an integer key, `indices` and `values`. Use as a context manager.

    A band is a dict of arrays, initialized with the indices of its `columns`. Blocks and bands are
    RDDs so that they stay on the executors as NumPy arrays across many short iterations.
    """

    def __init__(self, df: DataFrame, key: str, columns: int):
        self._spark = df.sparkSession
        sc = df.sparkSession.sparkContext
        get_shared_dir(self._spark)
        self.rows, n_entries = (
            df.agg(F.count("*"), F.sum(F.size("indices"))).fillna(0).first()
        )
        target_blocks = min(
            math.ceil(n_entries / MIN_BLOCK_ENTRIES), sc.defaultParallelism
        )
        self._n_blocks = max(2, target_blocks, math.ceil(n_entries / MAX_BLOCK_ENTRIES))
        self._n_bands = n_bands = max(2, math.ceil(columns / COLUMNS_PER_BAND))

        partitioned_df = df.select(key, "indices", "values").repartition(
            self._n_blocks, key
        )
        indexed_blocks = map_partitions_to_rdd(
            partitioned_df, _to_row_blocks
        ).mapPartitionsWithIndex(
            lambda block_id, blocks: ((block_id, block) for block in blocks)
        )
        self._blocks = _persist_rdd(
            indexed_blocks.partitionBy(self._n_blocks), checkpointed=True
        )
        column_requests = self._blocks.flatMap(
            lambda item: _by_band(item[1].columns, n_bands, lambda indices: item[0])
        )
        band_ids = sc.parallelize([(band_id, band_id) for band_id in range(n_bands)], 1)
        init_band = partial(_create_band, columns, n_bands)
        self._bands = _persist_rdd(
            band_ids.cogroup(column_requests, n_bands).mapValues(init_band),
            checkpointed=True,
        )
        self._stored, self._products = [self._bands], 0
        self._blocks.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for rdd in [self._blocks, *self._stored]:
            rdd.unpersist()

    def total[T](
        self, mapper: Callable[[Block], T], merge: Callable[[T, T], T] = add
    ) -> T:
        """Apply `mapper` to each band and merge the results."""
        result = tree_merge(self._bands.values().map(mapper), merge)
        while len(self._stored) > 1:
            self._stored.pop(0).unpersist()
        return result

    def update(self, step: Callable[[Block], Block]) -> None:
        """Lazily update each band with the arrays that `step` returns for it."""
        self._bands = self._bands.mapValues(lambda band: band | step(band))

    def multiply(
        self,
        get_vectors: Callable[[Block], np.ndarray],
        product: Callable[[SparseRowBlock, np.ndarray], np.ndarray],
        name: str,
    ) -> None:
        """Sum each block's `product` with the bands' vectors and store it in the bands as `name`.

        `get_vectors` and `product` both return one row per vector and one entry per column.
        """
        n_bands = self._n_bands

        def multiply_block(
            block_and_vectors: tuple[SparseRowBlock, np.ndarray],
        ) -> Iterator[tuple]:
            result = product(*block_and_vectors)
            return _by_band(
                block_and_vectors[0].columns,
                n_bands,
                lambda indices: result[:, indices],
            )

        def sum_partials(both: tuple) -> Block:
            (band,), band_partials = both
            sums = np.zeros_like(get_vectors(band))
            for offsets, partial_sum in band_partials:
                sums[:, offsets] += partial_sum
            return band | {name: sums}

        self._products += 1
        partials = self._meet(get_vectors).flatMap(multiply_block).partitionBy(n_bands)
        updated_bands = self._bands.cogroup(partials, n_bands).mapValues(sum_partials)
        self._bands = _persist_rdd(
            updated_bands, self._products % PRODUCTS_PER_CHECKPOINT == 0
        )
        self._stored.append(self._bands)

    def band_table(
        self, compute: Callable[[Block], Sequence], schema: str
    ) -> DataFrame:
        """Materialize the columns that `compute` returns for each band as a DataFrame."""
        return materialize_columns(
            self._bands.values().map(compute), self._spark, schema
        )

    def row_table(
        self,
        get_vectors: Callable[[Block], np.ndarray],
        compute: Callable[[SparseRowBlock, np.ndarray], Sequence],
        schema: str,
    ) -> DataFrame:
        """Materialize the columns that `compute` returns for each block and its vector entries."""
        return materialize_columns(
            self._meet(get_vectors).map(lambda pair: compute(*pair)),
            self._spark,
            schema,
        )

    def _meet(self, get_vectors: Callable[[Block], np.ndarray]) -> RDD:
        """Join each block with the vector entries for its columns."""

        def slice_by_block(band: Block) -> Iterator[tuple]:
            vectors = get_vectors(band)
            for offsets, block_id in band["wanted"]:
                yield block_id, (band["columns"][offsets], vectors[:, offsets])

        def concat_slices(both: tuple) -> Iterator[tuple[SparseRowBlock, np.ndarray]]:
            for block in both[0]:
                columns, vectors = (
                    np.concatenate(arrays, axis=-1) for arrays in zip(*both[1])
                )
                yield block, vectors[:, np.argsort(columns)]

        vector_slices = (
            self._bands.values().flatMap(slice_by_block).partitionBy(self._n_blocks)
        )
        return (
            self._blocks.cogroup(vector_slices, self._n_blocks)
            .values()
            .flatMap(concat_slices)
        )


def _to_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SparseRowBlock]:
    if batches := list(batches):
        keys, indices, values = (
            c.combine_chunks() for c in pa.Table.from_batches(batches).columns
        )
        columns, col_indices = np.unique(
            indices.flatten().to_numpy(), return_inverse=True
        )
        row_indices = np.repeat(
            np.arange(len(keys), dtype=np.int32), indices.value_lengths()
        )
        entries = row_indices, col_indices.astype(np.int32), values.flatten().to_numpy()
        yield SparseRowBlock(keys.to_numpy(), columns, *entries)


def _by_band(
    columns: np.ndarray, bands: int, get_payload: Callable[[np.ndarray], object]
) -> Iterator[tuple]:
    """Group `columns` by band, yielding `(band_id, (offsets within the band, payload))`."""
    offsets, band_ids = np.divmod(columns, bands)
    ends = np.bincount(band_ids, minlength=bands).cumsum()
    for band_id, indices in enumerate(
        np.split(np.argsort(band_ids, kind="stable"), ends[:-1])
    ):
        yield band_id, (offsets[indices], get_payload(indices))


def _create_band(columns: int, bands: int, both: tuple) -> Block:
    (band_id,), column_requests = both
    return {
        "columns": np.arange(band_id, columns, bands),
        "wanted": list(column_requests),
    }


def _persist_rdd(rdd: RDD, checkpointed: bool) -> RDD:
    rdd.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpointed:
        rdd.checkpoint()
    return rdd
