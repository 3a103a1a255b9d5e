"""Matrix operations on blocks of rows.

Spark partitions the rows and passes Arrow batches to each task; a block is one such batch as NumPy
arrays. Learners reduce blocks to partial sums whose size depends on the model, never on the row
count, and Spark merges those sums with a tree aggregation.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloom.plans.materialize import get_shared_dir, stage
from tabloom.plans.shipping import ship_package

Block = dict[str, np.ndarray]

# Maximum number of partial sums that a single task or the driver has to merge.
MERGE_FAN_IN = 16
UPDATES_PER_CHECKPOINT = 12
# Maximum rows per task, as a multiple of `rows_per_task`.
MAX_TASK_LOAD = 256


def add(left: Any, right: Any) -> Any:
    """Add two partial sums: numbers, arrays, or tuples and lists of them.

    Inputs may use a narrow dtype to reduce network traffic; the result is always 64-bit.
    """
    if isinstance(left, tuple | list):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return np.add(left, right, dtype=np.result_type(left, right, np.int64))


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Run `take` on known-valid indices, skipping the bounds check that is half of its runtime."""
    return values.take(indices, axis, mode="wrap")


def to_block(batch: pa.RecordBatch | pa.Table) -> Block:
    """Convert columns to NumPy arrays; equal-length lists become a matrix, and nulls become NaN."""
    block = {}
    for name, column in zip(batch.schema.names, batch.columns):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_list(column.type):
            block[name] = (
                column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
            )
        else:
            block[name] = column.to_numpy(zero_copy_only=False)
    return block


def to_batch(
    columns: Sequence[np.ndarray | pa.Array], schema: pa.Schema
) -> pa.RecordBatch:
    """Convert columns, given in schema order, to an Arrow batch. The inverse of `to_block`."""
    arrays = []
    for values, field in zip(columns, schema, strict=True):
        if isinstance(values, np.ndarray) and values.ndim == 2:
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            values = pa.ListArray.from_arrays(offsets, values.ravel())
        elif isinstance(values, np.ndarray):
            values = pa.array(values, from_pandas=True)
        arrays.append(values.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_blocks(
    df: DataFrame,
    compute: Callable[[Block], Iterable[Sequence[np.ndarray]]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each block and return the column batches it yields as a DataFrame."""
    return map_batches(df, lambda batch: compute(to_block(batch)), schema)


def map_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Like `map_blocks`, but on Arrow batches, for columns such as variable-length lists."""
    ship_package(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from (to_batch(columns, arrow_schema) for columns in compute(batch))

    return df.mapInArrow(convert, spark_schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    compute: Callable[[Block], Sequence[np.ndarray]],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return `keep_cols` plus the columns that `compute` derives from blocks of `inputs`.

    No shuffle is needed, so this can also score a streaming DataFrame.
    """
    selected_df = df.select(
        *keep_cols, *[column.alias(f"_{name}") for name, column in inputs.items()]
    )
    n_keep_cols = len(keep_cols)
    input_names = list(inputs)

    def append_columns(batch: pa.RecordBatch) -> Iterator[list]:
        block = to_block(
            pa.RecordBatch.from_arrays(batch.columns[n_keep_cols:], input_names)
        )
        yield [*batch.columns[:n_keep_cols], *compute(block)]

    fields = [*selected_df.schema.fields[:n_keep_cols], *StructType.fromDDL(schema)]
    return map_batches(selected_df, append_columns, StructType(fields))


def aggregate_blocks[T](
    df: DataFrame, mapper: Callable[[Block], T], merge: Callable[[T, T], T] = add
) -> T | None:
    """Apply `mapper` to each block and merge the results in one pass. Return None if empty."""
    return aggregate_batches(df, lambda batch: mapper(to_block(batch)), merge)


def aggregate_batches[T](
    df: DataFrame,
    mapper: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T] = add,
) -> T | None:
    """Like `aggregate_blocks`, but on Arrow batches, for columns such as variable-length lists."""
    partials = map_partitions_to_rdd(
        df, lambda batches: _merge_partition(map(mapper, batches), merge)
    )
    return tree_merge(partials, merge)


class CachedBlocks:
    """A DataFrame cached as blocks on the executors, for iterative learners.

    The blocks are an RDD because a pass over cached arrays then avoids query planning and
    conversion, which dominate the cost of a short pass. Lost blocks are recomputed from the last
    checkpoint.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        rows: int,
        rows_per_task: int,
        prepare: Callable[[Block], Block] = dict,
        convert: Callable[[pa.RecordBatch], Block] = to_block,
        block_rows: int = 0,
    ):
        """Repartition and sort by `key`, so that blocks don't depend on the input order.

        `rows` is the row count, and `rows_per_task` the number that justifies a task's overhead.
        Batches are coalesced up to `block_rows` rows, for passes with a high per-block cost.
        """
        self._spark = df.sparkSession
        get_shared_dir(self._spark)
        target_tasks = math.ceil(rows / rows_per_task)
        self.cores = df.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(
            2, min(target_tasks, self.cores), math.ceil(target_tasks / MAX_TASK_LOAD)
        )
        partitioned_df = df.repartition(self.tasks, key).sortWithinPartitions(key)
        self._blocks = map_partitions_to_rdd(
            partitioned_df,
            lambda batches: map(
                prepare, map(convert, _coalesce_batches(batches, block_rows))
            ),
        )
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._superseded: list[RDD] = []
        self._updates = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Unpersist the cached blocks to free executor memory."""
        self._superseded.append(self._blocks)
        self._release()

    def total[T](
        self, mapper: Callable[[Block], T], merge: Callable[[T, T], T] = add
    ) -> T | None:
        """Apply `mapper` to each block and merge the results in one pass. Return None if empty."""
        result = tree_merge(self._blocks.map(mapper), merge)
        self._release()
        return result

    def exchange[T, R](
        self,
        mapper: Callable[[Block], Iterable[tuple[int, T]]],
        merge: Callable[[T, T], T],
        finalize: Callable[[int, T], R],
        n_keys: int,
    ) -> dict[int, R]:
        """Aggregate by key in one pass with a shuffle, for sums too large to merge on one node.

        `mapper` emits partial sums under integer keys below `n_keys`. Each key is reduced in a
        task, and only the output of `finalize` is collected to the driver.
        """
        merged = self.merged(mapper, merge, n_keys)
        results = merged.map(lambda item: (item[0], finalize(*item)))
        collected = dict(sorted(results.collect(), key=lambda result: result[0]))
        results.cleanShuffleDependencies()
        self._release()
        return collected

    def merged[T](
        self,
        mapper: Callable[[Block], Iterable[tuple[int, T]]],
        merge: Callable[[T, T], T],
        n_keys: int,
    ) -> RDD:
        """Lazily reduce the partial sums by key. A key always maps to the same partition."""
        n_partitions = max(min(n_keys, self.cores), math.ceil(n_keys / MERGE_FAN_IN))
        return self._blocks.flatMap(mapper).reduceByKey(merge, n_partitions)

    def table(
        self, compute: Callable[[Block], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Materialize the column batches that `compute` yields for each block, in one pass."""
        return materialize_columns(self._blocks.flatMap(compute), self._spark, schema)

    def update[T](self, step: Callable[[Block, T], Block], change: T) -> None:
        """Lazily replace each block with `step(block, change)`, evaluated on the next pass."""
        broadcast_change = self._blocks.context.broadcast(change)
        self._superseded.append(self._blocks)
        self._blocks = self._blocks.map(
            lambda block: step(block, broadcast_change.value)
        )
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


class IncrementalSums[T]:
    """Per-key sums over cached blocks, retained so that each pass only has to compute the changes.

    The sums stay cached on the executors. With `is_gathered`, there is a single key whose sum is
    small enough to keep on the driver, which avoids the shuffle. Use as a context manager.
    """

    def __init__(
        self,
        blocks: CachedBlocks,
        merge: Callable[[T, T], T],
        n_keys: int,
        is_gathered: bool,
    ):
        self._blocks = blocks
        self._merge = merge
        self._keys = n_keys
        self._is_gathered = is_gathered
        self._gathered: T | None = None
        self._kept: RDD | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._kept is not None:
            self._kept.unpersist().cleanShuffleDependencies()

    def advance[R](
        self,
        mapper: Callable[[Block], Iterable[tuple[int, T]]],
        update: Callable[[T, T], T] | None,
        finalize: Callable[[T], R],
    ) -> list[R]:
        """Run one pass and return `finalize` of each key's new sum. `mapper` must emit every key.

        The new sum is `update(previous, current)`, or this pass's sum if `update` is None.
        """
        if self._is_gathered:
            sums = self._blocks.total(lambda block: dict(mapper(block))[0], self._merge)
            self._gathered = update(self._gathered, sums) if update else sums
            return [finalize(self._gathered)]
        previous = self._kept
        sums = self._blocks.merged(mapper, self._merge, self._keys)
        if update:
            sums = previous.join(sums, sums.getNumPartitions()).mapValues(
                lambda pair: update(*pair)
            )
        self._kept = sums.persist(StorageLevel.MEMORY_AND_DISK)
        results = self._kept.values().map(finalize).collect()
        if previous is not None:
            previous.unpersist()
        self._blocks._release()
        return results


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined row count is at most `rows`."""
    pending = []
    for batch in batches:
        if pending and sum(map(len, pending)) + len(batch) > rows:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending = []
        pending.append(batch)
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def materialize_columns(
    column_batches: RDD, spark: SparkSession, schema: str
) -> DataFrame:
    """Stage an RDD of column batches, each in schema order, as a single DataFrame."""
    pickled_rdd = column_batches.map(lambda columns: (pickle.dumps(columns),))
    pickled_df = spark.createDataFrame(pickled_rdd, "columns binary")
    return stage(
        map_batches(
            pickled_df, lambda batch: map(pickle.loads, batch[0].tolist()), schema
        )
    )


def map_partitions_to_rdd(
    df: DataFrame, mapper: Callable[[Iterator[pa.RecordBatch]], Iterator]
) -> RDD:
    """Return an RDD of the objects that `mapper` yields from each partition's Arrow batches."""
    ship_package(df.sparkSession)

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in mapper(filter(len, batches)):
            yield pa.RecordBatch.from_pydict({"item": [pickle.dumps(item)]})

    return df.mapInArrow(serialize, "item binary").rdd.map(
        lambda row: pickle.loads(row.item)
    )


def _merge_partition[T](
    partials: Iterable[T], merge: Callable[[T, T], T]
) -> Iterator[T]:
    """Yield the merge of all partial results, or nothing if there are none."""
    partials = iter(partials)
    for first in partials:
        yield reduce(merge, partials, first)


def tree_merge[T](partials: RDD, merge: Callable[[T, T], T]) -> T | None:
    def merge_optional(left: T | None, right: T | None) -> T | None:
        return right if left is None else left if right is None else merge(left, right)

    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), MERGE_FAN_IN))
    return partials.treeAggregate(None, merge_optional, merge_optional, depth)
