"""Checkpointing and staging of intermediate results, and size-checked broadcast joins."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tabloom.functions.columns import null_safe_join_key, quoted
from tabloom.sources.files import delete, delete_on_exit

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_POPULAR_KEYS = 100_000
LOCAL_DIR_ENV_VAR = "TABLOOM_LOCAL_DIR"

_staged_path_recorders: ContextVar[tuple[list[str], ...]] = ContextVar(
    "recordings", default=()
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session may leave it unset, and name a folder in `TABLOOM_LOCAL_DIR` instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir and sc.master.partition("[")[0] == "local":
        shared_dir = os.environ.get(LOCAL_DIR_ENV_VAR)
    if not shared_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet, for large tables that benefit from fast counts or column pruning.

    The files are kept until the application exits, unless a `CheckpointChain` deletes them earlier.
    """
    spark = df.sparkSession
    get_shared_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_on_exit(spark, path)
    for paths in _staged_path_recorders.get():
        paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


class CheckpointChain:
    """Checkpoint successive steps, keeping only the latest result in the shared directory.

    Once a step's result is stored, the previous result is deleted, along with any intermediate
    tables that the step staged. Tables staged outside the steps are never touched.
    """

    def __init__(self, store: Callable[[DataFrame], DataFrame] = stage):
        self._store = store
        self._previous: list[str] = []

    def advance(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Store and return `step(*args)`. The result is readable until the next step succeeds."""
        with _record_staged_paths() as intermediate_paths:
            result_df = step(*args)
        with _record_staged_paths() as result_paths:
            stored_df = self._store(result_df)
        for path in self._previous + intermediate_paths:
            delete(stored_df.sparkSession, path)
        self._previous = result_paths
        return stored_df


@contextmanager
def _record_staged_paths() -> Iterator[list[str]]:
    """Record the paths that `stage` writes in this thread while the context is active."""
    paths: list[str] = []
    token = _staged_path_recorders.set((*_staged_path_recorders.get(), paths))
    try:
        yield paths
    finally:
        _staged_path_recorders.reset(token)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if it fits within `max_bytes`.

    The checkpoint also turns a larger DataFrame into a plain shuffle input, which adaptive query
    execution needs in order to split a skewed key on the other side across multiple tasks.
    """
    checkpointed_df = checkpoint(df)
    return (
        F.broadcast(checkpointed_df)
        if _size_in_bytes(checkpointed_df) <= max_bytes
        else checkpointed_df
    )


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    rows: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join on a skewed key; the `rows` column of `lookup_df` holds each key's row count.

    If `lookup_df` is too large to broadcast, only its hot keys, whose number is bounded, are
    broadcast. Their rows then avoid the shuffle, and the remaining shuffle has no large keys.
    """
    checkpointed_df = checkpoint(lookup_df)
    if _size_in_bytes(checkpointed_df) <= max_bytes:
        return df.join(F.broadcast(checkpointed_df), key)
    is_hot_key = (
        F.col(rows) >= checkpointed_df.agg(F.sum(rows)).first()[0] / MAX_POPULAR_KEYS
    )
    hot_keys_df = broadcast_if_small(checkpointed_df.where(is_hot_key), max_bytes)
    non_skewed_df = df.join(hot_keys_df, key, "anti").join(
        checkpointed_df.where(~is_hot_key), key
    )
    return df.join(hot_keys_df, key).unionByName(non_skewed_df)


def _size_in_bytes(df: DataFrame) -> int:
    size_exprs = [
        (
            "8"
            if isinstance(field.dataType, NumericType)
            else f"8 + coalesce(octet_length(string({quoted(field.name)})), 0)"
        )
        for field in df.schema
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join one row of statistics per group onto `df`, using a null-safe join key."""
    lookup_df = broadcast_if_small(
        stats_df.withColumn("_group", null_safe_join_key(by)).drop(*by)
    )
    return (
        df.withColumn("_group", null_safe_join_key(by))
        .join(lookup_df, "_group", how)
        .drop("_group")
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as a model's classes; raise ValueError above `max_rows` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as coefficients. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table with too few partitions, so costly per-row work uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.select(key).rdd.getNumPartitions() >= cores
        else df.repartition(cores, key)
    )
