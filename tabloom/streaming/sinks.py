"""Streaming sinks with exactly-once semantics across restarts.

Each sink runs its query until all available input is processed. Offsets and state are checkpointed
in the run directory, so calling it again on the reopened run resumes from the last committed batch.
Writes are idempotent: a retried batch only overwrites output from the same batch of the same run.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tabloom.sources.runs import Run

CHECKPOINT_DIR = "stream_checkpoint"
BATCHES_PER_COMPACTION = 16
# Use RocksDB because state for every key would outgrow the default in-memory state store.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to_table(run: Run, name: str, stream_df: DataFrame) -> DataFrame:
    """Append the stream to a table with exactly-once semantics and return the table."""
    _run_to_completion(
        run, stream_df.writeStream.format("parquet").option("path", run.path(name))
    )
    return read_sink_table(run, name, stream_df.schema)


def for_each_batch(
    run: Run, stream_df: DataFrame, write_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call `write_fn` with each micro-batch's new or updated rows and its batch ID."""
    _run_to_completion(
        run, stream_df.writeStream.outputMode("update").foreachBatch(write_fn)
    )


def write_batch(run: Run, name: str, rows: DataFrame, batch_id: int) -> None:
    """Write a micro-batch to its own `batch_id` partition of a table."""
    rows.write.mode("overwrite").parquet(f"{run.path(name)}/batch_id={batch_id}")


def upsert_by_day(
    run: Run,
    name: str,
    agg_df: DataFrame,
    day_col: str,
    key_cols: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a streaming aggregate into a table partitioned by `day_col` and return the table.

    Each batch writes its updated aggregates to a changelog. Only the affected day partitions are
    then overwritten, by applying `finalize` to the latest entry for each key. The target table is
    never used as input, so retrying the batch recovers from a failure during the overwrite.

    Two changelogs alternate: every few batches the active one is compacted into the other, so
    storage and per-batch work don't grow with the number of batches processed.
    """
    value_cols = [c for c in agg_df.columns if c not in (day_col, *key_cols)]
    log_schema = StructType([*agg_df.schema]).add("batch_id", "long")

    def get_log_name(batch_id: int) -> str:
        return f"{name}_changes_{batch_id // BATCHES_PER_COMPACTION % 2}"

    def get_latest_records(df: DataFrame) -> DataFrame:
        return df.groupBy(day_col, *key_cols).agg(
            *[F.max_by(c, "batch_id").alias(c) for c in value_cols]
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (log_name := get_log_name(batch_id)) != get_log_name(max(batch_id - 1, 0)):
            compacted_df = get_latest_records(
                read_sink_table(run, get_log_name(batch_id - 1), log_schema)
            )
            snapshot_df = compacted_df.withColumn(
                "batch_id", F.lit(-1)
            ).sortWithinPartitions("batch_id", day_col)
            log_writer = snapshot_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            log_writer.partitionBy("batch_id").parquet(run.path(log_name))
        write_batch(run, log_name, batch_df.sortWithinPartitions(day_col), batch_id)
        log_df = read_sink_table(run, log_name, log_schema)
        affected_days_df = (
            log_df.filter(F.col("batch_id") == batch_id).select(day_col).distinct()
        )
        # There are few enough days to collect, and filtering on literals enables data skipping.
        if days := [row[day_col] for row in affected_days_df.collect()]:
            updated_df = finalize(
                get_latest_records(log_df.filter(F.col(day_col).isin(days)))
            )
            writer = updated_df.hint("rebalance", day_col).write
            partition_writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            partition_writer.partitionBy(day_col).parquet(run.path(name))

    for_each_batch(run, agg_df, upsert_batch)
    return read_sink_table(
        run,
        name,
        finalize(
            get_latest_records(read_sink_table(run, get_log_name(0), log_schema))
        ).schema,
    )


def read_sink_table(run: Run, name: str, schema: StructType) -> DataFrame:
    """Read a table written by a sink, or return an empty DataFrame if nothing was written."""
    if not run.has(name):
        return run.spark.createDataFrame([], schema)
    return run.spark.read.schema(schema).parquet(run.path(name)).select(*schema.names)


def _run_to_completion(run: Run, writer: DataStreamWriter) -> None:
    with _state_store_defaults(run.spark):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=run.path(CHECKPOINT_DIR)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs while a query starts.

    AQE doesn't coalesce streaming shuffle partitions, so default to one partition per core.
    """
    num_cores = spark.sparkContext.defaultParallelism
    defaults = STATE_STORE_CONF | {"spark.sql.shuffle.partitions": str(num_cores)}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
