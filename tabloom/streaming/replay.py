"""Replay a stored table as a stream, to backfill a streaming job or run it to completion."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.sources.runs import Run
from tabloom.sources.tables import SCHEMAS, read_table, table_path

INBOX_DIR = "inbox"
MAX_BATCH_BYTES_PER_CORE = 128 * 2**20


def stream_table(run: Run, data_dir: str, name: str, num_batches: int) -> DataFrame:
    """Stream a table's files with its declared schema, in roughly `num_batches` micro-batches.

    Large tables need more batches because the batch size is capped in proportion to the core count.
    A directory with enough files is streamed in place, so a resumed run also picks up new files.
    A table with too few files is first repartitioned into the run's inbox directory.
    """
    df = read_table(run.spark, data_dir, name)
    source_dir = table_path(data_dir, name)
    num_files = len(df.inputFiles())
    if num_files < num_batches or num_files == 1 or run.has(INBOX_DIR):
        source_dir = run.path(INBOX_DIR)
        if not run.has(f"{INBOX_DIR}/_SUCCESS"):
            num_partitions = num_batches * max(
                df.select(F.lit(0)).rdd.getNumPartitions(), 1
            )
            df.repartition(num_partitions).write.mode("overwrite").parquet(source_dir)
    stats_df = (
        run.spark.read.format("binaryFile")
        .load(source_dir)
        .agg(F.count("*"), F.max("length"))
    )
    num_files, max_file_bytes = stats_df.first()
    max_batch_bytes = (
        MAX_BATCH_BYTES_PER_CORE * run.spark.sparkContext.defaultParallelism
    )
    batch_bytes = min(
        math.ceil(num_files / num_batches) * max_file_bytes, max_batch_bytes
    )
    reader = run.spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)
