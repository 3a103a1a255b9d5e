"""Streaming deduplication of redelivered rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.plans.blocks import map_batches


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming `dropDuplicates` shuffles every row by key. Deduplicating within each Arrow batch
    first prevents a heavily duplicated key from skewing the shuffle.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        keys = pa.table(batch.select(key_cols)).append_column(
            "_place", [np.arange(len(batch))]
        )
        first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
            [("_place", "min")]
        )
        yield batch.take(first_indices["_place_min"].combine_chunks()).columns

    return map_batches(stream_df, deduplicate_batch, stream_df.schema).dropDuplicates(
        list(key_cols)
    )
