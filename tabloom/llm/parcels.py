"""Shuffle billions of small records into buckets as compressed batches, and detect hot keys.

Spark's per-row overhead exceeds the size of a shingle, and Zstandard compresses text much better
than the shuffle codec does. All records from one chunk of documents that go to the same bucket are
therefore serialised into a single compressed row, called a parcel.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.arrays import mark_run_starts
from tabloom.llm.texts import split_batches

PARCEL_SCHEMA = "bucket bigint, parcel binary"
BUCKET_BYTES = 8 * 2**20
MAX_HOT_KEYS = 2**20
HOT_KEY_SAMPLE_FRACTION = 1 / 32
_DESTINATION_FIELD = pa.field("destination", pa.int64())

BucketHandler = Callable[[int, Iterator[pa.Table]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Route:
    """A shuffle plan that hash-partitions records with the given `schema` into `buckets` buckets.

    To avoid tiny parcels, a chunk's records are split into at most `fan_out` of them. If there are
    more buckets than that, records are first shuffled by bucket range and then re-batched.
    """

    schema: pa.Schema
    buckets: int
    fan_out: int = 2**14

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        schema: pa.Schema,
        total_bytes: float,
        bucket_bytes: int,
    ) -> "Route":
        """Create a route with about `bucket_bytes` per bucket and at least one bucket per core."""
        parallelism = spark.sparkContext.defaultParallelism
        return cls(schema, max(math.ceil(total_bytes / bucket_bytes), parallelism))

    def wrap(self, columns: Sequence, keys: np.ndarray) -> pa.RecordBatch:
        """Partition records by their hashed keys and serialise them into parcels."""
        buckets = (keys % np.uint64(self.buckets)).view(np.int64)
        return self._wrap(
            pa.record_batch(columns, self.schema), buckets, self._strides()[0]
        )

    def deliver(
        self,
        parcels: DataFrame,
        handler: BucketHandler,
        schema: str,
        max_bytes: float = math.inf,
    ) -> DataFrame:
        """Shuffle parcels and call `handler` on each bucket, in tables of about `max_bytes`."""
        for stride in self._strides()[:-1]:
            parcels = self._relay(parcels, stride)

        def process_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return handler(
                key[0].as_py(), _deserialize_parcels(batches, self.schema, max_bytes)
            )

        return parcels.groupBy("bucket").applyInArrow(process_bucket, schema)

    def _strides(self) -> list[int]:
        """Return the number of buckets that share a parcel at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, parcels: DataFrame, stride: int) -> DataFrame:
        def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _deserialize_parcels(
                batches, self.schema.append(_DESTINATION_FIELD), 2 * BUCKET_BYTES
            ):
                (records,) = table.drop_columns(_DESTINATION_FIELD.name).to_batches()
                yield self._wrap(records, table[-1].to_numpy(), stride // self.fan_out)

        salted_df = parcels.withColumn(
            "salt", F.pmod(F.xxhash64("parcel"), F.lit(stride // 2))
        )
        return salted_df.groupBy("bucket", "salt").applyInArrow(rebatch, PARCEL_SCHEMA)

    def _wrap(
        self, records: pa.RecordBatch, buckets: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        if stride > 1:
            records = records.append_column(_DESTINATION_FIELD, pa.array(buckets))
        range_ids = (buckets // stride).astype(
            np.min_scalar_type(self.buckets // stride)
        )
        order = np.argsort(range_ids, kind="stable")
        records, range_ids = records.take(order), range_ids[order].astype(np.int64)
        starts = np.flatnonzero(mark_run_starts(range_ids))
        compress = zstandard.ZstdCompressor(level=2).compress
        parcels = [
            compress(records[start:stop].serialize())
            for start, stop in zip(starts, [*starts[1:], len(range_ids)])
        ]
        return pa.record_batch(
            {"bucket": range_ids[starts], "parcel": pa.array(parcels, pa.binary())}
        )


def _deserialize_parcels(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, max_bytes: float
) -> Iterator[pa.Table]:
    decompress = zstandard.ZstdDecompressor().decompress
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for parcel in batch["parcel"]:
            payload = pa.py_buffer(decompress(parcel.as_buffer()))
            buffered.append(pa.ipc.read_record_batch(payload, schema))
            buffered_bytes += payload.size
            if buffered_bytes >= max_bytes:
                yield pa.Table.from_batches(buffered).combine_chunks()
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def find_hot_keys(
    docs: DataFrame,
    get_key_sizes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    threshold: float,
) -> Broadcast:
    """Broadcast the sorted keys estimated to exceed `threshold` bytes, along with their estimates.

    `get_key_sizes` maps an array of texts to their keys and the bytes each key contributes. Totals
    are estimated from a fixed-fraction sample of the documents. The estimates affect only how
    records are partitioned, never the results. At most the `MAX_HOT_KEYS` largest keys are
    returned, which caps the broadcast at 16 MB.
    """

    def estimate_key_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            keys, sizes = get_key_sizes(chunk["text"])
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            load = np.bincount(inverse, sizes) / HOT_KEY_SAMPLE_FRACTION
            yield pa.record_batch({"key": unique_keys.view(np.int64), "load": load})

    hot_keys = (
        docs.select("text")
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .mapInArrow(estimate_key_loads, "key bigint, load double")
        .groupBy("key")
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > threshold)
        .orderBy(F.desc("load"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    keys = hot_keys["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return docs.sparkSession.sparkContext.broadcast(
        (keys[order], hot_keys["load"].to_numpy()[order])
    )
