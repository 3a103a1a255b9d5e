"""Tests for routing records to buckets by key, either directly or through an intermediate shuffle."""

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm.parcels import PARCEL_SCHEMA, Route, find_hot_keys
from tabloom.plans.shipping import ship_package
from tests.llm.support import documents


@pytest.mark.parametrize("fan_out", [100, 4])
def test_each_record_is_routed_to_its_bucket_exactly_once(spark, fan_out):
    ship_package(spark)
    route = Route(pa.schema({"id": pa.int64()}), buckets=37, fan_out=fan_out)

    def partition_batches(batches):
        for batch in batches:
            parcels = route.wrap([batch["id"]], batch["id"].to_numpy().view(np.uint64))
            assert len(parcels) <= fan_out
            yield parcels

    def collect_bucket_ids(bucket, tables):
        ids = sorted(
            record_id for table in tables for record_id in table["id"].to_pylist()
        )
        yield pa.record_batch({"bucket": [bucket], "ids": [ids]})

    parcels_df = spark.range(3000).mapInArrow(partition_batches, PARCEL_SCHEMA)
    actual = route.deliver(
        parcels_df, collect_bucket_ids, "bucket bigint, ids array<bigint>"
    ).collect()
    assert sorted(actual) == [
        (bucket, list(range(bucket, 3000, 37))) for bucket in range(37)
    ]


def test_find_hot_keys_returns_only_skewed_keys(spark):
    ship_package(spark)
    docs = documents(
        spark, [(n, "x" * (5 if n % 3 == 0 else 10 + n)) for n in range(3000)]
    )

    def get_keys_and_weights(texts):
        return np.array([len(text) for text in texts.to_pylist()], np.uint64), np.ones(
            len(texts)
        )

    assert find_hot_keys(docs, get_keys_and_weights, 200).value[0].tolist() == [5]
