"""Split search for wide tree levels runs on the executors and matches the driver-side search."""

import numpy as np
from pyspark.sql import functions as F

from tabloom.models.trees import growing
from tabloom.models.trees.forest import NODE_ARRAYS
from tabloom.models.trees.training import TrainingSet
from tests.traffic import traffic_of


def test_wide_level_returns_only_best_splits_to_driver(spark, monkeypatch):
    noise_df = spark.range(6000).select(
        "id", *[F.xxhash64("id", F.lit(n)).alias(n) for n in "abcdy"]
    )
    forests, result_sizes = [], []
    with TrainingSet(
        noise_df, "id", list("abcd"), F.col("y") > 0, max_bins=256
    ) as training:
        for limit in (2**40, 2**12):
            monkeypatch.setattr(growing, "MAX_GATHERED_CELLS", limit)
            with traffic_of(spark) as traffic:
                forests.append(
                    growing.grow(
                        training, growing.GrowthParams(7), [0] * 20, bootstrap=True
                    )
                )
            result_sizes.append(traffic.returned)
    assert all(
        np.array_equal(*(getattr(forest, name) for forest in forests))
        for name in NODE_ARRAYS
    )
    assert result_sizes[1] < result_sizes[0] / 5
