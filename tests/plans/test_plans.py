"""Range-partitioned ordering, size-checked broadcasts and block aggregation."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.plans import blocks, materialize, ordering
from tabloom.plans.sparse import VECTOR_SCHEMA, SparseMatrix
from tests.support import frame, simulate_executor_loss, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two thirds of its rows in one group and some with a null group."""
    group = (
        F.when(F.col("id") % 3 > 0, "hot")
        .when(F.col("id") % 2 == 0, "cold")
        .alias("group")
    )
    return spark.range(3000, numPartitions=5).select(
        "id", group, (F.xxhash64("id") % 50).alias("x")
    )


def test_row_numbers_follow_sort_order_across_partitions(skewed):
    numbered_df, row_count = ordering.number_rows(skewed, [F.desc("x"), "id"])
    pdf = frame(numbered_df).sort_values(["x", "id"], ascending=[False, True])
    assert row_count == 3000 and list(pdf.row_no) == list(range(1, 3001))
    assert max(numbered_df.rdd.glom().map(len).collect()) < 1200


def test_running_totals_accumulate_across_partitions(skewed):
    totals_df = ordering.with_running_totals(skewed, ["id"], {"x": "x"}, ["group"])
    pdf = frame(totals_df, "id")
    groups = pdf.groupby("group", dropna=False).x
    assert pdf.running_x.equals(groups.cumsum()) and pdf.total_x.equals(
        groups.transform("sum")
    )


def test_tied_rows_get_same_rank(skewed):
    pdf = frame(ordering.with_rank(skewed, F.col("x"), "rank", ["group"]), "id")
    expected = pdf.groupby("group", dropna=False).x.rank("min", ascending=False)
    assert (pdf["rank"] == expected).all()


@pytest.mark.parametrize(
    "value", ["id", "xxhash64(id)", "shiftleft(id % 7 - 3, int(id % 60))", "5"]
)
def test_values_at_ranks_are_exact_for_any_distribution(skewed, value):
    sorted_values = sorted(x for (x,) in skewed.selectExpr(value).collect())
    actual = ordering.values_at_ranks(
        skewed, F.expr(value), lambda n: [0, 1, n // 3, n - 1, n]
    )
    assert actual == [
        None,
        sorted_values[0],
        sorted_values[999],
        sorted_values[-2],
        sorted_values[-1],
    ]


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_is_broadcast_only_below_size_threshold(
    spark, skewed, width, is_broadcast
):
    lookup_df = spark.range(50).select(
        F.col("id").alias("x"), F.repeat(F.lit("é"), width).alias("text")
    )
    joined_df = skewed.join(
        materialize.broadcast_if_small(lookup_df, max_bytes=100_000), "x"
    )
    plan = joined_df._jdf.queryExecution().analyzed().toString()
    assert ("strategy=broadcast" in plan) == is_broadcast


def test_skew_join_handles_hot_keys_separately(skewed, monkeypatch):
    monkeypatch.setattr(materialize, "MAX_POPULAR_KEYS", 10)
    words_df = skewed.select(
        "id", F.coalesce("group", F.col("id").cast("string")).alias("word")
    )
    counts_df = words_df.groupBy("word").count()
    joined_df = materialize.join_skewed(
        words_df, counts_df, "word", rows="count", max_bytes=100
    )
    assert "Union" in joined_df._jdf.queryExecution().analyzed().toString()
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        words_df.join(counts_df, "word")
    )


def test_collect_bounded_raises_above_row_limit(skewed):
    with pytest.raises(ValueError, match="more than 10 classes"):
        materialize.collect_bounded(skewed, 10, "classes")


def test_checkpoints_are_written_to_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") == materialize.get_shared_dir(spark)
    assert materialize.get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert (
        materialize.get_shared_dir(spark)
        in materialize.stage(spark.range(1)).inputFiles()[0]
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_create_small_df_converts_nan_to_null(spark):
    df = materialize.create_small_df(
        spark, [(np.nan, [1.0, np.nan])], "x double, xs array<double>"
    )
    assert to_sorted_tuples(df) == [(None, [1.0, None])]


def test_tree_aggregation_over_many_partitions(spark):
    numbers_df = spark.range(30, numPartitions=2 * blocks.MERGE_FAN_IN + 3)
    assert blocks.aggregate_blocks(
        numbers_df, lambda block: [block["id"].sum(), 1]
    ) == [435, 30]
    assert blocks.aggregate_blocks(numbers_df.filter("id < 0"), len) is None


def test_partial_sums_of_narrow_dtypes_do_not_overflow():
    assert blocks.add(np.uint16([60_000]), np.uint16([60_000])) == [120_000]


def test_cached_blocks_are_recomputed_after_executor_loss(spark):
    with blocks.CachedBlocks(
        spark.range(100), "id", rows=100, rows_per_task=30
    ) as cached:
        for step in range(1, blocks.UPDATES_PER_CHECKPOINT + 3):
            cached.update(lambda block, delta: {"id": block["id"] + delta}, 1)
            assert cached.total(lambda block: block["id"].sum()) == 4950 + 100 * step
            if step in (2, blocks.UPDATES_PER_CHECKPOINT + 1):
                simulate_executor_loss(spark)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("transposed", [False, True])
def test_sparse_product_matches_dense_product(spark, transposed):
    rng = np.random.default_rng(8)
    matrix = rng.random((40, 40)) * (rng.random((40, 40)) < 0.3)
    vectors = rng.random((40, 3)) * (np.arange(40) < 35)[:, None]
    entries = [
        (*map(int, index), float(matrix[*index])) for index in np.argwhere(matrix)
    ]
    sparse_matrix = SparseMatrix(
        spark.createDataFrame(entries, ["row", "column", "value"]), 40
    )
    vectors_df = spark.createDataFrame(enumerate(vectors[:35].tolist()), VECTOR_SCHEMA)
    product_df = sparse_matrix.times(vectors_df, transposed)
    actual = [vector for _, vector in sorted(product_df.collect())]
    assert np.allclose(actual, (matrix.T if transposed else matrix) @ vectors)


def test_local_session_reads_shared_dir_from_env_var(monkeypatch):
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    monkeypatch.setenv(materialize.LOCAL_DIR_ENV_VAR, "scratch/")
    assert materialize.get_shared_dir(session) == "scratch"
    monkeypatch.delenv(materialize.LOCAL_DIR_ENV_VAR)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize.get_shared_dir(session)
