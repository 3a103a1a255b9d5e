"""Approximate maximum inner product search (MIPS) using multi-probe p-stable LSH.

Hashing has two levels. A single coarse table, the router, partitions the vectors, and each query
is sent only to the non-empty router buckets it probes. Each task then hashes its vectors into many
finer tables, probes them, merges the candidates and ranks them by exact inner product. Small router
buckets are grouped into cells, and skewed cells are salted on both sides. An extra coordinate gives
all vectors the same norm, which reduces MIPS to nearest neighbour search.

Slot widths and probe counts are calibrated against an exact search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.llm.corpus import deduplicate_by_id
from tabloom.llm.multiprobe import BucketIndex, HashTables
from tabloom.llm.salting import join_salted
from tabloom.plans.blocks import Block, map_blocks
from tabloom.plans.materialize import collect_bounded, stage
from tabloom.plans.shipping import ship_package

TILE_BYTES = 16 * 2**20
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_PROBES = 256
_ROUTER_PROJECTIONS = 8
_MAX_ROUTER_PROBES = 64
_MAX_SIZES = 4096
_TILES_PER_TASK = 4
_QUERY_BATCH_SIZE = 128
_SCORING_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class _Vectors:
    """Valid (`vec_id`, `vector`) rows with their count, dimension and maximum norm (`longest`)."""

    rows: DataFrame
    count: int
    dimensions: int
    longest: float

    @classmethod
    def by_size(
        cls, df: DataFrame, id_column: str, column: str
    ) -> dict[int, "_Vectors"]:
        vectors_df = df.select(
            F.col(quoted(id_column)).cast("bigint").alias("vec_id"),
            F.col(quoted(column)).alias("vector"),
        )
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        valid_df = vectors_df.withColumn("norm", norm).filter(
            (norm > 0) & (norm < math.inf)
        )
        rows = stage(deduplicate_by_id(valid_df, "vec_id", "vector"))
        size_stats = rows.groupBy(F.size("vector").alias("size")).agg(
            F.count("*").alias("n"), F.max("norm")
        )
        return {
            size: cls(
                rows.filter(F.size("vector") == size).drop("norm"), n, size, max_norm
            )
            for size, n, max_norm in collect_bounded(
                size_stats, _MAX_SIZES, "sizes of vectors"
            )
        }

    def subset(self, rows: DataFrame) -> "_Vectors":
        staged_df = stage(rows)
        return _Vectors(staged_df, staged_df.count(), self.dimensions, self.longest)

    def rows_per_tile(self, tile_bytes: int) -> int:
        return math.ceil(tile_bytes / (8 * self.dimensions))


@dataclass(frozen=True)
class _MultiProbePlan:
    """Hash tables for vectors with norm at most `longest`, and the number of probes per table."""

    tables: HashTables
    longest: float
    n_probes: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        padding = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return self.tables.buckets(np.column_stack((scaled, padding)))

    def probes(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        unit_vectors = np.pad(
            queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        for i in range(0, len(unit_vectors), _QUERY_BATCH_SIZE):
            yield from self.tables.probes(
                unit_vectors[i : i + _QUERY_BATCH_SIZE], self.n_probes
            )


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 32,
    lines: int = 14,
    sample_queries: int = 200,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Find each query's approximate top `k` vectors by inner product, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact `score` in double precision. Ties
    are broken by the smaller id. All vectors are indexed. Probing is calibrated to reach the target
    `recall` on a sample of `sample_queries` queries. A query with fewer than `k` candidates falls
    back to exact search, so it returns fewer than `k` results only if no more vectors exist.

    Rows are dropped if their id or vector is null, or if the vector is zero or contains a null or
    non-finite value. Queries are compared only with vectors of the same dimension. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored, and empty input
    produces an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def search(corpus: _Vectors, query_set: _Vectors) -> DataFrame:
        sample = query_set.subset(
            query_set.rows.orderBy(F.xxhash64("vec_id")).limit(sample_queries)
        )
        truth = _search_brute_force(corpus, sample, k, tile_bytes)
        if not (pairs := _Pairs.of(truth, corpus, sample)):
            return _search_brute_force(corpus, query_set, k, tile_bytes)
        router, is_routed = pairs.calibrate(
            1 - (1 - recall) / 3, 1, _ROUTER_PROJECTIONS, _MAX_ROUTER_PROBES
        )
        probing, _ = pairs.calibrate(
            recall, tables, lines, _MAX_PROBES, among=is_routed
        )
        members, visits = _route_to_cells(corpus, query_set, router, tile_bytes)
        results_df = _search_cells(
            members, visits, k, probing, corpus.rows_per_tile(tile_bytes)
        )

        complete_ids = results_df.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        fallback_queries = query_set.subset(
            query_set.rows.join(complete_ids, "vec_id", "anti")
        )
        if not fallback_queries.count:
            return results_df
        complete_df = results_df.join(complete_ids.toDF("query_id"), "query_id", "semi")
        return complete_df.unionByName(
            _search_brute_force(corpus, fallback_queries, k, tile_bytes)
        )

    corpus_by_size, queries_by_size = (
        _Vectors.by_size(df, id_column, vector_column) for df in (vectors, queries)
    )
    results = [
        search(corpus_by_size[size], queries_by_size[size])
        for size in sorted(corpus_by_size.keys() & queries_by_size)
    ]
    return reduce(
        DataFrame.union,
        results or [_top_k_per_query(spark.createDataFrame([], _RESULT_SCHEMA), k)],
    )


@dataclass(frozen=True)
class _Pairs:
    """Sampled `queries` and their ground-truth `neighbors`, grouped by query at offsets `firsts`."""

    queries: np.ndarray
    neighbors: np.ndarray
    firsts: np.ndarray
    longest: float
    typical_distance: float

    @classmethod
    def of(
        cls, truth: DataFrame, corpus: _Vectors, sample: _Vectors
    ) -> "_Pairs | None":
        pairs = (
            truth.join(sample.rows.toDF("query_id", "query"), "query_id")
            .join(corpus.rows, "vec_id")
            .toArrow()
            .sort_by([("query_id", "ascending"), ("rank", "ascending")])
        )
        if not len(pairs):
            return None
        query_starts = np.unique(pairs["query_id"].to_numpy(), return_index=True)[1]
        queries = _matrix(pairs["query"])
        neighbors = _matrix(pairs["vector"])
        cosines = (
            pairs["score"].to_numpy() / np.linalg.norm(queries, axis=1) / corpus.longest
        )
        distance = math.sqrt(max(2 - 2 * np.quantile(cosines, 0.25), 1e-6))
        return cls(
            queries[query_starts], neighbors, query_starts, corpus.longest, distance
        )

    def calibrate(
        self,
        recall: float,
        tables: int,
        lines: int,
        max_probes: int,
        among: np.ndarray | bool = True,
    ) -> tuple[_MultiProbePlan, np.ndarray]:
        """Widen the slots until `recall` is reached, then pick the fewest probes that reach it.

        Only pairs selected by the `among` mask can count as retrieved. Returns the plan and a mask
        of the retrieved pairs.
        """
        for attempt in count():
            width = 3 * self.typical_distance * 1.25**attempt
            hash_tables = HashTables(
                self.queries.shape[1] + 1, width, tables, lines, seed=tables
            )
            probing = _MultiProbePlan(hash_tables, self.longest, max_probes)
            neighbor_buckets = np.split(
                probing.buckets(self.neighbors)[..., None], self.firsts[1:]
            )
            per_query = zip(neighbor_buckets, probing.probes(self.queries), strict=True)
            is_hit = np.vstack(
                [(buckets == probed).any(axis=1) for buckets, probed in per_query]
            )
            is_retrieved = np.logical_or.accumulate(is_hit.T) & among
            if (meets_recall := is_retrieved.mean(axis=1) >= recall).any():
                last_probe = int(meets_recall.argmax())
                return (
                    replace(probing, n_probes=last_probe + 1),
                    is_retrieved[last_probe],
                )


def _route_to_cells(
    corpus: _Vectors, query_set: _Vectors, router: _MultiProbePlan, tile_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to its bucket's `cell`, and replicate each query once per probed cell."""
    parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
    n_cells = max(
        parallelism, _TILES_PER_TASK * corpus.count // corpus.rows_per_tile(tile_bytes)
    )
    cell = F.pmod(F.xxhash64("bucket"), F.lit(n_cells)).alias("cell")

    def assign_buckets(block: Block) -> Iterator[list[np.ndarray]]:
        vectors = block["vector"]
        yield [block["vec_id"], vectors, router.buckets(vectors.astype(float))[:, 0]]

    def generate_probes(block: Block) -> Iterator[list[np.ndarray]]:
        buckets = np.vstack(list(router.probes(block["vector"].astype(float))))
        yield [block["vec_id"].repeat(buckets.shape[1]), buckets.ravel()]

    schema = (
        f"vec_id bigint, vector {dict(corpus.rows.dtypes)['vector']}, bucket bigint"
    )
    members = stage(map_blocks(corpus.rows, assign_buckets, schema))
    probes = stage(
        map_blocks(query_set.rows, generate_probes, "vec_id bigint, bucket bigint")
    )
    matched_probes = join_salted(
        probes, members.select("bucket").distinct(), ["bucket"]
    )
    query_cells = stage(matched_probes.select("vec_id", cell).distinct())
    return members.select("vec_id", "vector", cell), query_set.rows.join(
        query_cells, "vec_id"
    )


def _search_brute_force(
    corpus: _Vectors, query_set: _Vectors, k: int, tile_bytes: int
) -> DataFrame:
    """Run an exact search over all vectors. Intended for small query sets."""
    parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
    rows_per_tile = corpus.rows_per_tile(tile_bytes)
    n_shards = max(math.ceil(corpus.count / rows_per_tile), parallelism)
    n_blocks = math.ceil(query_set.count / rows_per_tile)
    single_cell = {"cell": F.lit(0), "shard": F.lit(n_shards), "block": F.lit(n_blocks)}
    members, visits = (
        side.rows.withColumns(single_cell) for side in (corpus, query_set)
    )
    return _search_tiles(members, visits, n_shards * n_blocks, k, None)


def _search_cells(
    members: DataFrame,
    visits: DataFrame,
    k: int,
    probing: _MultiProbePlan,
    rows_per_tile: int,
) -> DataFrame:
    """Search each cell for the queries routed to it, splitting only cells that exceed one tile."""
    parallelism = members.sparkSession.sparkContext.defaultParallelism

    def count_splits(rows: DataFrame, max_rows: int, alias: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / max_rows).alias(alias))

    rows_per_shard = min(rows_per_tile, math.ceil(members.count() / parallelism))
    shards = count_splits(members, rows_per_shard, "shard")
    blocks = count_splits(visits, rows_per_tile, "block")
    split_counts = stage(shards.join(blocks, "cell"))
    n_tiles = split_counts.selectExpr("sum(shard * block)").first()[0] or 0
    members, visits = (
        join_salted(rows, split_counts, ["cell"]) for rows in (members, visits)
    )
    return _search_tiles(members, visits, n_tiles, k, probing)


def _search_tiles(
    members: DataFrame,
    visits: DataFrame,
    n_tiles: int,
    k: int,
    probing: _MultiProbePlan | None,
) -> DataFrame:
    """Cogroup vectors (`members`) and queries (`visits`) by tile and search each tile.

    The input `shard` and `block` columns hold each cell's number of vector and query splits.
    """
    tile_key = ["cell", "shard", "block"]
    n_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism, n_tiles // _TILES_PER_TASK
    )

    def group_by_tile(
        rows: DataFrame, salt_column: str, replica_column: str
    ) -> GroupedData:
        salted_df = rows.withColumn(
            salt_column, F.pmod(F.xxhash64("vec_id"), salt_column)
        )
        replica_ids = F.sequence(F.lit(0), F.col(replica_column).cast("bigint") - 1)
        replicated_df = salted_df.withColumn(replica_column, F.explode(replica_ids))
        return replicated_df.repartition(n_partitions, *tile_key).groupBy(*tile_key)

    cogrouped = group_by_tile(members, "shard", "block").cogroup(
        group_by_tile(visits, "block", "shard")
    )
    candidates_df = cogrouped.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k, probing), _RESULT_SCHEMA
    )
    return stage(_top_k_per_query(candidates_df, k))


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, probing: _MultiProbePlan | None
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = _matrix(shard["vector"])
        queries = _matrix(block["vector"])
        if probing:
            index = BucketIndex(probing.buckets(vectors))
            candidates = map(index.candidates, probing.probes(queries))
        else:
            candidates = repeat(np.arange(len(ids)))
        for query_id, query, rows in zip(
            block["vec_id"].to_numpy(), queries, candidates
        ):
            rows, scores = _top_k_rows(vectors, rows[ids[rows] != query_id], query, k)
            results.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _top_k_rows(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` of `rows` and their scores. `rows` must be in ascending order.

    Uses `einsum` because, unlike BLAS, it gives identical vectors identical scores.
    """
    scores = np.empty(len(rows))
    batch_size = max(_SCORING_BATCH_BYTES // query.nbytes, 1)
    for i in range(0, len(rows), batch_size):
        scores[i : i + batch_size] = np.einsum(
            "ij,j->i", vectors.take(rows[i : i + batch_size], 0), query
        )
    if len(rows) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return rows[top_k], scores[top_k]


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)
