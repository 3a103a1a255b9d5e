"""k-means for multiple values of k and multiple initialisations, sharing passes over the data."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.geometry import move_to_means, nearest_centre, squared_distances
from tabloom.operators.sampling import pilot_sample
from tabloom.plans.blocks import Block, CachedBlocks, to_block, with_computed_columns
from tabloom.plans.materialize import create_small_df

PILOT_ROWS = 2048
PILOT_STARTS = 12
PILOT_STEPS = 6
# Number of pilot-sample initialisations per k that go on to run on the full dataset.
FULL_STARTS = 2
MAX_ITERATIONS = 100
# A run has converged when at most this fraction of rows would be reassigned to another cluster.
CONVERGENCE_FRACTION = 0.005
ROWS_PER_TASK = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Clustering:
    """A k-means result. Rows are assigned to the nearest of `centres`; `means` are their means."""

    k: int
    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cluster_ss: np.ndarray
    converged: bool = True

    @property
    def within_ss(self) -> float:
        """The within-cluster sum of squared distances to the cluster means."""
        return float(self.cluster_ss.sum())

    @property
    def between_ss(self) -> float:
        """The between-cluster sum of squares: the part of the total explained by the clusters."""
        if len(self.sizes) < 2:
            return 0.0
        overall_mean = np.average(self.means, axis=0, weights=self.sizes)
        return float(self.sizes @ np.square(self.means - overall_mean).sum(axis=1))


def fit_clusterings(
    df: DataFrame, key: str, vector: Column, ks: Sequence[int], seed: int
) -> list[Clustering]:
    """Return the best of several Lloyd runs for each k, with k non-empty clusters if possible."""
    points_df = df.select(key, vector.alias("vector"))
    if not (num_rows := points_df.count()):
        return [
            Clustering(k, *np.zeros((2, 0, 0)), np.zeros(0, int), np.zeros(0))
            for k in ks
        ]
    sample = to_block(
        pilot_sample(points_df, key, num_rows, PILOT_ROWS, seed).toArrow()
    )["vector"]
    runs = [
        _LloydRun(k, centres)
        for k in ks
        for centres in _select_initial_centres(sample, k, seed)
    ]
    with CachedBlocks(points_df, key, num_rows, ROWS_PER_TASK) as blocks:
        for _ in range(MAX_ITERATIONS):
            if not (active_runs := [run for run in runs if not run.is_settled]):
                break
            run_stats = blocks.total(
                partial(_compute_cluster_stats, runs=active_runs), _merge_cluster_stats
            )
            for run, stats in zip(active_runs, run_stats):
                run.advance(stats)
    runs.sort(key=lambda run: run.result.within_ss)
    best_runs = [next(run for run in runs if run.k == k) for k in ks]
    if unconverged_ks := [run.k for run in best_runs if not run.is_settled]:
        log.warning(
            "k-means hasn't converged in %d passes for k in %s",
            MAX_ITERATIONS,
            unconverged_ks,
        )
    return [replace(run.result, converged=run.is_settled) for run in best_runs]


def with_clusters(
    df: DataFrame,
    vector: Column,
    clusterings: Sequence[Clustering],
    keep: Sequence[str],
) -> DataFrame:
    """Return `k`, the 1-based `cluster` and the `sq_distance` to its mean per row and clustering."""

    def assign_clusters(block: Block) -> list[np.ndarray]:
        points = block["vector"]
        assignments = [nearest_centre(points, c.centres) for c in clusterings]
        offsets = (
            points - c.means[labels] for c, labels in zip(clusterings, assignments)
        )
        sq_distances = [np.einsum("ij,ij->i", offset, offset) for offset in offsets]
        ks = np.tile([c.k for c in clusterings], (len(points), 1))
        return [ks, np.column_stack(assignments) + 1, np.column_stack(sq_distances)]

    schema = "k array<int>, cluster array<int>, sq_distance array<double>"
    assigned_df = with_computed_columns(
        df, {"vector": vector}, assign_clusters, schema, keep
    )
    return assigned_df.select(
        *keep, F.inline(F.arrays_zip("k", "cluster", "sq_distance"))
    )


def cluster_summary(
    spark: SparkSession, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Return the size, centre and within-cluster sum of squares for each k and cluster."""
    rows = [
        (c.k, cluster_id, *stats)
        for c in clusterings
        for cluster_id, stats in enumerate(zip(c.sizes, c.means, c.cluster_ss), start=1)
    ]
    schema = "k int, cluster int, size bigint, center array<double>, within_ss double"
    return create_small_df(spark, rows, schema)


def sums_of_squares(
    spark: SparkSession, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Return descending cluster sizes and the total, within and between sums of squares per k."""
    rows = [
        (
            c.k,
            sorted(c.sizes, reverse=True),
            c.within_ss + c.between_ss,
            c.within_ss,
            c.between_ss,
        )
        for c in clusterings
    ]
    schema = "k int, sizes array<bigint>, total_ss double, within_ss double, between_ss double"
    return create_small_df(spark, rows, schema)


def _select_initial_centres(sample: np.ndarray, k: int, seed: int) -> list[np.ndarray]:
    """Return the lowest-cost k-means++ initialisations (Arthur and Vassilvitskii, 2007).

    Candidates are fitted on one half of the pilot sample and evaluated on the other, so that a
    candidate is not rewarded for giving an outlier in the sample its own cluster.
    """
    rng = np.random.default_rng([seed % 2**32, k])
    candidates = []
    train = sample[: (len(sample) + 1) // 2]
    validation = sample[len(sample) // 2 :]
    for _ in range(PILOT_STARTS):
        centres = [rng.choice(train)]
        min_sq_dist = np.square(train - centres[0]).sum(axis=1)
        while len(centres) < k and min_sq_dist.any():
            centres.append(rng.choice(train, p=min_sq_dist / min_sq_dist.sum()))
            min_sq_dist = np.minimum(
                min_sq_dist, np.square(train - centres[-1]).sum(axis=1)
            )
        candidates.append(move_to_means(train, np.array(centres), PILOT_STEPS))
    candidates.sort(
        key=lambda centres: squared_distances(validation, centres).min(axis=1).sum()
    )
    return candidates[:FULL_STARTS]


@dataclass(frozen=True)
class _ClusterStats:
    """Per-cluster row counts and sums of offsets and squared distances from the centre.

    `moved` is the number of reassigned rows. `farthest` holds the squared distance and coordinates
    of the point farthest from its centre.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    squares: np.ndarray
    moved: int
    farthest: tuple[float, list[float]]


@dataclass
class _LloydRun:
    """State of one run of Lloyd's algorithm: the latest `result` and the next `centres`."""

    k: int
    centres: np.ndarray
    result: Clustering | None = None
    is_settled: bool = False

    def measure(self, points: np.ndarray) -> _ClusterStats:
        labels = nearest_centre(points, self.centres)
        previous_labels = (
            nearest_centre(points, self.result.centres) if self.result else -1
        )
        offsets = points - self.centres[labels]
        sq_distances = np.einsum("ij,ij->i", offsets, offsets)
        membership = (labels == np.arange(len(self.centres))[:, None]).astype(float)
        return _ClusterStats(
            sizes=np.bincount(labels, minlength=len(self.centres)),
            offsets=membership @ offsets,
            squares=membership @ sq_distances,
            moved=np.count_nonzero(labels != previous_labels),
            farthest=(sq_distances.max(), points[sq_distances.argmax()].tolist()),
        )

    def advance(self, sums: _ClusterStats) -> None:
        """Move centres to the cluster means, seeding a missing cluster from the farthest point."""
        no_new_cluster = self.result and len(self.result.sizes) == len(self.centres)
        if no_new_cluster and sums.moved <= CONVERGENCE_FRACTION * sums.sizes.sum():
            self.is_settled = True
            return
        non_empty = sums.sizes > 0
        centres = self.centres[non_empty]
        sizes = sums.sizes[non_empty]
        shifts = sums.offsets[non_empty] / sizes[:, None]
        cluster_ss = np.maximum(
            sums.squares[non_empty] - sizes * np.square(shifts).sum(axis=1), 0
        )
        self.result = Clustering(self.k, centres, centres + shifts, sizes, cluster_ss)
        squared_distance, point = sums.farthest
        needs_cluster = len(sizes) < self.k and squared_distance > 1e-18
        self.centres = (
            np.vstack([self.result.means, point])
            if needs_cluster
            else self.result.means
        )


def _compute_cluster_stats(block: Block, runs: list[_LloydRun]) -> list[_ClusterStats]:
    return [run.measure(block["vector"]) for run in runs]


def _merge_cluster_stats(
    left: list[_ClusterStats], right: list[_ClusterStats]
) -> list[_ClusterStats]:
    return [
        _ClusterStats(
            a.sizes + b.sizes,
            a.offsets + b.offsets,
            a.squares + b.squares,
            a.moved + b.moved,
            max(a.farthest, b.farthest),
        )
        for a, b in zip(left, right)
    ]
