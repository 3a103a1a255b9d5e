"""Connected components by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.salting import join_salted
from tabloom.plans.materialize import CheckpointChain, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge table to its component's minimum node, omitting self-maps.

    The iteration count is logarithmic in the number of nodes. Neighbours only go through
    aggregations and salted joins, so even a node with a third of all edges causes no task skew.
    """
    chain = CheckpointChain()
    edges = chain.advance(_canonicalize_edges, edges)
    while not _is_star_forest(edges):
        edges = chain.advance(_small_star, chain.advance(_large_star, edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("other", "node"))
    return _canonicalize_edges(
        _with_min_neighbor(symmetric_edges)
        .filter("other > node")
        .select("other", "least")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _canonicalize_edges(
        _with_min_neighbor(edges).select(F.explode(F.array("node", "other")), "least")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that `node` > `other`, and deduplicate."""
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    return edges.toDF("a", "b").filter("a != b").select(*endpoints).distinct()


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("least")
    )
    return join_salted(edges, stage(min_neighbors), ["node"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select("node", F.lit(1).alias("down")).union(
        edges.select("other", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), F.count("*").alias("n")
    )
    return degrees.filter("down = 1 AND n > 1").isEmpty()
