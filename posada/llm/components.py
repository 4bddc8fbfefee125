"""Connected components of an undirected graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach.

    Returns one row (node, component) per node that has an edge to another node.  Loops,
    repeated and reversed edges and edges with a null end change nothing.  Each step joins
    every edge with the least neighbour of its end; both sides are stored tables, so a node
    with very many edges is split over tasks.  The steps stop when every edge leads to the
    least node of its component.
    """
    edges = stored(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components")
    state = _state(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        state, before = _state(edges), state
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "components")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("far")).join(
        least.withColumnRenamed("a", "node"), "node").select(F.col("far").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of those neighbours."""
    edges = stored(edges.distinct(), "components")
    least = stored(edges.groupBy("a").agg(F.min("b").alias("m")), "components")
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter("a <> b").union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of edges."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
