"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are never collected:
each step is a partially aggregated minimum and a join, which adaptive query execution splits when a high-degree node
causes skew. Edges are directed from ``high`` to ``low``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from thinfile.llm.frames import MaterializeFn, aggregate_by_key


def _find_parents(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "high", F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node of its neighbourhood."""
    joined = edges.join(
        _find_parents(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return edges.join(_find_parents(edges), "high").select(
        high.alias("high"), col("parent").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("is_unsettled")
    )
    return nodes.where("is_unsettled").count() == 0


def connected_components(
    input_edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return each ``node`` that can reach a smaller node, with the smallest reachable node as its ``component``.

    ``input_edges`` has two columns, the endpoints of an undirected edge. Self-loops, duplicate edges and edges with a
    null endpoint are ignored.
    """
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = materialize(oriented_edges.where(col("high") > col("low")))
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
