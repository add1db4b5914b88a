"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.joins import salted_join
from tabwright.sources.storage import pinned


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key_col)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "root"), ["root"], by=["node"], how="left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "node"), ["node"], by=["root"]
    )
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, points)")
    degrees = endpoints.groupBy("vertex").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter("points = 1 AND n > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every connected node except the minimum of each component.

    ``input_edges`` has two columns of the same orderable type. Self-loops, duplicate edges and
    edges with null endpoints are ignored. The edge count never grows, and the number of steps is
    logarithmic in component size. Each step is materialized in shared storage, so losing an
    executor requires recomputing at most one step.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("root")
    edges = pinned(
        input_edges.select(*endpoints).filter("node > root").distinct(), "edges"
    )
    while not _has_converged(edges):
        edges = pinned(_small_star(pinned(_large_star(edges), "edges")), "edges")
    return edges
