"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from sirena.operators.skew import with_group_stats
from sirena.storage import checkpoint


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("centre", "neighbour")
    return with_group_stats(
        pairs, ["centre"], {"smallest": F.min("neighbour")}, spread_by="neighbour"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    adjacency = _with_smallest_neighbour(edges.union(edges.select("parent", "node")))
    larger_neighbours = adjacency.filter(col("neighbour") > col("centre"))
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("centre", "smallest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = _with_smallest_neighbour(edges).select(
        explode(array("centre", "neighbour")).alias("node"),
        col("smallest").alias("parent"),
    )
    return new_edges.filter(col("node") != col("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected ``links`` (``a``, ``b``) of any orderable type.

    The root is the smallest node in a component. Roots and isolated nodes have no row of their own.
    """
    no_self_loops = links.filter(col("a") != col("b"))
    edges = checkpoint(
        no_self_loops.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
