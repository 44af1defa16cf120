"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node to the smallest of them.  The large
    step moves neighbours above the node, the small one the rest."""
    pairs = edges.union(edges.select("b", "a")) if large else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, component).

    ``edges`` has the columns a and b, of one ordered type and never NULL.
    Nodes without an edge to another node are left out.  Alternating star
    steps halve the distance to the smallest node, so the number of passes
    grows with the logarithm of the longest path; no node's neighbours are
    ever gathered in one row.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b").distinct())
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.toDF("node", "component")
        mark = seen
        edges = materialize(_star(_star(edges, large=True), large=False))
