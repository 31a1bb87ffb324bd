"""Connected components of an undirected graph, as DataFrame joins.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
grouped minimum and a join per step and the number of rounds grows with
log(n), unlike label propagation, whose rounds grow with the graph's
diameter (long transit lines make that large). Every round's edge set is
checkpointed to the cluster's checkpoint folder to cut the lineage.

The component label is the smallest node id of the component in Spark's order
(binary for strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the minimum of the node's neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = oriented.join(smallest, "u").select(
        F.explode(F.array(F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
                          F.struct(F.col("u").alias("a"), F.col("m").alias("b")))).alias("e")
    )
    return linked.select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node ``a`` has one edge, to a node ``b`` that has none of its own.

    A leaf with edges to two centres still links their stars, so it counts as
    unfinished just like a centre that is itself a leaf.
    """
    ends = edges.select(
        F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("e")
    ).select("e.node", "e.up")
    roles = ends.groupBy("node").agg(F.sum("up").alias("centres"), F.count(F.lit(1)).alias("edges"))
    return roles.where((F.col("centres") > 1) | ((F.col("centres") == 1) & (F.col("edges") > 1))).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component of every node: the smallest node id it is connected to.

    ``edges`` has columns ``a`` and ``b`` of one orderable type (undirected;
    self-loops and repeats allowed); ``nodes`` has column ``node`` and may hold
    isolated nodes, which form their own component. Runs rounds until every
    component is a star around its smallest node.
    """
    current = checkpointed(
        edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _is_star_forest(current):
        current = checkpointed(_small_star(_large_star(current)))
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
