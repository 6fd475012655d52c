"""Distributed connected components for graphs too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al., *Connected Components in MapReduce
and Beyond* (2014). Neither step increases the edge count, and even long paths converge in few
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.operators.sizing import lookup_join
from evenhand.sources.storage import scratch_table


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` has two node columns. Direction, duplicates and self-loops are ignored. Adjacency
    lists are never collected: minima are aggregated map-side and high-degree nodes are salted.
    """
    src, dst = edges.columns
    graph = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        graph = scratch_table(graph.filter("node != root").distinct())
        children = scratch_table(_children(graph))
        n_children, n_non_leaf = children.agg(
            F.count("*"), F.count_if(F.col("degree") > 1)
        ).first()
        if not n_non_leaf:
            return graph
        graph = _small_star(_large_star(graph, children, n_children), n_children)


def _children(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour. Every component is a star once all have degree 1."""
    adjacency = edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")
    nodes = adjacency.groupBy("node").agg(
        F.min("other").alias("lowest"), F.count("*").alias("degree")
    )
    return nodes.filter("lowest < node")


def _large_star(edges: DataFrame, children: DataFrame, n_children: int) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = children.select(F.col("node").alias("root"), "lowest")
    joined = lookup_join(edges, min_neighbours, ["root"], "left", n_children)
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, n_children: int) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"], "inner", n_children)
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
