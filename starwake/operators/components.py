"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic rather than linear in the length of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwake.operators.joins import lookup_join
from starwake.runtime.scratch import stage_if_expensive, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every connected non-root node, where `root` is the minimum node in its component.

    `edges` has the columns `node` and `neighbour`. Edge direction, duplicate edges and self-loops are ignored.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) as node", "least(node, neighbour) as neighbour"
    )
    oriented_edges = stage(oriented_edges.where("node > neighbour").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = stage(
            _small_star(stage_if_expensive(_large_star(oriented_edges)))
        )
    return oriented_edges.withColumnRenamed("neighbour", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return lookup_join(edges, min_neighbours, "neighbour").selectExpr(
        "node", "coalesce(lowest, neighbour) as neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), "node", "inner")
    return joined.selectExpr(
        "if(neighbour = lowest, node, neighbour) as node", "lowest as neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with outgoing edges has exactly one, and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) as (node, points_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(points_down) and count(*) > 1 as is_unsettled")
    )
    return nodes.where("is_unsettled").isEmpty()
