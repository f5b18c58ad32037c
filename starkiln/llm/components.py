"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.operators.joins import lookup_join
from starkiln.sources.scratch import release_materialized, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to ``root``, the smallest node ID in its component.

    Self-loops are ignored. Adjacency lists are never collected, so nodes can have arbitrarily high degree.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    ).filter("node <> root")
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_contract_edges(edges))
        release_materialized(previous_edges)
    return edges.union(edges.select("root", "root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1").alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star redirects each edge to its root's minimum root. Small-star then connects each node and all of its roots
    to the minimum of those roots.
    """
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    large_star_edges = lookup_join(edges, min_roots, ["root"], small=False).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )
    min_roots = large_star_edges.groupBy("node").agg(F.min("root").alias("lowest"))
    edges_with_min_root = lookup_join(
        large_star_edges, min_roots, ["node"], small=False, keys_from=edges
    )
    return edges_with_min_root.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
