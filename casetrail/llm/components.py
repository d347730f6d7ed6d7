"""Find connected components by graph contraction in a logarithmic number of iterations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casetrail.graph.iteration import settle
from casetrail.skew.joins import join_lookup_columns
from casetrail.sources.scratch import materialize


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node in the edge list `links` (`node, peer`).

    A component's root is its smallest node. In each iteration a node's smallest peer is its parent:
    the edge to the parent moves to the grandparent, and any other edge to its endpoints' parents.
    """
    return settle(
        _orient_edges(links.withColumn("moved", lit(True))), _contract, "moved"
    ).select("node", col("peer").alias("root"))


def _orient_edges(links: DataFrame) -> DataFrame:
    oriented_columns = [
        "greatest(node, peer) AS node",
        "least(node, peer) AS peer",
        "moved",
    ]
    return links.where("node != peer").selectExpr(*oriented_columns)


def _contract(links: DataFrame) -> DataFrame:
    parents = materialize(links.groupBy("node").agg(F.min("peer").alias("parent")))
    contracted = join_lookup_columns(
        links.drop("moved"), ["node", "peer"], parents, "left"
    ).selectExpr(
        "if(peer = node_parent, node, node_parent) AS node",
        "coalesce(peer_parent, peer) AS peer",
        "peer != node_parent OR peer_parent IS NOT NULL AS moved",
    )
    return (
        _orient_edges(contracted)
        .groupBy("node", "peer")
        .agg(F.max("moved").alias("moved"))
    )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, computed locally within one task."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
