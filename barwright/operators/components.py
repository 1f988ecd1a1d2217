"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the length of a chain, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.joins import salted_join
from barwright.session import checkpoint_frame


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its connected component.

    `edge_list` has two columns, the endpoints of each edge. Root nodes get no row of their own.
    """
    endpoint_cols = edge_list.columns
    edges = checkpoint_frame(
        edge_list.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint_frame(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbor of each node that has a smaller one.

    Every edge points to its smaller endpoint, so only outgoing edges need to be checked.
    """
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        salted_join(edges, min_neighbors, ["root"], spread_by="node", how="left")
        .select("node", F.coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        salted_join(edges, _get_min_neighbours(edges), ["node"], spread_by="root")
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (member, outgoing)")
        .groupBy("member")
        .agg((F.bool_or("outgoing") & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
