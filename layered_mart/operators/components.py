"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from layered_mart.operators.lookup import join_lookup
from layered_mart.storage.scratch import ScratchSpace


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in the two-column ``edge_list`` to the smallest node in its component, as (node, root).

    Roots have no row of their own. Each iteration reconnects nodes to their smallest neighbour, which
    never adds edges and shortens paths geometrically, until the graph is a star forest. Only the
    final iteration's edges remain in shared scratch storage.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    scratch = ScratchSpace(edge_list.sparkSession)
    edges = scratch.stage(edges.filter("high > low").distinct()).rows
    while not _is_star_forest(edges):
        with scratch as previous_scratch:
            scratch = ScratchSpace(edge_list.sparkSession)
            edges = scratch.stage(
                _small_star(previous_scratch.stage(_large_star(edges)).rows)
            ).rows
    return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return (
        join_lookup(edges, min_neighbours, ["low"])
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node is either a star centre or has exactly one edge, to a centre."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("downward").alias("downward"), count(lit(1)).alias("edges")
    )
    return degrees.filter("downward > 0 AND edges > 1").isEmpty()
