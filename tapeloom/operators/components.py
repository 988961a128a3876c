"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a path graph converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tapeloom.operators.skew import skew_aware_join
from tapeloom.storage.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the component's minimum node.

    Root nodes, and therefore all isolated nodes, are omitted from the result.
    """
    src_col, dst_col = edges.columns
    parent_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    joined = skew_aware_join(
        edges.withColumnRenamed("parent", "via"), min_neighbours, "via"
    )
    return joined.select("node", coalesce("least", "via").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    reparented_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return (
        skew_aware_join(edges, min_neighbours, "node", "inner")
        .select(reparented_node.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""

    def endpoint_struct(column: str, is_child: bool) -> Column:
        return struct(col(column).alias("end"), lit(is_child).alias("is_child"))

    return (
        edges.select(
            inline(
                array(endpoint_struct("node", True), endpoint_struct("parent", False))
            )
        )
        .groupBy("end")
        .agg((bool_or("is_child") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
