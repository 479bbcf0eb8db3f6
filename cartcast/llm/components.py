"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.frames import splittable_join
from cartcast.runtime import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Given edges (node, neighbour), label each node with ``root``, its component's smallest node.

    Root nodes are omitted, and edges with a null endpoint are ignored. Each iteration hooks a
    node's smaller neighbours to the smallest of them and points the node at its grandparent
    (pointer jumping), which halves long paths. High-degree nodes only pass through aggregations
    and joins that Spark can split across tasks.
    """
    endpoints = F.greatest("node", "neighbour").alias("node"), F.least(
        "node", "neighbour"
    ).alias("root")
    edges_df = materialize(
        links_df.where("node != neighbour").select(
            *endpoints, F.lit(True).alias("moved")
        )
    )
    while edges_df.where("moved").count():
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        hooked_df = (
            splittable_join(edges_df, parents_df, ["node"])
            .where("root != parent")
            .selectExpr("root AS node", "parent AS root", "true AS moved")
        )
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        compressed_df = splittable_join(
            parents_df, grandparents_df, ["parent"], "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS root",
            "grandparent IS NOT NULL AS moved",
        )
        edges_df = materialize(compressed_df.unionByName(hooked_df))
    return edges_df.select("node", "root")
