"""Distributed connected components using the alternating large-star/small-star algorithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelbook.operators.joins import salted_join
from channelbook.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``edges`` has two columns of node ids. Both steps preserve connectivity and redirect edges towards the minimum
    node. The number of iterations is polylogarithmic in a component's size, regardless of its diameter.
    """
    endpoint_cols = edges.columns
    graph = _normalize_edges(
        edges.select(F.greatest(*endpoint_cols), F.least(*endpoint_cols))
    )
    while not _is_star_forest(graph):
        graph = _small_star(_large_star(graph))
    return graph


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = graph.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return _normalize_edges(
        salted_join(graph, min_neighbours, "root", "left").select(
            "node", F.coalesce("least", "root")
        )
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        graph, graph.groupBy("node").agg(F.min("root").alias("least")), "node"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _normalize_edges(joined.select(source_node, "least"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.toDF("node", "root").filter(F.col("node") != F.col("root")).distinct()
    )


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = graph.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(((F.max("points") == 1) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
