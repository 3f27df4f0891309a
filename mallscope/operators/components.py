"""Distributed connected components for graphs that need not fit on one machine.

Implements the alternating large-star/small-star algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi and
Vassilvitskii (2014). Each step is an aggregation and a join, so a node's neighbours are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators.joins import join_summary
from mallscope.sources.scratch import Snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, its component's smallest node. Roots get no row."""
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current = Snapshot(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(current.rows):
        previous = current
        current = Snapshot(_small_star(_large_star(current.rows)))
        previous.folder.discard()
    return current.rows


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), F.min("root").alias("least"))
    )
    return node_stats.filter("least < node AND edges > 1").isEmpty()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return join_summary(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_summary(edges, min_neighbours, "node")
        .select(source_node, "least")
        .toDF("node", "root")
        .distinct()
    )
