"""Connected components of a graph with bigint nodes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from shelfrank.operators.joins import salted_join
from shelfrank.runtime import materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration hooks a node's smaller neighbors onto the smallest of them and then
    applies pointer jumping, until the graph is a forest of stars. An iteration halves path lengths and never increases
    the edge count. Neighbors are reduced by partial aggregation rather than collected, and the joins are salted to
    handle skew from large stars.
    """
    edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    edges = materialize(edges.filter("node != parent").distinct())
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), count("*").alias("parents")
            )
        )
        ancestors = min_parents.select(
            col("node").alias("root"), col("root").alias("ancestor")
        )
        pointers = materialize(salted_join(min_parents, ancestors, ["root"], "left"))
        if pointers.filter("parents > 1 OR ancestor IS NOT NULL").isEmpty():
            return min_parents.select("node", "root")
        next_edges = salted_join(edges, pointers, ["node"]).select(
            when(col("parent") == col("root"), col("node"))
            .otherwise(col("parent"))
            .alias("node"),
            coalesce("ancestor", "root").alias("parent"),
        )
        edges = materialize(next_edges.distinct())


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's local edges (a 2 x N array) to one edge per non-root node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
