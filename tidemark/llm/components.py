"""Connected components: of links inside one task, and of link tables on Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each of ``nodes`` in the forest ``parent`` (a root is its own parent)."""
    while True:
        above = parent[nodes]
        if np.array_equal(above, nodes):
            return nodes
        nodes = above


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the trees of ``left[i]`` and ``right[i]`` in place; the smallest index is the root."""
    while len(left):
        left, right = roots(parent, left), roots(parent, right)
        apart = left != right
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _towards_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least of a and all b linked to it, as ``least``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Links are rewired to the smallest neighbour in turn from each node to its larger
    neighbours and to its smaller ones, until only stars around the smallest nodes are
    left. A round keeps connectivity and never makes more links than it got, so a node
    with very many links stays a set of narrow rows that a skewed join can split. No links
    or components reach the driver, only a row count and a checksum per round. Links with
    a null end and links of a node to itself are ignored.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a is not null and b is not null and a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        down = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = down.where("a <> b").distinct()
        star = _towards_least(down)
        links = materialize(star.select("b", "least").union(star.select("a", "least"))
                            .toDF("a", "b").where("a <> b").distinct())
