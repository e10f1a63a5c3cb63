"""Connected components of a graph of any size, by alternating star operations.

Each round makes every node point at the smallest node in its neighbourhood, so the
number of rounds grows with the logarithm of the longest chain, and no task holds a
component: hub nodes only meet in a minimum, which is combined before the shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest(both).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its smallest node.

    Both columns are longs. Self links and repeated links don't matter; links with a NULL end
    are ignored; no links give an empty result."""
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        edges["a"].isNotNull() & edges["b"].isNotNull() & (edges["a"] != edges["b"])).distinct()
    links, before = cut_lineage(links, "links"), None
    while True:
        links = cut_lineage(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


class Forest:
    """Union-find over positions 0..n-1 for the links that one task finds, in whole arrays."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def root(self, at: np.ndarray) -> np.ndarray:
        above = self.parent[at]
        while True:
            higher = self.parent[above]
            if np.array_equal(higher, above):
                return above
            above = higher

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root(a), self.root(b)
            apart = a != b
            a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(self.parent, a, b)

    def roots(self) -> np.ndarray:
        self.parent = self.root(np.arange(len(self.parent)))
        return self.parent
