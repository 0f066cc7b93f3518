"""Connected components of a graph kept as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import stored


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Smallest node reachable from each of ``size`` nodes over the links ``a[i]``-``b[i]``."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while True:
            further = root[root]
            if (further == root).all():
                break
            root = further
    return root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for every node with an edge.

    ``edges`` has columns ``a`` and ``b`` of a sortable type. Each step points
    a node's larger neighbours, then its smaller ones, at its smallest
    neighbour, until every component is a star. The steps grow with the
    logarithm of the longest path, and each is stored in the shared checkpoint
    folder. A node's neighbours are never gathered: their minimum is an
    aggregate, and the joins can split a hub's edges.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least, "a")
                       .select(F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(edges.select("b", "b").distinct())
