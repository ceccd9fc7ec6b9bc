"""Connected components of large graphs, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import checkpoint_root


def roots(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``nodes`` nodes over the links a-b."""
    root = np.arange(nodes)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for ends in (root[a], root[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    while (root[root] != root).any():
        root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a and b).

    Alternates two steps that keep the components: every node passes its larger
    neighbours, then its smaller ones, on to its smallest neighbour.  The number
    of rounds grows with the logarithm of the graph's size; each round's links
    are stored in the checkpoint folder.  Minima are aggregated before the
    shuffle, so a node with very many links is no bottleneck.  Returns node and
    component; a node without links to others is absent.
    """
    checkpoint_root(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    fingerprint = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    state = fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").filter("a <> b").distinct().checkpoint())
        now = fingerprint(edges)
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
