"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds two BIGINT columns ``a`` and ``b``; the result holds
    ``node`` and ``component``. Edges with a null end and loops are ignored.

    Large-star and small-star steps alternate until the edges stop changing.
    Each step only moves edges to the smallest neighbour, which is found by a
    partial aggregate, so no node's neighbours are ever gathered.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        lowest = edges.union(edges.select(b, a)).toDF("b", "n").groupBy("b").agg(F.least(F.min("n"), b).alias("low"))
        large = edges.join(lowest, "b").select("a", F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(b == F.col("low"), a).otherwise(b).alias("a"), F.col("low").alias("b"))
        edges = stored(small.where(a != b).distinct(), "edges")
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return stored(edges.select(a.alias("node"), b.alias("component")).union(roots), "components")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has either one edge down, to its component's smallest node, or only edges up."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down")).union(edges.select("b", F.lit(0)))
    downs = ends.groupBy("node").agg(F.sum("down").alias("downs"), F.count("*").alias("n"))
    return downs.where("downs > 0 and n > 1").isEmpty()


def block_labels(linked: np.ndarray) -> np.ndarray:
    """Smallest reachable row of each row of a symmetric boolean matrix."""
    labels = np.arange(len(linked))
    while True:
        lower = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def tile_labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row reachable from each row and each column by the links between them, or -1 without a link."""
    none = len(linked)
    rows = np.where(linked.any(axis=1), np.arange(none), none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0, initial=none)
        lower = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        if (lower == rows).all():
            return np.where(rows < none, rows, -1), np.where(columns < none, columns, -1)
        rows = lower
