"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Vectors of length one whose cosine is at least c are at most
``2 - 2c`` apart, squared. A random rotation spreads that distance over all
coordinates. Cut into blocks of coordinates, every such pair stays within a
block's share of it in one block at least. So each block is joined by range,
and what any block finds is checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components, tile_labels
from tickframe.llm.storage import stored
from tickframe.session import ship_package

# Coordinates of a block, vectors of one side of a task's join, and rows of it that are compared at once.
BLOCK, SIDE, TILE = 16, 12_000, 512


def vector_components(vectors: DataFrame, cosine: float = 0.95, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at
    least ``cosine``. ``n_links`` counts a vector's links, ``component_id``
    is the smallest ``vec_id`` reachable by links, and a vector is ``kept``
    if that is its own. Null, empty and zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of different
    length. Equal vectors are compared once, whatever their number. Rows that
    repeat a ``vec_id`` are vectors of their own. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    x = F.col("vector")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("vector")))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest")
    )
    nodes = stored(nodes, "vectors")
    found = _joined(nodes, cosine)
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = nodes.drop("vector").join(links, "node", "left")
    groups = groups.join(connected_components(found.select("a", "b")), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    smallest = stored(smallest, "smallest")
    groups = groups.join(smallest, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    result = rows.drop("vector").join(groups, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    result = result.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


@cache
def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def _units(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Rows of length one."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    found = flat.to_numpy().reshape(-1, dims)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # the squares of very large numbers would be infinite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _joined(nodes: DataFrame, cosine: float) -> DataFrame:
    """For nodes with links, ``a``: how many ``links``, and one node ``b`` of its component; sums and unions over all rows hold."""
    budget = 2 - 2 * cosine + 1e-9

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A vector lies in a cell of each block's first coordinate, and visits the next if a partner can lie there."""
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for dims in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == dims)
                first = (_units(batch["vector"].take(pa.array(own)), dims) @ _rotation(dims))[:, ::BLOCK]
                reach = np.sqrt(budget / first.shape[1])
                cell = np.floor(first / (2 * reach))
                row, block = np.nonzero(first + reach >= (cell + 1) * 2 * reach)
                home = np.indices(cell.shape).reshape(2, -1)
                rows, blocks = np.concatenate((home[0], row)), np.concatenate((home[1], block))
                place = np.concatenate((cell.ravel(), cell[row, block] + 1)).astype(np.int64)
                found = [batch["node"].take(pa.array(own[rows])), np.full(len(rows), dims), blocks, place, np.arange(len(rows)) >= home.shape[1]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "dims", "block", "cell", "visits"])

    def join(group: pa.Table) -> pa.Table:
        dims, block, i, j = (group[c][0].as_py() for c in ("dims", "block", "i", "j"))
        units, copies, ids = _units(group["vector"], dims), group["copies"].to_numpy(), group["node"].to_numpy()
        visits, side = group["visits"].to_numpy(), group["side"].to_numpy()
        turned = units @ _rotation(dims)
        starts = list(range(0, dims, BLOCK))
        share = budget / len(starts)
        part = turned[:, starts[block] : starts[block] + BLOCK].astype(np.float32)
        square = (part * part).sum(axis=1)
        links, edges = np.zeros(len(ids), np.int64), [np.empty((0, 2), np.int64)]
        right = np.flatnonzero(~visits & (side == j))
        # homes of side i and j meet once; a visitor of either side meets the homes of the other
        for some in (np.flatnonzero(side == i), np.flatnonzero(visits & (side == j)) if i != j else right[:0]):
            other = right if some.size and side[some[0]] == i else np.flatnonzero(~visits & (side == i))
            for at in range(0, len(some), TILE):
                left = some[at : at + TILE]
                near = square[left, None] + square[other] - 2 * part[left] @ part[other].T <= share + 1e-5
                x, y = left[near.any(axis=1)], other[near.any(axis=0)]
                if not len(x):
                    continue
                linked = units[x] @ units[y].T >= cosine
                if i == j:  # homes of one side come in both orders
                    linked &= visits[x][:, None] | (x[:, None] < y)
                for k, start in enumerate(starts[: block + 1]):  # the first block that finds a pair counts it
                    a, b = turned[x, start : start + BLOCK], turned[y, start : start + BLOCK]
                    close = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T <= share
                    linked &= close if k == block else ~close
                np.add.at(links, x, linked @ copies[y])
                np.add.at(links, y, copies[x] @ linked)
                rows, columns = tile_labels(linked)
                edges += [np.stack((ids[x[rows >= 0]], ids[x[rows[rows >= 0]]]), 1), np.stack((ids[y[columns >= 0]], ids[x[columns[columns >= 0]]]), 1)]
        pairs = np.unique(np.concatenate(edges), axis=0)
        some = links > 0
        a = np.concatenate((ids[some], pairs[:, 0]))
        b = np.concatenate((ids[some], pairs[:, 1]))
        return pa.table({"a": a, "b": b, "links": np.concatenate((links[some], np.zeros(len(pairs), np.int64)))})

    key = ["dims", "block", "cell"]
    placed = stored(nodes.select("node", "vector").mapInArrow(cells, "node long, dims long, block long, cell long, visits boolean"), "cells")
    # A full cell is dealt into sides, and each pair of sides is a task of bounded size.
    sides = placed.groupBy(key).agg(F.ceil(F.count("*") / SIDE).alias("sides"))
    dealt = placed.join(sides, key).withColumn("side", F.pmod(F.xxhash64("node"), F.col("sides")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
    dealt = dealt.withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other")).drop("other", "sides")
    groups = dealt.join(nodes.select("node", "vector", "copies"), "node").groupBy(*key, "i", "j")
    return stored(groups.applyInArrow(join, "a long, b long, links long"), "vector-links")
