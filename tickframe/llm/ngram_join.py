"""N-gram Jaccard join: which documents share most of their word shingles.

The overlap of all documents is the product of the document by n-gram
incidence matrix with its transpose. It is taken in two steps, and none loses a
link:

* The columns are put in an order with rare n-grams first, and each document
  keeps only its first few. Two documents that are similar enough share a
  number of these that follows from their sizes. Pairs that share fewer are
  discarded; the others, and all that share a frequent n-gram, make families.
* Inside each family the product is taken on the whole sets, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.components import block_labels, connected_components
from tickframe.llm.shingles import fingerprint, shingle_set
from tickframe.llm.storage import stored, thinned
from tickframe.session import ship_package

# Counters of n-grams by hash, from which rare ones are told. They only change the work, not the result.
COUNTERS, PART = 1 << 18, 1 << 14
# N-grams that more documents keep join them into one family without counting pairs.
FREQUENT = 64
# A block of the product holds about so many documents and n-grams.
BLOCK_ROWS, BLOCK_SHINGLES, COLUMNS, RARE = 1024, 1_000_000, 1024, 8


def shingle_components(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their sets of distinct word shingles have a
    Jaccard similarity of at least ``similarity``; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Documents with equal sets are one
    node, whatever their number. Without text or words a document has no
    shingles and is its own component. Rows that repeat a ``doc_id`` are
    documents of their own; a null ``doc_id`` is never the smallest, unless
    the component has no other. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    limit = Fraction(str(similarity))
    held = _shingle_counts(docs, words)

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(x, words) for x in batch["text"].to_pylist()]
            rare = [pa.array(_rarest(s, held, limit).view(np.int64), pa.int64()) for s in sets]
            found = [pa.array(map(len, sets), pa.int64()), pa.array(map(fingerprint, sets), pa.int64())]
            starts = np.cumsum([0, *map(len, rare)])
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.concat_arrays([pa.array([], pa.int64()), *rare]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found, lists], ["doc_id", "n_shingles", "node", "rare"])

    rows = stored(docs.mapInArrow(outlines, "doc_id long, n_shingles long, node long, rare array<long>"), "outlines")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("rare").alias("rare")
    )
    families = connected_components(_candidates(nodes, limit))
    members = families.withColumnRenamed("component", "family").join(nodes.drop("rare"), "node")
    members = stored(members, "members")
    links = _links_in_families(docs, members, words, limit)
    groups = rows.drop("rare").join(connected_components(links), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    # Tables are stored before they are joined where a key may have very many rows, which the join can then split.
    smallest = groups.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    smallest = stored(smallest, "smallest")
    return groups.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many sets hold a shingle of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(total, _counter(shingle_set(text, words)), 1)
        parts = [part.tobytes() for part in total.reshape(-1, PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in part.counts)
        return pd.DataFrame({"part": part.part[:1], "counts": [total.tobytes()]})

    counts = docs.select("text").mapInArrow(count, "part long, counts binary").groupBy("part").applyInPandas(add, "part long, counts binary")
    found = {row.part: np.frombuffer(row.counts, np.int64) for row in counts.collect()}
    return np.concatenate([found.get(part, np.zeros(PART, np.int64)) for part in range(COUNTERS // PART)])


def _rarest(hashes: np.ndarray, held: np.ndarray, limit: Fraction) -> np.ndarray:
    """The rarest of a set's shingles: one more than it may lack in common with a similar set."""
    kept = len(hashes) - ceil(limit * len(hashes)) + 1 if len(hashes) else 0
    return hashes[np.lexsort((hashes, held[_counter(hashes)]))[:kept]]


def _candidates(nodes: DataFrame, limit: Fraction) -> DataFrame:
    """Edges that put all documents that may be similar into one family.

    In the common order of shingles, the k-th that two sets share is preceded in
    each set by k - 1 shared ones and by those that the other set lacks. So
    of sets with n and m shingles and ``overlap`` in common, both keep the first
    ``kept - n + overlap`` shared ones, or as many as the other's sizes give if that is less.
    """
    placed = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("rare").alias("shingle"))
    holders = Window.partitionBy("shingle")
    placed = placed.withColumn("holders", F.count("*").over(holders)).withColumn("first", F.min("node").over(holders))
    shared = stored(placed.where("holders > 1"), "shared-shingles")
    frequent = shared.where(F.col("holders") > FREQUENT).where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b"))

    some = shared.where(F.col("holders") <= FREQUENT)
    one, two = (some.select("shingle", F.col("node").alias(node), F.col("n").alias(n)) for node, n in (("a", "n"), ("b", "m")))
    share, whole = F.lit(limit.numerator), F.lit(limit.denominator)
    alike = (F.col("n") * whole >= F.col("m") * share) & (F.col("m") * whole >= F.col("n") * share)
    pairs = one.join(two, "shingle").where((F.col("a") < F.col("b")) & alike).groupBy("a", "b", "n", "m").agg(F.count("*").alias("common"))

    def rounded_up(value: Column, by: Column) -> Column:
        return F.floor((value + by - 1) / by)

    # a similar pair has at least ``overlap`` in common; kept - n is 1 - n * limit, rounded up
    overlap = rounded_up((F.col("n") + F.col("m")) * share, share + whole)
    least = overlap + 1 - rounded_up(F.greatest("n", "m") * share, whole)
    return frequent.union(pairs.where(F.col("common") >= least).select("a", "b"))


def _links_in_families(docs: DataFrame, members: DataFrame, words: int, limit: Fraction) -> DataFrame:
    """Links (a, b) that connect each component of each family, from the exact product of its blocks."""
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    # A large family is dealt into blocks, and each pair of blocks is a task of bounded size.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes, "family")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("doc_id", "node", "family", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    # Most texts are in no family and need not be shuffled.
    docs = thinned(docs, members)
    dealt = dealt.join(docs.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))

    def product(group: pd.DataFrame) -> pd.DataFrame:
        sets, nodes, blocks = [], [], []
        for node, block, text in zip(group.node, group.block, group.text):
            hashes = shingle_set(text, words)
            if fingerprint(hashes) == node:  # rows may share a doc_id but not the text
                sets.append(hashes)
                nodes.append(node)
                blocks.append(block)
        nodes = np.array(nodes, np.int64)
        linked = linked_sets(sets, limit)
        if group.i.iat[0] != group.j.iat[0]:  # pairs inside one block have a task of their own
            linked &= np.not_equal.outer(blocks, blocks)
        labels = block_labels(linked)
        moved = labels != np.arange(len(labels))
        return pd.DataFrame({"a": nodes[moved], "b": nodes[labels[moved]]})

    return stored(dealt.groupBy("family", "i", "j").applyInPandas(product, "a long, b long"), "links")


def linked_sets(sets: list[np.ndarray], limit: Fraction) -> np.ndarray:
    """Boolean matrix: which of the sorted distinct hash sets have a Jaccard similarity of at least ``limit``."""
    sizes = np.array([len(s) for s in sets], np.int64)
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)[np.argsort(column, kind="stable")]
    ends = np.cumsum(count)
    for held in range(2, RARE + 1):  # n-grams of few sets add to a few pairs each
        some = rows[ends[count == held][:, None] - np.arange(1, held + 1)]
        for i, j in combinations(range(held), 2):
            np.add.at(overlap, (some[:, i], some[:, j]), 1)
    overlap += overlap.T
    frequent = np.flatnonzero(count > RARE)
    for at in range(0, len(frequent), COLUMNS):
        part = np.zeros((len(sets), COLUMNS), np.float32)
        for k, c in enumerate(frequent[at : at + COLUMNS]):
            part[rows[ends[c] - count[c] : ends[c]], k] = 1
        overlap += part @ part.T
    # overlap / (a + b - overlap) >= limit, in whole numbers
    linked = overlap.astype(np.int64) * (limit.numerator + limit.denominator) >= limit.numerator * np.add.outer(sizes, sizes)
    np.fill_diagonal(linked, True)
    return linked
