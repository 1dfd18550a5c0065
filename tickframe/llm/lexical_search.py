"""Ranked search of a query set over all documents, by Block-Max MaxScore.

Documents keep their counts of the queries' terms. A task reads them in
shards and holds each shard as posting lists in compressed blocks. A query
adds up the lists of its most telling terms only, as long as the others could
still lift a document into the best ones. For documents found so, the blocks'
highest scores tell which blocks of the other lists are worth opening. The
best documents so far set the bar for the next shard, and Spark merges the
tasks' best ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.session import ship_package

# Queries that are searched at once, documents of a shard (their places fit 16 bits) and postings of a block.
QUERY_BLOCK, SHARD_DOCS, BLOCK = 5_000, 65_536, 128
# A term's share of a document's length in its score, in percent.
LENGTH_SHARE = 75
# Bytes of terms: letters and digits, A-Z as a-z, and all of other scripts; all else parts them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = 2**63 - 1  # a document without an id comes last among equals


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, in order: the longest runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which of the numbered terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, terms, times = [], [0], [], []
            for text in batch["text"].to_pylist():
                words = terms_of(text)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                lengths.append(len(words))
                terms.extend(found.keys())
                times.extend(found.values())
                sizes.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Shard:
    """Posting lists of up to ``SHARD_DOCS`` documents, in blocks of places and scores before weighting."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, scores: np.ndarray, docs: int):
        order = np.lexsort((places, terms))
        terms, places, scores = terms[order], places[order], scores[order]
        starts = np.nonzero(np.diff(terms, prepend=-1))[0]
        sizes = np.diff(starts, append=len(terms))
        blocks = -(-sizes // BLOCK)
        self.first_block = dict(zip(terms[starts].tolist(), zip((np.cumsum(blocks) - blocks).tolist(), np.cumsum(blocks).tolist())))
        # a posting's block and place in it
        at = np.arange(len(terms)) - np.repeat(starts, sizes)
        block = np.repeat(np.cumsum(blocks) - blocks, sizes) + at // BLOCK
        opens = at % BLOCK == 0
        self.first, count = places[opens], int(blocks.sum())
        self.gaps = np.zeros((count, BLOCK), np.uint16)
        self.gaps[block, at % BLOCK] = np.where(opens, 0, np.diff(places, prepend=0))
        self.scores = np.zeros((count, BLOCK), np.int32)
        self.scores[block, at % BLOCK] = scores
        self.last = self.first + self.gaps.sum(axis=1, dtype=np.int64)
        self.highest = self.scores.max(axis=1, initial=0).astype(np.int64)
        self.total = np.zeros(docs, np.int64)

    def add(self, blocks: np.ndarray | slice, weight: int) -> np.ndarray:
        """Open blocks of one list and add their scores to the total; the places they hold."""
        places = self.first[blocks, None] + np.cumsum(self.gaps[blocks], axis=1, dtype=np.int64)
        scores = self.scores[blocks]
        held = scores > 0  # a block's unused rest scores nothing
        places = places[held]
        self.total[places] += scores[held] * np.int64(weight)
        return places

    def search(self, query: dict[int, int], most: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and totals that hold every document among the ``most`` best ones that reaches ``bar``, which is above 0."""
        lists = [(weight * int(self.highest[slice(*self.first_block[term])].max()), weight, *self.first_block[term])
                 for term, weight in query.items() if term in self.first_block]
        lists = sorted((found for found in lists if found[0]), reverse=True)
        rest = np.cumsum([0] + [found[0] for found in reversed(lists)])[::-1].tolist()  # what the lists from here on can add
        self.total[:] = 0
        opened = 0
        while opened < len(lists) and rest[opened] >= bar:
            _, weight, start, end = lists[opened]
            places = self.add(slice(start, end), weight)
            opened += 1
            if len(places) >= most:  # totals only grow
                bar = max(bar, int(np.partition(self.total[places], -most)[-most]))
        found = np.nonzero(self.total)[0]
        others = lists[opened:]
        found = found[self.total[found] + rest[opened] >= bar]
        if others and len(found):
            blocks, bounds = zip(*[self._bounds(found, *other[1:]) for other in others])
            blocks, bounds = np.array(blocks), np.array(bounds)
            for at, (_, weight, _, _) in enumerate(others):
                able = self.total[found] + bounds[at:].sum(axis=0) >= bar
                found, blocks, bounds = found[able], blocks[:, able], bounds[:, able]
                wanted = np.unique(blocks[at][bounds[at] > 0])
                if len(wanted):
                    self.add(wanted, weight)
        found = found[self.total[found] >= bar]
        return found, self.total[found]

    def _bounds(self, places: np.ndarray, weight: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place, the block of a list that may hold it, and the most that it can add; 0 outside all blocks."""
        block = np.minimum(start + np.searchsorted(self.last[start:end], places), end - 1)
        inside = (self.first[block] <= places) & (places <= self.last[block])
        return block, np.where(inside, self.highest[block] * weight, 0)


def _best(counts: DataFrame, queries: list[dict[int, int]], docs: int, terms: int, most: int) -> DataFrame:
    """Each task's best documents of every query: ``query, doc_id, score``."""

    def score(n: np.ndarray, times: np.ndarray, owner: np.ndarray) -> np.ndarray:
        lengths, which = np.unique(n, return_inverse=True)
        # in Python's whole numbers, as the product may need more than 64 bits
        norms = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * int(length) * docs // terms for length in lengths], np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * norms[which][owner])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries:
            return
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for table in _shards(batches):
            ids, n = (table[name].to_numpy() for name in ("doc_id", "n"))
            held, times = (table[name].combine_chunks() for name in ("terms", "times"))
            owner = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
            if not len(owner):
                continue
            times = times.flatten().to_numpy().astype(np.int64)
            shard = Shard(held.flatten().to_numpy().astype(np.int64), owner, score(n, times, owner), len(ids))
            for number, query in enumerate(queries):
                old_ids, old_scores = best[number]
                bar = int(old_scores[-1]) if len(old_scores) == most else 1
                places, scores = shard.search(query, most, bar)
                if len(places):
                    found, scores = np.concatenate([old_ids, ids[places]]), np.concatenate([old_scores, scores])
                    order = np.lexsort((found, -scores))[:most]
                    best[number] = found[order], scores[order]
        rows = [np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])]
        rows += [np.concatenate([found[part] for found in best]) for part in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["query", "doc_id", "score"])

    return counts.mapInArrow(search, "query long, doc_id long, score long")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_DOCS):
            part = batch.slice(start, SHARD_DOCS)
            if size + part.num_rows > SHARD_DOCS:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
            waiting.append(part)
            size += part.num_rows
    if size:
        yield pa.Table.from_batches(waiting)


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents with a score above 0 of each query: ``item_id, rank, doc_id, score``.

    Both tables have a ``text``; ``docs`` has a ``doc_id`` and ``queries`` an
    ``item_id``. Equal scores rank by ``doc_id``, documents without one last. A null
    text has no term. Each row of ``queries`` is ranked on its own, also if
    its id is null or repeated. Other columns are ignored.

    Terms score more the fewer documents hold them, the more often the document
    does, and the shorter it is. Long query sets are searched block by block.
    """
    ship_package(docs.sparkSession)
    queries = stored(queries.select("item_id", F.col("text").cast("binary").alias("text")).withColumn("number", F.monotonically_increasing_id()), "queries")
    numbers = [row.number for row in queries.select("number").orderBy("number").collect()]
    blocks = [numbers[at : at + QUERY_BLOCK] for at in range(0, len(numbers), QUERY_BLOCK)] or [[]]
    found = [_rank_block(docs, queries.where(F.col("number").between(block[0], block[-1]) if block else F.lit(False)), most) for block in blocks]
    ranked = found[0]
    for other in found[1:]:
        ranked = ranked.unionByName(other)
    return ranked


def _rank_block(docs: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    items = queries.orderBy("number").collect()
    asked = [Counter(terms_of(item.text)) for item in items]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*asked)))}
    counts = stored(term_counts(docs, numbers), "term-counts")
    totals = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {
        term: math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * holders[number] + 1)))
        for term, number in numbers.items() if number in holders
    }
    weighted = [{numbers[term]: times * weights[term] for term, times in terms.items() if weights.get(term)} for terms in asked]
    best = _best(counts, weighted, totals[0], totals[1] or 1, most)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(number, item.item_id) for number, item in enumerate(items)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(names, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
