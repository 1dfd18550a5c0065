"""Packing documents into full training sequences by planning patterns of lengths, as in cutting stock.

Documents are dealt into groups. For each group a linear program over its
histogram of lengths says how often to use which pattern, a choice of lengths
that fills a sequence; patterns are generated as its prices ask for them. The
patterns then get the documents whose lengths fit best, and what the plan
leaves over is cut where a sequence is full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.llm.token_ids import cut, document_encoder
from tickframe.session import ship_package

# Documents of a group, and steps of length that a sequence has in the histogram.
GROUP_PIECES, STEPS = 50_000, 128
# How far the last two lengths of a sequence may be from their planned ones.
PAIR_SEARCH = 100
PLACES = "number long, part_start long, part_length long, bin long, offset long"


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, total: int) -> np.ndarray | None:
    """How often to take each size so that they add up to ``total`` at the highest price; None if they can't."""
    value, chosen = np.full(total + 1, -np.inf), np.zeros(total + 1, np.int64)
    value[0] = 0
    for filled in range(1, total + 1):
        fits = sizes <= filled
        if fits.any():
            offers = value[filled - sizes[fits]] + prices[fits]
            chosen[filled] = np.argmax(offers)
            value[filled] = offers[chosen[filled]]
    if not np.isfinite(value[total]):
        return None
    pattern, left = np.zeros(len(sizes)), total
    while left:  # sizes ascend, so that those that fit come first
        pattern[chosen[left]] += 1
        left -= sizes[chosen[left]]
    return pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, total: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of ``sizes``, which ascend, that add up to ``total``, and how often to use each.

    The linear program leaves as little of the demand unused as it can, by size.
    Its solution is rounded down, so that no size is used more often than ``demand``.
    """
    columns, costs = list(np.eye(len(sizes))), sizes.astype(float)  # at first all is left over
    inverse, used = np.eye(len(sizes)), demand + np.linspace(0.001, 0.002, len(sizes))  # uneven, so that no step is empty
    while len(sizes):
        prices = costs @ inverse
        column, cost = _best_pattern(sizes, prices, total), 0.0
        if column is None or column @ prices < 1e-6:
            dearest = int(np.argmax(prices - sizes))
            if prices[dearest] - sizes[dearest] < 1e-6:
                break
            column, cost = np.eye(len(sizes))[dearest], float(sizes[dearest])
        change = inverse @ column
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = np.where(change > 1e-9, used / change, np.inf)
        row = int(np.argmin(steps))
        used = used - steps[row] * change
        used[row] = steps[row]
        inverse[row] /= change[row]
        change[row] = 0
        inverse -= np.outer(change, inverse[row])
        columns[row], costs[row] = column, cost
    # patterns cost nothing, and what is left over costs its size
    plan = [(column.astype(np.int64), int(times)) for column, cost, times in zip(columns, costs, used) if not cost and times >= 1]
    while plan and (sum(times * column for column, times in plan) > demand).any():  # the unevenness may have added one
        plan = [(column, times - 1) for column, times in plan if times > 1]
    return plan


class Stock:
    """Pieces by length, with a bit for every length that is there."""

    def __init__(self, lengths: np.ndarray):
        self.pieces: list[list[tuple[int, int]]] = [[] for _ in range(int(lengths.max(initial=0)) + 1)]
        self.there = 0
        for row in np.argsort(-lengths, kind="stable").tolist():
            self.put(int(lengths[row]), row, 0)

    def put(self, length: int, row: int, start: int) -> None:
        self.pieces[length].append((row, start))
        self.there |= 1 << length

    def take(self, length: int) -> tuple[int, int]:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.there ^= 1 << length
        return piece

    def pair(self, near: int, total: int) -> int:
        """A length as near to ``near`` as can be whose complement to ``total`` is there too, or 0."""
        for away in range(PAIR_SEARCH):
            for length in (near - away, near + away):
                other = total - length
                if 0 < other and 0 < length < len(self.pieces) and self.there >> length & 1 and other < len(self.pieces):
                    if self.there >> other & 1 and (length != other or len(self.pieces[length]) > 1):
                        return length
        return 0

    def upto(self, length: int) -> int:
        """The greatest length there is up to ``length``, or 0."""
        return max((self.there & ((2 << length) - 1)).bit_length() - 1, 0)

    def over(self, length: int) -> int:
        """The least length there is above ``length``, or 0."""
        above = self.there >> (length + 1)
        return length + (above & -above).bit_length() if above else 0


def fill_sequences(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Columns row, start, length, sequence and offset of parts that fill sequences without any padding.

    ``lengths`` run from 1 to ``capacity``. All sequences are full, but for a few
    at the end whose lengths are powers of two.
    """
    stock, places = Stock(lengths), []
    step = capacity / min(STEPS, capacity)
    rounded = np.rint(lengths / step).astype(np.int64)
    sizes, demand = np.unique(rounded[rounded > 0], return_counts=True)
    sequence, used = 0, 0

    def place(length: int, most: int) -> int:
        """Put a piece of this length, or its first ``most`` tokens, into the sequence."""
        row, start = stock.take(length)
        part = min(length, most)
        places.append((row, start, part, sequence, used))
        if part < length:
            stock.put(length - part, row, start + part)
        return part

    def top_up() -> None:
        nonlocal used
        while used < capacity and stock.there:
            free = capacity - used
            used += place(stock.upto(free) or stock.over(free), free)

    for pattern, times in plan_patterns(sizes, demand, round(capacity / step)):
        wanted = np.repeat(sizes, pattern)[::-1].tolist()
        for _ in range(times):
            rest = sum(wanted)
            for left, size in zip(range(len(wanted), 0, -1), wanted):
                # the length that lets those after it keep theirs; the last one is to fill the sequence
                rest -= size
                free = capacity - used
                target = min(max(round(free - rest * step), 1), free)
                if left == 2 and (length := stock.pair(target, free)):
                    used += place(length, free)
                    used += place(capacity - used, free)
                    break
                lower, upper = stock.upto(target), stock.over(target)
                nearest = upper if rest and upper and upper <= free and (not lower or upper - target < target - lower) else lower
                if nearest:
                    used += place(nearest, free)
            top_up()
            if used == capacity:
                sequence, used = sequence + 1, 0
    while stock.there:
        top_up()
        if used == capacity:
            sequence, used = sequence + 1, 0
    return np.array(_in_powers_of_two(places, sequence, used), np.int64).reshape(-1, 5).T


def _in_powers_of_two(places: list[tuple], last: int, used: int) -> list[tuple]:
    """Cut the last sequence, of which ``used`` tokens are filled, into sequences as long as powers of two."""
    ends = np.cumsum([1 << bit for bit in reversed(range(used.bit_length())) if used >> bit & 1]).tolist()
    done = [part for part in places if part[3] < last]
    for row, start, length, _, offset in places[len(done):]:
        for number, end in enumerate(ends):
            begin = ends[number - 1] if number else 0
            low, high = max(offset, begin), min(offset + length, end)
            if low < high:
                done.append((row, start + low - offset, high - low, last + number, low - begin))
    return done


def tokenized(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of each document: ``doc_id, start, length, doc_tokens, ids_crc32`` and, of shorter ones, ``ids``.

    A document is its text's token ids and ``end_id``; a null text is empty. Only
    its first piece may be shorter than ``capacity``. ``ids`` holds unsigned
    32-bit integers, the lowest byte first.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = document_encoder(vocabulary, end_id)
        for batch in batches:
            rows, kept = [], []
            for row, body in enumerate(batch["text"].to_pylist()):
                ids = encode(body).astype("<u4", copy=False)
                for start, end in cut(len(ids), capacity):
                    rows.append((row, start, end - start, len(ids), zlib.crc32(ids[start:end])))
                    kept.append(ids[start:end].tobytes() if end - start < capacity else None)
            row, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch["doc_id"].take(pa.array(row)), *map(pa.array, numbers), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(pieces, "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary")


def pack_by_patterns(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Parts of all documents and their places in sequences of ``capacity`` tokens, without padding.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``;
    ``start`` counts the document's ids before the part. Sequences are full, but
    for some at the end of each group that are as long as a power of two.
    Documents up to ``capacity`` stay whole unless a sequence can't be filled
    otherwise. Rows that repeat a document are packed each time; columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)
    pieces = stored(tokenized(docs, vocabulary, capacity, end_id).withColumn("number", F.monotonically_increasing_id()), "token-pieces")
    short = pieces.where(F.col("length") < capacity).select("number", "length")
    groups = ceil(short.count() / GROUP_PIECES) or 1

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("number")  # the same places if the task runs again
        row, *columns = fill_sequences(part.length.to_numpy(), capacity)
        sequence = columns[2] + (int(part.group.iat[0]) << 32)
        values = [part.number.to_numpy()[row], *columns[:2], sequence, columns[3]]
        return pd.DataFrame(dict(zip(["number", "part_start", "part_length", "bin", "offset"], values)))

    dealt = short.withColumn("group", F.pmod(F.xxhash64("number"), F.lit(groups)))
    places = stored(dealt.groupBy("group").applyInPandas(pack, PLACES), "places")
    joined = pieces.join(places, "number")
    is_whole = F.col("part_length") == F.col("length")
    some_ids = F.substr("ids", (F.col("part_start") * 4 + 1).cast("int"), (F.col("part_length") * 4).cast("int"))
    start = (F.col("start") + F.col("part_start")).alias("start")
    kinds = [(joined.where(is_whole), F.col("ids_crc32")), (joined.where(~is_whole), F.crc32(some_ids).alias("ids_crc32"))]
    whole, parts = (rows.select("doc_id", start, F.col("part_length").alias("length"), crc, "doc_tokens", F.col("bin").alias("sequence_id"), "offset") for rows, crc in kinds)
    full = pieces.where(F.col("length") == capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (-F.col("number") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(whole).unionByName(parts)
