"""Packing a corpus into as few training sequences as can be shown to be needed."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.best_fit import best_fit_decreasing, least_bins
from tickframe.llm.storage import stored
from tickframe.llm.token_ids import cut, document_encoder
from tickframe.session import ship_package

# Pieces that one task packs, and how often partitions exchange theirs.
GROUP_PIECES, EXCHANGES = 50_000, 4


def token_pieces(
    docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's token ids and ``end_id``. Only documents longer
    than ``capacity`` are cut. ``ids_crc32`` is the checksum of the piece's
    ids as little-endian unsigned 32-bit integers. A null text is empty, so
    that every row has a piece; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = document_encoder(vocabulary, end_id)
        for batch in batches:
            rows = []
            for row, body in enumerate(batch["text"].to_pylist()):
                ids = encode(body).astype("<u4", copy=False)
                rows += [(row, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(cut(len(ids), capacity))]
            row, piece, *others = np.array(rows, np.int64).reshape(-1, 5).T
            found = [batch["doc_id"].take(pa.array(row)), piece.astype(np.int32), *others]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of their place.

    Pieces are dealt into groups, and each is packed best-fit decreasing. A
    group whose number of sequences equals its lower bound is settled. The
    others put the pieces of all their unfilled sequences together, deal them
    anew and pack them again, as long as that saves sequences. ``pieces``
    needs a ``length`` from 1 to ``capacity``; its own ``sequence_id`` and
    ``offset`` are replaced.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"))
    rows = stored(rows.withColumn("number", F.monotonically_increasing_id()), "pieces")

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part.length.to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = np.bincount(bins, lengths)[bins]
        gap = bins.max() + 1 - least_bins(lengths, capacity)
        return part.assign(bin=bins, offset=offsets, open=(used < capacity) & (gap > 0))

    def packed(waiting: DataFrame, exchange: int, groups: int) -> DataFrame:
        dealt = waiting.withColumn("group", F.pmod(F.xxhash64("number", F.lit(exchange)), F.lit(groups)))
        schema = "number long, length long, group long, bin long, offset long, open boolean"
        # a sequence's number is made of its exchange, group and bin
        sequence = F.lit(exchange << 56) + F.shiftleft("group", 20) + F.col("bin")
        return stored(dealt.groupBy("group").applyInPandas(pack, schema).withColumn("sequence_id", sequence), "packed")

    groups = ceil(rows.count() / GROUP_PIECES) or 1
    latest = packed(rows.select("number", "length"), 0, groups)
    places = latest.where("not open")
    for exchange in range(1, EXCHANGES + 1):
        waiting = latest.where("open")
        sequences = waiting.where("offset = 0").count()
        if groups == 1 or not sequences:
            break
        groups = ceil(waiting.count() / GROUP_PIECES)
        again = packed(waiting.select("number", "length"), exchange, groups)
        if again.where("offset = 0").count() >= sequences:
            break
        places, latest = places.union(again.where("not open")), again
    places = places.union(latest.where("open")).select("number", "sequence_id", "offset")
    return rows.drop("length").join(places, "number").select("row.*", "sequence_id", "offset")
