"""Packed training sequences as binary token-id matrices."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickframe.llm.best_fit import best_fit_decreasing
from tickframe.llm.shingles import mix
from tickframe.llm.token_ids import cut, document_encoder
from tickframe.session import ship_package

# Text that one task packs; its ids take about as much memory.
GROUP_BYTES = 16_000_000
SEQUENCE = pa.schema(
    {
        "sequence_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
        "cu_seqlens": pa.list_(pa.int32()),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
    }
)


def packed_sequences(
    docs: DataFrame,
    vocabulary: bytes,
    capacity: int = 2048,
    end_id: int = 50256,
    dtype: str = "<u2",
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """All documents as rows of an id matrix of width ``capacity``.

    A document is its text's token ids and ``end_id``; a null text is empty.
    The string of the special token gets that token's id also inside a text.
    Longer documents than ``capacity`` are cut and lose nothing: a segment
    of document ``doc_ids[k]`` begins at its id ``starts[k]``, lies at
    ``cu_seqlens[k]:cu_seqlens[k + 1]`` of the row, and its positions begin
    at 0. What a row has left is filled with ``end_id`` at position 0.
    ``input_ids`` and ``position_ids`` hold ``capacity`` numbers of
    ``dtype`` each (``numpy.frombuffer`` reads them). Ids that ``dtype``
    can't hold raise an error. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    groups = ceil((docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / GROUP_BYTES)
    largest = np.iinfo(dtype).max

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = document_encoder(vocabulary, end_id)
        for batch in batches:
            rows = []
            for row, body in enumerate(batch["text"].to_pylist()):
                ids = to_ids(body)
                if ids.max() > largest or capacity > largest:
                    raise ValueError(f"{dtype} can't hold id {ids.max()} or position {capacity}")
                rows += [(row, a, ids[a:b].astype(dtype).tobytes()) for a, b in cut(len(ids), capacity)]
            row, start, ids = zip(*rows) if rows else ((), (), ())
            keys = batch["doc_id"].take(pa.array(row, pa.int64()))
            # dealt by what a piece is, not where it was read, so that a task that runs again deals alike
            group = mix(keys.fill_null(-1).to_numpy().view(np.uint64)) + np.array(start, np.uint64)
            group = mix(group ^ np.array([zlib.crc32(part) << 32 for part in ids], np.uint64)) % np.uint64(groups)
            found = [keys, pa.array(start, pa.int64()), pa.array(ids, pa.binary()), pa.array(group.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "start", "ids", "group"])

    def pack(group: pa.Table) -> pa.Table:
        width = np.dtype(dtype).itemsize
        ids, keys, starts = (group[c].to_pylist() for c in ("ids", "doc_id", "start"))
        lengths = np.array([len(x) // width for x in ids])
        bins, offsets = best_fit_decreasing(lengths, capacity)
        order = np.lexsort((offsets, bins))
        filler, rows = np.array([end_id], dtype).tobytes(), []
        for part in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1):
            ends = np.cumsum(lengths[part])
            rest = int(capacity - ends[-1])
            positions = np.concatenate([*map(np.arange, lengths[part]), np.zeros(rest, int)]).astype(dtype)
            rows.append(
                {
                    "sequence_id": group["group"][0].as_py() << 32 | int(bins[part[0]]),
                    "doc_ids": [keys[i] for i in part],
                    "starts": [starts[i] for i in part],
                    "cu_seqlens": [0, *ends.tolist()],
                    "input_ids": b"".join(ids[i] for i in part) + filler * rest,
                    "position_ids": positions.tobytes(),
                }
            )
        return pa.Table.from_pylist(rows, SEQUENCE)

    pieces = docs.mapInArrow(encode, "doc_id long, start long, ids binary, group long")
    return pieces.groupBy("group").applyInArrow(pack, from_arrow_schema(SEQUENCE))
