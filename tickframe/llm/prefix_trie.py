"""The trie of conversations that begin alike, and what sharing their beginnings saves.

Conversations are put in the order of their turns and dealt into ranges. A task
holds one range as a matrix of turn ids and finds the nodes of every depth from
where neighbouring rows differ. Only beginnings of a range's first or last
conversation can go on in other ranges; these few nodes are put together
afterwards.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.session import ship_package

# Turns of a range, and columns of a matrix; longer conversations go on in the next matrix.
RANGE_TURNS, COLUMNS = 1_000_000, 32
# Ids of a list's part, so that long lists are digested in many small rows.
LIST_IDS = 1000
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
# Nodes that may go on in other ranges have a key; so has the parent of a node, if it is one of those.
PART = f"{NODE}, key string, parent_key string, size long, ends array<string>, first_end long"
JOINED = "key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
JOINED_COLUMNS = [field.split()[0] for field in JOINED.split(", ")]
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
ARROW_PART = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, PART.split(", "))])
ARROW_TURNS = pa.schema({"conv_id": pa.int64(), "turns": pa.list_(pa.struct({name: pa.int64() for name in ("a", "b", "size")}))})


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` by number (none first), then role and text, as structs ``a, b, size``.

    ``a`` and ``b`` are a 128-bit hash of role and text, ``size`` is the text's
    length in UTF-8 bytes. A null role or text is empty. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turn = F.struct("place", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"), F.octet_length("text").cast("long").alias("size"))
    lists = rows.withColumn("place", place).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.size.alias("size"))).alias("turns"))


def branched(turns: DataFrame, family: int = 5, most: int = 8) -> DataFrame:
    """Conversations as branches: each begins like the first one of its family of ids.

    Conversation c takes its first h turns from conversation ``c - c % family``,
    where h is the checksum of c modulo ``most + 1``, and then has its own turns
    after its first h.
    """
    taken = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    first = F.col("conv_id") - F.col("conv_id") % family
    heads = turns.where(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("first"), F.slice("turns", 1, most).alias("head"))
    joined = turns.select("*", taken.cast("int").alias("taken"), first.alias("first")).join(heads, "first", "left")
    head = F.when(F.col("head").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("head", F.lit(1), F.col("taken")))
    own = F.slice("turns", F.col("taken") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return joined.select("conv_id", F.concat(head, own).alias("turns"))


def _turn_ids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 1 that compare as the pairs of ``a`` and ``b`` do."""
    order = np.lexsort((b, a))
    fresh = np.ones(len(a), np.int64)
    fresh[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    ids = np.empty(len(a), np.int64)
    ids[order] = np.cumsum(fresh)
    return ids


def _sorted_rows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, convs: np.ndarray) -> np.ndarray:
    """The order of conversations by turn ids, the shorter first, then by conversation id."""
    order = np.argsort(convs, kind="stable")
    for first in reversed(range(0, int(lengths.max()), COLUMNS)):
        longer = lengths[order] > first
        rows = order[longer]
        rows = rows[np.lexsort(_matrix(ids, starts[rows], lengths[rows], first).T[::-1])]
        order = np.concatenate([order[~longer], rows])
    return order


def _matrix(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """Columns ``first`` on of ragged rows, with 0 after their end."""
    columns = first + np.arange(COLUMNS)
    at = np.minimum(starts[:, None] + columns, len(values) - 1)
    return np.where(columns < lengths[:, None], values[at], 0)


def _nodes_by_depth(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 1, the sorted rows that reach it and where among them its nodes start."""
    rows = np.arange(len(lengths))
    differs = np.ones(len(rows), bool)
    differs[1:] = False  # before the first turn all are alike
    for first in range(0, int(lengths.max(initial=0)), COLUMNS):
        longer = lengths[rows] > first
        # two rows alike so far have no shorter one between them
        gone = np.concatenate([[0], np.cumsum(~longer)])[:-1][longer]
        rows, differs = rows[longer], differs[longer]
        differs[1:] |= np.diff(gone) > 0
        differs[0] = True
        matrix = _matrix(ids, starts[rows], lengths[rows], first)
        changes = np.ones(matrix.shape, bool)
        changes[1:] = matrix[1:] != matrix[:-1]
        changes[:, 0] |= differs
        changes = np.logical_or.accumulate(changes, axis=1)
        for column in range(COLUMNS):
            reach = np.nonzero(lengths[rows] > first + column)[0]
            if not len(reach):
                return
            yield rows[reach], np.nonzero(changes[reach, column])[0]
        differs = changes[:, -1]


def _keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A key for each beginning of a conversation, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.hexdigest()]
    for turn in np.stack([a, b], axis=1):
        digest.update(turn.tobytes())
        keys.append(digest.hexdigest())
    return np.array(keys, object)


def _range_nodes(convs: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """The nodes of one range. Sums of an open node, which has a key, only cover its children without one."""
    starts, ids = np.cumsum(lengths) - lengths, _turn_ids(a, b)
    order = _sorted_rows(ids, starts, lengths, convs)
    convs, starts, lengths = convs[order], starts[order], lengths[order]
    ends = [_keys(a[s : s + n], b[s : s + n]) for s, n in ((starts[0], lengths[0]), (starts[-1], lengths[-1]))]
    levels: list[pd.DataFrame] = []
    everything = [(np.arange(len(convs)), np.zeros(1, np.int64))]
    for depth, (rows, heads) in enumerate(itertools.chain(everything, _nodes_by_depth(ids, starts, lengths))):
        first = rows[heads]
        keys = np.full(len(first), None, object)
        if rows[-1] == len(convs) - 1:
            keys[-1] = ends[1][depth]
        if rows[0] == 0:
            keys[0] = ends[0][depth]
        level = {
            "conv_id": np.minimum.reduceat(convs[rows], heads),
            "depth": depth,
            "n_convs": np.diff(heads, append=len(rows)),
            "ended": np.add.reduceat((lengths[rows] == depth).astype(np.int64), heads),
            "size": sizes[starts[first] + depth - 1] if depth else 0,
            "first": first,
            "key": keys,
        }
        level = pd.DataFrame(level).assign(parent=-1, parent_conv_id=None, parent_key=None, n_children=0, n_leaves=0, saved_tokens=0)
        if depth:
            level["parent"] = parent = np.searchsorted(levels[-1]["first"], first, side="right") - 1
            level["parent_conv_id"], level["parent_key"] = levels[-1].conv_id.to_numpy()[parent], levels[-1].key.to_numpy()[parent]
        levels.append(level)
    for depth in reversed(range(len(levels))):
        _add_up(levels[depth], levels[depth - 1] if depth else None, levels[depth].key.isna().to_numpy())
    nodes = pd.concat(levels, ignore_index=True)
    members = [list(map(str, convs[first : first + ended])) for first, ended in zip(nodes["first"], nodes.ended)]
    nodes["ends_sha256"] = [hashlib.sha256(",".join(found).encode()).hexdigest() for found in members]
    parts = [range(0, len(found), LIST_IDS) if key else () for found, key in zip(members, nodes.key)]
    nodes["ends"] = [[",".join(found[at : at + LIST_IDS]) for at in part] for found, part in zip(members, parts)]
    nodes["first_end"] = convs[nodes["first"]]
    return nodes


def _add_up(nodes: pd.DataFrame, parents: pd.DataFrame | None, whole: np.ndarray) -> None:
    """Complete the ``whole`` nodes of a depth, whose children are complete, and add them to their parents."""
    nodes.loc[whole & (nodes.n_children == 0), "n_leaves"] = 1
    nodes.loc[whole, "saved_tokens"] += (nodes.n_convs - 1) * nodes["size"]
    if parents is not None:
        for name, values in (("n_children", 1), ("n_leaves", nodes.n_leaves[whole]), ("saved_tokens", nodes.saved_tokens[whole])):
            total = parents[name].to_numpy(np.int64, copy=True)
            np.add.at(total, nodes.parent[whole], values)
            parents[name] = total


def _joined_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the nodes with keys, which are all here: at most two conversations of every range."""
    found = list(batches)
    if not found:
        return
    nodes = pd.concat(found, ignore_index=True).sort_values("depth", ignore_index=True)
    levels = [level.reset_index(drop=True) for _, level in nodes.groupby("depth")]
    for parents, level in zip(levels, levels[1:]):
        at = pd.Index(parents.key).get_indexer(level.parent_key)
        level["parent"], level["parent_conv_id"] = at, parents.conv_id.to_numpy()[at]
    for depth in reversed(range(len(levels))):
        _add_up(levels[depth], levels[depth - 1] if depth else None, np.ones(len(levels[depth]), bool))
    for level in levels:
        yield level.assign(parent_conv_id=level.get("parent_conv_id", pd.Series(dtype="float")).astype("Int64"))[JOINED_COLUMNS]


def _list_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each key's parts, which come in order, joined by commas."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, part in zip(batch.key, batch.part):
            if key == current:
                digest.update(b"," + part.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = key, hashlib.sha256(part.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["key", "ends_sha256"])


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, named by its smallest ``conv_id`` and its ``depth``.

    ``turns`` holds each ``conv_id`` once, with its list of turns as of
    :func:`ordered_turns`, which may be empty. ``n_convs`` begin so,
    ``n_children`` beginnings are one turn longer, and ``n_leaves`` of those
    below, or the node itself, go no further. ``saved_tokens`` adds up over the
    node and all below it what need not be repeated: the bytes of the last text,
    once for each conversation but one. ``ends_sha256`` is the digest of the ids
    of those that end here. The root has depth 0 and no parent. Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    ship_package(spark)
    turns = stored(turns.select("conv_id", "turns"), "turns")
    total = turns.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = turns.repartitionByRange(ceil(total / RANGE_TURNS) or 1, "turns", "conv_id")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=ARROW_TURNS)
        if len(rows):
            lists = rows["turns"].combine_chunks()
            flat = lists.flatten()
            columns = [flat.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "size")]
            found = _range_nodes(rows["conv_id"].to_numpy(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64), *columns)
            yield from pa.Table.from_pandas(found[ARROW_PART.names], ARROW_PART, preserve_index=False).to_batches()

    parts = stored(ranges.mapInArrow(nodes, PART), "trie-parts")
    open_parts = parts.where("key is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(name).alias(name) for name in ("depth", "parent_key", "size")]
    joined = open_parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *same)
    joined = stored(joined.repartition(1).mapInPandas(_joined_nodes, JOINED), "open-nodes")
    lists = open_parts.select("key", "first_end", F.posexplode("ends").alias("place", "part"))
    lists = lists.repartition("key").sortWithinPartitions("key", "first_end", "place").select("key", "part")
    digests = lists.mapInPandas(_list_digests, "key string, ends_sha256 string")
    joined_rows = joined.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("joined_parent"))
    inner = parts.where("key is null").join(parents, "parent_key", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("joined_parent", "parent_conv_id"))
    columns = [name.split()[0] for name in NODE.split(", ")]
    return inner.select(columns).unionByName(joined_rows.select(columns))
