"""The conversation trie against a plain recursive one."""

import hashlib
import os
import zlib
from collections import defaultdict

import pytest

from tickframe.llm import prefix_trie
from tickframe.llm.jobs import conversation_nodes
from tickframe.llm.prefix_trie import branched, conversation_trie, ordered_turns

SCHEMA = "conv_id long, turn int, role string, text string, note string"


def plain_trie(rows):
    """Nodes by (smallest conversation, depth)."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in own.items()}
    members = defaultdict(list)
    whole = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 9
        whole[conv] = tuple(own.get(conv - conv % 5, [])[:h] + turns[h:])
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * size + sum(saved[child] for child in children[node])
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(conv) for conv in sorted(convs) if whole[conv] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return found


def rows_of(df):
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("range_turns", [20, 1_000_000])
def test_the_tables_match_a_plain_trie(spark, data_root, monkeypatch, dataset, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    base = os.path.join(data_root, dataset)
    rows = spark.read.parquet(f"{base}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert rows_of(conversation_nodes(spark, base)) == plain_trie(rows)


@pytest.mark.parametrize("range_turns", [7, 1_000_000])
def test_long_equal_and_odd_conversations(spark, monkeypatch, range_turns):
    """Made-up chats: many equal ones, some that differ only far down, one without own turns left, and nulls."""
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "LIST_IDS", 3)
    chats = {conv: ["hi", "hello"] for conv in range(0, 60)}
    chats |= {conv: ["hi"] + ["é" * (i % 3) for i in range(70 + conv % 2)] + [str(conv % 3)] for conv in range(60, 75)}
    chats |= {101: ["short"], 102: [None], 103: ["x", "x", "x"]}
    rows = [(conv, turn, "user", text, "n") for conv, texts in chats.items() for turn, text in enumerate(texts)]
    rows += [(None, 1, "user", "nobody", "n"), (103, None, None, "first", None), (103, None, None, "first", None)]
    found = conversation_trie(branched(ordered_turns(spark.createDataFrame(rows, SCHEMA))))
    assert rows_of(found) == plain_trie([row[:4] for row in rows])


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(branched(ordered_turns(spark.createDataFrame([], SCHEMA)))).count() == 0
