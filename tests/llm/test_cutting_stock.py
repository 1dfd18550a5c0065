"""Patterned packing: the plan is the best there is, and every token has exactly one place."""

import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickframe.llm import cutting_stock
from tickframe.llm.cutting_stock import fill_sequences, pack_by_patterns, plan_patterns
from tickframe.llm.jobs import patterned_sequences
from tickframe.llm.token_ids import read_vocabulary


def check_places(rows, capacity):
    """``rows``: sequence, offset, length. Gapless, and as long as ``capacity`` or a power of two."""
    for _, parts in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        end = 0
        for _, offset, length in parts:
            assert offset == end and length > 0
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=120), st.sampled_from([200, 256, 300]))
def test_every_token_has_one_place(lengths, capacity):
    row, start, length, sequence, offset = fill_sequences(np.array(lengths), capacity)
    check_places(zip(sequence.tolist(), offset.tolist(), length.tolist()), capacity)
    covered = [[] for _ in lengths]
    for r, s, n in zip(row, start, length):
        covered[r] += range(s, s + n)
    assert [sorted(found) for found in covered] == [list(range(n)) for n in lengths]


def test_the_plan_uses_all_that_patterns_can():
    """Sizes whose patterns are known: 3 + 7, 5 + 5, and 4 + 3 + 3."""
    plan = plan_patterns(np.array([3, 4, 5, 7]), np.array([100, 20, 60, 60]), 10)
    used = sum(times * pattern for pattern, times in plan)
    assert all(pattern @ [3, 4, 5, 7] == 10 for pattern, _ in plan)
    assert (used <= [100, 20, 60, 60]).all() and (used >= [98, 18, 58, 58]).all()


def test_planned_documents_are_seldom_cut():
    lengths = np.clip(np.random.default_rng(0).lognormal(5.5, 1, 20_000).astype(int), 1, 2047)
    row, *_ = fill_sequences(lengths, 2048)
    assert (np.bincount(row) > 1).mean() < 0.1


def token_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def check_packed(found, texts):
    rows = found.collect()
    check_places([(r.sequence_id, r.offset, r.length) for r in rows], 2048)
    parts = {}
    for r in rows:
        parts.setdefault(r.doc_id, []).append(r)
    assert parts.keys() == texts.keys()
    for doc, text in texts.items():
        ids, end = token_ids(text), 0
        for r in sorted(parts[doc], key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[end : end + r.length])
            end += r.length
        assert end == len(ids)


def test_the_tables_are_packed_whole(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    texts = dict(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect())
    check_packed(patterned_sequences(spark, base), texts)


@pytest.mark.parametrize("group", [4, 50_000])
def test_odd_documents(spark, monkeypatch, group):
    monkeypatch.setattr(cutting_stock, "GROUP_PIECES", group)
    texts = dict(enumerate([None, "", "a", "a <|endoftext|> b", "word " * 9000, "x" * 30_000, "日本語 🙂", *["same text"] * 9, "w " * 2046, "w " * 2047]))
    rows = [(doc, text, 1, None) for doc, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int, length string")
    check_packed(pack_by_patterns(docs, read_vocabulary()), texts)


def test_repeated_rows_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in pack_by_patterns(docs, read_vocabulary()).where("start = 0").collect()) == [0, 1, 1]
    assert pack_by_patterns(docs.limit(0), read_vocabulary()).count() == 0
