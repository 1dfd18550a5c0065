"""Token pieces, packing and its lower bound, and packed sequences read back."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import tickframe.llm.repacking as repacking
from tickframe.llm.best_fit import best_fit_decreasing, least_bins
from tickframe.llm.repacking import pack_pieces, token_pieces
from tickframe.llm.sequences import packed_sequences
from tickframe.llm.token_ids import cut, read_vocabulary

TEXTS = [None, "", " ", "a", "Hello  world's\n\n end \t", "a  <|endoftext|> b<|endoftext|>", "<|endoftext |>", "Übergröße été ²³ ½   \x85x\x1cy", "word " * 9000, "x" * 30_000, "日本語 текст 🙂", "a", "a"]


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, piece string, `number` int")


def test_pieces_hold_the_tokenizers_ids(docs):
    found = {}
    for r in token_pieces(docs.where("doc_id is not null").distinct(), read_vocabulary()).collect():
        found.setdefault(r.doc_id, {})[r.piece] = r
    for i, text in enumerate(TEXTS):
        if i != 3:
            ids, pieces = np.array([*ids_of(text), 0], "<u4"), found[i]
            assert [pieces[k].start for k in range(len(pieces))] == [a for a, _ in cut(len(ids), 2048)]
            assert all(zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32 for p in pieces.values())
            assert all(p.length == 2048 for k, p in pieces.items() if k) and sum(p.length for p in pieces.values()) == len(ids)


def test_cut():
    assert cut(1, 4) == [(0, 1)] and cut(4, 4) == [(0, 4)] and cut(5, 4) == [(0, 1), (1, 5)] and cut(8, 4) == [(0, 4), (4, 8)]


def fewest_bins(lengths, capacity):
    """The least number of bins, by trying all ways."""
    best = len(lengths)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + rest[0] <= capacity:
                place(rest[1:], bins[:k] + [bins[k] + rest[0]] + bins[k + 1 :])
        place(rest[1:], bins + [rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_lower_bound_and_best_fit():
    rng = random.Random(4)
    for _ in range(150):
        capacity = rng.choice([7, 10, 16])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 9))])
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fewest = fewest_bins(lengths.tolist(), capacity)
        assert least_bins(lengths, capacity) <= fewest <= bins.max() + 1 <= 1.5 * fewest + 1
        check_places(zip(bins, offsets, lengths), capacity)
    assert least_bins(np.array([6, 6, 6]), 10) == 3


def check_places(places, capacity):
    for _, part in itertools.groupby(sorted(places), key=lambda x: x[0]):
        end = 0
        for _, offset, length in part:
            assert offset == end
            end += length
        assert end <= capacity


def test_packing_is_gapless_and_exchanges_save_sequences(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i // 2, i % 2, rng.choice([300, 700, 900, 1100, 1500, 2048]), 5) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, `row` int")

    def sequences():
        got = pack_pieces(pieces).collect()
        assert sorted((r.doc_id, r.piece, r.length, r.row) for r in got) == sorted(rows)
        check_places([(r.sequence_id, r.offset, r.length) for r in got], 2048)
        return len({r.sequence_id for r in got})

    together = sequences()
    monkeypatch.setattr(repacking, "GROUP_PIECES", 100)
    exchanged = sequences()
    monkeypatch.setattr(repacking, "EXCHANGES", 0)
    assert together <= exchanged <= sequences()
    assert pack_pieces(pieces.limit(0)).collect() == []


def test_sequences_give_back_every_document(docs):
    parts = {}
    for r in packed_sequences(docs, read_vocabulary()).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 2048
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert (positions[a:b] == np.arange(b - a)).all()
            parts.setdefault(doc, []).append((start, ids[a:b].tolist()))
        assert (ids[r.cu_seqlens[-1] :] == 50256).all() and (positions[r.cu_seqlens[-1] :] == 0).all()
    for i, text in enumerate(TEXTS):
        expected = [*ids_of(text), 50256] * (2 if i == 1 else 1)  # document 1 comes twice
        assert [x for _, part in sorted(parts[i if i != 3 else None]) for x in part] == expected
    assert packed_sequences(docs.limit(0), read_vocabulary()).collect() == []
