"""Ranked search against scoring every document."""

import math
import os
import re
from collections import Counter

import pytest

from tickframe.llm import lexical_search
from tickframe.llm.jobs import ranked_documents
from tickframe.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items, most=10):
    counts = {doc: Counter(TERM.findall((text or "").translate(LOWER))) for doc, text in docs}
    lengths = {doc: sum(found.values()) for doc, found in counts.items()}
    n, total = sum(length > 0 for length in lengths.values()), sum(lengths.values())
    held = Counter(term for found in counts.values() for term in found)
    rows = []
    for item, text in items:
        scores = Counter()
        for term in TERM.findall((text or "").translate(LOWER)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
            for doc, found in counts.items():
                if found[term]:
                    norm = 100 - 75 + 75 * lengths[doc] * n // total
                    scores[doc] += weight * (1000000000 * found[term] // (1000 * found[term] + 8 * norm))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:most]
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("shard_docs", [50, 65_536])
def test_the_tables_match_a_plain_ranking(spark, data_root, monkeypatch, shard_docs):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(lexical_search, "BLOCK", 16)
    base = os.path.join(data_root, "sf0.001")
    docs, items = (list(spark.read.parquet(f"{base}/{name}.parquet").select(key, "text").collect()) for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, ranked_documents(spark, base).collect())) == sorted(plain_ranking(docs, items))


def test_odd_rows_ties_and_many_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 2)
    texts = ["Red fox", "red FOX", None, "", "...", "Ärger im Büro", "ärger", "fox " * 5000 + "end", "x1 2y", "red fox"]
    docs = [(i, text, "clash") for i, text in enumerate(texts)] + [(100 + i, "fox und hase", None) for i in range(30)]
    items = [(1, "fox fox Red"), (2, "Ärger"), (3, None), (4, "nowhere"), (5, "X1! hase"), (5, "2y")]
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking([doc[:2] for doc in docs], items))


def test_a_document_without_an_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "fox"), (7, "fox"), (8, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert [row.doc_id for row in rank_documents(docs, items).orderBy("rank").collect()] == [7, None]
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
