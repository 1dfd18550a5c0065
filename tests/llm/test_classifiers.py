"""Held-out accuracy of the quality and language models, and their odd inputs."""

import random

import numpy as np
import pytest

from tickframe.llm.jobs import text_language, text_quality
from tickframe.llm.language import ORDER, fit_languages, gram_hashes, identified_language, log_probabilities, symbols, train
from tickframe.llm.quality import fit_quality, quality_score

ODD = [None, "", " \n", "123 !?", "x", "é", "日本語", "a" * 300_000, "\U0001f642"]


def test_quality_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = text_quality(spark, base).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    right = {k: np.mean([r.predicted == k for r in rows if r.quality == k]) for k in (0, 1)}
    assert right[0] > 0.93 and right[1] > 0.98


def test_language_of_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = text_language(spark, base).where("held_out").join(truth, "doc_id").select("lang", "lang_pred", "rejected").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert np.mean([r.rejected for r in rows]) < 0.005


def test_odd_texts_and_unlabelled_tables(spark):
    rng = random.Random(1)
    # Made up for the test: two languages of different syllables, and junk marked as bad.
    rows = [(i, " ".join(rng.choice(["ba", "du", "ka"] if i % 2 else ["sch", "ung", "ei"]) for _ in range(40)), "xy"[i % 2], i % 2) for i in range(60)]
    schema = "doc_id long, text string, lang string, quality int"
    known = spark.createDataFrame(rows, schema)
    odd = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([*ODD, "ba du ka ba du", "schungei sch"])], schema)
    model = fit_languages(known)
    found = {r.doc_id: r.l for r in odd.select("doc_id", identified_language(odd, model).alias("l")).collect()}
    assert [found[i].lang for i in (0, 1, 2, 3, 8)] == ["und"] * 5 and found[9].lang == "y" and found[10].lang == "x"
    assert all(r.lang in ("x", "y") for i, r in found.items() if i not in (0, 1, 2, 3, 8)) and found[6].rejected
    assert all(0 <= r.score <= 1 for r in found.values())
    for some in (known, known.limit(0), odd):
        scores = [r[0] for r in odd.select(quality_score(odd, fit_quality(some, some))).collect()]
        assert len(scores) == len(ODD) + 2 and all(0 <= s <= 1 for s in scores)
    assert fit_languages(odd).languages == []
    assert {r.l.lang for r in odd.select(identified_language(odd, fit_languages(odd)).alias("l")).collect()} == {"und"}


def test_probabilities_sum_to_one():
    levels = train({"a": ["abba cab", "bad cab"], "b": ["dada bab"]})
    for context in ("", "ab", " ca", "zz", "dab"):
        points = [np.array([*map(lambda c: 0 if c == " " else ord(c), context), x], np.uint64) for x in [0, *map(ord, "abcdz")]]
        last = [[h[-1:] for h in gram_hashes(p)] for p in points]
        before = [[h[-2:-1] if len(h) > 1 else np.zeros(1, np.uint64) for h in gram_hashes(p)] for p in points]
        total = sum(np.exp(log_probabilities(levels, h, c)[0]) for h, c in zip(last, before))
        assert total == pytest.approx([1, 1], abs=1e-5)
    assert symbols("Ab, c1é").tolist() == [0, 97, 98, 0, 99, 0, 233, 0] and len(gram_hashes(symbols("a"))) == ORDER + 1
