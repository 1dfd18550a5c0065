"""Thinning out a table before an exact join."""

import pytest

from tickframe.llm import storage
from tickframe.llm.ngram_join import shingle_components


@pytest.mark.parametrize("bits", [64, 1 << 24])
def test_thinning_loses_no_key_and_splits_the_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(storage, "BITS", bits)
    ids = [None, *range(-500, 500), 7, 7]
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    keys = spark.createDataFrame([(i,) for i in [None, 7, 7, *range(-500, 500, 50)]], "doc_id long")
    may, never = (storage.thinned(rows, keys, how=how) for how in ("left_semi", "left_anti"))
    assert may.columns == never.columns == rows.columns
    kept, left = ([r.doc_id for r in part.collect()] for part in (may, never))
    wanted = {r.doc_id for r in keys.collect()}
    assert wanted <= set(kept) and not wanted & set(left)
    assert sorted(map(str, kept + left)) == sorted(map(str, ids))
    if bits > 64:
        assert len(kept) == len(wanted) + 2  # the repeated key stays three times


def test_texts_without_a_similar_one_are_not_joined(spark, monkeypatch):
    """Made-up texts: of 300 only two are alike, and only they are needed to compare whole sets."""
    from tickframe.llm import ngram_join

    joined = []

    def spy(rows, keys, **options):
        found = storage.thinned(rows, keys, **options)
        joined.append(found.count())
        return found

    monkeypatch.setattr(ngram_join, "thinned", spy)
    texts = [" ".join(f"{i}-{k}" for k in range(40)) for i in range(299)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[5] + " more"])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_components(docs, 3, 0.9).collect()}
    assert found == {i: i for i in range(299)} | {299: 5}
    assert joined == [2]
