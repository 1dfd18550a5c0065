"""The shingle join against a plain comparison of all pairs."""

import random
import re

import pytest

from tickframe.llm.ngram_join import shingle_components


def brute_force(rows, words, share):
    """doc_id -> (set size, smallest reachable doc_id), comparing every pair; share is (numerator, denominator)."""
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            x, y = sets[a], sets[b]
            if a < b and x and y and share[1] * len(x & y) >= share[0] * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def made_up_documents(seed=3):
    """Texts made up for the test: families of edited copies, exact copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([4, 12, 30, 150, 600]))
        for _ in range(12):
            copy = base[:]
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", " \t"]).join(copy))
    texts += [f"{' '.join(rng.choices(words, k=80))} {passage}" for _ in range(40)]
    texts += [None, "", " \n\t ", "One", "one", "ONE two", "one Two", "é É", "x" * 50_000, " ".join(["same"] * 30_000)]
    texts += texts[:15]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("words", "similarity", "share"), [(3, 0.9, (9, 10)), (5, 0.8, (4, 5))])
def test_components_equal_those_of_all_pairs(spark, words, similarity, share):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, node int, family string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(docs, words, similarity).collect()}
    assert got == brute_force(rows, words, share)


@pytest.mark.parametrize(("words", "similarity", "share"), [(3, 0.9, (9, 10)), (5, 0.8, (4, 5))])
def test_pairs_right_at_the_limit_are_found(spark, monkeypatch, words, similarity, share):
    """Made-up pairs whose similarity lies just above or below the limit, with shingles kept by few or by many."""
    import tickframe.llm.ngram_join as module

    rng, rows = random.Random(8), []
    for size in range(10, 200, 3):
        base = [f"{size}-{i}" for i in range(size)]
        for longer in (0, size // 20, size // 9):  # words added to one side, words changed in it
            for changed in range(4):
                copy = base[:] + [f"{size}+{rng.random()}" for _ in range(longer)]
                for at in rng.sample(range(size), min(changed, size // 12)):
                    copy[at] = f"{rng.random()}"
                rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows, words, share)
    for frequent in (2, 64):
        monkeypatch.setattr(module, "FREQUENT", frequent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(docs, words, similarity).collect()} == expected


def test_repeated_and_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words here"), (None, "a b c d e f"), (None, None), (7, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.n_shingles, r.component_id) for r in shingle_components(docs).collect() if r.n_shingles)
    assert got == [(0, 2, 1), (1, 1, 1), (1, 2, 1), (1, 2, 1), (7, 1, 1)]
    assert shingle_components(docs.limit(0)).collect() == []


def test_a_family_larger_than_a_block(spark, monkeypatch):
    import tickframe.llm.ngram_join as module

    monkeypatch.setattr(module, "BLOCK_ROWS", 5)
    rows = made_up_documents(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.9).collect()}
    assert got == brute_force(rows, 3, (9, 10))
