"""Source targets and what the mix takes against a plain calculation."""

import random
from collections import defaultdict

import pytest

from tickframe.llm.source_mix import mix_sources


def plain_targets(sizes, weights=(5, 2, 1), total=1.5, most=2):
    order = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, capped, left = dict.fromkeys(order, 0.0), set(), total * sum(sizes.values())
    while left > 1e-9 and len(capped) < len(order):
        share = left / sum(weight[s] for s in order if s not in capped)
        left = 0.0
        for s in order:
            if s not in capped:
                target[s] += share * weight[s]
                if target[s] >= most * sizes[s]:
                    left += target[s] - most * sizes[s]
                    target[s] = most * sizes[s]
                    capped.add(s)
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_come_near_their_targets(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "C", "é", "z", None, "one"]
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(names[:-1] + ["a"] * 9)) for i in range(1500)]
    rows += [(2000, "x\ty\n", "one"), (2001, None, "a"), (2002, "", "empty"), *rows[:3]]
    sizes, largest = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        n = len((text or "").split())
        sizes[source] += n
        largest[source] = max(largest[source], n)
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, source string, size int, `cut` int")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    target, taken = plain_targets(sizes), defaultdict(int)
    for r in got:
        assert r.size == len((r.document.text or "").split()) and r.source_size == sizes[r.document.source]
        assert r.target == pytest.approx(target[r.document.source]) and 0 <= r.times <= 2
        taken[r.document.source] += r.times * r.size
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] * (1 if s == "a" else 0.5) + 1e-6
    again = {(r.document.doc_id, r.times) for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {(r.document.doc_id, r.times) for r in got}


def test_empty_tables_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert sorted((r.document.doc_id, r.size, r.target, r.times) for r in mix_sources(docs).collect()) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
    assert mix_sources(docs.limit(0)).collect() == []
