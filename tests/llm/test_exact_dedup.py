"""Exact duplicates against a dictionary of all texts."""

import hashlib
import random
import re

from tickframe.llm.exact_dedup import directory, exact_duplicates


def test_equals_a_dictionary_of_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(5))) + rng.choice(["", " ", "\n", "é", "\u00a0"]) for _ in range(300)]
    rows = [(i, re.sub(" ", lambda _: rng.choice([" ", "  ", "\t\n", "\r"]), t)) for i, t in enumerate(texts)]
    rows += [(1000, None), (1001, ""), (1002, "x" * 200_000), (1003, "x" * 200_000), *rows[:9], (None, "a b"), (None, "only without an id")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, key int, body int")
    groups = {}
    normal = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    for i, t in normal:
        groups.setdefault(t, []).append(i)
    expected = []
    for i, t in normal:
        keep = min((x for x in groups[t] if x is not None), default=None)
        expected.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    for capacity, key_bits in ((1_000_000, 64), (3, 64), (50, 4), (3, 1)):  # short keys make unlike texts collide
        found = exact_duplicates(docs, capacity=capacity, key_bits=key_bits)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert exact_duplicates(docs.limit(0)).collect() == []


def test_overfull_buckets_split(spark):
    leaves = [0] * 9 + [1] * 2 + [4, 5, 6, 7]
    found = dict(directory(spark.createDataFrame([(x,) for x in leaves], "leaf long"), 3, 4).collect())
    # leaf 0 is overfull at every depth, leaf 1 is alone at the last; the upper half needs one split
    assert found == {0: 0b1000, 1: 0b1001, 4: 0b11, 5: 0b11, 6: 0b11, 7: 0b11}
