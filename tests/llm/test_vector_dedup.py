"""The subspace join against the cosines of all pairs."""

import math

import numpy as np
import pytest

import tickframe.llm.vector_dedup as module
from tickframe.llm.vector_dedup import vector_components


def all_pairs(rows, cosine):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    links = {i: [j for j in ids if i != j and len(usable[i]) == len(usable[j]) and usable[i] @ usable[j] / np.linalg.norm(usable[i]) / np.linalg.norm(usable[j]) >= cosine] for i in ids}
    component = {i: i for i, _ in rows}
    for i in ids:
        if component[i] == i:
            waiting = [i]
            while waiting:
                for j in links[waiting.pop()]:
                    if component[j] > i:
                        component[j] = i
                        waiting.append(j)
    return {i: (len(links.get(i, [])), component[i], component[i] == i) for i, _ in rows}


@pytest.mark.parametrize("side", [12_000, 40])
def test_equals_all_pairs(spark, monkeypatch, side):
    monkeypatch.setattr(module, "SIDE", side)
    monkeypatch.setattr(module, "TILE", 50)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 64))
    near = base[rng.integers(0, 60, 400)] + rng.normal(size=(400, 64)) * rng.uniform(0, 0.45, (400, 1))
    vectors = [v.tolist() for v in np.concatenate([base, near, near[:30], near[:9] * 7]).astype(np.float32)]
    vectors += [[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [3.0, 2.0, 1.0], [3e38] * 64, [1e-30] * 64, [0.0] * 64, [], None, [math.nan] * 64, [math.inf] + [1.0] * 63, [None] + [1.0] * 63]
    rows = [(i * 2 + 5, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, node int, links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_components(table).collect()}
    assert got == all_pairs(rows, 0.95)


def test_repeated_and_null_ids_and_empty_tables(spark):
    rows = [(2, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [1.0, 0.01]), (9, [0.0, 1.0]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_components(table).collect()), key=repr)
    assert got == sorted([(2, 2, 2, True), (2, 2, 2, True), (None, 2, 2, False), (9, 0, 9, True), (None, 0, None, True)], key=repr)
    assert vector_components(table.limit(0)).collect() == []
