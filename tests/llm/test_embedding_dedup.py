"""Links between embeddings against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from marketlake.llm import embedding_dedup
from marketlake.llm.embedding_dedup import link_near_vectors

ODD = [(900_000, None), (900_001, []), (900_002, [0.0] * 16), (900_003, [1.0] * 15 + [None]), (900_004, [float("nan")] * 16),
       (900_005, [float("inf")] + [0.0] * 15), (900_006, [1e300] * 16), (900_007, [1e-300] * 16), (900_008, [2.0] * 3),
       (900_009, [1.0] * 3), (None, [1.0] * 3)]


def vectors(seed, n, size=16):
    """Random vectors, groups of altered and exact copies, and pairs right at the threshold."""
    random = np.random.default_rng(seed)
    out = list(random.standard_normal((n, size)))
    for i in range(0, n, 4):
        turn = random.standard_normal(size)
        turn -= turn @ out[i] / (out[i] @ out[i]) * out[i]
        turn *= np.linalg.norm(out[i]) / np.linalg.norm(turn)
        cosine = random.choice([0.95 + 1e-7, 0.95 - 1e-7, 0.96, 0.97, 0.99])
        out.append(3 * (cosine * out[i] + np.sqrt(1 - cosine**2) * turn))
    out += [out[0] + 0.03 * random.standard_normal(size) for _ in range(60)] + [out[1]] * 50
    ids = random.permutation(len(out))
    return [(int(i), [float(x) for x in v]) for i, v in zip(ids, out)]


def brute_force(rows):
    usable = [(i, v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    units = {i: np.array(v) / np.abs(v).max() for i, v in usable}
    units = {i: v / np.linalg.norm(v) for i, v in units.items()}
    links = {i: {j for j, w in units.items() if j != i and len(v) == len(w) and v @ w >= 0.95} for i, v in units.items()}
    out = {}
    for i, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        reached = [i]
        for j in reached:
            if j not in out:
                out[j] = (len(links.get(j, ())), i, i == j)
                reached += links.get(j, ())
    return out


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    return df.selectExpr("*", "1 AS label", "'x' AS node", "'y' AS name", "2 AS leaf")


@pytest.mark.parametrize("leaf,block", [(10_000, 4000), (10_000, 150)])
def test_one_leaf_equals_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows = vectors(1, 400) + ODD
    got = {r.vec_id: tuple(r)[1:] for r in link_near_vectors(table(spark, rows), leaf=leaf).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("block", [4000, 30])
def test_trees_find_nearly_all_links_and_none_twice(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows = vectors(2, 3000, 64)
    want = brute_force(rows)
    got = {r.vec_id: tuple(r)[1:] for r in link_near_vectors(table(spark, rows), leaf=60).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _, _ in got.values()) >= 0.95 * sum(n for n, _, _ in want.values())
    assert sum(got[i] == want[i] for i in want) >= 0.95 * len(want)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [5.0, 0.1])]
    got = link_near_vectors(table(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (3, 2, 1, False)]
    assert link_near_vectors(table(spark, [])).collect() == []
