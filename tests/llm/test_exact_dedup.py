from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

import made_up
from marketlake.llm.exact_dedup import golomb_decode, golomb_encode, mark_exact_copies


def brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        text = r[1] or ""
        groups[re.sub(r"[ \t\n\v\f\r]", "", text)].append((-len(text), r[0] is not None, r[0] or 0, r[0]))
    out = []
    for text, members in groups.items():
        best = min(members, key=lambda m: m[:3])
        for k, m in enumerate(sorted(members, key=lambda m: m[:3])):
            out.append((m[3], best[3], len(members), k == 0, hashlib.sha256(text.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("seed,owner_rows", [(1, 10**6), (2, 9)])
def test_equals_brute_force(spark, seed, owner_rows):
    rows = made_up.documents(seed)
    got = mark_exact_copies(made_up.table(spark, rows), owner_rows).drop("id", "tag").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows)))


def test_empty_table(spark):
    assert mark_exact_copies(made_up.table(spark, [])).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_golomb_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 2**64 - 1, n, dtype=np.uint64))
    assert (golomb_decode(golomb_encode(values), len(values)) == values).all()
    assert len(golomb_encode(values)) <= 3 + 8 * n
    edge = np.array([0, 2**64 - 1], dtype=np.uint64)
    assert (golomb_decode(golomb_encode(edge), 2) == edge).all()
