from __future__ import annotations

import random
import re

import pytest

import made_up
from marketlake.llm.components import connected
from marketlake.llm.near_dedup import link_near_copies


def shingles(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        key = (r[0] is not None, r[0] or 0, r[0])
        least[root(i)] = min(least.get(root(i), key), key)
    return [(r[0], len(sets[i]), least[root(i)][2], least[root(i)][2] == r[0]) for i, r in enumerate(rows)]


def altered_copies(seed, n):
    """One text and copies with more and more words exchanged, made up for the test."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(n):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((10_000 + i, " ".join(words), "en", "s", 1))
    chain = [f"c{rng.randrange(10**6)}" for _ in range(150)]  # each links to the next only
    return rows + [(20_000 + i, " ".join(chain[6 * i:6 * i + 60]), "en", "s", 1) for i in range(15)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up.documents(seed) + altered_copies(seed, 150)
    got = link_near_copies(made_up.table(spark, rows)).drop("first", "id", "tag").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows)))


def test_empty_table(spark):
    assert link_near_copies(made_up.table(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501)], "a long, b long")
    got = {r.node: r.component for r in connected(links).collect()}
    assert got == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}
