"""The prefix trie against a dictionary of all prefixes, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from marketlake.llm import conversation_trie
from marketlake.llm.conversation_trie import prefix_trie, radix_tree

TURNS = [("user", "hello"), ("user", "hello there"), ("assistant", "hi"), ("", ""), ("user", ""), ("system", "日本é"),
         ("a", "b:c"), ("ab", ":c"), *(("user", f"question {i}") for i in range(60))]


def made_up_conversations(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = list(rng.choice(rows)[1]) if rows and rng.random() < 0.7 else []
        turns = start[:rng.randrange(8)] + [rng.choice(TURNS) for _ in range(rng.randrange(4))]
        rows.append((i * 7 % n * 1000 - 5000, turns))
    return rows + [(-1, rows[0][1]), (10**12, []), (10**12 + 1, [TURNS[0]] * 300), (10**12 + 2, [TURNS[0]] * 200)]


def brute_force(rows):
    nodes = {}
    for conv, turns in rows:
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append((conv, depth == len(turns)))
    children, below = {}, {}
    for node in nodes:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, held in nodes.items():
        saved = (len(held) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            sums = below.setdefault(node[:depth], [0, 0])
            sums[0] += node not in children
            sums[1] += saved
    return [(min(c for c, _ in held), len(node), min(c for c, _ in nodes[node[:-1]]) if node else None, len(held),
             children.get(node, 0), *below[node],
             hashlib.sha256(",".join(map(str, sorted(c for c, last in held if last))).encode()).hexdigest())
            for node, held in nodes.items()]


def table(spark, rows):
    schema = "conv_id long, messages array<struct<role:string,text:string>>, node string, depth int, `key` int"
    return spark.createDataFrame([(c, m, "x", 1, 2) for c, m in rows], schema).repartition(5)


@pytest.mark.parametrize("seed,tree_bytes", [(1, 16 << 20), (2, 2000)])
def test_equals_brute_force(spark, monkeypatch, seed, tree_bytes):
    monkeypatch.setattr(conversation_trie, "TREE_BYTES", tree_bytes)
    monkeypatch.setattr(conversation_trie, "BLOCK_BITS", 2)
    rows = made_up_conversations(seed, 300)
    got = prefix_trie(table(spark, rows + rows[:3])).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows)))


def test_missing_values(spark):
    rows = [(1, None), (None, [("user", "x")]), (2, [(None, None)]), (3, [("", "")])]
    assert sorted(tuple(r)[:5] for r in prefix_trie(table(spark, rows)).collect()) == [(1, 0, None, 3, 1), (2, 1, 1, 2, 0)]
    assert prefix_trie(table(spark, [])).collect() == []


@pytest.mark.parametrize("children", [3, 16, 17, 48, 49, 256])
def test_layouts_keep_all_children(children):
    keys = [bytes([7, b, 9]) for b in random.Random(children).sample(range(256), children)]
    node = radix_tree(keys).child(7)
    assert all(keys[node.child(key[1]).key] == key for key in keys)
    assert node.child(next((b for b in range(256) if bytes([7, b, 9]) not in keys), 0)) is None or children == 256
    assert len(node.ordered()) == children
