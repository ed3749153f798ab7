from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

import made_up
from marketlake.llm.passage_dedup import drop_repeated_passages


def brute_force(rows, length):
    docs = {(r[0], zlib.crc32(t := (r[1] or "").encode())): t.split() for r in rows}
    places = defaultdict(list)
    for key, words in docs.items():
        for i in range(len(words) - length + 1):
            places[tuple(words[i:i + length])].append((key, i))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for key, i in found:
                gone[key].update(range(i, i + length))
    out = []
    for r in rows:
        key = (r[0], zlib.crc32((r[1] or "").encode()))
        kept = b" ".join(w for i, w in enumerate(docs[key]) if i not in gone[key])
        out.append((r[0], len(docs[key]), len(gone[key]), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed,length,gram", [(1, 35, 10), (2, 12, 4), (3, 8, 5)])
def test_equals_brute_force(spark, seed, length, gram):
    rows = made_up.documents(seed)
    got = drop_repeated_passages(made_up.table(spark, rows), length, gram).drop("kept").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows, length)))


def test_empty_table(spark):
    assert drop_repeated_passages(made_up.table(spark, [])).collect() == []
