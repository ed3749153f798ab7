from __future__ import annotations

import random
import re

import pytest

import made_up
from marketlake.llm import decontamination
from marketlake.llm.decontamination import find_benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items):
    out = []
    for doc_id, text, *_ in rows:
        doc, hit, found = words(text), set(), set()
        for item_id, passage in items:
            own = words(passage)
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
            for i in range(len(doc) - n + 1):
                if tuple(doc[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add("null" if item_id is None else str(item_id))
        out.append((doc_id, len(doc), len(hit), len(found), sorted(found), bool(hit)))
    return out


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_equals_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast)
    rng = random.Random(4)
    rows = made_up.documents(4)
    items = [(i, made_up.words(rng, n)) for i, n in enumerate([0, 4, 7, 7, 9, 10, 11, 30, 60, 60])]
    items += [(20, None), (None, "again and again and again"), (21, rows[3][1]), (7, made_up.words(rng, 25))]
    for k, (_, passage) in enumerate(items):
        if passage:
            rows.append((500 + k, "Before it, " + passage.upper().replace(" ", " - ") + "; after it", "en", "s", 1))
            rows.append((600 + k, "x " + " ".join(passage.split()[1:-1]) + " y", "en", "s", 1))
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS item", "2 AS row")
    got = find_benchmark_overlap(made_up.table(spark, rows), benchmark).drop("id", "tag").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows, items)))


def test_empty_tables(spark):
    docs, none = made_up.table(spark, made_up.documents()), spark.createDataFrame([], "item_id long, text string")
    assert {r.contaminated for r in find_benchmark_overlap(docs, none).collect()} == {False}
    assert find_benchmark_overlap(docs.limit(0), none).collect() == []
