from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

import made_up
from marketlake.llm.byte_dedup import drop_repeated_bytes
from marketlake.llm.documents import NO_ID


def brute_force(rows, length):
    docs = sorted({(NO_ID if r[0] is None else r[0], zlib.crc32(t := (r[1] or "").encode()), t, r[0]) for r in rows},
                  key=lambda d: d[:2])
    seen, out = set(), {}
    for _, tag, text, doc_id in docs:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            if window in seen:
                gone[i:i + length] = True
            seen.add(window)
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        spans = sum(1 for i in range(len(gone)) if gone[i] and (i == 0 or not gone[i - 1]))
        out[doc_id, tag] = (doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return [out[r[0], zlib.crc32((r[1] or "").encode())] for r in rows]


@pytest.mark.parametrize("seed,length,gram", [(1, 100, 28), (2, 40, 10), (3, 25, 16)])
def test_equals_brute_force(spark, seed, length, gram):
    rows = made_up.documents(seed)
    got = drop_repeated_bytes(made_up.table(spark, rows), length, gram).drop("kept").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows, length)))


def test_kept_bytes_and_empty_table(spark):
    rows = [(1, "a" * 99, "en", "s", 1), (2, "b" * 150, "en", "s", 1), (3, "b" * 100 + "é", "en", "s", 1)]
    got = {r.doc_id: bytes(r.kept) for r in drop_repeated_bytes(made_up.table(spark, rows)).collect()}
    assert got == {1: b"a" * 99, 2: b"b", 3: "é".encode()}
    assert drop_repeated_bytes(made_up.table(spark, [])).collect() == []
