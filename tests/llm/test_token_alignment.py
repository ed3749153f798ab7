"""Token alignment against a plain version that walks over every byte."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import made_up
from marketlake.llm import token_alignment
from marketlake.llm.token_alignment import ByteLevel, Pieces, align_tokens, with_link_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "byte_bpe_50k.json")),
                                reason="TOKENIZER_DIR has no byte_bpe_50k.json")


def vocabularies():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        one = ByteLevel(file.read())
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return one, Pieces(file.read())


def brute_force(rows):
    one, two = vocabularies()
    groups = []
    for row in rows:
        text, out = row[1] or "", []
        a, b = one.library.encode(" " + text, add_special_tokens=False).ids, two.model.encode(text)
        want = b" " + text.encode()
        if text and b"".join(one.bytes[i] for i in a) == want and b"".join(two.bytes[i] for i in b) == want:
            ends = [{}, {}]
            for side, (ids, spelled) in enumerate(((a, one.bytes), (b, two.bytes))):
                at = 0
                for i in ids:
                    at += len(spelled[i])
                    ends[side][at] = i
            group = ([], [])
            for at in range(1, len(want) + 1):
                for side in (0, 1):
                    if at in ends[side]:
                        group[side].append(ends[side][at])
                if at in ends[0] and at in ends[1]:
                    out.append(group)
                    group = ([], [])
        groups.append(out)
    links = [Counter((a, b) for g in doc for a in g[0] for b in g[1]) for doc in groups]
    docs = Counter(pair for doc in links for pair in doc)
    top = {}
    for (a, _), n in docs.items():
        top[a] = max(top.get(a, 0), n)
    return [(row[0], sum(len(g[0]) for g in doc), sum(len(g[1]) for g in doc), len(doc), sum(of.values()),
             sum(n for pair, n in of.items() if docs[pair] == top[pair[0]]), sum(n * docs[pair] for pair, n in of.items()),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in doc))
            for row, doc, of in zip(rows, groups, links)]


# Made up for the test: scripts without spaces, odd white space, special tokens as text, and a reserved sign.
ODD_TEXTS = ["日本語のテキスト、まだ続く", "x<|endoftext|></s><s> y", "a▁b", "▁", " lead", "tail ", "éé",
             "\t\ttabs\r\n\r\nlines\x00\x1c", "1234567890 12½", "🙂🙂 👩‍👩‍👧", "===== ---- ____", "x" + " " * 3000 + "y", " "]


@pytest.mark.parametrize("common", [token_alignment.COMMON_PAIRS, 40, 0])
def test_equals_brute_force(spark, common):
    rows = made_up.documents(4, 40) + [(1000 + i, text, "en", "s", 1) for i, text in enumerate(ODD_TEXTS)]
    got = with_link_counts(align_tokens(made_up.table(spark, rows)), common)
    got = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows)))


def test_forgetting_windows_changes_nothing(spark, monkeypatch):
    rows = [r[1] or "" for r in made_up.documents(5, 30)]
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    whole = aligner.align(rows)
    monkeypatch.setattr(token_alignment, "KNOWN_WINDOWS", 5)
    parts = [aligner.align([text]) for text in rows]
    for name, column in whole.items():
        assert column.to_pylist() == [part[name].to_pylist()[0] for part in parts]


def test_empty_table(spark):
    assert with_link_counts(align_tokens(made_up.table(spark, []))).collect() == []
