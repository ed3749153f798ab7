from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

import made_up
from marketlake.llm.bpe import encode_texts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

if not os.path.exists(VOCABULARY):
    pytest.skip("TOKENIZER_DIR has no word_bpe_49k.json", allow_module_level=True)


def test_equals_library(spark):
    odd = ["It's 42nd, DON'T!!", "a<|endoftext|>B <|startoftext|>", "ΣΑΣ Σ İ ŉ ß é e\u0301 ﬁ Å", "日本語 текст ☕ 😀",
           "\x00\x1c\x85\u2028x", "x" * 5000, "thlyblelouandquestionable " * 3]
    rows = made_up.documents() + [(1000 + i, t, "en", "s", 1) for i, t in enumerate(odd)]
    rows += [(2000 + c, f"a{chr(c)}B {chr(c)}", "en", "s", 1) for c in range(1, 0x3000, 7)]
    library, want = Tokenizer.from_file(VOCABULARY), []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    got = encode_texts(made_up.table(spark, rows), VOCABULARY).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark):
    assert encode_texts(made_up.table(spark, []), VOCABULARY).collect() == []
