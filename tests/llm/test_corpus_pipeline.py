"""Each stage of the corpus pipeline on a small table with odd rows, and on an empty one."""

from __future__ import annotations

import os
import re
import zlib

import pytest

import corpus_pipeline
import made_up

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR has no word_bpe_49k.json")
FILTERS = dict(corpus_pipeline.STAGES[:-1])


def squeezed(text):
    return re.sub(r"[ \t\n\v\f\r]", "", text or "")


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_input_rows_with_their_columns(spark, name):
    docs = made_up.table(spark, made_up.documents(3, 30))
    kept = FILTERS[name](spark, docs, FOLDER)
    assert kept.columns == docs.columns
    rows, before = kept.collect(), [tuple(r) for r in docs.collect()]
    assert {tuple(r) for r in rows} <= set(before)
    if name == "exact dedup":
        texts = [squeezed(r.text) for r in rows]
        assert len(texts) == len(set(texts)) and set(texts) == {squeezed(r[1]) for r in before}
    if name == "benchmark decontamination":  # nothing here is from the benchmark, so only repeated rows go
        assert len(rows) == len(set(before))


def test_one_near_copy_stays_without_usable_ids(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(doc_id, f"{text} {group} {i}", "en", "s", 1) for doc_id, group in ((None, "a"), (7, "b")) for i in range(4)]
    rows = [(r[0], r[1] if r[0] is None else r[1][::-1], *r[2:]) for r in rows]
    kept = FILTERS["near dedup"](spark, made_up.table(spark, rows), FOLDER).collect()
    assert sorted(map(repr, (r.doc_id for r in kept))) == ["7", "None"]


@pytest.mark.parametrize("name", FILTERS)
def test_columns_of_any_name_come_back(spark, name):
    rows = [r for r in made_up.documents(6, 20) if r[0] is not None]
    docs = made_up.table(spark, rows).selectExpr("*", "concat('key ', doc_id) AS _id", "source AS _tag", "lang AS row")
    kept = FILTERS[name](spark, docs, FOLDER)
    assert kept.columns == docs.columns
    assert all((r._id, r._tag, r.row, r.id, r.tag) == (f"key {r.doc_id}", r.source, r.lang, "x", 1) for r in kept.collect())


@pytest.mark.parametrize("name", ["exact dedup", "near dedup", "benchmark decontamination"])
def test_texts_of_equal_crc32_are_different_documents(spark, name):
    texts = ["plumless", "buckeroo"]
    assert len({zlib.crc32(t.encode()) for t in texts}) == 1
    docs = made_up.table(spark, [(None, t, "en", "s", 8) for t in texts])
    assert sorted(r.text for r in FILTERS[name](spark, docs, FOLDER).collect()) == sorted(texts)


@needs_vocabulary
def test_encoding_returns_every_document(spark):
    rows = made_up.documents(3, 30)
    got = corpus_pipeline.encode(spark, made_up.table(spark, rows), FOLDER).collect()
    assert sorted(map(repr, (r.doc_id for r in got))) == sorted(repr(r[0]) for r in rows)
    assert all(len(r.ids) == r.n_tokens for r in got)


@needs_vocabulary
def test_empty_table(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, made_up.table(spark, []), FOLDER).collect() == []
