from __future__ import annotations


import numpy as np

import made_up
from marketlake.llm import quality
from marketlake.llm.documents import table
from marketlake.llm.quality import FEATURES, fit, keep_good, score_texts, scored_documents, train


def test_held_out_accuracy(spark, sf01):
    labels = {r.doc_id: r.quality for r in table(spark, sf01, "labels").collect()}
    rows = scored_documents(spark, sf01).collect()
    assert len(rows) == table(spark, sf01, "documents").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    held = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    right = np.mean([a == b for a, b in held])
    good = [a for a, b in held if b == 1]
    bad = [a for a, b in held if b == 0]
    print("accuracy", right, "good kept", np.mean(good), "bad kept", np.mean(bad))
    assert right > 0.95 and np.mean(good) > 0.97 and np.mean(bad) < 0.2


def test_learns_an_interaction():
    rng = np.random.default_rng(1)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) != (values[:, 1] > 0.5)).astype(float)
    model = fit(values, labels)
    assert np.mean((model.scores(values) > 0.5) == labels) > 0.95


def test_odd_rows(spark):
    rows = made_up.documents()
    docs = made_up.table(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None), (None, 1), (5, 1), (5, 1)],
                                   "doc_id long, quality int")
    model = train(docs, labels)
    got = score_texts(docs, model).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    kept = keep_good(docs, model, 0.5)
    assert kept.columns == docs.columns and kept.count() == sum(r.score >= 0.5 for r in got)
    assert score_texts(docs.limit(0), model).collect() == []


def test_one_document_for_each_label(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda values, labels: (len(values), len(labels)))
    docs = made_up.table(spark, [(i % 3, f"text {i}", "en", "s", 1) for i in range(90)])
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1)], "doc_id long, quality int")
    n, used = quality.train(docs, labels)
    assert n == used == labels.where(~quality.held_out(labels["doc_id"])).count() > 0


def test_without_labels(spark):
    docs = made_up.table(spark, made_up.documents())
    model = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_texts(docs, model).collect()} == {0.5}
    assert len(model.tables) == len(FEATURES)
