"""The default summariser and the per-row fallback."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from marketlake.functions.text import summary_max_len, summary_min_len, word_count
from marketlake.operators.summarize import frequency_summary, summarize

# The failing stand-in model below runs inside UDFs on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _article(n_sentences: int, topic_from: int = 0) -> str:
    # Made-up article text: sentences from ``topic_from`` on repeat the same
    # topic words, so they score higher than the others.
    out = []
    for i in range(n_sentences):
        topic = "dividen dividen laba" if i >= topic_from and i % 3 == 0 else f"kata{i} lain{i} isi{i}"
        out.append(f"Kalimat nomor {i} membahas {topic} perseroan hari ini.")
    return " ".join(out)


def test_budget_and_whole_text():
    text = _article(60, topic_from=45)
    words = len(text.split())
    mx, mn = min(150, words // 2 + 20), min(80, words // 4)
    summary = frequency_summary(text, mx, mn)
    n = len(summary.split())
    assert mn <= n <= mx
    assert all(f"Kalimat nomor {i} " in summary for i in (45, 48, 51, 54, 57))
    short = "Satu kalimat pendek."
    assert frequency_summary(short, 21, 0) == short


def _exploding_model():
    def model(text, mx, mn):
        if "meledak" in text:
            raise ValueError("model failure")
        return frequency_summary(text, mx, mn)
    return model


def test_fallback_per_row(spark):
    df = spark.createDataFrame([("a", _article(40)), ("b", "teks ini meledak " + _article(5)), ("c", "")],
                               "url string, body string")
    w = word_count("body")
    out = {r.url: r for r in df.select("url", "body", summarize(F.col("body"), summary_max_len(w), summary_min_len(w),
                                                               _exploding_model).alias("s")).collect()}
    assert out["b"].s.summary == out["b"].body and out["b"].s.is_fallback
    assert not out["a"].s.is_fallback and len(out["a"].s.summary.split()) <= 150
    assert out["c"].s.summary == "" and not out["c"].s.is_fallback
