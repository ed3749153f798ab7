"""Article summarisation as an iterator Arrow UDF.

The model is pluggable: ``model_factory()`` is called once per task (not per
row) and returns ``summarise(text, max_words, min_words) -> str``.  Any
exception for a row falls back to the full body, and ``is_fallback`` marks it.

The default model is a frequency-based extractive summariser (sentences
scored by how common their content words are across the whole article),
which needs no model weights and reads the whole text.
"""

from __future__ import annotations

import sys
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

from marketlake.operators.pieces import pieces

# Executors get this module's code with each UDF (pickled by value), so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_WORD = re.compile(r"\w+", re.UNICODE)

SummaryModel = Callable[[str, int, int], str]


def frequency_summary(text: str, max_words: int, min_words: int) -> str:
    """Pick the highest-scoring sentences, in text order, within ``max_words``
    words (at least ``min_words`` when the text has that many)."""
    words = text.split()
    if len(words) <= max_words:
        return text
    sentences = [s for s in _SENTENCE_END.split(text) if s.strip()]
    freq = Counter(w for w in _WORD.findall(text.lower()) if len(w) > 3)

    def score(s: str) -> float:
        toks = _WORD.findall(s.lower())
        return sum(freq[t] for t in toks) / (len(toks) or 1)

    ranked = sorted(range(len(sentences)), key=lambda i: (-score(sentences[i]), i))
    chosen, total = [], 0
    for i in ranked:
        n = len(sentences[i].split())
        if total + n > max_words and total >= min_words:
            continue
        chosen.append(i)
        total += n
        if total >= max_words:
            break
    out = " ".join(sentences[i] for i in sorted(chosen)).split()
    return " ".join(out[:max_words])


def default_model() -> SummaryModel:
    return frequency_summary


SUMMARY_TYPE = T.StructType([
    T.StructField("summary", T.StringType()),
    T.StructField("is_fallback", T.BooleanType()),
])


def summarize(body: Column, max_len: Column, min_len: Column,
              model_factory: Callable[[], SummaryModel] = default_model) -> Column:
    """Struct ``(summary, is_fallback)`` for each body."""

    def _summarize(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        model = model_factory()
        for batch in batches:
            for texts, hi, lo in pieces(*batch):
                summaries, fallback = [], []
                for text, mx, mn in zip(texts, hi, lo):
                    try:
                        summaries.append(model(text, int(mx), int(mn)))
                        fallback.append(False)
                    except Exception:
                        summaries.append(text)
                        fallback.append(True)
                yield pa.StructArray.from_arrays([pa.array(summaries, pa.string()), pa.array(fallback, pa.bool_())],
                                                 names=["summary", "is_fallback"])

    # Non-deterministic to Catalyst so the model call is never duplicated
    # into another operator; it runs once per body.
    udf = F.arrow_udf(_summarize, SUMMARY_TYPE).asNondeterministic()
    return udf(body, max_len, min_len)
