"""Remove word passages that occur more than once in the corpus, every occurrence of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.documents import keyed, table
from marketlake.llm.repeated_windows import REPEATED, removed, unpack, with_repeated_windows
from marketlake.llm.words import word_names

#: Words that a repeated passage must have to be removed.
MIN_WORDS = 35
#: Words of the q-grams that passages are looked up by.
GRAM_WORDS = 10


def word_symbols(texts: pa.Array):
    names, ends = word_names(texts)
    return names, ends, lambda symbols: symbols


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").cast(pa.large_binary()), unpack(batch.column("runs"), REPEATED)):
                words = text.as_py().split()
                total = len(words)
                if len(runs[0]):
                    stays = ~removed(runs, length, total)
                    words = [words[i] for i in np.flatnonzero(stays)]
                kept = b" ".join(words)
                rows.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept))
            n_words, n_removed, digest, kept = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(digest, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])
    return cut


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Each document without the words that lie in a passage occurring anywhere else.

    A passage is ``min_words`` consecutive words of one document, compared as
    written; words are separated by ASCII white space.  All its occurrences go,
    in the same document too, and passages are judged on the input.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``
    (remaining words joined by one space).  Null texts have no words; shorter
    documents stay whole; a row landed twice is one document and does not repeat
    itself; other columns are ignored.
    """
    found = with_repeated_windows(keyed(docs), word_symbols, min_words, gram, keep_first=False)
    return found.select("doc_id", "text", "runs").mapInArrow(
        _cut(min_words), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document, and the digest of what is left."""
    return drop_repeated_passages(table(spark, folder, "documents")).drop("kept")
