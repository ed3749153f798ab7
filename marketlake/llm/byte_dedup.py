"""Remove byte strings that already occurred earlier in the corpus.

Byte positions are not sorted one by one.  Neighbouring windows of the length
asked for form a run, which goes to a bucket by the smallest hash among its
q-grams.  Runs of a bucket are compared by a hash of all their bytes; where they
differ, the text is hashed again with longer q-grams and cut into shorter runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.documents import keyed, table, text_bytes
from marketlake.llm.repeated_windows import REPEATED, removed, unpack, with_repeated_windows

#: Bytes that a repeated string must have to be removed.
MIN_BYTES = 100
#: Bytes of the q-grams that form the first buckets.
GRAM_BYTES = 20

_BYTE_NAMES = np.random.default_rng(7).integers(0, 2**64 - 1, 256, dtype=np.uint64)


def byte_symbols(texts: pa.Array):
    data, ends = text_bytes(texts)
    return data, ends, _BYTE_NAMES.__getitem__


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            rows, begin = [], 0
            for end, runs in zip(ends.tolist(), unpack(batch.column("runs"), REPEATED)):
                text, begin = data[begin:end], end
                gone = removed(runs, length, len(text)) if len(runs[0]) else np.zeros(len(text), dtype=bool)
                kept = text[~gone].tobytes() if len(runs[0]) else text.tobytes()
                spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone)) if len(gone) else 0
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            n_bytes, n_removed, n_spans, digest, kept = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(n_spans, pa.int64()), pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return cut


def drop_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """Each document without the bytes that an earlier equal string already covers.

    A byte goes if a string of ``min_bytes`` bytes covers it that also starts
    earlier: in a document with a smaller id (null first), or earlier in the
    same document.  Overlaps count, matches never cross documents, and strings
    are judged on the input.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    stretches), ``kept_sha256`` and ``kept`` (the remaining bytes; a cut may fall
    inside a character).  Null texts count as empty; documents shorter than
    ``min_bytes`` stay whole; a row landed twice is one document and does not
    repeat itself; other columns are ignored.
    """
    found = with_repeated_windows(keyed(docs), byte_symbols, min_bytes, gram, keep_first=True)
    return found.select("doc_id", "text", "runs").mapInArrow(
        _cut(min_bytes),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document, and the digest of what is left."""
    return drop_repeated_bytes(table(spark, folder, "documents")).drop("kept")
