"""Find every fixed-length window of a corpus that occurs more than once.

All occurrences are compared, across and inside documents, without ever
shuffling one row per position:

1. each task describes its documents as anchored runs of windows
   (``windows.anchored_runs``), about one row per 30 bytes or 12 words;
2. runs are put in buckets by their anchor and refined by sorting on the name
   of their whole context: equal contexts repeat window by window;
3. only where a bucket holds different contexts - at the edges of repeated
   passages - are runs cut into shorter ones with longer anchors, which go
   through the same steps, until runs are single windows.

A bucket that many documents share does not gather its copies: a task sends one
run per context and settles its further copies itself.  Names have 64 bits and
are compared only within a bucket of another 64-bit name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.documents import NO_ID
from marketlake.llm.windows import U64, Runs, anchored_runs, blocks, combine, covered

#: Texts of a batch -> symbols, each text's end among them, and what turns symbols into names.
Splitter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], np.ndarray]]]

#: Marks in packed runs: all windows of the run repeat; some may equal windows of runs with another context.
REPEATED, OPEN = 1, 2

_RUN = "bucket long, context long, id long, tag long, start long, length long, sure boolean"


def _runs(split: Splitter, length: int, gram: int, keep_first: bool):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, ends, name = split(batch.column("text"))
            found = [(begin, anchored_runs(name(symbols[begin:end]), inside, length, gram))
                     for begin, end, inside in blocks(ends, length)]
            found = [(begin, runs) for begin, runs in found if len(runs.start)]
            if not found:
                continue
            start = np.concatenate([runs.start + begin for begin, runs in found])
            doc = np.searchsorted(ends, start, side="right")
            yield _sent(batch, [runs for _, runs in found], doc, start - np.concatenate([[0], ends])[doc], keep_first)
    return describe


def _sent(batch, found: list[Runs], doc: np.ndarray, start: np.ndarray, keep_first: bool) -> pa.RecordBatch:
    """Rows for runs of the batch's documents."""
    bucket, context, length = (np.concatenate([getattr(runs, x) for runs in found]) if found else np.empty(0, kind)
                               for x, kind in (("bucket", U64), ("context", U64), ("length", np.int64)))
    ids, tags = (batch.column(x).to_numpy() for x in ("id", "tag"))
    sure, away = _settled(combine(bucket, context, 61), ids[doc], tags[doc], start, keep_first)
    stay = np.ones(len(doc), dtype=bool)
    stay[away] = False
    more, begin, count = _joined(doc[away], start[away], length[away])
    own = ids[more] + tags[more]  # a bucket and context of their own, the same for all of a document
    doc = np.append(doc[stay], more)
    columns = {"bucket": np.append(bucket[stay].view(np.int64), own), "context": np.append(context[stay].view(np.int64), own),
               "id": ids[doc], "tag": tags[doc], "start": np.append(start[stay], begin),
               "length": np.append(length[stay], count), "sure": np.append(sure[stay], np.ones(len(more), dtype=bool))}
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def _settled(both, ids, tags, start, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Decide copies inside one batch: which runs repeat for sure, and those that need no bucket any more.

    The first run of a context stays in its bucket, to stand for the others.
    """
    sure = np.zeros(len(both), dtype=bool)
    order = np.argsort(both, kind="stable")
    same = both[order[1:]] == both[order[:-1]]
    rows = order[np.append(False, same) | np.append(same, False)] if len(both) else order
    if not len(rows):
        return sure, rows
    rows = rows[np.lexsort((start[rows], tags[rows], ids[rows], both[rows]))]
    first = np.append(True, both[rows[1:]] != both[rows[:-1]])
    lead = rows[first][np.cumsum(first) - 1]
    twin = (ids[rows] == ids[lead]) & (tags[rows] == tags[lead]) & (start[rows] == start[lead])
    sure[rows[~twin]] = True
    if not keep_first:
        sure[lead[~twin]] = True
    return sure, rows[~twin]


def _joined(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that follow one another in a document as one."""
    if not len(doc):
        return doc, start, length
    order = np.lexsort((start, doc))
    doc, start, length = doc[order], start[order], length[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != (start + length)[:-1])))
    return doc[first], start[first], np.add.reduceat(length, first)


def _refined(split: Splitter, length: int, gram: int, keep_first: bool):
    """Cut each document's open runs by longer anchors."""
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = unpack(batch.column("runs"), OPEN)
            doc = np.repeat(np.arange(len(opened)), [len(x[0]) for x in opened])
            if not len(doc):
                continue
            start, count = map(np.concatenate, zip(*opened))
            symbols, ends, name = split(batch.column("text"))
            begins = np.concatenate([[0], ends[:-1]])
            found, docs, starts = [], [], []
            for a in range(0, len(doc), 512):
                d, s, sizes = doc[a:a + 512], start[a:a + 512], count[a:a + 512] + length - 1
                stops = np.cumsum(sizes)
                moved = begins[d] + s - (stops - sizes)  # from places in the cut-out pieces to the batch
                runs = anchored_runs(name(symbols[np.arange(stops[-1]) + np.repeat(moved, sizes)]), stops, length, gram)
                piece = np.searchsorted(stops, runs.start, side="right")
                found.append(runs)
                docs.append(d[piece])
                starts.append(runs.start + moved[piece] - begins[d[piece]])
            yield _sent(batch, found, np.concatenate(docs), np.concatenate(starts), keep_first)
    return refine


def anchor_lengths(length: int, gram: int) -> list[int]:
    """Anchors for each refinement: the room they leave in a window shrinks until there is none."""
    room, lengths = length - gram, [gram]
    while room:
        room = room * 2 // 5 if room > 5 else 0
        lengths.append(length - room)
    return lengths


def unpack(runs: pa.Array, kind: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Starts and window counts of each document's runs of a kind, from lists of packed runs (null: none)."""
    offsets, values = runs.offsets.to_numpy(), runs.values.to_numpy()
    lists = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    lists = [x[x & kind > 0] for x in lists]
    return [(x >> 32, (x & 0xFFFFFFFF) >> 2) for x in lists]


def removed(runs: tuple[np.ndarray, np.ndarray], length: int, size: int) -> np.ndarray:
    """Which of a document's symbols lie in its repeated windows."""
    return covered(*runs, length, size)


def with_repeated_windows(docs: DataFrame, split: Splitter, length: int, gram: int, keep_first: bool) -> DataFrame:
    """``doc_id``, ``text`` and ``runs``: the windows of each document that repeat, as packed runs (null: none).

    ``docs`` is what ``documents.keyed`` returns.  With ``keep_first`` a window
    counts as repeated only where an equal one starts earlier (by id, then
    position); without it every occurrence of a repeated window counts.
    """
    docs = docs.select("id", "tag", "text")  # the same columns for all joins, so the texts are shuffled once
    place = F.struct("id", "tag", "start")
    marks = F.when(F.col("full"), REPEATED).otherwise(0) + F.when(F.col("open"), OPEN).otherwise(0)
    packed = F.shiftleft("start", 32) + F.shiftleft("length", 2) + marks

    bucket, context = Window.partitionBy("bucket"), Window.partitionBy("bucket", "context")
    first, last = F.min(place).over(context), F.max(place).over(context)
    first_gram, *longer = anchor_lengths(length, gram)
    runs, found = docs.mapInArrow(_runs(split, length, first_gram, keep_first), _RUN), docs
    names = [f"runs_{gram}" for gram in (first_gram, *longer)]
    for name, gram in zip(names, [*longer, None]):
        judged = (runs.repartition("bucket")
                  .withColumn("full", F.col("sure") | (place != first if keep_first else first != last))
                  .withColumn("open", place == first)
                  .withColumn("open", F.col("open") & (F.min("context").over(bucket) != F.max("context").over(bucket)))
                  .where("full OR open"))
        by_doc = judged.groupBy("id", "tag").agg(F.collect_list(packed).alias("runs"))
        found = found.join(by_doc.withColumnRenamed("runs", name), ["id", "tag"], "left")
        if gram:
            runs = docs.join(by_doc, ["id", "tag"]).mapInArrow(_refined(split, length, gram, keep_first), _RUN)
    none = F.array().cast("array<long>")
    return found.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "text",
                        F.concat(*(F.coalesce(name, none) for name in names)).alias("runs"))
