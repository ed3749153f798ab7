"""Which tokens of two vocabularies stand for the same bytes of a text.

Both vocabularies encode the whole text first.  Where a space-marked token of
either begins at the same byte, the text is cut: such an anchor is shared by both
encodings, so what lies between two anchors can be aligned by itself.  Most of
these windows are words that come back all the time, so a window's alignment is
looked up by its token ids and worked out only when it is new.

How often an id pair is linked is counted over all documents.  The counts of the
most frequent pairs, at most ``COMMON_PAIRS``, are sent to every task; only links
of rarer pairs are shuffled, and none of those is shared by many documents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.bpe import byte_letters
from marketlake.llm.documents import table
from marketlake.session import scratch_path

#: Id pairs whose counts every task receives: some 40 MB.
COMMON_PAIRS = 1 << 20
#: Windows whose alignment a task remembers.
KNOWN_WINDOWS = 200_000
#: Characters that are encoded and aligned at a time.
BATCH_CHARS = 1 << 19

#: How byte-level vocabularies split a text into words.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevel:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, spec: str):
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in json.loads(spec)["model"]["vocab"].items()}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.library = Tokenizer.from_str(spec)
        self.library.encode_special_tokens = True
        # the fast encoder can't split very long runs of white space
        self.long_gap = re.compile(r"\s{1000}").search

    def encode(self, text: str) -> list[int]:
        if self.long_gap(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class Pieces:
    """A ``sentencepiece`` vocabulary; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i)
                              else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _marks(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each token's length, and whether it begins with a space."""
    return np.array([len(t) for t in tokens], dtype=np.int64), np.array([t[:1] == b" " for t in tokens], dtype=bool)


class Aligner:
    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self.size_a, self.spaced_a = _marks(self.a.bytes)
        self.size_b, self.spaced_b = _marks(self.b.bytes)
        # ids as they are written inside a group, at the end of its first half, of itself, and of the window
        self.written = [f"{i}{end}" for end in (",", "|", ";", "\n") for i in range(max(len(self.size_a), len(self.size_b)))]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 3), dtype=np.int64)  # groups, links and id pairs of each window
        self.pairs = self.times = np.zeros(0, dtype=np.int64)

    def learn(self, a: np.ndarray, b: np.ndarray, last: np.ndarray) -> None:
        """Align new windows, which lie end to end: cut them wherever tokens of both sides end together.

        ``last`` marks the final token of each window's second side.
        """
        _, end_a, end_b = np.intersect1d(np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), assume_unique=True,
                                         return_indices=True)
        n_a, n_b = np.diff(end_a, prepend=-1), np.diff(end_b, prepend=-1)
        # write each group's ids, first side first
        kinds, step = np.zeros(len(a) + len(b), dtype=np.int64), len(self.written) // 4
        starts = np.cumsum(n_a + n_b) - n_a - n_b
        place_a = np.arange(len(a)) + np.repeat(starts - np.cumsum(n_a) + n_a, n_a)
        place_b = np.arange(len(b)) + np.repeat(starts + n_a - np.cumsum(n_b) + n_b, n_b)
        kinds[place_a], kinds[place_b] = a, b
        kinds[place_a[end_a]] += step
        kinds[place_b[end_b]] += 2 * step
        kinds[place_b[last]] += step
        self.groups += "".join(map(self.written.__getitem__, kinds.tolist())).split("\n")[:-1]
        # every token of a group's first side with every one of its second
        size = n_a * n_b
        group = np.repeat(np.arange(len(size)), size)
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        pairs = (a[(end_a - n_a + 1)[group] + inside // n_b[group]] << 32) | b[(end_b - n_b + 1)[group] + inside % n_b[group]]
        window = np.searchsorted(np.flatnonzero(last), end_b)
        order, first, times = _tallied(pairs, window[group])
        pairs, window_of = pairs[order][first], window[group][order][first]
        n = int(last.sum())
        counts = np.stack([np.bincount(window, minlength=n), np.bincount(window, size, minlength=n).astype(np.int64),
                           np.bincount(window_of, minlength=n)], axis=1)
        self.counts = np.concatenate([self.counts, counts])
        self.pairs, self.times = np.append(self.pairs, pairs), np.append(self.times, times)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids on both sides; none for texts that the pieces don't spell out (byte-level tokens always do)."""
        right, spelled = self.b.encode(texts), self.b.bytes.__getitem__
        right = [ids if text and b"".join(map(spelled, ids)) == b" " + text.encode() else []
                 for ids, text in zip(right, texts)]
        return [self.a.encode(" " + text) if ids else [] for ids, text in zip(right, texts)], right

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        if len(self.known) > KNOWN_WINDOWS:
            self.forget()
        left, right = self.encode(texts)
        n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (left, right))
        a, b = (np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in (left, right))
        # texts lie end to end, so byte offsets are unique, and every text begins with a space
        size_a, size_b = self.size_a[a], self.size_b[b]
        begins_a, begins_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        anchors = np.intersect1d(begins_a[self.spaced_a[a]], begins_b[self.spaced_b[b]], assume_unique=True)
        cuts_a = np.append(np.searchsorted(begins_a, anchors), len(a))
        cuts_b = np.append(np.searchsorted(begins_b, anchors), len(b))
        # the ids of both sides are a window's key; the second side's are marked
        key_a, key_b = a.astype(np.uint32).tobytes(), (b | 1 << 31).astype(np.uint32).tobytes()
        at_a, at_b = (4 * cuts_a).tolist(), (4 * cuts_b).tolist()
        keys = [key_a[i:x] + key_b[j:y] for i, x, j, y in zip(at_a, at_a[1:], at_b, at_b[1:])]
        new = {}
        for place, key in enumerate(keys):
            if key not in self.known:
                self.known[key] = len(self.known)
                new[place] = None
        if new:
            fresh = np.fromiter(new, dtype=np.int64)
            take_a, _ = _spans(cuts_a[fresh], cuts_a[fresh + 1])
            take_b, ends = _spans(cuts_b[fresh], cuts_b[fresh + 1])
            last = np.zeros(len(take_b), dtype=bool)
            last[ends - 1] = True
            self.learn(a[take_a], b[take_b], last)
        windows = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))
        # a text's windows begin at its first token
        bounds = np.searchsorted(cuts_a[:-1], np.append(0, np.cumsum(n_a)))
        totals = np.concatenate([np.zeros((1, 3), dtype=np.int64), np.cumsum(self.counts[windows], axis=0)])
        totals = totals[bounds[1:]] - totals[bounds[:-1]]
        groups = list(map(self.groups.__getitem__, windows.tolist()))
        groups = [";".join(groups[i:j]) for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        pairs, times, ends = self.linked(windows, np.repeat(np.arange(len(texts)), np.diff(bounds)), len(texts))
        return {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(totals[:, 0]),
                "n_links": pa.array(totals[:, 1]), "groups": pa.array(groups, pa.string()),
                "pairs": pa.ListArray.from_arrays(ends, pa.array(pairs)),
                "times": pa.ListArray.from_arrays(ends, pa.array(times))}

    def linked(self, windows: np.ndarray, text: np.ndarray, texts: int):
        """Each text's distinct id pairs, how often it links them, and where its pairs begin and end."""
        sizes = self.counts[:, 2]
        ends = np.cumsum(sizes)
        place, _ = _spans((ends - sizes)[windows], ends[windows])
        text = np.repeat(text, sizes[windows])
        pairs = self.pairs[place]
        order, first, times = _tallied(pairs, text, self.times[place])
        bounds = np.searchsorted(text[order][first], np.arange(texts + 1)).astype(np.int32)
        return pairs[order][first], times, pa.array(bounds)


def _spans(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each begin up to its end, one span after the other, and where spans end among them."""
    sizes = ends - begins
    stops = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(begins - stops + sizes, sizes), stops


def _tallied(pairs: np.ndarray, owner: np.ndarray, times: np.ndarray | None = None):
    """An order by owner and pair, the first place of each there, and how often each occurs."""
    order = np.lexsort((pairs, owner))
    one, two = pairs[order], owner[order]
    new = np.ones(len(pairs), dtype=bool)
    new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    first = np.flatnonzero(new)
    if times is None:
        return order, first, np.diff(first, append=len(pairs))
    return order, first, np.add.reduceat(times[order], first) if len(first) else times


COLUMNS = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<long>")


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Encode every text with two vocabularies and align their tokens.

    ``byte_level`` is a byte-level vocabulary (JSON) and encodes a space and the
    text; ``pieces`` is a ``sentencepiece`` model, which adds that space itself.
    By default they are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names.  Special tokens written out in a text are
    plain text.

    Returns one row per input row: ``doc_id``; ``n_a`` and ``n_b`` (tokens);
    ``n_groups`` (stretches between neighbouring places where tokens of both end);
    ``n_links`` (pairs of tokens within a group); ``groups`` (``a1,a2|b1;a3|b2``,
    ids in text order); and ``pairs`` with ``times``: each linked id pair, the
    first id in the upper 32 bits, and how often it is linked.  Null and empty
    texts, and those that either vocabulary can't spell out exactly, have no
    tokens, zero counts and an empty ``groups``.  Repeated rows are aligned each;
    other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    context = docs.sparkSession.sparkContext
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = context.broadcast(file.read())
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = context.broadcast(file.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(spec.value, model.value)
            sizes = np.cumsum(batch.column("chars").to_numpy())
            cuts = np.searchsorted(sizes, np.arange(BATCH_CHARS, sizes[-1] + BATCH_CHARS, BATCH_CHARS)) + 1 if len(sizes) else []
            start = 0
            for end in np.unique(np.minimum(cuts, len(batch))).tolist():
                part = batch.slice(start, end - start)
                start = end
                columns = {"doc_id": part.column("doc_id")} | aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
            .withColumn("chars", F.length("text").cast("long")).mapInArrow(align, f"doc_id long, {COLUMNS}"))


def with_link_counts(aligned: DataFrame, common: int = COMMON_PAIRS) -> DataFrame:
    """Weigh each document's links by how many documents link the same id pair.

    Replaces ``pairs`` and ``times`` by ``n_best`` (links whose pair is linked in
    more documents than any other pair of its first id, ties included) and
    ``count_sum`` (those document counts, summed over all links).
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "aligned-tokens")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    first = Window.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of the other vocabulary
    path = scratch_path(spark, "linked-pairs")
    (stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs"))
     .withColumn("best", F.col("docs") == F.max("docs").over(first)).write.parquet(path))
    counts = spark.read.parquet(path)
    # powers of two from the top, as long as their pairs fit
    levels = counts.groupBy(F.floor(F.log2("docs")).alias("level")).count().orderBy(F.desc("level")).collect()
    least, room = 1 << 62, common
    for level, pairs in levels:
        room -= pairs
        if room < 0:
            break
        least = 1 << level
    links = stored.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    frequent = F.broadcast(counts.where(F.col("docs") >= least))
    found = links.join(frequent, "pair").groupBy("_row").agg(*sums)
    if room < 0:
        rare = links.join(frequent, "pair", "left_anti").join(counts.where(F.col("docs") < least), "pair")
        found = (found.union(rare.groupBy("_row").agg(*sums)).groupBy("_row")
                 .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (stored.drop("pairs", "times").join(found, "_row", "left").drop("_row")
            .withColumns({x: F.coalesce(x, F.lit(0)) for x in ("n_best", "count_sum")}))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    aligned = align_tokens(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
