"""Text quality scores from a generalised additive model with pairwise interactions.

A score is a sum of table lookups: every feature of a text falls in a bin, and
bins and pairs of bins have learnt additions.  The tables are boosted in cycles:
each step fits a shallow tree to one feature (or pair) and adds a small part of
it, so features share the credit and every table stays readable on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.documents import table, text_bytes
from marketlake.llm.words import SPACES, word_names

#: Labelled documents that the model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Score from which a document counts as good.
THRESHOLD = 0.7
BINS = 32
MAIN_ROUNDS, PAIR_ROUNDS, PAIRS = 120, 40, 8
RATE = 0.15

#: Kinds of bytes whose shares are features; everything else is a symbol.
BYTE_KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
              "space": SPACES, "stop": b".,;:", "mark": b"!?", "other": bytes(range(128, 256))}
FEATURES = ["symbol", *BYTE_KINDS, "words", "word_length", "distinct_words", "top_word", "same_next_word", "line_length"]

_KIND = np.zeros(256, dtype=np.int64)
for _k, _chars in enumerate(BYTE_KINDS.values(), 1):
    _KIND[list(_chars)] = _k


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text."""
    data, ends = text_bytes(texts)
    begins = np.concatenate([[0], ends[:-1]])
    words, word_ends = word_names(texts)
    out = np.zeros((len(ends), len(FEATURES)))
    kinds = 1 + len(BYTE_KINDS)
    word_begins = np.concatenate([[0], word_ends[:-1]])
    for i, (a, b, c, d) in enumerate(zip(begins.tolist(), ends.tolist(), word_begins.tolist(), word_ends.tolist())):
        if a == b:
            continue
        text, own = data[a:b], words[c:d]
        out[i, :kinds] = np.bincount(_KIND[text], minlength=kinds) / (b - a)
        lines = 1 + np.count_nonzero(text == 10)
        if d > c:
            _, counts = np.unique(own, return_counts=True)
            out[i, kinds:] = (np.log1p(d - c), (b - a) / (d - c), len(counts) / (d - c), counts.max() / (d - c),
                              np.count_nonzero(own[1:] == own[:-1]) / (d - c), (d - c) / lines)
    return out


class Model(NamedTuple):
    """Bin edges per feature, and what each bin and pair of bins adds to the log-odds."""

    edges: list[np.ndarray]
    intercept: float
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def scores(self, values: np.ndarray) -> np.ndarray:
        bins = binned(values, self.edges)
        total = np.full(len(values), self.intercept)
        for own, column in zip(self.tables, bins.T):
            total += own[column]
        for (i, j), own in zip(self.pairs, self.pair_tables):
            total += own[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, values.T)], axis=1)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """What a tree with ``leaves`` leaves over one feature's bins says for each bin."""
    cuts = [0, len(gradient)]
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            if b - a > 1:
                gain = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
                best = max(best, (gain.max(), a + 1 + int(gain.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair of features into four corners: its gain, and what it says for each pair of bins."""
    def corners(x):
        low = x.cumsum(0).cumsum(1)
        return np.stack([low[:-1, :-1], low[:-1, -1:] - low[:-1, :-1], low[-1:, :-1] - low[:-1, :-1],
                         low[-1, -1] - low[:-1, -1:] - low[-1:, :-1] + low[:-1, :-1]])
    g, w = corners(gradient), corners(weight)
    gain = _gain(g, w).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = (g / (w + 1.0))[:, i, j]
    out = np.empty(gradient.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


def fit(values: np.ndarray, labels: np.ndarray) -> Model:
    """Boost the tables on feature rows and their 0/1 labels (without rows: 0.5 for every text)."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    total = np.full(len(labels), np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.empty(0)
             for column in values.T]
    model = Model(edges, float(np.log(share / (1 - share))), np.zeros((values.shape[1], BINS)), [],
                  np.zeros((PAIRS, BINS, BINS)))
    if not len(labels):
        return model
    bins = binned(values, edges)

    def sums(index, size):
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(index, labels - chance, size), np.bincount(index, chance * (1 - chance), size))

    for _ in range(MAIN_ROUNDS):
        for own, column in zip(model.tables, bins.T):
            step = RATE * _tree(*sums(column, BINS))
            own += step
            total += step[column]

    def pair_sums(i, j):
        return (x.reshape(BINS, BINS) for x in sums(bins[:, i] * BINS + bins[:, j], BINS * BINS))

    gains = {(i, j): _pair_tree(*pair_sums(i, j))[0] for i, j in combinations(range(values.shape[1]), 2)}
    model.pairs.extend(sorted(gains, key=gains.get, reverse=True)[:PAIRS])
    for _ in range(PAIR_ROUNDS):
        for (i, j), own in zip(model.pairs, model.pair_tables):
            step = RATE * _pair_tree(*pair_sums(i, j))[1]
            own += step
            total += step[bins[:, i], bins[:, j]]
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("doc_id", "label")), pa.array(list(values), pa.list_(pa.float64()))],
            names=["doc_id", "label", "features"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit the model on at most ``rows`` labelled documents outside the held-out quarter.

    ``labels`` has ``doc_id`` and ``quality``; null labels are left out and
    repeated ones averaged.  Only the text of a document makes its features; of
    documents that share an id the one with the smallest features counts.
    """
    sample = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"))
              .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.round(F.avg("label")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    found = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
             .join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
             .mapInArrow(_featured, "doc_id long, label double, features array<double>")
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.min("features").alias("features"))
             .toArrow().sort_by("doc_id"))  # at most ``rows`` rows
    values = found["features"].combine_chunks()
    return fit(values.flatten().to_numpy().reshape(-1, len(FEATURES)), found["label"].to_numpy())


def _score(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(features(batch.column("text_")))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)],
                                             names=[*batch.schema.names[1:], "score"])
    return score


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null and empty texts are scored as empty."""
    rows = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text_"),
                       F.col("doc_id").cast("long").alias("doc_id"))
    return rows.mapInArrow(_score(model), "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    rows = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text_"), F.struct(*docs.columns).alias("row"))
    schema = rows.select("row").withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(_score(model), schema).where(F.col("score") >= threshold).select("row.*")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones."""
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
