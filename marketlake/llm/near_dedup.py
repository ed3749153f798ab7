"""Near duplicates: documents whose sets of word shingles overlap by three quarters.

*Signatures.*  Min-max hashing keeps the smallest and the largest value under
each permutation, so half the hash evaluations fill a signature of a given
length.  Documents that share a band of it are candidates.

*Large groups.*  Thousands of copies of one text share a bucket.  Instead of all
their pairs, every member is compared with the bucket's most central one - the
one that shares most buckets overall, usually the text the others derive from.
Where a bucket still holds several components, its members go through an exact
prefix-filter join, which pairs only documents that can reach the threshold.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected
from marketlake.llm.documents import NO_ID, keyed, table
from marketlake.llm.windows import U64, blocks, combine, string_names, window_starts
from marketlake.llm.words import CASELESS_BYTES, word_names
from marketlake.session import ensure_checkpoint_dir, scratch_path

#: Words in a shingle.
SHINGLE = 5
#: Percentage of shared shingles from which documents are linked.
PERCENT = 75
#: Bands of two permutations each; at the threshold a pair misses all of them once in some millions.
BANDS = 40

_RANDOM = np.random.default_rng(23)
_PERMUTATIONS = _RANDOM.integers(0, 2**63, 2 * BANDS, dtype=np.uint64) * U64(2) + U64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, end to end, and how many each has."""
    words, ends = word_names(texts, CASELESS_BYTES)
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    sets = []
    grams, _ = string_names(words, SHINGLE)
    for a, b in zip(begins.tolist(), ends.tolist()):
        if b - a >= SHINGLE:
            sets.append(np.unique(grams[a:b - SHINGLE + 1]))
        elif b > a:
            sets.append(string_names(words[a:b], b - a)[0] ^ U64(b - a))
        else:
            sets.append(words[:0])
    return (np.concatenate(sets) if sets else words[:0]), np.array([len(s) for s in sets], dtype=np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, sizes = shingle_sets(batch.column("text"))
        full = np.flatnonzero(sizes)
        ends = np.cumsum(sizes[full])
        prints = np.zeros((2, len(sizes)), dtype=np.uint64)
        bands = np.zeros((len(full), BANDS), dtype=np.uint64)
        row = 0
        for end in _chunks(ends):
            begin = ends[row - 1] if row else 0
            own = shingles[begin:ends[end - 1]]
            firsts = np.concatenate([[0], ends[row:end - 1] - begin])
            for k, level in enumerate((50, 51)):
                prints[k, full[row:end]] = np.add.reduceat(combine(own, own >> U64(32), level), firsts)
            for band in range(BANDS):
                name = np.full(end - row, band, dtype=np.uint64)
                for permutation in _PERMUTATIONS[2 * band:2 * band + 2]:
                    value = own * permutation
                    name = combine(name, np.minimum.reduceat(value, firsts), 52)
                    name = combine(name, np.maximum.reduceat(value, firsts), 53)
                bands[row:end, band] = name
            row = end
        lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("doc_id", "id", "tag")), pa.array(sizes),
             *(pa.array(x.view(np.int64)) for x in prints),
             pa.ListArray.from_arrays(pa.array(lists), pa.array(bands.ravel().view(np.int64)))],
            names=["doc_id", "id", "tag", "size", "print", "print2", "bands"])


def _chunks(ends: np.ndarray, size: int = 1 << 15) -> list[int]:
    """Row numbers that cut a batch into pieces of about ``size`` shingles."""
    if not len(ends):
        return []
    cuts = np.searchsorted(ends, np.arange(size, ends[-1], size)) + 1
    return np.unique(np.append(cuts, len(ends))).tolist()


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets overlap enough."""
    for batch in batches:
        sides = []
        for name in ("text_a", "text_b"):
            shingles, sizes = shingle_sets(batch.column(name))
            sides.append(np.split(shingles, np.cumsum(sizes)[:-1]) if len(sizes) else [])
        linked = []
        for a, b in zip(*sides):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, sizes = shingle_sets(batch.column("text"))
        row = np.repeat(np.arange(len(sizes)), sizes)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(batch.column(x).to_numpy()[row]) for x in ("node", "component")), pa.array(sizes[row]),
             pa.array(shingles.view(np.int64))], names=["node", "component", "size", "shingle"])


def link_near_copies(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by near copies.

    A document's set holds its distinct shingles of five words (A-Z in lower
    case, ASCII white space between words); shorter texts are one shingle.  Two
    documents are linked if they share at least 75 % of their shingles.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links, null first), ``kept``
    (``doc_id`` is that one), ``first`` (the row has the smallest ``id`` and
    ``tag`` of its group, so one document of each group has it, also where ids
    are missing or repeated), and ``id`` and ``tag``, which identify the row in
    ``documents.keyed``.  Null and empty texts, and those without words, are
    linked with nothing; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = keyed(docs)
    signed = texts.select("doc_id", "id", "tag", "text").mapInArrow(
        _sign, "doc_id long, id long, tag long, size long, print long, print2 long, bands array<long>").checkpoint()
    # documents with equal sets are one node, so exact copies cost nothing below
    nodes = (signed.where("size > 0").groupBy("print", "print2")
             .agg(F.min(F.struct("id", "tag", "bands")).alias("first"))
             .select("print", "print2", "first.*").withColumn("node", F.monotonically_increasing_id()).checkpoint())
    members = (nodes.select("node", F.explode("bands").alias("bucket"))
               .withColumn("members", F.count("*").over(Window.partitionBy("bucket")))
               .where("members > 1").checkpoint())
    # only candidates' texts move again, so they are set aside once
    aside = scratch_path(docs.sparkSession, "candidate-texts")
    (nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "id", "tag")
     .join(texts.select("id", "tag", "text"), ["id", "tag"]).dropDuplicates(["node"])
     .select("node", "text").write.parquet(aside))
    text = docs.sparkSession.read.parquet(aside)

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (text.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
            _confirm, "a long, b long").checkpoint()

    central = members.groupBy("node").agg(F.sum("members").alias("weight"))
    leaders = (members.join(central, "node").groupBy("bucket")
               .agg(F.max(F.struct("weight", "node")).alias("leader")).select("bucket", "leader.node"))
    links = confirmed(members.join(leaders.withColumnRenamed("node", "a"), "bucket")
                      .select("a", F.col("node").alias("b")).where("a != b").distinct())
    found = connected(links)

    component = F.coalesce("component", "node").alias("component")
    placed = members.join(found, "node", "left").select("node", "bucket", component)
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    unsure = placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct()
    more = confirmed(_reachable_pairs(unsure.join(text, "node").select("node", "component", "text")))
    found = connected(links.union(more))

    grouped = nodes.join(found, "node", "left").select("print", "print2", "id", "tag", component)
    smallest = grouped.groupBy("component").agg(F.min(F.struct("id", "tag")).alias("least"))
    grouped = grouped.join(smallest, "component").select("print", "print2", "least")
    own = F.struct("id", "tag")
    least = F.when(F.col("size") > 0, F.col("least")).otherwise(own)
    return (signed.drop("bands").join(grouped, ["print", "print2"], "left").withColumn("least", least).select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("least.id") != NO_ID, F.col("least.id")).alias("component_id"),
        (F.col("least.id") == F.col("id")).alias("kept"), (F.col("least") == own).alias("first"), "id", "tag"))


def _reachable_pairs(texts: DataFrame) -> DataFrame:
    """Pairs of nodes in different components that may still reach the threshold.

    Shingles are ordered from rare to frequent.  Two sets that overlap enough
    share a shingle within the first ``size - required + 1`` of both, and those
    of a strongly altered copy are its own.  So shingles that only one node has
    take up places but make no pairs, and neither do shingles that occur in one
    component only.
    """
    shingles = texts.mapInArrow(_shingles, "node long, component long, size long, shingle long").withColumn(
        "nodes", F.count("*").over(Window.partitionBy("shingle")))
    place = F.row_number().over(Window.partitionBy("node").orderBy("nodes", "shingle"))
    one = Window.partitionBy("shingle")
    prefix = (shingles.withColumn("place", place)
              .where((F.col("nodes") > 1) & (100 * (F.col("size") - F.col("place") + 1) >= PERCENT * F.col("size")))
              .where("nodes > 1")
              .withColumn("mixed", F.min("component").over(one) != F.max("component").over(one)).where("mixed")
              .select("node", "component", "size", "place", "shingle").checkpoint())
    a, b = (prefix.select("shingle", *(F.col(x).alias(f"{x}_{side}") for x in ("node", "component", "size", "place")))
            for side in "ab")
    # what can still be shared from this shingle on, against what the threshold asks of both sets
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b")) + 1
    enough = (100 + PERCENT) * left >= PERCENT * (F.col("size_a") + F.col("size_b"))
    return (a.join(b, "shingle").where((F.col("component_a") < F.col("component_b")) & enough)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its shingle count and the group of near copies it belongs to."""
    return link_near_copies(table(spark, folder, "documents")).drop("first", "id", "tag")
