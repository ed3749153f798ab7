"""Exact duplicates, found by exchanging compressed fingerprints before any text moves.

Each sender - one partition of documents - sorts its fingerprints, drops its own
repeats, splits the list by owner (a range of fingerprints) and sends every
owner one Golomb-coded list of gaps: a few bits more than the gaps' entropy
instead of eight bytes each.  Owners merge the lists and answer each sender with
a bitmap of the entries that others hold too.  Only documents flagged this way
have their texts shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.documents import keyed, table
from marketlake.llm.words import SPACES
from marketlake.session import ensure_checkpoint_dir

#: Fingerprints that one owner merges, about.
OWNER_ROWS = 2_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending 64-bit values as Golomb-Rice coded gaps: unary quotients, then the remainders' bits."""
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = max(1, int(values[-1]) // len(values))
    low = min(63, max(0, mean.bit_length() - 1))
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - low:]
    return bytes([low]) + np.packbits(np.concatenate([unary, rest.ravel()])).tobytes()


def golomb_decode(code: bytes, count: int) -> np.ndarray:
    """The values that ``golomb_encode`` packed."""
    if not count:
        return np.empty(0, dtype=np.uint64)
    low, bits = code[0], np.unpackbits(np.frombuffer(code, dtype=np.uint8, offset=1))
    # the unary part ends with its count-th 1, the remainders fill the rest
    stops = np.flatnonzero(bits)[:count]
    quotients = np.diff(stops, prepend=-1) - 1
    rest = np.zeros((count, 64), dtype=np.uint8)
    rest[:, 64 - low:] = bits[stops[-1] + 1:stops[-1] + 1 + count * low].reshape(count, low)
    rest = np.packbits(rest, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(low)) + rest, dtype=np.uint64)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        digests = [hashlib.sha256(text.as_py().translate(None, SPACES)) for text in texts]
        prints = np.frombuffer(b"".join(d.digest()[:8] for d in digests), dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(x) for x in ("doc_id", "id", "tag", "chars")), pa.array(prints),
             pa.array([d.hexdigest() for d in digests], pa.string())],
            names=["doc_id", "id", "tag", "chars", "print", "sha"])


def _owned(prints: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, whether each was there twice, and where each owner's range begins."""
    values, counts = np.unique(prints.view(np.uint64), return_counts=True)
    bounds = [(k << 64) // owners for k in range(1, owners)]
    return values, counts > 1, np.searchsorted(values, np.array([0, *bounds], dtype=np.uint64))


def _send(owners: int):
    def send(key: tuple, rows: pa.Table) -> pa.Table:
        values, twice, begins = _owned(rows["print"].to_numpy(), owners)
        ranges = [(k, a, b) for k, (a, b) in enumerate(zip(begins, [*begins[1:], len(values)])) if b > a]
        return pa.table({
            "sender": pa.array([key[0].as_py()] * len(ranges), pa.int32()),
            "owner": pa.array([k for k, _, _ in ranges], pa.int32()),
            "entries": pa.array([int(b - a) for _, a, b in ranges], pa.int32()),
            "code": pa.array([golomb_encode(values[a:b]) for _, a, b in ranges], pa.binary()),
            "twice": pa.array([np.packbits(twice[a:b]).tobytes() for _, a, b in ranges], pa.binary())})
    return send


def _answer(key: tuple, lists: pa.Table) -> pa.Table:
    """An owner's reply to each sender: which of its entries occur more than once anywhere."""
    counts = lists["entries"].to_pylist()
    values = [golomb_decode(code.as_py(), n) for code, n in zip(lists["code"], counts)]
    merged = np.concatenate(values)
    _, place, total = np.unique(merged, return_inverse=True, return_counts=True)
    repeated = np.split(total[place] > 1, np.cumsum(counts)[:-1])
    own = [np.unpackbits(np.frombuffer(t.as_py(), dtype=np.uint8), count=n).astype(bool)
           for t, n in zip(lists["twice"], counts)]
    return pa.table({"sender": lists["sender"], "owner": lists["owner"],
                     "bits": pa.array([np.packbits(a | b).tobytes() for a, b in zip(repeated, own)], pa.binary())})


def _flag(owners: int):
    def flag(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """A sender's documents whose fingerprint the bitmaps mark."""
        prints = rows["print"].to_numpy().view(np.uint64)
        values, _, begins = _owned(prints, owners)
        marked, stops = np.zeros(len(values), dtype=bool), [*begins[1:], len(values)]
        for owner, bits in zip(replies["owner"].to_pylist(), replies["bits"]):
            a, b = begins[owner], stops[owner]
            marked[a:b] = np.unpackbits(np.frombuffer(bits.as_py(), dtype=np.uint8), count=b - a)
        return rows.filter(pa.array(marked[np.searchsorted(values, prints)])).select(["id", "tag"])
    return flag


def mark_exact_copies(docs: DataFrame, owner_rows: int = OWNER_ROWS) -> DataFrame:
    """Say of each document which of its equal ones stays.

    Texts are equal when they are identical without ASCII white space.  Of equal
    texts the one with the most code points stays, then the smallest ``doc_id``
    (null first), then the first stored of repeated rows.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the text without white space), and ``id`` and
    ``tag``, which identify the row in ``documents.keyed``.  Null texts count as
    empty, and all empty texts are equal; other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = keyed(docs)
    prints = (texts.withColumn("chars", F.length("text")).select("doc_id", "id", "tag", "chars", "text")
              .mapInArrow(_fingerprints, "doc_id long, id long, tag long, chars int, print long, sha string")
              .withColumns({"sender": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
              .checkpoint())  # senders must find the same rows again when the answers come
    owners = max(1, -(-prints.count() // owner_rows))
    held = prints.select("sender", "id", "tag", "print").groupBy("sender")
    lists = held.applyInArrow(_send(owners), "sender int, owner int, entries int, code binary, twice binary")
    replies = lists.groupBy("owner").applyInArrow(_answer, "sender int, owner int, bits binary")
    suspects = held.cogroup(replies.groupBy("sender")).applyInArrow(_flag(owners), "id long, tag long").distinct()
    normal = F.translate("text", SPACES.decode(), "")
    groups = (texts.join(suspects, ["id", "tag"], "left_semi")
              .select(normal.alias("normal"), F.struct((-F.length("text")).alias("less"), "id", "doc_id").alias("order"))
              .groupBy("normal").agg(F.min("order").alias("best"), F.count("*").alias("group_size"))
              .select(F.sha2("normal", 256).alias("sha"), "best", "group_size"))
    first = F.min("row").over(Window.partitionBy("sha", "id", "chars"))
    return (prints.withColumn("first", F.col("row") == first).join(groups, "sha", "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first") & (F.col("best.id") == F.col("id")) & (-F.col("best.less") == F.col("chars")),
                   F.lit(True)).alias("kept"),
        F.col("sha").alias("text_sha256"), "id", "tag"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal one that stays and how many equal ones there are."""
    return mark_exact_copies(table(spark, folder, "documents")).drop("id", "tag")
