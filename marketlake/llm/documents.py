"""Reading document tables, and the key that tells documents apart."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a missing ``doc_id`` wherever documents are ordered or joined.
NO_ID = -(2**63)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def text_tag(text: Column) -> Column:
    """A checksum of 63 bits: of billions of texts hardly two share it."""
    return F.shiftleft(F.crc32(text), 31).bitwiseOR(F.xxhash64(text).bitwiseAND(F.lit(2**31 - 1)))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that also separates documents sharing an id.

    ``id`` is the id with null as the smallest value; ``tag`` is a checksum of
    the text.  Rows equal in both count as the same document landed twice.
    Missing texts read as empty.  Other columns are left out, whatever their names.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_tag(F.col("text")).alias("tag"), "text")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch's texts, end to end, and each text's end."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets[1:] - offsets[0]
