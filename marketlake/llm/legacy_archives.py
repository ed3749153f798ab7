"""Convert ARC web archives, the format before WARC, into WARC archives.

An ARC file declares its own record layout: after the first line comes the
format's version and the names of the fields that every later header line has.
Records are cut by their declared lengths.  What WARC asks for beyond that -
record ids, ISO dates, record types and digests - is derived from the file's
path, the record's offset and its bytes, so converting again gives the same.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records that one WARC file holds at most: about 200 MB of usual pages, as a file is read back in one piece.
RECORDS_PER_FILE = 2_000
#: Bytes of payload that a task hands on at a time.
BATCH_BYTES = 8 << 20

_RECORD = ("record_id string, url string, ip string, date string, mime string, http string, payload binary, "
           "payload_digest string, payload_bytes long, record_type string, refers_to string")
_NAMES = [column.split()[0] for column in _RECORD.split(", ")]
END = "\r\n\r\n"


def unpacked(content: bytes) -> Iterator[bytes]:
    """The bytes of a file in pieces; gzip, with any number of members, is inflated as far as it is sound."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content[:2] == b"\x1f\x8b":  # padding may follow the last member
        inflate = zlib.decompressobj(31)
        while content and not inflate.eof:
            try:
                yield inflate.decompress(content, BATCH_BYTES)
            except zlib.error:
                return
            content = inflate.unconsumed_tail or inflate.unused_data
            if not inflate.unconsumed_tail and not inflate.eof:
                return  # the last member is cut short


class _Pieces(io.RawIOBase):
    """A file over bytes that come in pieces, of which it holds one at a time."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.rest = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.rest:
            piece = next(self.pieces, None)
            if piece is None:
                return 0
            self.rest = memoryview(piece)
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The records of an ARC file after its version block; a damaged tail ends the file."""
    file, fields, end = io.BufferedReader(_Pieces(unpacked(content))), None, 0
    while header := file.readline():
        at, end = end, end + len(header)
        if not header.strip():
            continue  # records are separated by a newline
        values = header.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if fields is None:  # filedesc: its length is last in every version
            if not values[0].startswith("filedesc:") or not values[-1].isdigit():
                return
            version = file.read(int(values[-1]))
            end += len(version)
            lines = version.decode("utf-8", "replace").split("\n")
            if len(lines) < 3:  # cut short
                return
            fields = lines[1].split(" ")
            continue
        if len(values) != len(fields) or not values[-1].isdigit():
            return
        record = dict(zip(fields, values))
        block = file.read(int(record["Archive-length"]))
        end += len(block)
        if len(block) < int(record["Archive-length"]):
            return
        http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        day = record["Archive-date"].ljust(14, "0")
        yield (f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>", record["URL"], record["IP-address"],
               f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z", record["Content-type"],
               http.decode("utf-8", "replace"), payload, digest(payload), len(payload),
               "response" if http else "resource", None)


def warc_records(path: str, content: bytes) -> Iterator[tuple]:
    """The records of a WARC file as written by ``write_warc``."""
    held = b""
    for piece in unpacked(content):
        held, at = held + piece, 0
        while (stop := held.find(b"\r\n\r\n", at)) >= 0:
            lines = held[at:stop].decode("utf-8", "replace").split("\r\n")
            head = dict(line.split(": ", 1) for line in lines[1:])
            end = stop + 4 + int(head["Content-Length"])
            if len(held) < end + len(END):
                break
            block, at = held[stop + 4:end], end + len(END)
            http, _, payload = block.partition(b"\r\n\r\n") if "http" in head["Content-Type"] else (b"", b"", block)
            kind = head["WARC-Type"]
            yield (head["WARC-Record-ID"], head["WARC-Target-URI"], head.get("WARC-IP-Address"), head["WARC-Date"],
                   head.get("WARC-Identified-Payload-Type"), http.decode("utf-8", "replace"),
                   None if kind == "revisit" else payload, head["WARC-Payload-Digest"].removeprefix("sha1:"),
                   None if kind == "revisit" else len(payload), kind, head.get("WARC-Refers-To"))
        held = held[at:]


def _read(parse, names=_NAMES):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string())
                            for n in names])
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for row in parse(path.as_py() or "", content.as_py() or b""):
                    rows.append(row)
                    size += len(row[6] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return read


def convert_arc(files: DataFrame) -> DataFrame:
    """WARC-style records of ARC files, given as ``path`` and ``content`` (plain or gzip).

    ``path`` tells files apart: record ids come from it and from where a record
    begins.  Null, empty and foreign files give no records; a damaged or cut file
    gives the whole records before the damage.  Other columns are ignored.
    """
    return files.select("path", "content").mapInArrow(_read(arc_records), _RECORD)


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Store equal payloads once: the record with the largest ``order`` keeps it, others refer to it."""
    records = records.withColumn("order", order)
    keepers = records.groupBy("payload_digest", "payload_bytes").agg(
        F.max(F.struct("order", "record_id")).alias("keeper")).select("payload_digest", "payload_bytes", "keeper.record_id")
    keepers = keepers.withColumnRenamed("record_id", "keeper")
    again = F.col("record_id") != F.col("keeper")
    return (records.join(keepers, ["payload_digest", "payload_bytes"])
            .withColumns({"record_type": F.when(again, "revisit").otherwise(F.col("record_type")),
                          "refers_to": F.when(again, F.col("keeper")),
                          "payload": F.when(~again, F.col("payload"))}).select(*_NAMES))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files into the new folder ``path``."""
    http = F.when(F.length("http") > 0, F.concat(F.col("http"), F.lit(END))).otherwise(F.lit(""))
    block = F.concat(http.cast("binary"), F.coalesce("payload", F.lit(b"")))
    kind = F.when(F.length("http") > 0, F.lit("application/http; msgtype=response")).otherwise(F.lit("application/octet-stream"))
    fields = {"WARC-Type": F.col("record_type"), "WARC-Record-ID": F.col("record_id"), "WARC-Date": F.col("date"),
              "WARC-Target-URI": F.col("url"), "WARC-IP-Address": F.col("ip"), "WARC-Refers-To": F.col("refers_to"),
              "WARC-Profile": F.when(F.col("refers_to").isNotNull(), F.lit(
                  "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
              "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
              "WARC-Identified-Payload-Type": F.col("mime"), "Content-Type": kind,
              "Content-Length": F.octet_length("block").cast("string")}
    head = F.concat_ws("\r\n", F.lit("WARC/1.0"), *(F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()))
    # the text sink writes each value's bytes as they are; a record ends with two line ends
    (records.withColumn("block", block)
     .select(F.concat(F.concat(head, F.lit(END)).cast("binary"), "block").cast("string").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder; revisits have no payload of their own."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(_read(warc_records), _RECORD)


def archive_again(files: DataFrame, key: Column, path: str) -> DataFrame:
    """Convert ARC files into WARC files in the new folder ``path``, and read them back.

    ``key`` is a record's own key, worked out from its columns, and null ones sort
    first.  Of records with equal payloads the one with the largest key keeps it
    as a ``response``, the others are a ``revisit``.

    Returns one row per record: ``key``, ``payload_bytes`` and ``payload_digest``
    (of the full payload, also for revisits), ``record_type``, and
    ``refers_to_key``, the key of the record that a revisit refers to.
    """
    write_warc(mark_revisits(convert_arc(files), key), path)
    records = read_warc(files.sparkSession, path).withColumn("key", key)
    keepers = records.where("refers_to IS NULL").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("refers_to_key"), F.col("payload_bytes").alias("kept_bytes"))
    return records.select("key", "payload_bytes", "payload_digest", "record_type", "refers_to").join(
        keepers, "refers_to", "left").select(
        "key", F.coalesce("payload_bytes", "kept_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to_key")
