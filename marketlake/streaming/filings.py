"""Continuous filing ingest.

Archives land as files.  Each micro-batch appends one state row per link its
archives serve: the newest copy in the batch and that copy's record (null
ticker when the copy has no usable member).  Reading the state keeps, per link,
the row of the newest copy.  Stored rows are never replaced, so a stop at any
point loses none, and a replayed batch only adds equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.facts import METRICS
from marketlake.plans.filings import all_share_links, corrupt_of, filing_records
from marketlake.session import scratch_path
from marketlake.sources.sinks import append_new_rows, clustered_for_write, stored_or_empty
from marketlake.sources.tables import read_table
from marketlake.streaming.runner import NO_AGE_LIMIT, landed_table, persisted, run_available

RECORD_COLUMNS = ["path", "ticker", "year", "period_code", *METRICS]

# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def archive_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                        max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """Downloaded archives as a ``binaryFile`` stream in the archive schema.

    Archives keep the modification time of their download, which can be far
    older than the newest file already seen; the file source skips files
    older than ``maxFileAge`` relative to that newest file, so the age limit
    is set well beyond the filing history.
    """
    reader = (spark.readStream.format("binaryFile")
              .schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.zip")
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def archive_table_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Archive rows landed as Parquet (the archive schema), as a stream."""
    reader = spark.readStream.schema(schemas.FILING_ARCHIVES).option("maxFileAge", NO_AGE_LIMIT)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _state_rows(records: DataFrame) -> DataFrame:
    return records.select("url", "year", "period_code", "path", "modification_time", "ticker",
                          *[F.col(f"_src_{m}.value").alias(m) for m in METRICS])


def append_state(batch_state: DataFrame, state_path: str) -> None:
    """Add a batch's state rows to those stored before."""
    clustered_for_write(batch_state, ["year"]).write.mode("append").partitionBy("year").parquet(state_path)


def run_filing_ingest(spark: SparkSession, stream: DataFrame, links: DataFrame, tickers: DataFrame,
                      state_path: str, checkpoint: str, rejects_path: str | None = None) -> None:
    """Run the filing stream; corrupt archives of each batch are appended to
    ``rejects_path`` once per path (a replayed batch adds nothing)."""
    share_links = all_share_links(links)

    def process(batch: DataFrame, batch_id: int) -> None:
        records = filing_records(share_links, batch, tickers, keep_empty=True)
        append_state(_state_rows(records), state_path)
        if rejects_path:
            append_new_rows(corrupt_of(batch), rejects_path, keys=["path"])
    run_available(stream, persisted(process), checkpoint)


def stored_records(spark: SparkSession, state_path: str) -> DataFrame:
    """The record of each link's newest copy, for links whose newest copy has one."""
    metrics = ", ".join(f"{m} double" for m in METRICS)
    state = stored_or_empty(spark, state_path, "url string, modification_time timestamp, path string, ticker string, "
                                               f"{metrics}, year int, period_code string")
    newest = F.max_by(F.struct(*RECORD_COLUMNS), F.struct("modification_time", "path"))
    return state.groupBy("url").agg(newest.alias("_s")).select("_s.*").filter(F.col("ticker").isNotNull())


def streaming_filing_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "streaming_filing_ingest")
    run_filing_ingest(spark, archive_table_stream(spark, landed_table(root, "filing_archives")),
                      read_table(spark, root, "filing_links"), read_table(spark, root, "tickers"),
                      f"{base}/state", f"{base}/checkpoint")
    return stored_records(spark, f"{base}/state")
