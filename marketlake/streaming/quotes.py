"""Continuous quote ingest and daily bars.

Quotes arrive as Parquet files, in landing (``seq``) order, up to 60 days
late, and a batch may land twice.  Each micro-batch:

1. cleans its rows (universe, NaN as null, once per seq) and appends the ones
   whose ``(month, seq)`` is not stored yet to the prices table;
2. for daily bars, recomputes the bars of the local dates the batch touched
   from the prices table (month partitions pruned, then the touched dates)
   and replaces those date partitions of the bars table.

No streaming state is kept, so lateness has no bound and the result always
equals the batch backfill over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.dates import local_day_bounds, utc_instant
from marketlake.operators.dimensions import sized_broadcast
from marketlake.operators.quotes import universe_rows
from marketlake.plans.prices import PRICES_CLUSTER, QUOTE_COLUMNS, bars_by_date, read_prices, with_storage_keys
from marketlake.session import scratch_path
from marketlake.sources.sinks import append_new_rows, replace_partitions, stored_or_empty
from marketlake.sources.tables import read_table
from marketlake.streaming.runner import NO_AGE_LIMIT, landed_table, persisted, run_available


def quote_stream(spark: SparkSession, folder: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None, max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """Landed quote files as a stream with the declared schema.

    Files are taken in modification-time order, which is landing order, and
    however old they are; ``max_file_age`` limits that.
    """
    reader = spark.readStream.schema(schemas.QUOTES).option("maxFileAge", max_file_age)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ingest_batch(batch: DataFrame, tickers: DataFrame, prices_path: str) -> DataFrame:
    """Append the batch's new cleaned rows; returns the cleaned batch rows."""
    rows = with_storage_keys(universe_rows(batch, tickers))
    append_new_rows(rows, prices_path, keys=["month", "seq"], partition_by=["month"],
                    cluster_by=PRICES_CLUSTER)
    return rows


def refresh_daily_bars(spark: SparkSession, days: DataFrame, prices_path: str, bars_path: str) -> None:
    """Recompute and replace the daily bars of the ``(month, date)`` pairs in
    ``days`` from the prices table."""
    touched = sized_broadcast(days.distinct())
    first, last = days.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return
    # A literal UTC range over the touched days lets Parquet skip row groups
    # outside it (the files are ordered by date); the semi join then keeps the
    # touched days exactly, and month partitions are pruned.
    window = (F.col("ts") >= utc_instant(local_day_bounds(first)[0])) & (F.col("ts") < utc_instant(local_day_bounds(last)[1]))
    months = F.col("month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)))
    prices = (read_prices(spark, prices_path)
              .filter(months & window)
              .join(touched, ["month", "date"], "left_semi")
              .drop("date", "month"))
    replace_partitions(bars_by_date(prices), bars_path, ["date"])


def run_quote_ingest(spark: SparkSession, stream: DataFrame, tickers: DataFrame,
                     prices_path: str, checkpoint: str) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, tickers, prices_path)
    run_available(stream, persisted(process), checkpoint)


def run_daily_bars(spark: SparkSession, stream: DataFrame, tickers: DataFrame,
                   prices_path: str, bars_path: str, checkpoint: str) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = ingest_batch(batch, tickers, prices_path)
        refresh_daily_bars(spark, rows.select("month", "date"), prices_path, bars_path)
    run_available(stream, persisted(process), checkpoint)


def streaming_quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed quotes into a fresh prices table; returns the table."""
    base = scratch_path(spark, "streaming_quote_ingest")
    run_quote_ingest(spark, quote_stream(spark, landed_table(root, "quotes")),
                     read_table(spark, root, "tickers"), f"{base}/prices", f"{base}/checkpoint")
    return read_prices(spark, f"{base}/prices").select(*QUOTE_COLUMNS)


def streaming_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed quotes into fresh prices and daily bars tables; returns the bars."""
    base = scratch_path(spark, "streaming_daily_bars")
    run_daily_bars(spark, quote_stream(spark, landed_table(root, "quotes")),
                   read_table(spark, root, "tickers"), f"{base}/prices", f"{base}/bars",
                   f"{base}/checkpoint")
    bars = stored_or_empty(spark, f"{base}/bars", "ticker string, open double, high double, low double, close double, "
                           "volume long, date date")
    return bars.select("ticker", "date", "open", "high", "low", "close", "volume")


