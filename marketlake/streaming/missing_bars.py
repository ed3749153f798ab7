"""Alerts for companies whose daily bar has not arrived when the daily job runs.

The job runs at 20:00 UTC.  Each run first reads the quotes that have landed
since the last one, as a stream, and keeps per ticker and date only the first
job that knew of a bar: a few rows a day, however many quotes land.  It then
checks each date whose deadline has passed, once.  Quotes that land twice, or
again after a stop, leave those first jobs as they are, and a bar that arrives
after the deadline comes too late to change an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import MICROS_PER_DAY, local_date, to_utc_micros
from marketlake.operators.quotes import in_universe
from marketlake.session import scratch_path
from marketlake.sources.sinks import append_new_rows, stored_or_empty
from marketlake.sources.tables import read_table
from marketlake.streaming.quotes import quote_stream
from marketlake.streaming.runner import landed_table, run_available

#: When the daily job runs, in UTC.
JOB_HOUR = 20

ARRIVALS = "ticker string, date date, known_on date, traded_on date"
CHECKED = "date date"
ALERTS = "ticker string, date date, last_date date"


def first_job_after(fetched_at: Column | str) -> Column:
    """The date of the first daily job that knows of a row: one fetched at 20:00 sharp is still in time."""
    shifted = F.unix_micros(fetched_at) + (24 - JOB_HOUR) * 3_600_000_000 - 1
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def arrivals(quotes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per ticker and local date the first jobs that knew of a bar, and of one with volume.

    Rows without ``ts`` or ``fetched_at`` tell nothing and are left out.
    """
    known = first_job_after("fetched_at")
    return (in_universe(quotes, tickers).where("ts IS NOT NULL AND fetched_at IS NOT NULL")
            .groupBy("ticker", local_date("ts").alias("date"))
            .agg(F.min(known).alias("known_on"), F.min(F.when(F.col("volume") > 0, known)).alias("traded_on")))


def missed_bars(seen: DataFrame, tickers: DataFrame, days: DataFrame) -> DataFrame:
    """One row per date of ``days`` and active company listed by then that had no bar in time.

    ``last_date`` is the newest earlier date of which the job had a bar by then,
    null if there is none.  ``seen`` has one row per ticker and date, as
    ``arrivals`` gives them; ``days`` holds each date once.
    """
    first, last = days.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return days.sparkSession.createDataFrame([], ALERTS)
    companies = (tickers.where("is_active AND ticker IS NOT NULL").groupBy(F.concat("ticker", F.lit(".JK")).alias("ticker"))
                 .agg(F.min("listed_on").alias("listed_on")).where(F.col("listed_on") <= F.lit(last)))
    due = (companies.select("ticker", F.explode(F.sequence(F.greatest("listed_on", F.lit(first)), F.lit(last))).alias("date"))
           .join(days, "date"))
    missed = due.join(seen.where("known_on <= date").select("ticker", "date"), ["ticker", "date"], "left_anti")
    # a bar counts from the job that knew of it, but never before its own date
    events = (seen.select("ticker", F.greatest("known_on", "date").alias("job"), F.col("date").alias("seen"), F.lit(None).cast("date").alias("date"))
              .unionByName(missed.select("ticker", F.col("date").alias("job"), F.lit(None).cast("date").alias("seen"), "date")))
    so_far = Window.partitionBy("ticker").orderBy("job").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("last_date", F.max("seen").over(so_far)).where("date IS NOT NULL").select("ticker", "date", "last_date")


def run_missing_bar_alerts(spark: SparkSession, stream: DataFrame, tickers: DataFrame, out_path: str, checkpoint: str,
                           now: dt.datetime) -> None:
    """Read what has landed, then append the alerts of all dates due by ``now`` to ``{out_path}/alerts``.

    A date is checked when some company traded on it and its bar was in time, so
    holidays raise nothing.  Checked dates are noted after their alerts are
    stored; a run that stops in between checks them again and adds nothing twice.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        arrivals(batch, tickers).write.mode("append").parquet(f"{out_path}/arrivals")
    run_available(stream, process, checkpoint)

    seen = (stored_or_empty(spark, f"{out_path}/arrivals", ARRIVALS).groupBy("ticker", "date")
            .agg(F.min("known_on").alias("known_on"), F.min("traded_on").alias("traded_on")))
    due_by = dt.date(1970, 1, 1) + dt.timedelta(days=(to_utc_micros(now) - JOB_HOUR * 3_600_000_000) // MICROS_PER_DAY)
    days = (seen.where((F.col("traded_on") <= F.col("date")) & (F.col("date") <= F.lit(due_by))).select("date").distinct()
            .join(stored_or_empty(spark, f"{out_path}/checked", CHECKED), "date", "left_anti")).persist()
    try:
        append_new_rows(missed_bars(seen, tickers, days), f"{out_path}/alerts", keys=["ticker", "date"])
        days.write.mode("append").parquet(f"{out_path}/checked")
    finally:
        days.unpersist()


def missing_bar_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts of every date that the landed quotes cover."""
    base = scratch_path(spark, "missing_bar_alerts")
    run_missing_bar_alerts(spark, quote_stream(spark, landed_table(root, "quotes")), read_table(spark, root, "tickers"),
                           f"{base}/watch", f"{base}/checkpoint", dt.datetime.now(dt.timezone.utc))
    return stored_or_empty(spark, f"{base}/watch/alerts", ALERTS)
