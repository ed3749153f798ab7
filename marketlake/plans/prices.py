"""Price jobs: quote ingest, validation and OHLCV rollups.

All rollups read cleaned universe rows (``operators.quotes.universe_rows``):
universe tickers only, NaN as null, each landed ``seq`` once.  Period jobs
turn their period into a UTC range on ``ts`` so Parquet skips everything
outside it before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from marketlake import schemas
from marketlake.functions.dates import (
    MICROS_PER_DAY,
    local_date,
    local_day_of,
    previous_month,
    previous_year,
    utc_instant,
)
from marketlake.operators.dimensions import sized_broadcast
from marketlake.operators.ohlcv import ohlcv
from marketlake.operators.quotes import (
    in_universe,
    latest_fetch_per_bar,
    nan_to_null,
    once_per_seq,
    split_rejects,
    universe_rows,
    with_local_date,
)
from marketlake.sources.sinks import append_new_rows, replace_partitions, write_quarantine
from marketlake.sources.tables import read_table

DEFAULT_MONTHLY_AS_OF = "2025-07-01T00:00:00"
DEFAULT_YEARLY_AS_OF = "2025-01-01T00:00:00"

QUOTE_COLUMNS = [f.name for f in schemas.QUOTES.fields]
BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "quotes"), read_table(spark, root, "tickers")


# --------------------------------------------------------------------------
# Ingest and validation
# --------------------------------------------------------------------------

def quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned universe quotes as they are stored in the prices table."""
    quotes, tickers = _inputs(spark, root)
    return universe_rows(quotes, tickers).select(*QUOTE_COLUMNS)


def with_storage_keys(rows: DataFrame) -> DataFrame:
    """Add the prices table's ``date`` (local) and ``month`` (its first day,
    the partition column)."""
    dated = with_local_date(rows)
    return dated.withColumn("month", F.trunc("date", "MM"))


def ingest_quotes(quotes: DataFrame, tickers: DataFrame, prices_path: str) -> DataFrame:
    """Append cleaned universe quotes to the prices table at ``prices_path``.

    The table is partitioned by local month; the anti join on
    ``(month, seq)`` only reads the stored months the batch touches (late
    rows reach back 60 days, so a daily batch touches two or three), and a
    rerun on the same input appends nothing.  Returns the appended rows.
    """
    rows = with_storage_keys(universe_rows(quotes, tickers))
    return append_new_rows(rows, prices_path, keys=["month", "seq"], partition_by=["month"],
                           cluster_by=PRICES_CLUSTER)


# Order of rows inside each month's files: day ranges and single tickers then
# read few row groups.
PRICES_CLUSTER = ["date", "ticker", "ts"]

PRICES_SCHEMA = T.StructType(schemas.QUOTES.fields + [T.StructField("date", T.DateType()),
                                                      T.StructField("month", T.DateType())])


def read_prices(spark: SparkSession, prices_path: str) -> DataFrame:
    """The prices table with its declared schema (``month`` is the partition column)."""
    return spark.read.schema(PRICES_SCHEMA).parquet(prices_path)


def quote_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars that fail validation, one row per seq with its first failing reason."""
    quotes, tickers = _inputs(spark, root)
    _, rejects = split_rejects(quotes, tickers)
    return rejects


def quarantine_quotes(quotes: DataFrame, tickers: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejects to the quarantine table and return the rows that passed."""
    good, rejects = split_rejects(quotes, tickers)
    write_quarantine(rejects, quarantine_path)
    return good


def deduplicated_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One row per (ticker, ts): the latest fetch, with the number of fetches.

    Both steps are aggregations with map-side partial merging, so even a
    batch landed very many times (one seq holding a large share of the rows)
    collapses before it is shuffled.
    """
    quotes, tickers = _inputs(spark, root)
    return latest_fetch_per_bar(universe_rows(quotes, tickers))


def repeated_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars fetched more than once (distinct seqs) for one ticker and timestamp.

    Distinct counts are planned as partial aggregations keyed by the counted
    value, so copies of one seq collapse map-side however many times a batch
    landed.
    """
    quotes = read_table(spark, root, "quotes")
    return (quotes.groupBy("ticker", "ts")
                  .agg(F.count_distinct("seq").alias("fetches"),
                       F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("volume").alias("volumes"),
                       F.min("seq").alias("first_seq"),
                       F.max("seq").alias("last_seq"))
                  .filter(F.col("fetches") > 1))


# --------------------------------------------------------------------------
# Rollups
# --------------------------------------------------------------------------

def bars_by_date(rows: DataFrame) -> DataFrame:
    """Daily bars of cleaned rows: one per ticker and local date."""
    return (ohlcv(with_local_date(rows), ["ticker", "date"])
            .select("ticker", "date", *BAR_COLUMNS))


def bars_by_month(rows: DataFrame) -> DataFrame:
    d = local_date("ts")
    return (ohlcv(rows, ["ticker", F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")])
            .select("ticker", "year", "month", *BAR_COLUMNS))


def bars_by_year(rows: DataFrame) -> DataFrame:
    d = local_date("ts")
    return (ohlcv(rows, ["ticker", F.year(d).cast("int").alias("year")])
            .select("ticker", "year", *BAR_COLUMNS))


def latest_day_filter(rows: DataFrame) -> Column:
    """Filter keeping the rows of ``rows``' latest local date.

    The latest instant is read first (a plain ``max(ts)``, which Parquet can
    answer from file footers when aggregate pushdown is on, returned as exact
    microseconds); the day then becomes a literal UTC range on ``ts`` that
    reaches the Parquet scan, so only row groups of that day are decoded.
    Empty input keeps nothing.
    """
    latest = rows.agg(F.unix_micros(F.max("ts"))).first()[0]
    if latest is None:
        return F.lit(False)
    _, start, end = local_day_of(latest)
    return (F.col("ts") >= utc_instant(start)) & (F.col("ts") < utc_instant(end))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the latest local trading date in the prices table.

    A ticker without a row that day gets no bar.
    """
    quotes, tickers = _inputs(spark, root)
    day = latest_day_filter(in_universe(quotes.select("ticker", "ts"), tickers))
    return bars_by_date(universe_rows(quotes.filter(day), tickers))


def monthly_bars(spark: SparkSession, root: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Bars for the calendar month before the month of ``as_of`` (Jakarta)."""
    period = previous_month(as_of)
    quotes, tickers = _inputs(spark, root)
    rows = universe_rows(quotes.filter(period.ts_filter("ts")), tickers)
    return bars_by_month(rows)


def yearly_bars(spark: SparkSession, root: str, as_of=DEFAULT_YEARLY_AS_OF) -> DataFrame:
    """Bars for the calendar year before the year of ``as_of`` (Jakarta)."""
    period = previous_year(as_of)
    quotes, tickers = _inputs(spark, root)
    rows = universe_rows(quotes.filter(period.ts_filter("ts")), tickers)
    return bars_by_year(rows)


def daily_bars_all(spark: SparkSession, root: str) -> DataFrame:
    quotes, tickers = _inputs(spark, root)
    return bars_by_date(universe_rows(quotes, tickers))


def monthly_bars_all(spark: SparkSession, root: str) -> DataFrame:
    quotes, tickers = _inputs(spark, root)
    return bars_by_month(universe_rows(quotes, tickers))


def yearly_bars_all(spark: SparkSession, root: str) -> DataFrame:
    quotes, tickers = _inputs(spark, root)
    return bars_by_year(universe_rows(quotes, tickers))


def last_bar_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's bar on its own latest local date.

    Only rows on that date are deduplicated and aggregated: the per-ticker
    latest date (one row per ticker, bounded by the universe) is joined back
    first.
    """
    quotes, tickers = _inputs(spark, root)
    members = in_universe(quotes, tickers)
    last = (members.groupBy("ticker").agg(F.max("ts").alias("_last_ts"))
                   .select(F.col("ticker").alias("_t"), local_date("_last_ts").alias("_last_date")))
    on_last = (members.join(sized_broadcast(last), (members["ticker"] == last["_t"]) & (local_date(members["ts"]) == last["_last_date"]), "left_semi"))
    return bars_by_date(once_per_seq(nan_to_null(on_last)))


# --------------------------------------------------------------------------
# Calendar reports
# --------------------------------------------------------------------------

def latest_trading_day(spark: SparkSession, root: str) -> DataFrame:
    """The latest local date in the prices table and its number of rows."""
    quotes, tickers = _inputs(spark, root)
    day = latest_day_filter(in_universe(quotes.select("ticker", "ts"), tickers))
    return (with_local_date(universe_rows(quotes.filter(day), tickers))
            .groupBy(F.col("date").alias("latest_date")).agg(F.count(F.lit(1)).alias("rows")))


def trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct local dates with the number of tickers and bars on each."""
    quotes, tickers = _inputs(spark, root)
    per_ticker_day = (with_local_date(universe_rows(quotes, tickers))
                      .groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("n")))
    return (per_ticker_day.groupBy(F.col("date").alias("trade_date"))
                          .agg(F.count(F.lit(1)).alias("tickers"), F.sum("n").alias("bars")))


def latest_day_missing_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers with quotes but none on the table-wide latest date."""
    quotes, tickers = _inputs(spark, root)
    per_ticker = (in_universe(quotes, tickers).groupBy("ticker")
                  .agg(F.max("ts").alias("_last_ts"))
                  .select("ticker", local_date("_last_ts").alias("last_date")))
    latest = per_ticker.agg(F.max("last_date")).scalar()
    return per_ticker.filter(F.col("last_date") < latest)


def ticker_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month: local dates, bars, zero- and null-volume bars, late bars."""
    quotes, tickers = _inputs(spark, root)
    rows = with_local_date(universe_rows(quotes, tickers))
    # 24 hours, which a calendar day of the session's time zone need not have
    late = F.unix_micros("fetched_at") - F.unix_micros("ts") > MICROS_PER_DAY
    per_day = (rows.groupBy("ticker", "date")
                   .agg(F.count(F.lit(1)).alias("bars"),
                        F.count_if(F.col("volume") == 0).alias("zero_volume_bars"),
                        F.count_if(F.col("volume").isNull()).alias("null_volume_bars"),
                        F.count_if(late).alias("late_bars")))
    return (per_day.groupBy("ticker", F.year("date").cast("int").alias("year"),
                            F.month("date").cast("int").alias("month"))
                   .agg(F.count(F.lit(1)).alias("days"),
                        F.sum("bars").alias("bars"),
                        F.sum("zero_volume_bars").alias("zero_volume_bars"),
                        F.sum("null_volume_bars").alias("null_volume_bars"),
                        F.sum("late_bars").alias("late_bars")))


def top_volume_tickers_monthly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per month, the ``n`` tickers with the greatest summed volume."""
    quotes, tickers = _inputs(spark, root)
    d = local_date("ts")
    monthly = (universe_rows(quotes, tickers)
               .groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"), "ticker")
               .agg(F.sum("volume").alias("volume"))
               .filter(F.col("volume").isNotNull()))
    w = Window.partitionBy("year", "month").orderBy(F.col("volume").desc(), F.col("ticker").asc())
    return (monthly.withColumn("rank", F.row_number().over(w))
                   .filter(F.col("rank") <= n)
                   .select("year", "month", F.col("rank").cast("int"), "ticker", "volume"))


def approx_daily_volume_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per ticker: number of traded days and approximate median and p90 of daily volume.

    ``percentile_approx`` is a mergeable sketch, so a ticker with a large
    share of the rows is still aggregated in bounded memory per task.
    """
    quotes, tickers = _inputs(spark, root)
    daily = (with_local_date(universe_rows(quotes, tickers))
             .groupBy("ticker", "date").agg(F.sum("volume").alias("v"))
             .filter(F.col("v").isNotNull()))
    q = F.percentile_approx(F.col("v").cast("double"), [0.5, 0.9], accuracy)
    return (daily.groupBy("ticker")
                 .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
                 .select("ticker", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_active_tickers_monthly(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per month: approximate distinct ticker strings (HyperLogLog++) and exact rows."""
    quotes = read_table(spark, root, "quotes")
    d = local_date("ts")
    return (quotes.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
                  .agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("active_tickers"),
                       F.count(F.lit(1)).alias("bars")))


# --------------------------------------------------------------------------
# Jobs with sinks
# --------------------------------------------------------------------------

def run_daily_job(spark: SparkSession, root: str, prices_path: str, bars_path: str) -> DataFrame:
    """Daily job: ingest landed quotes, then replace the latest date's bars."""
    quotes, tickers = _inputs(spark, root)
    ingest_quotes(quotes, tickers, prices_path)
    prices = read_prices(spark, prices_path)
    day = latest_day_filter(prices)
    bars = bars_by_date(prices.filter(day).drop("date", "month"))
    replace_partitions(bars, bars_path, ["date"])
    return bars


def run_monthly_job(spark: SparkSession, prices_path: str, bars_path: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Monthly job over the prices table; a rerun replaces the month's bars."""
    period = previous_month(as_of)
    prices = read_prices(spark, prices_path).drop("date", "month").filter(period.ts_filter("ts"))
    bars = bars_by_month(prices)
    replace_partitions(bars, bars_path, ["year", "month"])
    return bars


def run_yearly_job(spark: SparkSession, prices_path: str, bars_path: str, as_of=DEFAULT_YEARLY_AS_OF) -> DataFrame:
    """Yearly job over the prices table; a rerun replaces the year's bars."""
    period = previous_year(as_of)
    prices = read_prices(spark, prices_path).drop("date", "month").filter(period.ts_filter("ts"))
    bars = bars_by_year(prices)
    replace_partitions(bars, bars_path, ["year"])
    return bars


def run_backfill(spark: SparkSession, prices_path: str, out_root: str) -> None:
    """Write all daily, monthly and yearly bars from the prices table."""
    prices = read_prices(spark, prices_path).drop("date", "month")
    replace_partitions(bars_by_date(prices), f"{out_root}/bars_daily", ["date"])
    replace_partitions(bars_by_month(prices), f"{out_root}/bars_monthly", ["year", "month"])
    replace_partitions(bars_by_year(prices), f"{out_root}/bars_yearly", ["year"])
