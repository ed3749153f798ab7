"""Cleaning of landed quote bars.

Landed quotes are dirty: batches land twice (copies share ``seq``), bars are
refetched with other values, NaN appears in prices, and delisted tickers keep
arriving.  ``universe_rows`` is the one cleaning step every price job builds
on:

1. keep rows whose ticker, without the ``.JK`` feed suffix, is a universe code
   (a semi join against the broadcast, size-checked universe);
2. read NaN as null;
3. keep each landed ``seq`` once.

Step 3 is a hash aggregation keyed by ``(ticker, ts, seq)``: copies share all
three, so this is exact, and the key spreads evenly even when one ticker holds
a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import local_date
from marketlake.operators.dimensions import sized_broadcast

FEED_SUFFIX = r"\.JK$"
PRICE_COLUMNS = ["open", "high", "low", "close"]
NAN_COLUMNS = PRICE_COLUMNS + ["dividends", "stock_splits"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits", "fetched_at"]


def bare_ticker(ticker: Column | str) -> Column:
    """The universe code of a feed ticker: the ticker without a trailing ``.JK``."""
    c = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.regexp_replace(c, FEED_SUFFIX, "")


def universe_codes(tickers: DataFrame) -> DataFrame:
    """Universe codes, broadcast when the universe is small.

    Codes are unique in the universe, and the semi and left joins below do
    not multiply rows on repeated codes anyway, so no ``distinct`` (and no
    shuffle) is needed.
    """
    return sized_broadcast(tickers.select(F.col("ticker").alias("_code")))


def in_universe(quotes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Quotes whose bare ticker equals a universe code exactly."""
    codes = universe_codes(tickers)
    return quotes.join(codes, bare_ticker(quotes["ticker"]) == codes["_code"], "left_semi")


def nan_to_null(df: DataFrame, columns: list[str] = NAN_COLUMNS) -> DataFrame:
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in columns if c in df.columns})


def once_per_seq(df: DataFrame) -> DataFrame:
    """One row per landed ``seq``; copies of a seq carry identical values."""
    values = [c for c in VALUE_COLUMNS if c in df.columns]
    return (df.groupBy("ticker", "ts", "seq")
              .agg(*[F.max(c).alias(c) for c in values])
              .select(*[c for c in df.columns]))


def universe_rows(quotes: DataFrame, tickers: DataFrame) -> DataFrame:
    """Cleaned universe quotes: universe tickers only, NaN as null, once per seq."""
    return once_per_seq(nan_to_null(in_universe(quotes, tickers)))


def with_local_date(df: DataFrame, tz: str | None = None) -> DataFrame:
    return df.withColumn("date", local_date("ts") if tz is None else local_date("ts", tz))


def latest_fetch_per_bar(rows: DataFrame) -> DataFrame:
    """One row per ``(ticker, ts)``: the values of the greatest ``seq``.

    ``rows`` must already hold each seq once.  ``fetches`` counts the seqs.
    """
    values = ["open", "high", "low", "close", "volume", "fetched_at"]
    return (rows.groupBy("ticker", "ts")
                .agg(*[F.max_by(c, "seq").alias(c) for c in values],
                     F.max("seq").alias("seq"),
                     F.count(F.lit(1)).alias("fetches"))
                .select("ticker", "ts", *values[:5], "seq", "fetched_at", "fetches"))


# Validation reasons, checked in this order; the first failing one is reported.
REJECT_REASONS = ["unknown_ticker", "missing_close", "inverted_range", "nonpositive_price"]


def _number(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def reject_reason(known: Column) -> Column:
    """First failing validation check of a landed bar, or null when it passes."""
    nonpositive = None
    for c in PRICE_COLUMNS:
        cond = _number(c) & (F.col(c) <= 0)
        nonpositive = cond if nonpositive is None else (nonpositive | cond)
    return (F.when(~known, F.lit("unknown_ticker"))
             .when(F.col("close").isNull() | F.isnan("close"), F.lit("missing_close"))
             .when(_number("high") & _number("low") & (F.col("high") < F.col("low")), F.lit("inverted_range"))
             .when(nonpositive, F.lit("nonpositive_price")))


def split_rejects(quotes: DataFrame, tickers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)``: landed rows that pass validation, and one row per
    failing seq with its first failing reason."""
    codes = universe_codes(tickers)
    flagged = (quotes.join(codes, bare_ticker(quotes["ticker"]) == codes["_code"], "left")
                     .withColumn("reason", reject_reason(F.col("_code").isNotNull()))
                     .drop("_code"))
    good = flagged.filter(F.col("reason").isNull()).drop("reason")
    rejects = (flagged.filter(F.col("reason").isNotNull())
                      .select("seq", "ticker", "ts", "reason")
                      .distinct())
    return good, rejects
