"""Analytics built on the cleaned tables: returns, ratios and news reaction.

* ``ticker_daily_returns`` - close-to-close return of each daily bar against
  the ticker's previous trading date.
* ``filing_ratios`` - margins and leverage of each financial record.
* ``news_price_reaction`` - for each dated article mentioning a ticker, the
  ticker's close on the article's date (or the next trading date after it)
  and on the following trading date.
* ``sector_monthly_volume`` - traded volume, active tickers and bars per
  sector and month.

Windows here run over daily bars, one row per ticker and date, so a window
partition holds at most one row per trading date however many quotes a
ticker has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.functions.dates import article_date, local_date
from marketlake.operators.dimensions import sized_broadcast
from marketlake.operators.mentions import mentions
from marketlake.operators.quotes import bare_ticker, universe_rows
from marketlake.plans import filings, prices
from marketlake.sources.tables import read_table


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den.isNotNull() & (den != 0), num / den)


def with_previous_close(bars: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("date")
    return (bars.withColumn("prev_date", F.lag("date").over(w))
                .withColumn("prev_close", F.lag("close").over(w)))


def ticker_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and local date: close, previous trading date's close and the return."""
    bars = with_previous_close(prices.daily_bars_all(spark, root))
    return bars.select("ticker", "date", "close", "prev_date", "prev_close",
                       (_ratio(F.col("close"), F.col("prev_close")) - 1).alias("return"))


def filing_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per financial record: net and gross margin, and debt to equity (null-safe)."""
    recs = filings.financials_all_periods(spark, root)
    debt = F.coalesce(F.col("short_term_borrowing"), F.lit(0.0)) + F.coalesce(F.col("long_term_borrowing"), F.lit(0.0))
    has_debt = F.col("short_term_borrowing").isNotNull() | F.col("long_term_borrowing").isNotNull()
    return recs.select("path", "ticker", "year", "period_code",
                       _ratio(F.col("net_profit"), F.col("revenue")).alias("net_margin"),
                       _ratio(F.col("gross_profit"), F.col("revenue")).alias("gross_margin"),
                       F.when(has_debt, _ratio(debt, F.col("total_equity"))).alias("debt_to_equity"))


def news_price_reaction(spark: SparkSession, root: str) -> DataFrame:
    """Per dated article and mentioned ticker (with ``.JK`` bars): the close of
    the first trading date on or after the article date and of the next
    trading date, and the change between them.

    The "first trading date on or after" lookup is an as-of join written as
    an equi join: each article-ticker pair is expanded to the dates of the
    following ``horizon_days`` days (a week covers weekends and holidays),
    joined to bars on ``(ticker, date)``, and the earliest match is kept.
    Keying on the date as well keeps a heavily mentioned ticker from landing
    in one task.
    """
    horizon_days = 7
    articles = read_table(spark, root, "articles").select("url", "title", "date_text")
    dated = articles.withColumn("article_date", article_date("date_text")).filter(F.col("article_date").isNotNull())
    pairs = (mentions(dated.filter(F.col("title").isNotNull()), "title", read_table(spark, root, "tickers"))
             .select("url", "article_date", "mentioned").distinct()
             .withColumn("_day", F.explode(F.sequence("article_date", F.date_add("article_date", horizon_days)))))
    w = Window.partitionBy("ticker").orderBy("date")
    bars = (prices.daily_bars_all(spark, root)
            .withColumn("next_date", F.lead("date").over(w))
            .withColumn("next_close", F.lead("close").over(w))
            .withColumn("_code", bare_ticker(F.col("ticker"))))
    cond = (pairs["mentioned"] == bars["_code"]) & (pairs["_day"] == bars["date"])
    matched = pairs.join(bars, cond, "inner")
    pick = F.min_by(F.struct("date", "close", "next_date", "next_close"), "date")
    return (matched.groupBy("url", "article_date", "ticker").agg(pick.alias("_b"))
                   .select("url", "article_date", "ticker", F.col("_b.date").alias("date"),
                           F.col("_b.close").alias("close"), F.col("_b.next_date").alias("next_date"),
                           F.col("_b.next_close").alias("next_close"),
                           (_ratio(F.col("_b.next_close"), F.col("_b.close")) - 1).alias("change")))


def sector_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and local month: summed volume, active tickers and bars.

    Monthly per-ticker partials are computed first (one row per ticker and
    month), then joined to the size-checked universe for the sector, so the
    join moves partial aggregates rather than quotes.
    """
    quotes, tickers = read_table(spark, root, "quotes"), read_table(spark, root, "tickers")
    d = local_date("ts")
    per_ticker = (universe_rows(quotes, tickers)
                  .groupBy(bare_ticker(F.col("ticker")).alias("_code"), "ticker",
                           F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
                  .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars")))
    sectors = sized_broadcast(tickers.select(F.col("ticker").alias("_code"), "sector"))
    return (per_ticker.join(sectors, "_code", "inner")
                      .groupBy("sector", "year", "month")
                      .agg(F.sum("volume").alias("volume"),
                           F.count_distinct("ticker").alias("tickers"),
                           F.sum("bars").alias("bars")))
