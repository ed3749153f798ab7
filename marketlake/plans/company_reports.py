"""Reports for readers of the market data: price charts, growth figures, a front
page per company, and the dates that the price feed should fetch again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.functions.dates import listing_date
from marketlake.operators.facts import METRICS
from marketlake.operators.mentions import mentions
from marketlake.operators.quotes import in_universe, with_local_date
from marketlake.plans import filings, prices
from marketlake.plans.analytics import with_previous_close
from marketlake.sources.tables import read_table

#: Days that a 52-week high or low looks at, the day itself included.
YEAR_DAYS = 364


def _feed_ticker(code: str = "ticker") -> Column:
    """A universe code as the price feed writes it."""
    return F.concat(F.col(code), F.lit(".JK"))


def price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's daily close with its 20- and 50-day averages and its 52-week high and low.

    Averages count bars with a close and are null until there are enough.
    """
    year = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(1 - YEAR_DAYS, 0)
    bars = (prices.daily_bars_all(spark, root)
            .withColumns({"high_52w": F.max("high").over(year), "low_52w": F.min("low").over(year)})
            .filter(F.col("close").isNotNull()))

    def average(days: int) -> Column:
        last = Window.partitionBy("ticker").orderBy("date").rowsBetween(1 - days, 0)
        return F.when(F.count("close").over(last) == days, F.avg("close").over(last)).alias(f"avg_{days}")

    return bars.select("ticker", "date", "close", average(20), average(50), "high_52w", "low_52w")


def quote_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading dates on which an active ticker has no bar since it was listed.

    A date is a trading date if any ticker traded a volume on it.  The calendar
    is one value that every ticker is compared with: some 250 dates a year.
    """
    quotes, tickers = read_table(spark, root, "quotes"), read_table(spark, root, "tickers")
    held = (with_local_date(in_universe(quotes.select("ticker", "ts", "volume"), tickers))
            .groupBy("ticker", "date").agg(F.bool_or(F.col("volume") > 0).alias("traded")))
    calendar = held.filter("traded").agg(F.array_sort(F.collect_set("date"))).scalar()
    numbered = F.transform("_calendar", lambda date, n: F.struct(date.alias("date"), n.alias("n")))
    due = (tickers.filter("is_active").withColumn("_calendar", calendar)
           .select(_feed_ticker().alias("ticker"),
                   F.explode(F.filter(numbered, lambda d: d["date"] >= F.col("listed_on"))).alias("_d"))
           .select("ticker", "_d.*"))
    missed = due.join(held.select("ticker", "date"), ["ticker", "date"], "left_anti")
    run = F.col("n") - F.row_number().over(Window.partitionBy("ticker").orderBy("n"))
    return (missed.withColumn("_run", run).groupBy("ticker", "_run")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("missed_dates"))
            .drop("_run"))


def financial_growth(spark: SparkSession, root: str) -> DataFrame:
    """Every reported metric beside the same company and period one year earlier."""
    return growth_of(filings.latest_financials(spark, root))


def growth_of(records: DataFrame) -> DataFrame:
    """Growth of each metric over records that are unique by company, year and period.

    It is relative to the size of the earlier value, so a smaller loss is
    positive growth.
    """
    by_year = Window.partitionBy("ticker", "period_code").orderBy("year")
    records = records.withColumn("_before", F.lag(F.struct("year", *METRICS)).over(by_year))

    def growth(metric: str) -> Column:
        value = F.col(metric)
        previous = F.when(F.col("_before.year") == F.col("year") - 1, F.col(f"_before.{metric}"))
        change = F.when(previous != 0, (value - previous) / F.abs(previous))
        return F.struct(F.lit(metric).alias("metric"), value.alias("value"), previous.alias("previous"),
                        change.alias("growth"))

    return (records.select("ticker", "year", "period_code", F.inline(F.array(*map(growth, METRICS))))
            .filter(F.col("value").isNotNull()))


def company_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed company: latest price move, newest financial record, latest news.

    Everything is reduced to one row per ticker before it is joined.
    """
    tickers = read_table(spark, root, "tickers")
    last = (with_previous_close(prices.daily_bars_all(spark, root))
            .groupBy(F.col("ticker").alias("_feed"))
            .agg(F.max_by(F.struct("date", "close", "volume", "prev_close"), "date").alias("_price")))
    newest = F.struct("year", F.col("period_code") == "audit", "period_code")
    reports = (filings.latest_financials(spark, root).groupBy("ticker")
               .agg(F.max_by(F.struct("year", "period_code", *METRICS), newest).alias("_report")))
    dated = (read_table(spark, root, "articles")
             .select("url", "title", "summary", listing_date("date_text").alias("date"))
             .filter(F.col("date").isNotNull() & F.col("title").isNotNull()))
    latest = F.struct((-F.unix_date("date")).alias("age"), F.col("url").isNull().alias("unnamed"), "url", "title",
                      F.col("summary").isNull().alias("bare"), "summary")
    news = (mentions(dated, "title", tickers).groupBy(F.col("mentioned").alias("ticker"))
            .agg(F.min_by(F.struct("date", "url", "title", "summary"), latest).alias("_news")))
    close, before = F.col("_price.close"), F.col("_price.prev_close")
    return (tickers.withColumn("_feed", _feed_ticker())
            .join(last, "_feed", "left").join(reports, "ticker", "left").join(news, "ticker", "left")
            .select("ticker", "company_name", "sector", F.col("_price.date").alias("price_date"), close.alias("close"),
                    F.when(before != 0, close / before - 1).alias("change"), F.col("_price.volume").alias("volume"),
                    F.col("_report.year").alias("report_year"), F.col("_report.period_code").alias("report_period"),
                    *(F.col(f"_report.{metric}").alias(metric) for metric in METRICS),
                    *(F.col(f"_news.{x}").alias(f"news_{x}") for x in ("date", "url", "title", "summary"))))


def run_company_snapshot(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the snapshot table; a rerun replaces it whole, as it has one row per company."""
    snapshot = company_snapshot(spark, root)
    snapshot.write.mode("overwrite").parquet(out_path)
    return snapshot
