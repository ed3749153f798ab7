"""Tables for research: prices beside what was known at the time, and results of single quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.functions.dates import local_date
from marketlake.operators.facts import METRICS
from marketlake.operators.quotes import bare_ticker
from marketlake.plans import filings, prices
from marketlake.sources.tables import read_table

#: Metrics that reports state from the start of the year on; the others are balances.
RUNNING_METRICS = ["revenue", "gross_profit", "operating_profit", "net_profit", "cash_from_operating",
                   "cash_from_investing", "cash_from_financing"]
QUARTERS = {"tw1": 1, "tw2": 2, "tw3": 3, "audit": 4}


def as_known(bars: DataFrame, records: DataFrame) -> DataFrame:
    """Each bar with the newest record of its ticker that had landed by the bar's date.

    ``records`` has ``ticker`` (bare code), ``year``, ``period_code``, ``path``,
    ``modification_time`` and the metrics.  Bars and records are put in one order
    of dates and the best record so far is carried forward, so nothing is
    compared pair by pair and no row is made for days without a bar.
    """
    rank = F.struct("year", (F.col("period_code") == "audit").alias("annual"), "period_code", "modification_time", "path", *METRICS)
    events = (bars.select(bare_ticker("ticker").alias("_code"), "date", F.struct("ticker", "close").alias("bar"),
                          F.lit(None).cast(records.select(rank.alias("r")).schema["r"].dataType).alias("record"))
              .unionByName(records.select(F.col("ticker").alias("_code"), local_date("modification_time").alias("date"),
                                          rank.alias("record")), allowMissingColumns=True))
    # a range takes all rows of the bar's own date in as well
    known = Window.partitionBy("_code").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, 0)
    return events.withColumn("record", F.max("record").over(known)).where("bar IS NOT NULL").select(
        "bar.ticker", "date", "bar.close", F.col("record.year").alias("report_year"),
        F.col("record.period_code").alias("report_period"), "record.path", F.col("record.modification_time").alias("landed_at"),
        *(F.col(f"record.{metric}").alias(metric) for metric in METRICS))


def bars_with_financials(spark: SparkSession, root: str) -> DataFrame:
    """Every daily bar beside the newest financial figures that had landed by that date.

    Repeated downloads count too: what a first copy said was known until the next landed.
    """
    links = filings.all_share_links(read_table(spark, root, "filing_links"))
    records = filings.filing_records(links, read_table(spark, root, "filing_archives"), read_table(spark, root, "tickers"),
                                     copies_of=filings.all_copies)
    return as_known(prices.daily_bars_all(spark, root),
                    records.select("ticker", "year", "period_code", "path", "modification_time", *filings.metric_values()))


def single_quarters(records: DataFrame) -> DataFrame:
    """Results of single quarters from records that are unique by company, year and period.

    A later quarter is its report minus the one of the quarter before, and null where that is missing.
    """
    quarter = F.element_at(F.create_map(*(F.lit(x) for pair in QUARTERS.items() for x in pair)), F.col("period_code"))
    records = records.withColumn("quarter", quarter).where("quarter IS NOT NULL")
    before = F.lag(F.struct("quarter", *RUNNING_METRICS)).over(Window.partitionBy("ticker", "year").orderBy("quarter"))
    records = records.withColumn("_before", before)

    def own(metric: str):
        if metric not in RUNNING_METRICS:
            return F.col(metric)
        since = F.when(F.col("_before.quarter") == F.col("quarter") - 1, F.col(metric) - F.col(f"_before.{metric}"))
        return F.when(F.col("quarter") == 1, F.col(metric)).otherwise(since).alias(metric)

    return records.select("ticker", "year", "quarter", *map(own, METRICS))


def quarterly_results(spark: SparkSession, root: str) -> DataFrame:
    """Each company's results for single quarters, from its newest reports."""
    return single_quarters(filings.latest_financials(spark, root))
