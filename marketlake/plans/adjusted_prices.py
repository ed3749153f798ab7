"""Prices that can be compared over time, and what is worked out from them.

A split or a dividend moves a share's price without changing what an owner has.
``adjusted_bars`` scales every bar by the splits and dividends that came after
it; the sector indices build on those bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.functions.dates import local_date
from marketlake.operators.dimensions import sized_broadcast
from marketlake.operators.ohlcv import ohlcv_aggs
from marketlake.operators.quotes import bare_ticker, latest_fetch_per_bar, universe_rows, with_local_date
from marketlake.sources.tables import read_table


def _last_positive(column: str) -> Column:
    """The positive value with the greatest ``seq``; later rows without one don't hide it."""
    return F.max_by(column, F.when(F.col(column) > 0, F.col("seq"))).alias(column)


def adjusted(rows: DataFrame) -> DataFrame:
    """Daily bars of cleaned quote rows, adjusted for the splits and dividends of later dates.

    A split divides the prices before it and multiplies their volume; a dividend
    lowers them by its share of the close before it.  Windows run over one row
    per trading date, however many quotes a ticker has.
    """
    bars = (with_local_date(rows).groupBy("ticker", "date")
            .agg(*ohlcv_aggs(), _last_positive("stock_splits"), _last_positive("dividends")))
    dates = Window.partitionBy("ticker").orderBy("date")
    before = F.last("close", ignorenulls=True).over(dates.rowsBetween(Window.unboundedPreceding, -1))
    split = F.coalesce("stock_splits", F.lit(1.0))
    kept = F.when(before > F.coalesce("dividends", F.lit(0.0)), 1 - F.coalesce("dividends", F.lit(0.0)) / before).otherwise(1.0)
    bars = bars.withColumns({"_split": split, "_factor": F.coalesce(kept, F.lit(1.0)) / split})
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    bars = bars.withColumns({"factor": F.coalesce(F.product("_factor").over(later), F.lit(1.0)),
                             "_shares": F.coalesce(F.product("_split").over(later), F.lit(1.0))})
    return bars.select("ticker", "date", *((F.col(x) * F.col("factor")).alias(x) for x in ("open", "high", "low", "close")),
                       (F.col("volume") * F.col("_shares")).alias("volume"), "factor")


def adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every daily bar, adjusted for the splits and dividends that came after it."""
    return adjusted(universe_rows(read_table(spark, root, "quotes"), read_table(spark, root, "tickers")))


def daily_returns(rows: DataFrame) -> DataFrame:
    """``ticker``, ``date`` and ``change`` of adjusted closes between neighbouring trading dates.

    On a trading date some ticker traded a volume.  Tickers have no return where either close is missing.
    """
    calendar = with_local_date(rows.where("volume > 0")).select("date").distinct()
    calendar = sized_broadcast(calendar.withColumn("_n", F.row_number().over(Window.orderBy("date"))))  # some 250 a year
    last = F.lag(F.struct("_n", "close")).over(Window.partitionBy("ticker").orderBy("date"))
    closes = adjusted(rows).join(calendar, "date").withColumn("_last", last)
    change = F.when((F.col("_last._n") == F.col("_n") - 1) & (F.col("_last.close") != 0), F.col("close") / F.col("_last.close") - 1)
    return closes.select("ticker", "date", change.alias("change")).where("change IS NOT NULL")


def sector_indices(spark: SparkSession, root: str) -> DataFrame:
    """Daily index of the market (null sector) and of each sector: the mean of its companies' returns, chained from 100."""
    quotes, tickers = read_table(spark, root, "quotes"), read_table(spark, root, "tickers")
    sectors = sized_broadcast(tickers.select(F.col("ticker").alias("_code"), "sector"))
    returns = (daily_returns(universe_rows(quotes, tickers)).withColumnRenamed("change", "_change")
               .join(sectors, bare_ticker("ticker") == F.col("_code")))
    groups = (returns.groupingSets([["sector", "date"], ["date"]], "sector", "date")
              .agg(F.count("_change").alias("tickers"), F.avg("_change").alias("change")))
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return groups.select("sector", "date", "tickers", "change", (100 * F.product(1 + F.col("change")).over(so_far)).alias("level"))


def market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume, value, tickers and dates per sector and month, per month, per sector and overall.

    Quotes are summed per ticker and date first, so that the four levels, and
    their distinct counts, are worked out from few rows.
    """
    tickers = read_table(spark, root, "tickers")
    bars = latest_fetch_per_bar(universe_rows(read_table(spark, root, "quotes"), tickers))
    daily = (bars.groupBy("ticker", local_date("ts").alias("date"))
             .agg(F.sum("volume").alias("volume"), F.sum(F.col("close") * F.col("volume")).alias("value")))
    sectors = sized_broadcast(tickers.select(F.col("ticker").alias("_code"), "sector"))
    daily = daily.join(sectors, bare_ticker("ticker") == F.col("_code")).withColumns(
        {"year": F.year("date").cast("int"), "month": F.month("date").cast("int")})
    level = F.element_at(F.create_map(F.lit(0), F.lit("sector_month"), F.lit(4), F.lit("month"), F.lit(3), F.lit("sector"),
                                      F.lit(7), F.lit("all")), F.grouping_id().cast("int"))
    return (daily.groupingSets([["sector", "year", "month"], ["year", "month"], ["sector"], []], "sector", "year", "month")
            .agg(level.alias("level"), F.sum("volume").alias("volume"), F.sum("value").alias("value"),
                 F.count_distinct("ticker").alias("tickers"), F.count_distinct("date").alias("dates"))
            .select("level", "sector", "year", "month", "volume", "value", "tickers", "dates"))
