"""News collection reports: article counts per period and data-quality views.

An article's date is read from its stored date text (``functions.dates.
article_date``); undated rows never count.  Counts follow the collection as
stored: a URL stored twice counts twice, and only non-null titles count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import article_date, previous_month, previous_year
from marketlake.operators.mentions import mentions
from marketlake.operators.quotes import bare_ticker
from marketlake.plans.prices import monthly_bars_all
from marketlake.sources.sinks import replace_partitions
from marketlake.sources.tables import read_table

DEFAULT_MONTHLY_AS_OF = "2025-07-01T00:00:00"
DEFAULT_YEARLY_AS_OF = "2025-01-01T00:00:00"


def dated_articles(articles: DataFrame) -> DataFrame:
    """Articles with a date, plus ``year`` and ``month`` columns."""
    d = article_date("date_text")
    return (articles.withColumn("_d", d)
                    .filter(F.col("_d").isNotNull())
                    .withColumn("year", F.year("_d").cast("int"))
                    .withColumn("month", F.month("_d").cast("int"))
                    .drop("_d"))


def count_by_month(articles: DataFrame) -> DataFrame:
    return (dated_articles(articles).groupBy("year", "month")
            .agg(F.count("title").alias("article_count")))


def count_by_year(articles: DataFrame) -> DataFrame:
    return dated_articles(articles).groupBy("year").agg(F.count("title").alias("article_count"))


def monthly_news_counts_all(spark: SparkSession, root: str) -> DataFrame:
    return count_by_month(read_table(spark, root, "articles"))


def yearly_news_counts_all(spark: SparkSession, root: str) -> DataFrame:
    return count_by_year(read_table(spark, root, "articles"))


def monthly_news_counts(spark: SparkSession, root: str, as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Count for the calendar month before the Jakarta month of ``as_of``."""
    p = previous_month(as_of)
    counts = count_by_month(read_table(spark, root, "articles"))
    return counts.filter((F.col("year") == p.year) & (F.col("month") == p.month))


def yearly_news_counts(spark: SparkSession, root: str, as_of=DEFAULT_YEARLY_AS_OF) -> DataFrame:
    """Count for the calendar year before the Jakarta year of ``as_of``."""
    p = previous_year(as_of)
    counts = count_by_year(read_table(spark, root, "articles"))
    return counts.filter(F.col("year") == p.year)


def undated_articles(spark: SparkSession, root: str) -> DataFrame:
    """Stored (url, date_text) pairs whose date text is not a date."""
    articles = read_table(spark, root, "articles")
    return (articles.filter(article_date("date_text").isNull())
                    .groupBy("url", "date_text").agg(F.count(F.lit(1)).alias("rows")))


def repeated_article_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs stored more than once, with distinct titles and bodies among the copies.

    Bodies are compared by their SHA-256 digest so the distinct count shuffles
    32 bytes per row instead of the whole text.
    """
    articles = read_table(spark, root, "articles")
    return (articles.groupBy("url")
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.count_distinct("title").alias("titles"),
                         F.count_distinct(F.sha2("body", 256)).alias("bodies"))
                    .filter(F.col("copies") > 1))


def approx_monthly_distinct_articles(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per month: approximate distinct URLs (HyperLogLog++) and exact dated rows."""
    articles = dated_articles(read_table(spark, root, "articles"))
    return (articles.groupBy("year", "month")
                    .agg(F.approx_count_distinct("url", rsd).cast("double").alias("distinct_urls"),
                         F.count(F.lit(1)).alias("rows")))


def summary_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Per month: dated rows, summaries equal to the body, and missing summaries."""
    articles = dated_articles(read_table(spark, root, "articles"))
    return (articles.groupBy("year", "month")
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("summary") == F.col("body")).alias("fallback"),
                         F.count_if(F.col("summary").isNull()).alias("missing")))


def monthly_mentions(articles: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per universe code and month: distinct dated URLs whose title mentions the code."""
    dated = dated_articles(articles.select("url", "title", "date_text")).filter(F.col("title").isNotNull())
    return (mentions(dated, "title", tickers)
            .groupBy(F.col("mentioned").alias("ticker"), "year", "month")
            .agg(F.count_distinct("url").alias("articles")))


def ticker_news_mentions(spark: SparkSession, root: str) -> DataFrame:
    return monthly_mentions(read_table(spark, root, "articles"), read_table(spark, root, "tickers"))


def ticker_monthly_overview(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars beside the month's count of titles mentioning the ticker."""
    bars = monthly_bars_all(spark, root)
    counts = monthly_mentions(read_table(spark, root, "articles"), read_table(spark, root, "tickers"))
    counts = counts.select(F.col("ticker").alias("_code"), F.col("year").alias("_y"),
                           F.col("month").alias("_m"), F.col("articles").alias("mentions"))
    joined = bars.join(counts, (bare_ticker(bars["ticker"]) == counts["_code"])
                       & (bars["year"] == counts["_y"]) & (bars["month"] == counts["_m"]), "left")
    return joined.select("ticker", "year", "month", "open", "high", "low", "close", "volume",
                         F.coalesce("mentions", F.lit(0)).alias("mentions"))


def run_monthly_news_job(spark: SparkSession, articles_root: str, out_path: str,
                         as_of=DEFAULT_MONTHLY_AS_OF) -> DataFrame:
    """Write the previous month's count; a rerun replaces that month's row."""
    counts = monthly_news_counts(spark, articles_root, as_of)
    replace_partitions(counts, out_path, ["year", "month"])
    return counts


def run_yearly_news_job(spark: SparkSession, articles_root: str, out_path: str,
                        as_of=DEFAULT_YEARLY_AS_OF) -> DataFrame:
    counts = yearly_news_counts(spark, articles_root, as_of)
    replace_partitions(counts, out_path, ["year"])
    return counts


def run_news_backfill(spark: SparkSession, articles_root: str, out_root: str) -> None:
    articles = read_table(spark, articles_root, "articles")
    replace_partitions(count_by_month(articles), f"{out_root}/news_monthly", ["year", "month"])
    replace_partitions(count_by_year(articles), f"{out_root}/news_yearly", ["year"])

