"""Declared schemas of the landing tables and of the tables the jobs write.

Reading with a declared schema keeps jobs independent of file-level schema
inference and makes a changed upstream layout fail loudly.
"""

from pyspark.sql import types as T

TICKERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The prices table holds cleaned universe quotes, partitioned by local date.
PRICES = QUOTES

LISTING_PAGES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("summary", T.StringType()),
])

FILING_LINKS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("period_code", T.StringType()),
    T.StructField("security_type", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("listed_at", T.TimestampType()),
])

FILING_ARCHIVES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

BY_NAME = {
    "tickers": TICKERS,
    "quotes": QUOTES,
    "listing_pages": LISTING_PAGES,
    "article_pages": ARTICLE_PAGES,
    "articles": ARTICLES,
    "filing_links": FILING_LINKS,
    "filing_archives": FILING_ARCHIVES,
    "pages": PAGES,
}

METRIC_COLUMNS = [
    "revenue", "gross_profit", "operating_profit", "net_profit", "cash",
    "total_assets", "short_term_borrowing", "long_term_borrowing",
    "total_equity", "cash_from_operating", "cash_from_investing",
    "cash_from_financing",
]
