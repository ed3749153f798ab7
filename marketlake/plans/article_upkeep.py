"""Upkeep of the stored article collection: dates in every listing format, and
summaries that failed when the article was stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.dates import listing_date
from marketlake.functions.text import strip_unicode
from marketlake.operators.summarize import default_model
from marketlake.plans.news_ingest import ARTICLE_COLUMNS, with_summary
from marketlake.sources.sinks import stored_or_empty
from marketlake.sources.tables import read_table


def listing_date_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored article row with the date its date text names, whatever the format."""
    return read_table(spark, root, "articles").select("url", "title", "date_text", listing_date("date_text").alias("date"))


def summary_failed() -> Column:
    """Whether an article with a body has no summary of its own: none, a blank one, or the body again."""
    summary, body = F.col("summary"), F.col("body")
    bad = summary.isNull() | (strip_unicode(summary) == "") | (summary == body)
    return F.coalesce(bad & (strip_unicode(body) != ""), F.lit(False))


def summary_repair(spark: SparkSession, root: str, model_factory=default_model) -> DataFrame:
    """A new summary for every distinct article text whose stored one failed."""
    failed = read_table(spark, root, "articles").filter(summary_failed()).select("url", "body").distinct()
    return with_summary(failed, model_factory).select("url", "body", F.coalesce("summary", "body").alias("summary"))


def run_summary_repair(spark: SparkSession, articles_path: str, out_path: str, model_factory=default_model) -> DataFrame:
    """Write the collection to ``out_path`` with its failed summaries made anew.

    All other rows and columns stay as they are.  The collection itself is not
    touched, so a stopped run loses nothing; readers switch to the new table.
    """
    articles = stored_or_empty(spark, articles_path, schemas.ARTICLES)
    repaired = with_summary(articles.filter(summary_failed()), model_factory)
    repaired = repaired.withColumn("summary", F.coalesce("summary", "body")).select(*ARTICLE_COLUMNS)
    articles.filter(~summary_failed()).select(*ARTICLE_COLUMNS).union(repaired).write.parquet(out_path)
    return spark.read.schema(schemas.ARTICLES).parquet(out_path)
