"""Continuous news jobs.

* Monthly counts: a streaming aggregation over appended articles.  The state
  store holds one row per month and is checkpointed with the source offsets,
  so a restart neither loses nor double-counts rows; each micro-batch
  replaces the counts table with the complete result.
* Ingest: listing pages stream in; each micro-batch stores its new URLs
  (anti join against the stored collection and everything stored by earlier
  batches), so a URL seen again later is not stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans.news_counts import dated_articles
from marketlake.plans.news_ingest import ARTICLE_COLUMNS, new_articles
from marketlake.operators.summarize import default_model
from marketlake.session import scratch_path
from marketlake.sources.sinks import append_new_rows, replace_partitions, stored_or_empty
from marketlake.sources.tables import read_table
from marketlake.streaming.runner import NO_AGE_LIMIT, landed_table, run_available


def table_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                 max_files_per_trigger: int | None = None, max_file_age: str = NO_AGE_LIMIT) -> DataFrame:
    """Parquet files landed under ``folder`` as a stream with ``schema``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def monthly_counts(articles: DataFrame) -> DataFrame:
    return dated_articles(articles).groupBy("year", "month").agg(F.count("title").alias("article_count"))


def run_monthly_counts(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch, out_path, ["year", "month"])
    run_available(monthly_counts(stream), process, checkpoint, output_mode="complete")


def run_news_ingest(spark: SparkSession, stream: DataFrame, article_pages: DataFrame,
                    stored: DataFrame, out_path: str, checkpoint: str, model_factory=default_model) -> None:
    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = stored_or_empty(spark, out_path, schemas.ARTICLES)
        known = stored.select("url").unionByName(earlier.select("url"))
        fresh = new_articles(batch, article_pages, known, model_factory)
        append_new_rows(fresh, out_path, keys=["url"])
    run_available(stream, process, checkpoint)


def streaming_monthly_news_counts(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "streaming_monthly_news_counts")
    run_monthly_counts(table_stream(spark, landed_table(root, "articles"), schemas.ARTICLES),
                       f"{base}/counts", f"{base}/checkpoint")
    counts = spark.read.schema("article_count long, year int, month int").parquet(f"{base}/counts")
    return counts.select("year", "month", "article_count")


def streaming_news_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "streaming_news_ingest")
    run_news_ingest(spark, table_stream(spark, landed_table(root, "listing_pages"), schemas.LISTING_PAGES),
                    read_table(spark, root, "article_pages"), read_table(spark, root, "articles"),
                    f"{base}/articles", f"{base}/checkpoint")
    return spark.read.schema(schemas.ARTICLES).parquet(f"{base}/articles").select(*ARTICLE_COLUMNS)
