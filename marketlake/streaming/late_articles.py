"""News ingest for article pages that land after their listing.

Listing pages and article pages are both streams.  An item waits for its page for
up to ``max_delay``, a page only until all listings of its time have been read;
watermarks then let both go, so the join's state covers days, not history.

Files are read in the order their pages were fetched.  A URL's earliest page
therefore never comes later than its others, and neither does the first item
that it serves: the first batch that holds a match for a URL holds the right
one.  Each batch stores its new URLs, so the result is the same however the
streams are cut, and a batch that is repeated after a stop adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.html import body_text
from marketlake.operators.summarize import default_model
from marketlake.plans.news_ingest import MAX_PAGE, extract_items, with_summary
from marketlake.session import scratch_path
from marketlake.sources.sinks import append_new_rows, stored_or_empty
from marketlake.sources.tables import read_table
from marketlake.streaming.news import table_stream
from marketlake.streaming.runner import landed_table, persisted, run_available

MAX_DELAY = "7 days"
#: How far files of one stream may be out of order.
DISORDER = "1 day"

STORED = "url string, title string, date_text string, listed_at timestamp, fetched_at timestamp, body string, summary string"


def matched_articles(listing_pages: DataFrame, article_pages: DataFrame, max_delay: str = MAX_DELAY) -> DataFrame:
    """Every listed item with each page that serves it: its URL, fetched within ``max_delay`` after the listing."""
    items = extract_items(listing_pages.filter(F.col("page").between(1, MAX_PAGE))).withColumnRenamed("fetched_at", "listed_at")
    pages = (article_pages.filter(F.col("status") == 200)
             .select(F.col("url").alias("page_url"), "fetched_at", body_text("html").alias("body")).filter(F.col("body").isNotNull()))
    in_time = F.expr(f"fetched_at >= listed_at AND fetched_at <= listed_at + INTERVAL {max_delay}")
    return (items.withWatermark("listed_at", DISORDER)
            .join(pages.withWatermark("fetched_at", DISORDER), (F.col("url") == F.col("page_url")) & in_time).drop("page_url"))


def run_late_articles(spark: SparkSession, listing_pages: DataFrame, article_pages: DataFrame, stored: DataFrame, out_path: str,
                      checkpoint: str, max_delay: str = MAX_DELAY, model_factory=default_model) -> None:
    """Append each listed article to ``out_path`` once, as soon as its page has landed.

    URLs in ``stored`` are known already and left out.
    """
    first = F.struct("fetched_at", "listed_at", "crawl_id", "page", "pos")

    def process(batch: DataFrame, batch_id: int) -> None:
        known = stored.select("url").unionByName(stored_or_empty(spark, out_path, STORED).select("url")).distinct()
        fresh = (batch.join(known, "url", "left_anti").groupBy("url")
                 .agg(F.min_by(F.struct("title", "date_text", "listed_at", "fetched_at", "body"), first).alias("_a")).select("url", "_a.*"))
        append_new_rows(with_summary(fresh, model_factory), out_path, keys=["url"])
    run_available(matched_articles(listing_pages, article_pages, max_delay), persisted(process), checkpoint)


def streaming_late_articles(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "streaming_late_articles")
    run_late_articles(spark, table_stream(spark, landed_table(root, "listing_pages"), schemas.LISTING_PAGES),
                      table_stream(spark, landed_table(root, "article_pages"), schemas.ARTICLE_PAGES),
                      read_table(spark, root, "articles"), f"{base}/articles", f"{base}/checkpoint")
    return stored_or_empty(spark, f"{base}/articles", STORED)
