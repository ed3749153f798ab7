"""Reports over saved pages: their links, what crawls missed, and spells of dense news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.functions.dates import listing_date
from marketlake.functions.urls import folder_of, listing_page_url
from marketlake.operators.html import absolute_url
from marketlake.operators.html import page_links as links_of
from marketlake.operators.mentions import mentions
from marketlake.plans.news_ingest import SITE_BASE, parsed_listing
from marketlake.session import ensure_checkpoint_dir
from marketlake.sources.tables import read_table

#: Days per bucket that spans of time are compared by.
BUCKET_DAYS = 7
MAX_GAP_DAYS = 7


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link of the saved pages as an absolute URL, in page order.

    Pages are parsed where they are read.  ``plans.filings.instance_links`` picks
    the archive downloads among the links of the filing site's result pages.
    """
    pages = read_table(spark, root, "pages")
    return (pages.select("page_id", F.posexplode(links_of("html", "url")).alias("pos", "_link"))
            .select("page_id", F.col("pos").cast("int").alias("pos"), "_link.href", "_link.url"))


def skipped_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page numbers that a crawl has no good page for, up to the last one that landed, with the address to fetch again."""
    landed = read_table(spark, root, "listing_pages").select("crawl_id", "page", "url", "status")
    crawls = landed.groupBy("crawl_id").agg(F.max("page").alias("last"), folder_of(F.min_by("url", "page")).alias("section"))
    due = crawls.where("last >= 1").select("crawl_id", "section", F.explode(F.sequence(F.lit(1), "last")).alias("page"))
    found = landed.groupBy("crawl_id", "page").agg(F.max("status").alias("status"))
    return (due.join(found, ["crawl_id", "page"], "left").where("status IS NULL OR status != 200")
            .select("crawl_id", "page", "status", listing_page_url(F.col("section"), F.col("page")).alias("url")))


def listing_visibility(spark: SparkSession, root: str) -> DataFrame:
    """For each listed article the passes over its section while it was listed, and whether each saw it.

    A pass is one crawl of one section.  An article's span, from the first pass
    that lists it to the last, is cut into weeks; passes of the same section and
    week are then looked up, so no article meets passes far from its span.
    """
    ensure_checkpoint_dir(spark)
    pages = read_table(spark, root, "listing_pages").withColumn("section", F.coalesce(folder_of(F.col("url")), F.lit("")))
    week = F.floor(F.unix_micros("started_at") / F.lit(BUCKET_DAYS * 86_400_000_000)).alias("week")
    passes = (pages.groupBy("section", "crawl_id").agg(F.min("fetched_at").alias("started_at"))
              .select("section", "crawl_id", "started_at", week))
    items = (parsed_listing(pages.select("section", "crawl_id", "html"))
             .select("section", "crawl_id", F.explode("_parts.links").alias("link"))
             .select("section", "crawl_id", absolute_url(F.col("link.href"), SITE_BASE).alias("url")).distinct())
    # pages are parsed once; the sightings are used for the spans and again for each pass
    seen = items.join(passes, ["section", "crawl_id"]).checkpoint()
    spans = seen.groupBy("section", "url").agg(F.min("started_at").alias("first"), F.max("started_at").alias("last"),
                                               F.min("week").alias("_from"), F.max("week").alias("_to"))
    weeks = spans.select("section", "url", "first", "last", F.explode(F.sequence("_from", "_to")).alias("week"))
    due = (weeks.join(passes, ["section", "week"]).where(F.col("started_at").between(F.col("first"), F.col("last")))
           .select("section", "url", "crawl_id", "started_at"))
    return (due.join(seen.select("section", "url", "crawl_id", F.lit(True).alias("_seen")), ["section", "url", "crawl_id"], "left")
            .select("section", "url", "crawl_id", "started_at", F.coalesce("_seen", F.lit(False)).alias("listed")))


def news_bursts(spark: SparkSession, root: str, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Runs of articles that name a company and follow one another within ``max_gap_days``.

    Runs are found on each company's distinct dates; articles are only counted after that.
    """
    dated = (read_table(spark, root, "articles").select("url", "title", listing_date("date_text").alias("date"))
             .where("date IS NOT NULL AND title IS NOT NULL"))
    named = mentions(dated, "title", read_table(spark, root, "tickers")).select(F.col("mentioned").alias("ticker"), "url", "date")
    dates = Window.partitionBy("ticker").orderBy("date")
    begins = F.coalesce(F.date_diff("date", F.lag("date").over(dates)) > max_gap_days, F.lit(True))
    runs = (named.select("ticker", "date").distinct().withColumn("_begin", F.when(begins, F.col("date")))
            .withColumn("first_date", F.last("_begin", ignorenulls=True).over(dates)).drop("_begin"))
    return (named.join(runs, ["ticker", "date"]).groupBy("ticker", "first_date")
            .agg(F.max("date").alias("last_date"), F.count_distinct("url").alias("articles")))
