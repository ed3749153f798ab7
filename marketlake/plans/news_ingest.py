"""News ingest: saved listing and article pages to stored articles.

Steps (each a Spark operator):

1. ``listing_items`` - parse listing pages, pair the i-th link with the i-th
   date across the page (``posexplode`` + ``get``), make URLs absolute;
2. skip URLs already stored (left anti join) *before* any body is read or
   summarised;
3. keep each URL's first sighting by (page fetched_at, crawl_id, pos);
4. parse the 200 pages of the remaining URLs where they are read, keep each
   URL's earliest body, and join the two;
5. summarise (Arrow UDF, model loaded once per task) and append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import UNKNOWN_DATE
from marketlake.functions.text import summary_max_len, summary_min_len, word_count
from marketlake.operators.dimensions import possible_matches
from marketlake.operators.html import absolute_url, body_text, listing_parts
from marketlake.operators.summarize import default_model, summarize
from marketlake import schemas
from marketlake.session import ensure_checkpoint_dir
from marketlake.sources.sinks import append_new_rows, stored_or_empty, write_quarantine
from marketlake.sources.tables import read_table

SITE_BASE = "http://www.newsdesk.example"
MAX_PAGE = 50
ARTICLE_COLUMNS = ["url", "title", "date_text", "body", "summary"]


# --------------------------------------------------------------------------
# Operators
# --------------------------------------------------------------------------

def parsed_listing(pages: DataFrame) -> DataFrame:
    """Listing pages with their parsed link and date arrays (html dropped)."""
    return (pages.withColumn("_parts", listing_parts("html"))
                 .drop("html"))


def items_of(parsed: DataFrame, base: str = SITE_BASE) -> DataFrame:
    """One row per link, dates paired by position across the page."""
    exploded = parsed.select(
        "crawl_id", "page", "fetched_at",
        F.posexplode("_parts.links").alias("pos", "link"),
        F.col("_parts.dates").alias("_dates"))
    return exploded.select(
        "crawl_id", "page", "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("link.title").alias("title"),
        absolute_url(F.col("link.href"), base).alias("url"),
        F.coalesce(F.get("_dates", F.col("pos")), F.lit(UNKNOWN_DATE)).alias("date_text"))


def extract_items(pages: DataFrame, base: str = SITE_BASE) -> DataFrame:
    return items_of(parsed_listing(pages.select("crawl_id", "page", "fetched_at", "html")), base)


def page_bodies(article_pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, status, body)``; body null without the body element."""
    return article_pages.select("url", "fetched_at", "status", body_text("html").alias("body"))


def unseen(items: DataFrame, stored: DataFrame) -> DataFrame:
    """Items whose URL equals no stored URL (exact comparison).

    Stored URLs are made distinct first (copies collapse map-side), so a URL
    stored many times is no hot key in the anti join.
    """
    return items.join(stored.select("url").distinct(), "url", "left_anti")


def first_sighting(items: DataFrame) -> DataFrame:
    """Per URL, the item with the smallest (page fetched_at, crawl_id, pos).

    An aggregation with partial (map-side) merging, so a URL listed very many
    times never lands in one task as a whole group.
    """
    order = F.struct("fetched_at", "crawl_id", "pos")
    first = F.min_by(F.struct("crawl_id", "page", "pos", "title", "date_text"), order)
    return (items.groupBy("url")
                 .agg(first.alias("_f"), F.count(F.lit(1)).alias("occurrences"))
                 .select("url", "_f.*", "occurrences"))


def with_earliest_body(candidates: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Candidates (one row per URL) with the body of the URL's earliest-fetched
    200 page that has one; candidates without such a page are dropped.

    Pages are parsed where they are read, after a filter that lets few unwanted
    ones through, so bodies are shuffled and raw pages never are.  The candidates
    are checkpointed, as the filter and the join both need them.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    candidates = candidates.checkpoint()
    pages = possible_matches(article_pages.filter(F.col("status") == 200).select("url", "fetched_at", "html"), "url", candidates)
    bodies = pages.select("url", "fetched_at", body_text("html").alias("body")).filter(F.col("body").isNotNull())
    return candidates.join(bodies.groupBy("url").agg(F.min_by("body", "fetched_at").alias("body")), "url")


def with_summary(articles: DataFrame, model_factory=default_model) -> DataFrame:
    words = word_count("body")
    s = summarize(F.col("body"), summary_max_len(words), summary_min_len(words), model_factory)
    return articles.withColumn("_s", s).withColumn("summary", F.col("_s.summary")).drop("_s")


def new_articles(listing_pages: DataFrame, article_pages: DataFrame, stored: DataFrame,
                 model_factory=default_model, max_page: int = MAX_PAGE) -> DataFrame:
    """Articles to store: new URLs of pages 1..max_page with a body, summarised."""
    pages = listing_pages.filter(F.col("page").between(1, max_page))
    candidates = first_sighting(unseen(extract_items(pages), stored)).select("url", "title", "date_text")
    storable = with_earliest_body(candidates, article_pages)
    return with_summary(storable, model_factory).select(*ARTICLE_COLUMNS)


# --------------------------------------------------------------------------
# Queries
# --------------------------------------------------------------------------

def listing_items(spark: SparkSession, root: str) -> DataFrame:
    items = extract_items(read_table(spark, root, "listing_pages"))
    return items.select("crawl_id", "page", "pos", "title", "url", "date_text")


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages that yield no item: 'http_error' when not 200, else 'no_items'.

    A landed page is one row per (crawl_id, page), so this is a per-row
    projection and filter with no shuffle.
    """
    pages = read_table(spark, root, "listing_pages")
    parsed = pages.select("crawl_id", "page", "fetched_at", "status",
                          F.size(listing_parts("html")["links"]).alias("_n"))
    reason = F.when(F.col("status") != 200, F.lit("http_error")).otherwise(F.lit("no_items"))
    return (parsed.filter(F.coalesce(F.col("_n"), F.lit(0)) <= 0)
                  .select("crawl_id", "page", "fetched_at", "status", reason.alias("reason")))


def article_bodies(spark: SparkSession, root: str) -> DataFrame:
    return page_bodies(read_table(spark, root, "article_pages"))


def unseen_listing_urls(spark: SparkSession, root: str) -> DataFrame:
    """Listed URLs not yet stored, with how many items list them."""
    items = extract_items(read_table(spark, root, "listing_pages"))
    per_url = items.groupBy("url").agg(F.count(F.lit(1)).alias("items"))
    return unseen(per_url, read_table(spark, root, "articles"))


def first_listing_per_url(spark: SparkSession, root: str) -> DataFrame:
    items = extract_items(read_table(spark, root, "listing_pages"))
    return first_sighting(items).select("url", "crawl_id", "page", "pos", "title", "date_text", "occurrences")


def article_word_stats(spark: SparkSession, root: str) -> DataFrame:
    bodies = page_bodies(read_table(spark, root, "article_pages")).filter(F.col("body").isNotNull())
    words = word_count("body")
    return bodies.select("url", "fetched_at", words.alias("word_count"),
                         summary_max_len(words).alias("max_len"),
                         summary_min_len(words).alias("min_len"))


def crawl_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl: pages landed, links found, distinct URLs and unseen URLs."""
    pages = read_table(spark, root, "listing_pages")
    stored = read_table(spark, root, "articles").select("url").distinct().withColumn("_stored", F.lit(True))
    parsed = parsed_listing(pages.select("crawl_id", "fetched_at", "status", "html"))
    # one row per link; a page without links keeps one row, and a page is counted at its first
    links = parsed.select("crawl_id", "fetched_at", "status", F.posexplode_outer("_parts.links").alias("pos", "link"))
    first = F.coalesce("pos", F.lit(0)) == 0
    per_url = (links.groupBy("crawl_id", absolute_url(F.col("link.href"), SITE_BASE).alias("url"))
                    .agg(F.min("fetched_at").alias("started_at"),
                         F.count_if(first).alias("pages"),
                         F.count_if(first & (F.col("status") == 200)).alias("ok_pages"),
                         F.count("pos").alias("items")))
    listed = F.col("items") > 0
    return (per_url.join(stored, "url", "left")
                   .groupBy("crawl_id")
                   .agg(F.min("started_at").alias("started_at"), F.sum("pages").alias("pages"),
                        F.sum("ok_pages").alias("ok_pages"), F.sum("items").alias("items"),
                        F.count_if(listed).alias("distinct_urls"),
                        F.count_if(listed & F.col("_stored").isNull()).alias("unseen_urls")))


def article_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Unseen listed URLs that cannot be stored, with the reason."""
    return fetch_failures(read_table(spark, root, "listing_pages"), read_table(spark, root, "article_pages"),
                          read_table(spark, root, "articles"))


def fetch_failures(listing_pages: DataFrame, article_pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Listed URLs that are not in ``stored`` and cannot be added, with the reason."""
    ensure_checkpoint_dir(stored.sparkSession)
    urls = unseen(extract_items(listing_pages).select("url").distinct(), stored).checkpoint()
    pages = possible_matches(article_pages, "url", urls)
    ok = F.col("status") == 200
    per_url = (pages.select("url", "status", F.when(ok, body_text("html")).alias("_body"))
                    .groupBy("url")
                    .agg(F.count_if(ok).alias("_ok"),
                         F.count_if(ok & F.col("_body").isNotNull()).alias("_storable")))
    reason = (F.when(F.col("_ok").isNull(), F.lit("no_page"))
               .when(F.col("_ok") == 0, F.lit("http_error"))
               .otherwise(F.lit("no_body")))
    return (urls.join(per_url, "url", "left")
                .filter(F.coalesce(F.col("_storable"), F.lit(0)) == 0)
                .select("url", reason.alias("reason")))


def news_ingest(spark: SparkSession, root: str) -> DataFrame:
    """New articles from the saved pages, as the daily job would append them."""
    return new_articles(read_table(spark, root, "listing_pages"),
                        read_table(spark, root, "article_pages"),
                        read_table(spark, root, "articles"))


def article_summaries(spark: SparkSession, root: str) -> DataFrame:
    """New article bodies with their summary and whether the summariser fell back."""
    listing = read_table(spark, root, "listing_pages").filter(F.col("page").between(1, MAX_PAGE))
    candidates = first_sighting(unseen(extract_items(listing), read_table(spark, root, "articles"))).select("url")
    bodies = with_earliest_body(candidates, read_table(spark, root, "article_pages"))
    words = word_count("body")
    s = summarize(F.col("body"), summary_max_len(words), summary_min_len(words))
    return bodies.select("url", "body", words.alias("word_count"),
                         summary_max_len(words).alias("max_len"), summary_min_len(words).alias("min_len"),
                         s.alias("_s")).select("url", "body", "word_count", "max_len", "min_len",
                                               "_s.summary", "_s.is_fallback")


def news_crawl_replay(spark: SparkSession, root: str) -> DataFrame:
    """Crawls replayed in (start time, crawl_id) order; each new URL is stored
    by the first crawl that lists it, with that crawl's first item.

    Body availability does not depend on the crawl, so "first crawl listing a
    storable URL" is one ordered pick per URL - no sequential loop over
    crawls is needed.
    """
    pages = read_table(spark, root, "listing_pages")
    starts = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("_start"))
    items = unseen(extract_items(pages), read_table(spark, root, "articles"))
    ordered = items.join(starts, "crawl_id")
    order = F.struct("_start", "crawl_id", "page", "pos")
    firsts = (ordered.groupBy("url")
                     .agg(F.min_by(F.struct("crawl_id", "title", "date_text"), order).alias("_f"))
                     .select("url", "_f.*"))
    stored = with_earliest_body(firsts, read_table(spark, root, "article_pages"))
    return stored.select("url", "crawl_id", "title", "date_text", "body")


# --------------------------------------------------------------------------
# Job
# --------------------------------------------------------------------------

def run_news_job(spark: SparkSession, root: str, articles_path: str, rejects_path: str | None = None,
                 failures_path: str | None = None, model_factory=default_model) -> DataFrame:
    """Daily news job: append new articles to the articles table at
    ``articles_path`` (a rerun appends nothing).

    Listing pages that yield no items go to ``rejects_path`` and new listed
    articles that cannot be stored (no page, error status, no body) to
    ``failures_path``; the job goes on without them.
    """
    stored = stored_or_empty(spark, articles_path, schemas.ARTICLES)
    listing, pages = read_table(spark, root, "listing_pages"), read_table(spark, root, "article_pages")
    fresh = new_articles(listing, pages, stored, model_factory)
    if rejects_path:
        write_quarantine(listing_rejects(spark, root), rejects_path)
    if failures_path:
        read = listing.filter(F.col("page").between(1, MAX_PAGE))
        write_quarantine(fetch_failures(read, pages, stored), failures_path)
    return append_new_rows(fresh, articles_path, keys=["url"])
