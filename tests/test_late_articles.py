"""Article pages that land after their listing: however the streams are cut, each article is stored once."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake import schemas
from marketlake.plans import news_ingest
from marketlake.streaming import late_articles
from marketlake.streaming.news import table_stream


def brute_force(listing_pages, article_pages, stored):
    items = [i for i in news_ingest.extract_items(listing_pages).collect() if 1 <= i.page <= 50 and i.url not in stored]
    of_url = {}
    for i in items:
        of_url.setdefault(i.url, []).append(i)
    out = {}
    for p in sorted(news_ingest.page_bodies(article_pages).collect(), key=lambda p: p.fetched_at):
        served = [i for i in of_url.get(p.url, ()) if dt.timedelta(0) <= p.fetched_at - i.fetched_at <= dt.timedelta(days=7)]
        if p.status == 200 and p.body is not None and served and p.url not in out:
            i = min(served, key=lambda i: (i.fetched_at, i.crawl_id, i.page, i.pos))
            out[p.url] = (p.url, i.title, i.date_text, i.fetched_at, p.fetched_at, p.body)
    return set(out.values())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_whole_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    tables = [spark.read.parquet(f"{root}/{name}.parquet") for name in ("listing_pages", "article_pages", "articles")]
    want = brute_force(*tables[:2], {r.url for r in tables[2].select("url").collect()})
    got = [tuple(r)[:6] for r in late_articles.streaming_late_articles(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def listing(spark, path, day, *urls):
    """A listing page made up for the test."""
    html = "".join(f'<li><b>{day}</b><a href="{u}">title {day}</a></li>' for u in urls)
    spark.createDataFrame([(day, 1, "http://n.example/s/1", START + dt.timedelta(days=day), 200,
                            f'<div class="box"><ul class="news">{html}</ul></div>')], schemas.LISTING_PAGES).write.mode("append").parquet(path)


def article(spark, path, day, url):
    html = f'<div id="zoomthis">body of day {day}</div>'
    spark.createDataFrame([(f"{news_ingest.SITE_BASE}{url}", START + dt.timedelta(days=day), 200, html)],
                          schemas.ARTICLE_PAGES).write.mode("append").parquet(path)


def test_restarts_neither_lose_nor_repeat(spark, tmp_dir):
    lists, pages, out = (f"{tmp_dir}/{x}" for x in ("lists", "pages", "out"))
    stored = spark.createDataFrame([(f"{news_ingest.SITE_BASE}/old", None, "", "", None)], schemas.ARTICLES)

    def run():
        late_articles.run_late_articles(spark, table_stream(spark, lists, schemas.LISTING_PAGES, max_files_per_trigger=1),
                                        table_stream(spark, pages, schemas.ARTICLE_PAGES, max_files_per_trigger=1),
                                        stored, out, f"{tmp_dir}/checkpoint")
        return sorted((r.url[-4:], r.title, r.body) for r in spark.read.schema(late_articles.STORED).parquet(out).collect())

    listing(spark, lists, 1, "/one", "/two", "/old")
    article(spark, pages, 1, "/one")
    article(spark, pages, 1, "/old")
    first = ("/one", "title 1", "body of day 1")
    assert run() == [first]
    listing(spark, lists, 3, "/one", "/two", "/six")
    article(spark, pages, 5, "/two")  # lands after its listing was read
    article(spark, pages, 5, "/one")
    assert run() == [first, ("/two", "title 1", "body of day 5")]
    listing(spark, lists, 20, "/new")
    article(spark, pages, 20, "/six")  # too late
    article(spark, pages, 21, "/new")
    assert run() == [("/new", "title 20", "body of day 21"), first, ("/two", "title 1", "body of day 5")]
    assert len(run()) == 3
