"""Links, skipped pages, visibility and news bursts on pages made up for the tests, and against plain versions."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from landing import write_rows
from marketlake import schemas
from marketlake.functions.urls import absolute
from marketlake.plans import news_ingest, page_reports

UTC = dt.timezone.utc
BASE = "http://a/b/c/d;p?q"


# The examples of RFC 3986, section 5.4.
@pytest.mark.parametrize("reference,want", [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"),
    ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"),
    ("g#s", "http://a/b/c/g#s"), ("g?y#s", "http://a/b/c/g?y#s"), (";x", "http://a/b/c/;x"), ("", "http://a/b/c/d;p?q"),
    (".", "http://a/b/c/"), ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../", "http://a/b/"), ("../g", "http://a/b/g"),
    ("../..", "http://a/"), ("../../", "http://a/"), ("../../g", "http://a/g"), ("../../../g", "http://a/g"),
    ("/./g", "http://a/g"), ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), ("..g", "http://a/b/c/..g"),
    ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"), ("g/../h", "http://a/b/c/h"),
    ("g;x=1/../y", "http://a/b/c/y"), ("g?y/../x", "http://a/b/c/g?y/../x"), ("g#s/../x", "http://a/b/c/g#s/../x")])
def test_references(reference, want):
    assert absolute(reference, BASE) == want


def test_references_without_a_path_or_base():
    assert [absolute("x", b) for b in ("http://a", "http://a?q", None, "a/b")] == ["http://a/x", "http://a/x", None, None]


def test_page_links(spark, tmp_dir):
    html = ('<A HREF=" x?a=1&amp;b=2 ">1</a><!-- <a href="no"> --><script>"<a href=no>"</script><a name="n">2</a>'
            '<a href>3</a><base target="_top"><base href="/deep/er/"><base href="/not/"><a href="mailto:a@b">4</a><a href="../up">5')
    write_rows(spark, tmp_dir, "pages", schemas.PAGES, [
        {"page_id": 1, "url": "http://a.example/p/q", "html": html}, {"page_id": 2, "url": "http://a.example", "html": None},
        {"page_id": 3, "url": None, "html": '<a href="x">x</a><a href="http://b.example/">y</a>'}])
    got = sorted(map(tuple, page_reports.page_links(spark, tmp_dir).collect()))
    assert got == [
        (1, 0, "x?a=1&b=2", "http://a.example/deep/er/x?a=1&b=2"), (1, 1, "", "http://a.example/deep/er/"),
        (1, 2, "mailto:a@b", "mailto:a@b"), (1, 3, "../up", "http://a.example/deep/up"),
        (3, 0, "x", None), (3, 1, "http://b.example/", "http://b.example/")]


def test_every_anchor_of_the_table_is_found(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").collect()
    want = sum(len(re.findall(r"<a\s[^>]*href", re.sub(r"(?s)<!--.*?-->|<script.*?</script>|<style.*?</style>", "", r.html or "")))
               for r in pages)
    assert page_reports.page_links(spark, sf01).count() == want > 0


def listing(crawl, page, day, urls=(), status=200, section="http://n.example/s/"):
    items = "".join(f'<li><a href="{u}">t</a></li>' for u in urls)
    return {"crawl_id": crawl, "page": page, "url": f"{section}go-to-page,{page}.html", "status": status,
            "fetched_at": dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, minutes=page),
            "html": f'<div class="box"><ul class="news">{items}</ul></div>'}


def test_skipped_pages(spark, tmp_dir):
    write_rows(spark, tmp_dir, "listing_pages", schemas.LISTING_PAGES, [
        listing(1, 2, 0), listing(1, 3, 0, status=503), listing(1, 5, 0), listing(2, 1, 1), listing(3, 0, 1)])
    got = sorted(map(tuple, page_reports.skipped_listing_pages(spark, tmp_dir).collect()))
    assert got == [(1, n, status, f"http://n.example/s/go-to-page,{n}.html") for n, status in ((1, None), (3, 503), (4, None))]


def brute_force_visibility(pages, items):
    section = {r.crawl_id: {} for r in pages}
    of = {(r.crawl_id, r.page, r.fetched_at): r.url[:r.url.rfind("/") + 1] for r in pages}
    for r in pages:
        own = section[r.crawl_id]
        own[of[r.crawl_id, r.page, r.fetched_at]] = min(own.get(of[r.crawl_id, r.page, r.fetched_at], r.fetched_at), r.fetched_at)
    seen = {(of[i.crawl_id, i.page, i.fetched_at], i.url, i.crawl_id) for i in items}
    rows = set()
    for name, url in {s[:2] for s in seen}:
        starts = [section[c][name] for s, u, c in seen if (s, u) == (name, url)]
        rows |= {(name, url, c, own[name], (name, url, c) in seen) for c, own in section.items()
                 if name in own and min(starts) <= own[name] <= max(starts)}
    return rows


def test_visibility(spark, tmp_dir, sf01):
    write_rows(spark, tmp_dir, "listing_pages", schemas.LISTING_PAGES, [
        listing(1, 1, 0, ["/x", "/x", "/y"]), listing(2, 1, 3, status=503), listing(3, 1, 40, ["/x"]), listing(4, 1, 41, ["/z"]),
        listing(4, 2, 41, ["/x"], section="http://n.example/other/"), listing(5, 1, 20, ["/y"])])
    for root in (tmp_dir, sf01):
        pages = spark.read.parquet(f"{root}/listing_pages.parquet")
        want = brute_force_visibility(pages.select("crawl_id", "page", "url", "fetched_at").collect(),
                                      news_ingest.extract_items(pages).collect())
        got = [tuple(r) for r in page_reports.listing_visibility(spark, root).collect()]
        assert len(got) == len(set(got)) and set(got) == want
        assert root != tmp_dir or {r[4] for r in got} == {True, False}


def test_bursts(spark, tmp_dir):
    days = [("u1", "2024-01-01", "MILL up"), ("u1", "2024-01-08", "MILL up"), ("u2", "16/01/24 - 09:00", "DOCK, MILL"),
            ("u3", "2024-01-15 10:00", "MILL"), ("u4", "no date", "MILL"), ("u5", "2024-01-20", None), ("u6", "2024-03-01", "MILL")]
    write_rows(spark, tmp_dir, "articles", schemas.ARTICLES, [
        {"url": u, "date_text": d, "title": t, "body": "b"} for u, d, t in days + days[:2]])
    write_rows(spark, tmp_dir, "tickers", schemas.TICKERS, [{"ticker": t, "priority": 1} for t in ("MILL", "DOCK")])
    got = sorted((r.ticker, str(r.first_date), str(r.last_date), r.articles) for r in page_reports.news_bursts(spark, tmp_dir).collect())
    assert got == [("DOCK", "2024-01-16", "2024-01-16", 1), ("MILL", "2024-01-01", "2024-01-16", 3), ("MILL", "2024-03-01", "2024-03-01", 1)]
