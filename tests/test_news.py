"""News jobs: extraction rules on invented pages, brute-force cross-checks on
the saved pages, reference SQL for the counts, and reruns."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import re
import sys

import pytest
from pyspark.sql import functions as F

from landing import assert_matches_sql
from marketlake import schemas
from marketlake.functions.dates import article_date
from marketlake.functions.text import summary_max_len, summary_min_len, word_count
from marketlake.operators.html import parse_body, parse_listing
from marketlake.plans import news_counts, news_counts_sql, news_ingest

from pyspark import cloudpickle

# The test's stand-in summariser runs inside UDFs on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 8, 1, tzinfo=UTC)

# Invented listing page: dates pair by position across the page, an item
# without a date shifts the later dates, and the sidebar list is ignored.
PAGE_1 = """<html><body><div class="box"><ul class="news">
  <li><b>2024-01-05</b><a href="/a"> First </a></li>
  <li><a href="/b">Second</a></li>
  <li><b>2024-01-07</b><a href="/c">Third &amp; more\t</a></li>
</ul></div>
<div class="box sidebar"><ul class="news"><li><b>Populer</b><a href="/z">Side</a></li></ul></div>
</body></html>"""

PAGE_2 = """<div class="box"><ul class="news">
  <li><b>2024-01-06</b><a href="http://www.newsdesk.example/b">Second again</a></li>
  <li><b>advert</b></li>
  <li><a href="/d">Fourth</a></li>
</ul></div>"""


def _listing(spark, pages):
    rows = [(1, p, f"http://www.newsdesk.example/go-to-page,{p}.html", T0 + dt.timedelta(minutes=p), 200, h)
            for p, h in pages]
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def test_positional_date_pairing(spark):
    items = news_ingest.extract_items(_listing(spark, [(1, PAGE_1)]))
    got = sorted((r.pos, r.title, r.url, r.date_text) for r in items.collect())
    assert got == [
        (0, "First", "http://www.newsdesk.example/a", "2024-01-05"),
        (1, "Second", "http://www.newsdesk.example/b", "2024-01-07"),
        (2, "Third & more", "http://www.newsdesk.example/c", "Tidak Diketahui"),
    ]


def test_advert_with_date_shifts_dates():
    parsed = parse_listing(PAGE_2)
    assert [link["title"] for link in parsed["links"]] == ["Second again", "Fourth"]
    assert parsed["dates"] == ["2024-01-06", "advert"]


def test_page_without_items_is_rejected(spark, tmp_dir):
    pages = _listing(spark, [(1, PAGE_1), (2, "<html><body>past the end</body></html>")])
    pages = pages.unionByName(spark.createDataFrame(
        [(1, 3, "u", T0, 503, "Service Unavailable")], schemas.LISTING_PAGES))
    pages.write.parquet(f"{tmp_dir}/listing_pages.parquet")
    rej = news_ingest.listing_rejects(spark, tmp_dir)
    assert sorted((r.page, r.reason) for r in rej.collect()) == [(2, "no_items"), (3, "http_error")]


@pytest.mark.parametrize("page,body", [
    ('<div id="zoomthis"> A &amp; B </div>', "A & B"),
    ('<div id="zoomthis"><p>x<b>y</b></p><script>var s=1;</script>\n<p>z&nbsp; w</p></div>', "xy z w"),
    ('<div id="zoomthis">one<div>inner</div> two</div><div id="zoomthis">later</div>', "oneinner two"),
    ('<div id="body">no</div>', None),
    ('<div id="zoomthis"></div>', ""),
])
def test_body_rules(page, body):
    assert parse_body(page) == body


def test_summary_bounds_and_word_count(spark):
    words = [0, 3, 100, 259, 260, 319, 320, 5000]
    df = spark.createDataFrame([(w,) for w in words], "w int")
    got = [(r.mx, r.mn) for r in df.select(summary_max_len(F.col("w")).alias("mx"),
                                           summary_min_len(F.col("w")).alias("mn")).collect()]
    assert got == [(20, 0), (21, 0), (70, 25), (149, 64), (150, 65), (150, 79), (150, 80), (150, 80)]
    texts = ["", "   ", "one", " two  words ", "a b c", "x\x1fy", "tab\tand\nnew"]
    wc = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(word_count("t")).collect()]
    assert wc == [len(t.split()) for t in texts]


def test_article_dates(spark):
    cases = [("2024-01-05", dt.date(2024, 1, 5)), ("  2024-01-05 08:41 ", dt.date(2024, 1, 5)),
             ("2024-01-05T08:41", dt.date(2024, 1, 5)), ("2024-02-30", None), ("2024-01-05x", None),
             ("05/01/24 - 08:41", None), ("Tidak Diketahui", None), ("", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(article_date("t")).collect()] == [d for _, d in cases]


def _write_news(spark, root, listing, article_pages, articles):
    listing.write.parquet(f"{root}/listing_pages.parquet")
    spark.createDataFrame(article_pages, schemas.ARTICLE_PAGES).write.parquet(f"{root}/article_pages.parquet")
    spark.createDataFrame(articles, schemas.ARTICLES).write.parquet(f"{root}/articles.parquet")


def _failing_model():
    def model(text, mx, mn):
        if "explode" in text:
            raise RuntimeError("model failure")
        return " ".join(text.split()[:mx])
    return model


def test_ingest_rules(spark, tmp_dir):
    # Made-up article pages and stored articles for the test.
    base = "http://www.newsdesk.example"
    pages = [(f"{base}/a", T0, 200, '<div id="zoomthis">stored already</div>'),
             (f"{base}/b", T0, 200, '<div id="zoomthis"> B &amp; body </div>'),
             (f"{base}/b", T0 + dt.timedelta(days=1), 200, '<div id="zoomthis">later copy</div>'),
             (f"{base}/c", T0, 200, '<div id="other">no body</div>'),
             (f"{base}/d", T0, 404, "<html>not found</html>"),
             (f"{base}/d", T0 + dt.timedelta(hours=1), 200, '<div id="zoomthis">please explode</div>')]
    stored = [(f"{base}/a", "First", "2024-01-05", "stored already", "stored already")]
    _write_news(spark, tmp_dir, _listing(spark, [(1, PAGE_1), (2, PAGE_2)]), pages, stored)
    out = {r.url: r for r in news_ingest.new_articles(
        spark.read.parquet(f"{tmp_dir}/listing_pages.parquet"),
        spark.read.parquet(f"{tmp_dir}/article_pages.parquet"),
        spark.read.parquet(f"{tmp_dir}/articles.parquet"), _failing_model).collect()}
    assert sorted(out) == [f"{base}/b", f"{base}/d"]
    assert (out[f"{base}/b"].title, out[f"{base}/b"].date_text, out[f"{base}/b"].body) == ("Second", "2024-01-07", "B & body")
    assert out[f"{base}/d"].summary == out[f"{base}/d"].body == "please explode"
    failures = {r.url: r.reason for r in news_ingest.article_fetch_failures(spark, tmp_dir).collect()}
    assert failures == {f"{base}/c": "no_body"}


def test_listing_reports(spark, tmp_dir):
    # Made-up pages: /b is listed twice, /a is stored, the third page failed.
    base = "http://www.newsdesk.example"
    listing = _listing(spark, [(1, PAGE_1), (2, PAGE_2)]).unionByName(spark.createDataFrame(
        [(1, 3, "u", T0, 503, "Service Unavailable")], schemas.LISTING_PAGES))
    pages = [(f"{base}/b", T0, 200, '<div id="zoomthis"> B &amp; body </div>'),
             (f"{base}/c", T0, 200, '<div id="other">no body</div>')]
    _write_news(spark, tmp_dir, listing, pages, [(f"{base}/a", "First", "", "b", "s")] * 2)
    unseen = {r.url[-1]: r["items"] for r in news_ingest.unseen_listing_urls(spark, tmp_dir).collect()}
    assert unseen == {"b": 2, "c": 1, "d": 1}
    first = {r.url[-1]: tuple(r)[1:] for r in news_ingest.first_listing_per_url(spark, tmp_dir).collect()}
    assert first == {"a": (1, 1, 0, "First", "2024-01-05", 1), "b": (1, 1, 1, "Second", "2024-01-07", 2),
                     "c": (1, 1, 2, "Third & more", "Tidak Diketahui", 1), "d": (1, 2, 1, "Fourth", "advert", 1)}
    (crawl,) = news_ingest.crawl_yield(spark, tmp_dir).collect()
    assert crawl.started_at.replace(tzinfo=UTC) == T0 and tuple(crawl)[2:] == (3, 2, 5, 4, 3)
    (stats,) = news_ingest.article_word_stats(spark, tmp_dir).collect()
    assert (stats.word_count, stats.max_len, stats.min_len) == (3, 21, 0)
    (summary,) = news_ingest.article_summaries(spark, tmp_dir).collect()
    assert tuple(summary) == (f"{base}/b", "B & body", 3, 21, 0, "B & body", False)


def test_news_job_rerun_appends_nothing(spark, sf0001, tmp_dir):
    articles_path = f"{tmp_dir}/articles"
    first = news_ingest.run_news_job(spark, sf0001, articles_path).count()
    assert first > 0
    news_ingest.run_news_job(spark, sf0001, articles_path, rejects_path=f"{tmp_dir}/rejects")
    stored = spark.read.parquet(articles_path)
    assert stored.count() == first == stored.select("url").distinct().count()


# Brute-force extractors over the saved pages: plain regular expressions on
# the simple layout of these pages, independent of the parser under test.
_BOX = re.compile(r'<div class="box">(.*?)</div>', re.S)
_NEWS = re.compile(r'<ul class="news">(.*?)</ul>', re.S)
_LI = re.compile(r"<li[^>]*>(.*?)</li>", re.S)


def _clean(s):
    return htmllib.unescape(re.sub(r"<[^>]+>", "", s)).strip()


def brute_items(html):
    links, dates = [], []
    for box in _BOX.findall(html):
        for ul in _NEWS.findall(box):
            for li in _LI.findall(ul):
                for m in re.finditer(r'<a href="([^"]*)">(.*?)</a>|<b>(.*?)</b>', li, re.S):
                    if m.group(1) is not None:
                        links.append((m.group(2), m.group(1)))
                    else:
                        dates.append(_clean(m.group(3)))
    out = []
    for pos, (title, href) in enumerate(links):
        url = href if href.startswith("http") else "http://www.newsdesk.example" + href
        out.append((pos, _clean(title), url, dates[pos] if pos < len(dates) else "Tidak Diketahui"))
    return out


def brute_body(html):
    m = re.search(r'<div id="zoomthis">(.*?)</div>', html, re.S)
    if not m:
        return None
    inner = re.sub(r"<script.*?</script>", "", m.group(1), flags=re.S)
    return " ".join(_clean(inner).split())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listing_items_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{root}/listing_pages.parquet").collect()
    expected = sorted((p.crawl_id, p.page, *i) for p in pages for i in brute_items(p.html))
    got = sorted(tuple(r) for r in news_ingest.listing_items(spark, root).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_article_bodies_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{root}/article_pages.parquet").collect()
    expected = sorted((p.url, p.fetched_at, p.status, brute_body(p.html) or None) for p in pages)
    got = sorted((r.url, r.fetched_at, r.status, r.body or None) for r in news_ingest.article_bodies(spark, root).collect())
    assert got == expected


def test_ingest_matches_brute_force(spark, sf001):
    listing = spark.read.parquet(f"{sf001}/listing_pages.parquet").filter("page BETWEEN 1 AND 50").collect()
    stored = {r.url for r in spark.read.parquet(f"{sf001}/articles.parquet").select("url").collect()}
    first = {}
    for p in listing:
        for pos, title, url, date_text in brute_items(p.html):
            key = (p.fetched_at, p.crawl_id, pos)
            if url not in stored and (url not in first or key < first[url][0]):
                first[url] = (key, title, date_text)
    bodies = {}
    for p in sorted(spark.read.parquet(f"{sf001}/article_pages.parquet").collect(), key=lambda r: r.fetched_at):
        b = brute_body(p.html) if p.status == 200 else None
        if b is not None and p.url not in bodies:
            bodies[p.url] = b
    expected = sorted((u, t, d, bodies[u]) for u, (_, t, d) in first.items() if u in bodies)
    got = sorted((r.url, r.title, r.date_text, r.body) for r in news_ingest.news_ingest(spark, sf001).collect())
    assert got == expected
    replay = sorted((r.url, r.title, r.date_text, r.body) for r in news_ingest.news_crawl_replay(spark, sf001).collect())
    assert replay == expected


def test_january_count_rules(spark, tmp_dir):
    # Invented stored articles: counted titles 'x' and '' (empty counts), a
    # null title does not count, an undated row never counts.
    rows = [("u1", "x", "2024-01-03", "b", "s"), ("u2", "", "2024-01-04 10:00", "b", "s"),
            ("u3", None, "2024-01-05", "b", "s"), ("u4", "y", "Tidak Diketahui", "b", "s"),
            ("u1", "x", "2024-01-03", "b", "s")]
    spark.createDataFrame(rows, schemas.ARTICLES).write.parquet(f"{tmp_dir}/articles.parquet")
    got = news_counts.monthly_news_counts(spark, tmp_dir, as_of="2024-02-01T00:00:00").collect()
    assert [(r.year, r.month, r.article_count) for r in got] == [(2024, 1, 3)]
    undated = news_counts.undated_articles(spark, tmp_dir).collect()
    assert [(r.url, r.rows) for r in undated] == [("u4", 1)]


@pytest.mark.parametrize("name", [
    "monthly_news_counts", "yearly_news_counts", "monthly_news_counts_all", "yearly_news_counts_all",
    "undated_articles", "repeated_article_urls", "summary_fallbacks", "ticker_news_mentions",
    "ticker_monthly_overview",
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(getattr(news_counts, name)(spark, root), root,
                       getattr(news_counts_sql, name.upper() + "_SQL"))


def test_yearly_equals_sum_of_months(spark, sf001):
    months = news_counts.monthly_news_counts_all(spark, sf001).groupBy("year").agg(F.sum("article_count").alias("n"))
    years = news_counts.yearly_news_counts_all(spark, sf001)
    assert sorted((r.year, r.n) for r in months.collect()) == sorted((r.year, r.article_count) for r in years.collect())


def test_approx_distinct_urls(spark, sf001):
    import duckdb
    got = {(r.year, r.month): r for r in news_counts.approx_monthly_distinct_articles(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW articles AS SELECT * FROM '{sf001}/articles.parquet'")
    ref = con.execute(news_counts_sql._DATED + "SELECT year, month, count(DISTINCT url), count(*) FROM dated GROUP BY 1, 2").fetchall()
    assert len(ref) == len(got)
    for y, m, n, rows in ref:
        assert abs(got[(y, m)].distinct_urls - n) <= 0.05 * n and got[(y, m)].rows == rows
