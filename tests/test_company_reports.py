"""Company reports and article upkeep: rules on invented rows, and direct
computations from the tables they build on."""

from __future__ import annotations

import datetime as dt

import pytest

from landing import write_rows
from marketlake import schemas
from marketlake.functions.dates import listing_date
from marketlake.operators.facts import METRICS
from marketlake.plans import article_upkeep, company_reports, filings, news_ingest, prices

UTC = dt.timezone.utc


def bar(ticker, day, volume, **values):
    """A made-up daily bar of January 2024, stamped at Jakarta midnight."""
    ts = dt.datetime(2024, 1, day, tzinfo=UTC) - dt.timedelta(hours=7)
    return {"ticker": ticker, "ts": ts, "volume": volume, "seq": hash((ticker, day)) % 10**9, "fetched_at": ts} | values


def test_refetch_runs(spark, tmp_dir):
    # Made-up companies and bars.
    listed = {"FULL": (2000, 1, 1), "LATE": (2024, 1, 4), "GONE": (2000, 1, 1), "NONE": (2024, 1, 8)}
    write_rows(spark, tmp_dir, "tickers", schemas.TICKERS, [
        {"ticker": t, "priority": i, "company_name": t, "sector": "s", "listed_on": dt.date(*d), "is_active": t != "GONE"}
        for i, (t, d) in enumerate(listed.items())])
    bars = [bar("FULL.JK", 2, 5), bar("FULL.JK", 5, None), bar("FULL.JK", 8, 5), bar("LATE.JK", 8, 5),
            *(bar("GONE.JK", day, 5) for day in (2, 3, 4, 5)), bar("GONE.JK", 6, 0)]
    write_rows(spark, tmp_dir, "quotes", schemas.QUOTES, [*bars, bars[0]])
    got = sorted((r.ticker, r.first_date.day, r.last_date.day, r.missed_dates)
                 for r in company_reports.quote_refetch_list(spark, tmp_dir).collect())
    assert got == [("FULL.JK", 3, 4, 2), ("LATE.JK", 4, 5, 2), ("NONE.JK", 8, 8, 1)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_price_trends_follow_daily_bars(spark, request, folder):
    root = request.getfixturevalue(folder)
    bars = {}
    for r in prices.daily_bars_all(spark, root).orderBy("date").collect():
        bars.setdefault(r.ticker, []).append(r)
    want = {}
    for ticker, rows in bars.items():
        closes = []
        for r in rows:
            if r.close is None:
                continue
            closes.append(r.close)
            year = [x for x in rows if 0 <= (r.date - x.date).days <= 363]
            mean = [sum(closes[-n:]) / n if len(closes) >= n else None for n in (20, 50)]
            want[ticker, r.date] = (r.close, *mean, max((x.high for x in year if x.high is not None), default=None),
                                    min((x.low for x in year if x.low is not None), default=None))
    got = {(r.ticker, r.date): tuple(r)[2:] for r in company_reports.price_trends(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row)


def test_growth_against_the_year_before(spark, sf001):
    # Made-up records: company, year, period, net profit, cash.
    rows = [("LATE", 2021, "audit", -4.0, 0.0), ("LATE", 2022, "audit", -1.0, 3.0), ("LATE", 2023, "audit", None, 6.0),
            ("LATE", 2022, "tw1", 5.0, None), ("LATE", 2024, "tw1", 9.0, None), ("GONE", 2023, "audit", 2.0, None)]
    others = [f"CAST(NULL AS DOUBLE) AS {m}" for m in METRICS if m not in ("net_profit", "cash")]
    records = spark.createDataFrame(rows, "ticker string, year int, period_code string, net_profit double, cash double")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in company_reports.growth_of(records.selectExpr("*", *others)).collect()}
    assert got == {
        ("LATE", 2021, "audit", "net_profit"): (-4.0, None, None), ("LATE", 2021, "audit", "cash"): (0.0, None, None),
        ("LATE", 2022, "audit", "net_profit"): (-1.0, -4.0, 0.75), ("LATE", 2022, "audit", "cash"): (3.0, 0.0, None),
        ("LATE", 2023, "audit", "cash"): (6.0, 3.0, 1.0), ("LATE", 2022, "tw1", "net_profit"): (5.0, None, None),
        ("LATE", 2024, "tw1", "net_profit"): (9.0, None, None), ("GONE", 2023, "audit", "net_profit"): (2.0, None, None)}
    values = company_reports.financial_growth(spark, sf001).count()
    assert values == sum(r[m] is not None for r in filings.latest_financials(spark, sf001).collect() for m in METRICS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_snapshot_joins_latest_of_everything(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.ticker: r for r in company_reports.company_snapshot(spark, root).collect()}
    assert len(got) == spark.read.parquet(f"{root}/tickers.parquet").count()
    last = {r.ticker: r for r in prices.last_bar_per_ticker(spark, root).collect()}
    reports = {}
    for r in filings.latest_financials(spark, root).collect():
        key = (r.year, r.period_code == "audit", r.period_code)
        if r.ticker not in reports or key > reports[r.ticker][0]:
            reports[r.ticker] = (key, r)
    for ticker, r in got.items():
        price = last.get(f"{ticker}.JK")
        assert (r.price_date, r.close, r.volume) == ((price.date, price.close, price.volume) if price else (None,) * 3)
        report = reports[ticker][1] if ticker in reports else None
        assert (r.report_year, r.report_period, r.revenue) == (
            (report.year, report.period_code, report.revenue) if report else (None,) * 3)
        assert r.news_title is None or ticker in r.news_title


def test_snapshot_rerun_replaces_rows(spark, sf0001, tmp_dir):
    for _ in range(2):
        rows = company_reports.run_company_snapshot(spark, sf0001, f"{tmp_dir}/snapshot").count()
    assert spark.read.parquet(f"{tmp_dir}/snapshot").count() == rows


def test_snapshot_follows_a_change_of_sector(spark, sf0001, tmp_dir, monkeypatch):
    # The only company of its sector, made up for the test, moves to another one.
    for sector in ("old", "new"):
        monkeypatch.setattr(company_reports, "company_snapshot", lambda *_: spark.createDataFrame([("MILL", sector)], "ticker string, sector string"))
        company_reports.run_company_snapshot(spark, sf0001, f"{tmp_dir}/moved")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/moved").collect()] == [("MILL", "new")]


# Made-up date texts and the date each one names.
DATE_TEXTS = [
    ("2021-05-15", (2021, 5, 15)), ("2021-05-15T08:00", (2021, 5, 15)), (" 2021-05-15 08:41", (2021, 5, 15)),
    ("15/05/21 - 08:41", (2021, 5, 15)), ("31/02/21", None), ("5/05/21", None), ("15/05/2021", None),
    ("Sabtu, 15 Mei 2021 08:41 WIB", (2021, 5, 15)), ("5  MEI\t2021", (2021, 5, 5)), ("31 Desember 1999", (1999, 12, 31)),
    ("31 April 2021", None), ("15 May 2021", None), ("15 Mei 2021x", None), ("pada Sabtu, 15 Mei 2021", None),
    ("Tidak Diketahui", None), ("", None), (None, None)]


def test_listing_dates(spark):
    df = spark.createDataFrame([(text,) for text, _ in DATE_TEXTS], "t string")
    assert [r[0] for r in df.select(listing_date("t")).collect()] == [d and dt.date(*d) for _, d in DATE_TEXTS]


def test_repairs_failed_summaries_only(spark, tmp_dir):
    # Made-up stored articles: url, body, summary.
    stored = [("a", "long text", None), ("a", "long text", "good"), ("b", "same", "same"), ("b", "same", "same"),
              ("c", "blank one", "  "), ("d", "  ", None), ("e", "fine text", "fine")]
    write_rows(spark, tmp_dir, "articles", schemas.ARTICLES,
               [{"url": u, "date_text": "", "body": b, "summary": s} for u, b, s in stored])

    def model():
        def first_word(text, most, least):
            return text.split()[0] if text != "blank one" else 1 / 0
        return first_word

    got = sorted(tuple(r) for r in article_upkeep.summary_repair(spark, tmp_dir, model).collect())
    assert got == [("a", "long text", "long"), ("b", "same", "same"), ("c", "blank one", "blank one")]
    out = article_upkeep.run_summary_repair(spark, f"{tmp_dir}/articles.parquet", f"{tmp_dir}/repaired", model)
    assert sorted((r.url, r.summary or "") for r in out.collect()) == [
        ("a", "good"), ("a", "long"), ("b", "same"), ("b", "same"), ("c", "blank one"), ("d", ""), ("e", "fine")]


def test_failure_log_compares_with_the_written_table(spark, tmp_dir):
    # Made-up listing: 'kept' is stored in the source tables but not in the target, and has no page.
    html = '<div class="box"><ul class="news"><li><a href="/kept">K</a></li><li><a href="/new">N</a></li></ul></div>'
    t = dt.datetime(2024, 1, 8, tzinfo=UTC)
    base = "http://www.newsdesk.example"
    write_rows(spark, tmp_dir, "listing_pages", schemas.LISTING_PAGES, [
        {"crawl_id": 1, "page": page, "url": "u", "fetched_at": t, "status": 200, "html": text}
        for page, text in ((1, html), (51, html.replace("/new", "/beyond")))])
    write_rows(spark, tmp_dir, "article_pages", schemas.ARTICLE_PAGES, [
        {"url": f"{base}/new", "fetched_at": t, "status": 200, "html": '<div id="zoomthis">text</div>'}])
    write_rows(spark, tmp_dir, "articles", schemas.ARTICLES, [{"url": f"{base}/kept", "date_text": "", "body": "b"}])
    news_ingest.run_news_job(spark, tmp_dir, f"{tmp_dir}/target", failures_path=f"{tmp_dir}/failures")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/failures").collect()] == [(f"{base}/kept", "no_page")]
