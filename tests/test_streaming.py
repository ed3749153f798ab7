"""Streams: several landed files, a stop and a restart on the same
checkpoint, a batch landed twice, and a newer archive copy arriving later.
Final tables must equal the batch jobs over the same rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans import filings, news_counts, news_ingest, prices
from marketlake.streaming import filings as filing_streams
from marketlake.streaming import news as news_streams
from marketlake.streaming import quotes as quote_streams


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_quote_stream_restart_and_repeated_batch(spark, sf0001, tmp_dir):
    quotes = spark.read.parquet(f"{sf0001}/quotes.parquet")
    tickers = spark.read.parquet(f"{sf0001}/tickers.parquet")
    bounds = quotes.agg(F.percentile_approx("seq", [0.4, 0.8])).first()[0]
    landing = f"{tmp_dir}/landing"
    _land(quotes.filter(F.col("seq") <= bounds[0]), landing, "part1")
    _land(quotes.filter((F.col("seq") > bounds[0]) & (F.col("seq") <= bounds[1])), landing, "part2")
    prices_path, bars_path, ckpt = f"{tmp_dir}/prices", f"{tmp_dir}/bars", f"{tmp_dir}/ckpt"

    def run():
        stream = quote_streams.quote_stream(spark, landing + "/*", max_files_per_trigger=1)
        quote_streams.run_daily_bars(spark, stream, tickers, prices_path, bars_path, ckpt)

    run()
    _land(quotes.filter(F.col("seq") > bounds[1]), landing, "part3")
    _land(quotes.filter(F.col("seq") <= bounds[0]), landing, "part1_again")
    run()
    stored = prices.read_prices(spark, prices_path).select(*prices.QUOTE_COLUMNS)
    assert _rows(stored) == _rows(prices.quote_ingest(spark, sf0001))
    bars = spark.read.parquet(bars_path).select("ticker", "date", "open", "high", "low", "close", "volume")
    assert _rows(bars) == _rows(prices.daily_bars_all(spark, sf0001))
    replay = quotes.filter(F.col("seq") > bounds[1])
    quote_streams.ingest_batch(replay, tickers, prices_path)
    assert prices.read_prices(spark, prices_path).count() == stored.count()


def test_monthly_counts_stream_restart(spark, sf001, tmp_dir):
    articles = spark.read.parquet(f"{sf001}/articles.parquet").withColumn("_h", F.xxhash64("url") % 2)
    landing = f"{tmp_dir}/articles"
    _land(articles.filter("_h = 0").drop("_h"), landing, "a")
    out, ckpt = f"{tmp_dir}/counts", f"{tmp_dir}/ckpt"
    def stream():
        return news_streams.table_stream(spark, landing + "/*", schemas.ARTICLES)
    news_streams.run_monthly_counts(stream(), out, ckpt)
    _land(articles.filter("_h != 0").drop("_h"), landing, "b")
    news_streams.run_monthly_counts(stream(), out, ckpt)
    got = spark.read.parquet(out).select("year", "month", "article_count")
    assert _rows(got) == _rows(news_counts.monthly_news_counts_all(spark, sf001))


def test_news_ingest_stream_matches_batch(spark, sf001, tmp_dir):
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    cut = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    landing = f"{tmp_dir}/pages"
    _land(pages.filter(F.col("fetched_at") <= cut), landing, "p1")
    _land(pages.filter(F.col("fetched_at") > cut), landing, "p2")
    out = f"{tmp_dir}/articles"
    stream = news_streams.table_stream(spark, landing + "/*", schemas.LISTING_PAGES, max_files_per_trigger=1)
    news_streams.run_news_ingest(spark, stream, spark.read.parquet(f"{sf001}/article_pages.parquet"),
                                 spark.read.parquet(f"{sf001}/articles.parquet"), out, f"{tmp_dir}/ckpt")
    got = spark.read.parquet(out).select("url", "title", "date_text", "body")
    want = news_ingest.news_ingest(spark, sf001).select("url", "title", "date_text", "body")
    assert _rows(got) == _rows(want)


def test_filing_stream_from_files(spark, data_root, tmp_dir):
    root = os.path.join(data_root, "sf0.1")
    archives = spark.read.parquet(f"{root}/filing_archives.parquet").orderBy("modification_time").collect()
    landing = os.path.join(tmp_dir, "archives")
    os.makedirs(landing)
    half = len(archives) // 2

    def land(rows):
        for r in rows:
            target = os.path.join(landing, os.path.basename(r.path))
            with open(target, "wb") as f:
                f.write(r.content)
            t = r.modification_time.timestamp()
            os.utime(target, (t, t))

    links = spark.read.parquet(f"{root}/filing_links.parquet")
    tickers = spark.read.parquet(f"{root}/tickers.parquet")
    state, ckpt = f"{tmp_dir}/state", f"{tmp_dir}/ckpt"

    def run():
        stream = filing_streams.archive_file_stream(spark, landing, max_files_per_trigger=5)
        filing_streams.run_filing_ingest(spark, stream, links, tickers, state, ckpt,
                                         rejects_path=f"{tmp_dir}/corrupt")

    land(archives[:half])
    # Made-up broken download: not a ZIP file.
    with open(os.path.join(landing, "broken_instance.zip"), "wb") as f:
        f.write(b"truncated download")
    run()
    land(archives[half:])
    run()
    got = filing_streams.stored_records(spark, state).withColumn("path", F.regexp_extract("path", "[^/]*$", 0))
    want = filings.financials_all_periods(spark, root).withColumn("path", F.regexp_extract("path", "[^/]*$", 0))
    assert _rows(got.select(*sorted(got.columns))) == _rows(want.select(*sorted(want.columns)))
    corrupt = [r.path for r in spark.read.parquet(f"{tmp_dir}/corrupt").collect()]
    assert len(corrupt) == 1 and corrupt[0].endswith("broken_instance.zip")


def test_filing_stream_stopped_between_state_write_and_commit(spark, sf0001, tmp_dir, monkeypatch):
    archives = spark.read.parquet(f"{sf0001}/filing_archives.parquet")
    links = spark.read.parquet(f"{sf0001}/filing_links.parquet")
    tickers = spark.read.parquet(f"{sf0001}/tickers.parquet")
    landing, state, ckpt = f"{tmp_dir}/archives", f"{tmp_dir}/state", f"{tmp_dir}/ckpt"
    late = F.crc32("path") % 2 == 1

    def run():
        stream = filing_streams.archive_table_stream(spark, landing + "/*")
        filing_streams.run_filing_ingest(spark, stream, links, tickers, state, ckpt)

    _land(archives.where(~late), landing, "early")
    run()
    _land(archives.where(late), landing, "late")
    append = filing_streams.append_state

    def append_and_stop(*args):
        append(*args)
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(filing_streams, "append_state", append_and_stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    got, want = filing_streams.stored_records(spark, state), filings.financials_all_periods(spark, sf0001)
    assert want.count() and _rows(got.select(*sorted(got.columns))) == _rows(want.select(*sorted(want.columns)))


def test_newer_unusable_copy_replaces_record(spark, tmp_dir):
    import datetime as dt
    import io
    import zipfile

    def zip_of(body):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("instance.xbrl", body)
        return buf.getvalue()

    # Made-up filing archives and link for the test.
    good = ('<xbrl xmlns:idx-cor="urn:x"><context id="c"><entity><identifier>MILL</identifier></entity></context>'
            '<idx-cor:Assets contextRef="CurrentYearInstant">5</idx-cor:Assets></xbrl>')
    utc = dt.timezone.utc
    t0 = dt.datetime(2025, 1, 1, tzinfo=utc)
    links = spark.createDataFrame(
        [("https://filings.example/static/reports/2024/audit/f1_instance.zip", 2024, "audit", "Saham", 1, 0, t0)],
        schemas.FILING_LINKS)
    tickers = spark.createDataFrame([("MILL", 1, "PT A Tbk", "Energi", dt.date(2000, 1, 1), True)], schemas.TICKERS)
    landing = f"{tmp_dir}/archives"
    rows = [("/landing/f1_instance.zip", t0, 0, zip_of(good)),
            ("/landing/f1_instance (1).zip", t0 + dt.timedelta(days=1), 0, zip_of("<xbrl><broken></xbrl>"))]
    state, ckpt = f"{tmp_dir}/state", f"{tmp_dir}/ckpt"
    for i, row in enumerate(rows):
        _land(spark.createDataFrame([row], schemas.FILING_ARCHIVES), landing, f"a{i}")
        stream = filing_streams.archive_table_stream(spark, landing + "/*")
        filing_streams.run_filing_ingest(spark, stream, links, tickers, state, ckpt)
        got = filing_streams.stored_records(spark, state).collect()
        assert len(got) == (1 - i)


def test_streams_read_folder_tables_old_files_and_empty_tables(spark, sf0001, tmp_dir):
    from marketlake.streaming import filings, news, quotes
    jobs = {"quotes": quotes.streaming_quote_ingest, "articles": news.streaming_monthly_news_counts,
            "filing_archives": filings.streaming_filing_ingest}
    for name in ["tickers", "quotes", "listing_pages", "article_pages", "articles", "filing_links", "filing_archives"]:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.repartition(2).write.parquet(f"{tmp_dir}/parts/{name}.parquet")
        rows.limit(0).write.parquet(f"{tmp_dir}/none/{name}.parquet")
        part = next(f for f in sorted(os.listdir(f"{tmp_dir}/parts/{name}.parquet")) if f.endswith(".parquet"))
        os.utime(f"{tmp_dir}/parts/{name}.parquet/{part}", (1_600_000_000, 1_600_000_000))
    for job in jobs.values():
        assert job(spark, f"{tmp_dir}/parts").count() == job(spark, sf0001).count() > 0
        assert job(spark, f"{tmp_dir}/none").count() == 0
    assert quotes.streaming_daily_bars(spark, f"{tmp_dir}/none").count() == 0
