"""Jobs with sinks: quarantine, backfills and the financials upsert."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.plans import filings, news_counts, prices


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_quote_quarantine_splits_good_and_rejects(spark, sf0001, tmp_dir):
    quotes = spark.read.parquet(f"{sf0001}/quotes.parquet")
    tickers = spark.read.parquet(f"{sf0001}/tickers.parquet")
    good = prices.quarantine_quotes(quotes, tickers, f"{tmp_dir}/rejects")
    rejects = spark.read.parquet(f"{tmp_dir}/rejects")
    assert rejects.count() == prices.quote_rejects(spark, sf0001).count()
    bad_seqs = {r.seq for r in rejects.select("seq").collect()}
    assert not bad_seqs & {r.seq for r in good.select("seq").collect()}
    assert good.select("seq").union(rejects.select("seq")).distinct().count() == quotes.select("seq").distinct().count()


def test_price_backfill_writes_all_grains(spark, sf0001, tmp_dir):
    q = spark.read.parquet(f"{sf0001}/quotes.parquet")
    t = spark.read.parquet(f"{sf0001}/tickers.parquet")
    prices.ingest_quotes(q, t, f"{tmp_dir}/prices")
    for _ in range(2):
        prices.run_backfill(spark, f"{tmp_dir}/prices", tmp_dir)
    cols = ["ticker", "year", "month", "open", "high", "low", "close", "volume"]
    assert _rows(spark.read.parquet(f"{tmp_dir}/bars_monthly"), cols) == _rows(prices.monthly_bars_all(spark, sf0001), cols)
    assert spark.read.parquet(f"{tmp_dir}/bars_daily").count() == prices.daily_bars_all(spark, sf0001).count()
    yearly = spark.read.parquet(f"{tmp_dir}/bars_yearly").count()
    assert yearly == prices.yearly_bars_all(spark, sf0001).count()
    prices.run_yearly_job(spark, f"{tmp_dir}/prices", f"{tmp_dir}/bars_yearly")
    assert spark.read.parquet(f"{tmp_dir}/bars_yearly").count() == yearly


def test_news_backfill_and_period_jobs(spark, sf0001, tmp_dir):
    for _ in range(2):
        news_counts.run_news_backfill(spark, sf0001, tmp_dir)
        news_counts.run_monthly_news_job(spark, sf0001, f"{tmp_dir}/news_monthly")
        news_counts.run_yearly_news_job(spark, sf0001, f"{tmp_dir}/news_yearly")
    cols = ["year", "month", "article_count"]
    assert _rows(spark.read.parquet(f"{tmp_dir}/news_monthly"), cols) == _rows(news_counts.monthly_news_counts_all(spark, sf0001), cols)
    assert _rows(spark.read.parquet(f"{tmp_dir}/news_yearly"), ["year", "article_count"]) == _rows(
        news_counts.yearly_news_counts_all(spark, sf0001), ["year", "article_count"])


def test_financials_upsert(spark, sf001, tmp_dir):
    table = f"{tmp_dir}/financials"
    records = filings.latest_financial_records(spark, sf001)
    filings.merge_latest(spark, records, table)
    once = _rows(spark.read.parquet(table).drop("modification_time"), ["ticker", "year", "period_code", "path"])
    filings.merge_latest(spark, records, table)
    older = records.withColumn("modification_time", F.col("modification_time") - F.expr("INTERVAL 365 DAYS")) \
                   .withColumn("path", F.concat(F.lit("/old"), "path"))
    filings.merge_latest(spark, older, table)
    stored = spark.read.parquet(table)
    assert _rows(stored.drop("modification_time"), ["ticker", "year", "period_code", "path"]) == once
    want = filings.latest_financials(spark, sf001)
    assert _rows(stored, ["ticker", "year", "period_code", "path", "revenue"]) == _rows(
        want, ["ticker", "year", "period_code", "path", "revenue"])


def test_filing_backfill_replaces_periods(spark, sf001, tmp_dir):
    out = f"{tmp_dir}/financials"
    filings.run_backfill(spark, sf001, out)
    filings.run_backfill(spark, sf001, out)
    assert spark.read.parquet(out).count() == filings.financials_all_periods(spark, sf001).count()
