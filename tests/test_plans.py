"""Physical-plan checks for the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from marketlake.plans import filings, news_ingest, prices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [prices.monthly_bars, prices.yearly_bars, prices.daily_bars])
def test_period_filters_reach_the_scan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ts,", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(ts,", plan)


@pytest.mark.parametrize("query", [prices.daily_bars_all, prices.monthly_bars_all, prices.yearly_bars_all,
                                   prices.trading_days, prices.ticker_month_coverage])
def test_rollups_stay_in_the_jvm_and_hash_aggregate(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SortAggregate" not in plan
    assert "BroadcastExchange" in plan


def test_rollup_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(prices.yearly_bars_all(spark, sf001))
    schema = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*quotes\.parquet", plan).group(1)
    assert "dividends" not in schema and "fetched_at" not in schema and "stock_splits" not in schema


@pytest.mark.parametrize("query,udf", [(news_ingest.first_listing_per_url, "_listing_parts"),
                                       (news_ingest.news_ingest, "_body_text"),
                                       (filings.filing_ingest, "_archive_contents"),
                                       (filings.filing_ingest, "_instance_parts"),
                                       (filings.filing_metrics, "_instance_parts")])
def test_each_parser_runs_once(spark, sf001, query, udf):
    plan = _plan(query(spark, sf001))
    assert len(re.findall(r"ArrowEvalPython \[" + udf, plan)) == 1


@pytest.mark.parametrize("broadcast_bytes", ["10485760", "-1"])
def test_archive_bytes_are_not_shuffled(spark, sf001, broadcast_bytes):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    try:
        plan = _plan(filings.filing_ingest(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "content" not in line
    assert len(re.findall(r"ArrowEvalPython \[_archive_contents", plan)) == 1


@pytest.mark.parametrize("query", [news_ingest.news_ingest, news_ingest.article_summaries, news_ingest.news_crawl_replay,
                                   news_ingest.article_fetch_failures])
def test_raw_article_pages_are_not_shuffled(spark, sf001, query):
    df = query(spark, sf001)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: \[([^\n]*)\]", plan)
    assert moved and not any("html" in columns for columns in moved)
    assert "_listing_parts" not in plan and len(set(re.findall(r"_body_text\(html#\d+\)", plan))) == 1
