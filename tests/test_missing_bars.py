"""Alerts on missing bars: each once, whatever lands late, twice or after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from landing import assert_matches_sql

from marketlake import schemas
from marketlake.streaming import missing_bars
from marketlake.streaming.missing_bars_sql import MISSING_BAR_ALERTS_SQL
from marketlake.streaming.quotes import quote_stream


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    alerts = missing_bars.missing_bar_alerts(spark, root)
    assert_matches_sql(alerts, root, MISSING_BAR_ALERTS_SQL)
    assert not alerts.isEmpty()


def utc(day, hour, second=0):
    return dt.datetime(2024, 1, day, hour, 0, second, tzinfo=dt.timezone.utc)


def land(spark, path, *bars):
    """Quotes made up for the test: ticker, local day, fetch time and volume."""
    rows = [(f"{ticker}.JK", utc(day, 5), 1.0, 1.0, 1.0, 1.0, volume, 0.0, 0.0, seq, fetched)
            for seq, (ticker, day, fetched, volume) in enumerate(bars)]
    spark.createDataFrame(rows, schemas.QUOTES).coalesce(1).write.mode("append").parquet(path)


def test_daily_runs(spark, tmp_dir):
    made_up = [("AAAA", dt.date(2020, 1, 1), True), ("BBBB", dt.date(2020, 1, 1), True),
               ("CCCC", dt.date(2024, 1, 4), True), ("DDDD", dt.date(2020, 1, 1), False)]
    tickers = spark.createDataFrame(made_up, "ticker string, listed_on date, is_active boolean")

    def run(now):
        missing_bars.run_missing_bar_alerts(spark, quote_stream(spark, f"{tmp_dir}/quotes"), tickers, f"{tmp_dir}/watch",
                                            f"{tmp_dir}/checkpoint", now)
        stored = spark.read.schema(missing_bars.ALERTS).parquet(f"{tmp_dir}/watch/alerts").collect()
        return sorted((r.ticker[:4], r.date.day, r.last_date and r.last_date.day) for r in stored)

    first = [("AAAA", 2, utc(2, 12), 5), ("BBBB", 2, utc(2, 20), 0)]  # at the deadline, without volume: in time
    land(spark, f"{tmp_dir}/quotes", *first)
    assert run(utc(2, 19)) == []
    assert run(utc(2, 20)) == []
    land(spark, f"{tmp_dir}/quotes", *first, ("AAAA", 3, utc(3, 12), 5), ("BBBB", 3, utc(3, 20, 1), 5))
    assert run(utc(3, 19)) == []  # not due yet
    assert run(utc(3, 21)) == [("BBBB", 3, 2)]
    # the late bar of day 3 is known by day 4; day 5 has no trades, so nobody is missed
    land(spark, f"{tmp_dir}/quotes", ("AAAA", 4, utc(4, 12), 5), ("AAAA", 5, utc(5, 12), 0))
    after = [("BBBB", 3, 2), ("BBBB", 4, 3), ("CCCC", 4, None)]
    assert run(utc(5, 21)) == after
    # companies that become active later raise nothing for dates checked before
    tickers = tickers.withColumn("is_active", tickers.ticker.isNotNull())
    assert run(utc(6, 21)) == after


def test_a_stop_before_dates_are_noted_repeats_no_alert(spark, tmp_dir):
    tickers = spark.createDataFrame([("AAAA", dt.date(2020, 1, 1), True), ("BBBB", dt.date(2020, 1, 1), True)],
                                    "ticker string, listed_on date, is_active boolean")
    land(spark, f"{tmp_dir}/quotes", ("AAAA", 2, utc(2, 12), 5))
    args = tickers, f"{tmp_dir}/watch", f"{tmp_dir}/checkpoint", utc(3, 1)
    (spark.createDataFrame([("BBBB.JK", dt.date(2024, 1, 2), None)], missing_bars.ALERTS)  # what the stopped run had stored
     .write.parquet(f"{tmp_dir}/watch/alerts"))
    missing_bars.run_missing_bar_alerts(spark, quote_stream(spark, f"{tmp_dir}/quotes"), *args)
    assert spark.read.parquet(f"{tmp_dir}/watch/alerts").count() == 1
