"""Price jobs: edge cases on invented rows, reference SQL, plans and reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landing import assert_matches_sql
from marketlake import schemas
from marketlake.functions.dates import local_date, previous_month, previous_year
from marketlake.plans import prices, prices_sql
from marketlake.operators.quotes import universe_rows, split_rejects

UTC = dt.timezone.utc


def _ts(y, m, d, h):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


# Invented quote rows covering a year boundary, out-of-order arrival, a
# Jakarta-vs-UTC month boundary, a refetch with a new seq, a landed copy,
# null open and null volume.
FIXTURE_QUOTES = [
    ("MILL.JK", _ts(2023, 12, 27, 17), 90.0, 95.0, 88.0, 94.0, 50, 0.0, 0.0, 1, _ts(2023, 12, 28, 1)),
    ("MILL.JK", _ts(2024, 1, 30, 17), 105.0, 120.0, 101.0, 118.0, 200, 0.0, 0.0, 2, _ts(2024, 1, 31, 1)),
    ("MILL.JK", _ts(2024, 1, 1, 17), 100.0, 110.0, 95.0, 105.0, 100, 0.0, 0.0, 3, _ts(2024, 1, 2, 1)),
    ("MILL.JK", _ts(2024, 1, 31, 17), 118.0, 119.0, 111.0, 112.0, 300, 0.0, 0.0, 4, _ts(2024, 2, 1, 1)),
    ("MILL.JK", _ts(2024, 1, 31, 17), 118.0, 119.0, 111.0, 112.0, 300, 0.0, 0.0, 5, _ts(2024, 2, 1, 2)),
    ("MILL.JK", _ts(2024, 1, 31, 17), 118.0, 119.0, 111.0, 112.0, 300, 0.0, 0.0, 5, _ts(2024, 2, 1, 2)),
    ("PIER.JK", _ts(2024, 1, 1, 17), None, 12.0, 9.0, 11.0, 10, 0.0, 0.0, 6, _ts(2024, 1, 2, 1)),
    ("PIER.JK", _ts(2024, 1, 30, 17), 11.0, 13.0, 10.0, 12.0, None, 0.0, 0.0, 7, _ts(2024, 1, 31, 1)),
    ("GONE.JK", _ts(2024, 1, 31, 17), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, 8, _ts(2024, 2, 1, 1)),
    ("PIER.JK", _ts(2024, 1, 2, 3), 12.0, float("nan"), 9.5, 11.5, 5, float("nan"), 0.0, 9, _ts(2024, 1, 2, 4)),
]


@pytest.fixture
def fixture_root(spark, tmp_dir):
    spark.createDataFrame(FIXTURE_QUOTES, schemas.QUOTES).write.parquet(f"{tmp_dir}/quotes.parquet")
    tickers = [("MILL", 1, "PT A Tbk", "Energi", dt.date(2000, 1, 1), True),
               ("PIER", 2, "PT B Tbk", "Energi", dt.date(2000, 1, 1), True)]
    spark.createDataFrame(tickers, schemas.TICKERS).write.parquet(f"{tmp_dir}/tickers.parquet")
    return tmp_dir


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_day_bars(spark, fixture_root):
    bars = prices.daily_bars(spark, fixture_root)
    assert _rows(bars, "ticker", "date", "open", "high", "low", "close", "volume") == [
        ("MILL.JK", dt.date(2024, 2, 1), 118.0, 119.0, 111.0, 112.0, 600)]


def test_monthly_bars_in_jakarta_time(spark, fixture_root):
    bars = prices.monthly_bars(spark, fixture_root, as_of="2024-02-01T00:00:00")
    assert _rows(bars, "ticker", "year", "month", "open", "high", "low", "close", "volume") == [
        ("MILL.JK", 2024, 1, 100.0, 120.0, 95.0, 118.0, 300),
        ("PIER.JK", 2024, 1, None, 13.0, 9.0, 12.0, 15),
    ]


def test_yearly_bars(spark, fixture_root):
    before = prices.yearly_bars(spark, fixture_root, as_of="2024-02-01T00:00:00")
    assert _rows(before, "ticker", "year", "open", "close", "volume") == [("MILL.JK", 2023, 90.0, 94.0, 50)]
    after = prices.yearly_bars(spark, fixture_root, as_of="2025-01-01T00:00:00")
    assert _rows(after, "ticker", "open", "high", "low", "close", "volume") == [
        ("MILL.JK", 100.0, 120.0, 95.0, 112.0, 900), ("PIER.JK", None, 13.0, 9.0, 12.0, 15)]


def test_universe_rows_drop_copies_nan_and_unknown(spark, fixture_root):
    rows = prices.quote_ingest(spark, fixture_root)
    seqs = sorted(r.seq for r in rows.collect())
    assert seqs == [1, 2, 3, 4, 5, 6, 7, 9]
    nine = rows.filter("seq = 9").first()
    assert nine.high is None and nine.dividends is None and nine.low == 9.5


def test_rejects(spark, fixture_root):
    rej = prices.quote_rejects(spark, fixture_root)
    assert _rows(rej, "seq", "reason") == [(8, "unknown_ticker")]


def test_reject_reason_order(spark):
    rows = [("MILL.JK", _ts(2024, 1, 1, 1), 1.0, 1.0, 2.0, None, 1, 0.0, 0.0, 1, _ts(2024, 1, 1, 2)),
            ("MILL.JK", _ts(2024, 1, 1, 1), 1.0, 1.0, 2.0, 1.5, 1, 0.0, 0.0, 2, _ts(2024, 1, 1, 2)),
            ("MILL.JK", _ts(2024, 1, 1, 1), 0.0, float("nan"), 2.0, 1.5, 0, 0.0, 0.0, 3, _ts(2024, 1, 1, 2)),
            ("MILL.JK", _ts(2024, 1, 1, 1), None, 3.0, 2.0, 2.5, None, 0.0, 0.0, 4, _ts(2024, 1, 1, 2))]
    q = spark.createDataFrame(rows, schemas.QUOTES)
    t = spark.createDataFrame([("MILL", 1, "x", "y", dt.date(2000, 1, 1), True)], schemas.TICKERS)
    good, rej = split_rejects(q, t)
    assert _rows(rej, "seq", "reason") == [(1, "missing_close"), (2, "inverted_range"), (3, "nonpositive_price")]
    assert [r.seq for r in good.collect()] == [4]


def test_period_bounds():
    m = previous_month("2024-02-01T00:00:00")
    assert (m.year, m.month) == (2024, 1)
    assert m.start_utc == int(dt.datetime(2023, 12, 31, 17, tzinfo=UTC).timestamp() * 1e6)
    y = previous_year("2025-01-01T00:00:00")
    assert y.year == 2024 and y.month is None


def test_local_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(_ts(2024, 1, 31, 17),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(local_date("ts")).first()[0] == dt.date(2024, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("name", [
    "quote_ingest", "deduplicated_quotes", "quote_rejects", "repeated_bars", "daily_bars",
    "monthly_bars", "yearly_bars", "daily_bars_all", "monthly_bars_all", "yearly_bars_all",
    "latest_trading_day", "trading_days", "latest_day_missing_tickers", "last_bar_per_ticker",
    "ticker_month_coverage", "top_volume_tickers_monthly",
])
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(getattr(prices, name)(spark, root), root, getattr(prices_sql, name.upper() + "_SQL"))


def test_bars_do_not_depend_on_partitioning(spark, sf001):
    q = spark.read.parquet(f"{sf001}/quotes.parquet")
    t = spark.read.parquet(f"{sf001}/tickers.parquet")
    base = prices.bars_by_month(universe_rows(q, t))
    shuffled = prices.bars_by_month(universe_rows(q.repartition(13, "fetched_at").sortWithinPartitions(F.rand(7)), t))
    assert sorted(base.collect()) == sorted(shuffled.collect())


def test_daily_bars_roll_up_to_monthly(spark, sf001):
    daily = prices.daily_bars_all(spark, sf001)
    monthly = prices.monthly_bars_all(spark, sf001)
    rolled = (daily.groupBy("ticker", F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month"))
                   .agg(F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
                        F.min_by("open", "date").alias("open"), F.max_by("close", "date").alias("close")))
    cols = ["ticker", "year", "month", "open", "high", "low", "close", "volume"]
    assert sorted(rolled.select(cols).collect()) == sorted(monthly.select(cols).collect())


def test_period_filter_reaches_parquet_and_aggregation_is_hashed(spark, sf001):
    plan = prices.monthly_bars(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "LessThan(ts," in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ingest_rerun_adds_nothing_and_jobs_replace(spark, sf0001, tmp_dir):
    q = spark.read.parquet(f"{sf0001}/quotes.parquet")
    t = spark.read.parquet(f"{sf0001}/tickers.parquet")
    prices_path = f"{tmp_dir}/prices"
    first = prices.ingest_quotes(q, t, prices_path).count()
    assert first == prices.quote_ingest(spark, sf0001).count()
    prices.ingest_quotes(q.unionByName(q), t, prices_path)
    assert prices.read_prices(spark, prices_path).count() == first
    bars_path = f"{tmp_dir}/monthly"
    prices.run_monthly_job(spark, prices_path, bars_path)
    prices.run_monthly_job(spark, prices_path, bars_path)
    stored = spark.read.parquet(bars_path)
    assert stored.count() == prices.monthly_bars(spark, sf0001).count()
    daily_path = f"{tmp_dir}/daily"
    prices.run_daily_job(spark, sf0001, prices_path, daily_path)
    prices.run_daily_job(spark, sf0001, prices_path, daily_path)
    assert spark.read.parquet(daily_path).count() == prices.daily_bars(spark, sf0001).count()


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_approximate_reports_within_tolerance(spark, request, folder):
    import duckdb
    sf001 = request.getfixturevalue(folder)
    got = {r.ticker: r for r in prices.approx_daily_volume_quantiles(spark, sf001).collect()}
    exact = duckdb.sql(f"""
        WITH u AS (SELECT DISTINCT ticker, ts, seq, volume FROM '{sf001}/quotes.parquet'
                   WHERE regexp_replace(ticker, '\\.JK$', '') IN (SELECT ticker FROM '{sf001}/tickers.parquet')),
        d AS (SELECT ticker, CAST(ts AT TIME ZONE 'Asia/Jakarta' AS DATE) AS day, sum(volume) AS v
              FROM u GROUP BY 1, 2 HAVING sum(volume) IS NOT NULL),
        r AS (SELECT ticker, v, row_number() OVER (PARTITION BY ticker ORDER BY v) AS rn,
                     count(*) OVER (PARTITION BY ticker) AS n FROM d)
        SELECT ticker, max(n), max(CASE WHEN rn = ceil(0.5 * n) THEN v END), max(CASE WHEN rn = ceil(0.9 * n) THEN v END)
        FROM r GROUP BY ticker""").fetchall()
    assert len(exact) == len(got)
    for ticker, n, p50, p90 in exact:
        assert got[ticker].days == n
        assert abs(got[ticker].p50 - float(p50)) <= 0.05 * float(p50)
        assert abs(got[ticker].p90 - float(p90)) <= 0.05 * float(p90)
    active = {(r.year, r.month): r for r in prices.approx_active_tickers_monthly(spark, sf001).collect()}
    ref = duckdb.sql(f"""SELECT year(d), month(d), count(DISTINCT ticker), count(*) FROM
        (SELECT ticker, CAST(ts AT TIME ZONE 'Asia/Jakarta' AS DATE) AS d FROM '{sf001}/quotes.parquet') GROUP BY 1, 2""").fetchall()
    assert len(ref) == len(active)
    for y, m, n, bars in ref:
        assert abs(active[(y, m)].active_tickers - n) <= 0.05 * n and active[(y, m)].bars == bars
