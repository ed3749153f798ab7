"""Adjusted bars, indices and totals: hand-worked cases, and reference SQL on whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

from landing import assert_matches_sql, write_rows
from marketlake import schemas
from marketlake.plans import adjusted_prices, adjusted_prices_sql

UTC = dt.timezone.utc


def bar(ticker, day, close, seq, **more):
    """A made-up daily bar of January 2024, stamped at Jakarta midnight."""
    ts = dt.datetime(2024, 1, day, tzinfo=UTC) - dt.timedelta(hours=7)
    return {"ticker": f"{ticker}.JK", "ts": ts, "open": close, "high": close, "low": close, "close": close, "volume": 100,
            "seq": seq, "fetched_at": ts, "dividends": 0.0, "stock_splits": 0.0} | more


def write(spark, root, rows, sectors=("one", "two")):
    write_rows(spark, root, "quotes", schemas.QUOTES, rows)
    write_rows(spark, root, "tickers", schemas.TICKERS, [
        {"ticker": t, "priority": i, "company_name": t, "sector": s, "listed_on": dt.date(2000, 1, 1), "is_active": True}
        for i, (t, s) in enumerate(zip(("MILL", "DOCK"), sectors))])


def test_no_jump_at_a_split_or_dividend(spark, tmp_dir):
    split = bar("MILL", 4, 50.0, 4, stock_splits=2.0)
    write(spark, tmp_dir, [bar("MILL", 2, 100.0, 1), bar("MILL", 3, None, 2), split, split,
                           {**split, "seq": 5, "close": 51.0},  # the split fetched again
                           {**split, "seq": 6, "close": 52.0, "stock_splits": 0.0},
                           bar("MILL", 5, 26.0, 7, dividends=26.0), bar("MILL", 8, 13.0, 8, dividends=30.0)])
    got = {r.date.day: r for r in adjusted_prices.adjusted_bars(spark, tmp_dir).collect()}
    assert {d: (r.close, r.factor, r.volume) for d, r in got.items()} == {
        2: (25.0, 0.25, 200.0), 3: (None, 0.25, 200.0), 4: (26.0, 0.5, 300.0), 5: (26.0, 1.0, 100.0), 8: (13.0, 1.0, 100.0)}


def test_indices_skip_missing_dates(spark, tmp_dir):
    write(spark, tmp_dir, [bar("MILL", 2, 100.0, 1), bar("MILL", 3, 110.0, 2), bar("MILL", 5, 55.0, 3, stock_splits=2.0),
                           bar("DOCK", 2, 10.0, 4), bar("DOCK", 4, 20.0, 5), bar("DOCK", 5, 10.0, 6),
                           bar("DOCK", 6, 99.0, 7, volume=0)])
    got = {(r.sector, r.date.day): (r.tickers, round(r.change, 9), round(r.level, 6))
           for r in adjusted_prices.sector_indices(spark, tmp_dir).collect()}
    # MILL has no bar on the 4th, and nobody traded on the 6th
    assert got == {("one", 3): (1, 0.1, 110.0), (None, 3): (1, 0.1, 110.0), ("two", 5): (1, -0.5, 50.0), (None, 5): (1, -0.5, 55.0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", [(adjusted_prices.adjusted_bars, adjusted_prices_sql.ADJUSTED_BARS_SQL),
                                       (adjusted_prices.market_totals, adjusted_prices_sql.MARKET_TOTALS_SQL)])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, root), root, sql)


def test_empty_tables(spark, tmp_dir):
    write(spark, tmp_dir, [])
    for query in (adjusted_prices.adjusted_bars, adjusted_prices.sector_indices, adjusted_prices.market_totals):
        assert query(spark, tmp_dir).collect() == []
