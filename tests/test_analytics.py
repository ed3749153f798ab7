"""Added analytics checked against direct computations."""

from __future__ import annotations

import datetime as dt

import pytest

from landing import assert_matches_sql
from marketlake.plans import analytics, analytics_sql, filings, prices


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sector_volume_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(analytics.sector_monthly_volume(spark, root), root, analytics_sql.SECTOR_MONTHLY_VOLUME_SQL)


def test_daily_returns_follow_previous_trading_date(spark, sf001):
    got = {(r.ticker, r.date): r for r in analytics.ticker_daily_returns(spark, sf001).collect()}
    bars = {}
    for r in prices.daily_bars_all(spark, sf001).collect():
        bars.setdefault(r.ticker, []).append((r.date, r.close))
    assert len(got) == sum(len(v) for v in bars.values())
    for ticker, days in bars.items():
        days.sort()
        for (d0, c0), (d1, c1) in zip(days, days[1:]):
            r = got[(ticker, d1)]
            assert r.prev_date == d0 and r.prev_close == c0
            if c0 and c1 is not None:
                assert abs(r["return"] - (c1 / c0 - 1)) < 1e-12
        assert got[(ticker, days[0][0])].prev_date is None


def test_filing_ratios(spark, sf001):
    recs = {r.path: r for r in filings.financials_all_periods(spark, sf001).collect()}
    for r in analytics.filing_ratios(spark, sf001).collect():
        rec = recs[r.path]
        if rec.revenue and rec.net_profit is not None:
            assert abs(r.net_margin - rec.net_profit / rec.revenue) < 1e-12
        else:
            assert r.net_margin is None


def test_news_reaction_uses_first_bar_on_or_after(spark, sf001):
    rows = analytics.news_price_reaction(spark, sf001).collect()
    assert rows
    bars = {}
    for r in prices.daily_bars_all(spark, sf001).collect():
        bars.setdefault(r.ticker, []).append(r)
    for r in rows:
        days = sorted(b.date for b in bars[r.ticker])
        after = [d for d in days if r.article_date <= d <= r.article_date + dt.timedelta(days=7)]
        assert r.date == after[0]
        later = [d for d in days if d > r.date]
        assert r.next_date == (later[0] if later else None)
