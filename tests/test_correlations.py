"""Correlations of companies' returns: made-up series, and reference SQL on whole tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from landing import assert_matches_sql
from marketlake.plans.adjusted_prices_sql import TICKER_CORRELATIONS_SQL
from marketlake.plans.correlations import pair_correlations, ticker_correlations


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_matches_sql(ticker_correlations(spark, root), root, TICKER_CORRELATIONS_SQL)


SERIES = {"a": {1: 0.1, 2: -0.1, 3: 0.2, 4: 0.05}, "b": {1: 0.2, 2: -0.2, 3: 0.4}, "c": {1: 0.1, 2: 0.1, 3: 0.1, 4: 0.3},
          "d": {2: 0.0, 3: 0.0, 4: 0.0}, "e": {3: 0.1, 4: 0.2}, "f": {1: 1e6, 2: 1e6 + 1, 3: 1e6 + 3, 4: 1e6}, "é": {1: 0.3, 2: 0.1, 4: -0.2}}


@pytest.mark.parametrize("block", [2, 100])
def test_pairs_do_not_depend_on_blocks(spark, block):
    rows = [(t, dt.date(2024, 1, day), x) for t, days in SERIES.items() for day, x in days.items()]
    got = {(r.ticker_a, r.ticker_b): (r.dates, r.correlation)
           for r in pair_correlations(spark.createDataFrame(rows, "ticker string, date date, change double"), len(SERIES), block=block).collect()}
    want = {}
    for a in SERIES:
        for b in SERIES:
            days = SERIES[a].keys() & SERIES[b].keys()
            if a < b and len(days) >= 3:
                x, y = [SERIES[a][d] for d in days], [SERIES[b][d] for d in days]
                want[a, b] = len(days), statistics.correlation(x, y) if len(set(x)) > 1 and len(set(y)) > 1 else None
    assert got.keys() == want.keys() and ("b", "c") in want and want["b", "c"][1] is None
    for pair, (dates, value) in want.items():
        assert got[pair][0] == dates
        assert got[pair][1] is None if value is None else math.isclose(got[pair][1], value, abs_tol=1e-9), pair


def test_no_returns(spark):
    assert pair_correlations(spark.createDataFrame([], "ticker string, date date, change double"), 0).collect() == []
