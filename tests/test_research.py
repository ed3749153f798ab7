"""What was known on a date, and results of single quarters, on records made up for the tests."""

from __future__ import annotations

import datetime as dt

from marketlake.operators.facts import METRICS
from marketlake.plans import prices, research

UTC = dt.timezone.utc
SCHEMA = ("ticker string, year int, period_code string, path string, modification_time timestamp, "
          + ", ".join(f"{m} double" for m in METRICS))


def record(year, period, landed=dt.datetime(2024, 1, 1, tzinfo=UTC), path="p", ticker="MILL", **metrics):
    return (ticker, year, period, path, landed, *(metrics.get(m) for m in METRICS))


def test_bars_see_only_what_had_landed(spark):
    bars = spark.createDataFrame([("MILL.JK", dt.date(2024, 1, d), float(d)) for d in (2, 3, 4, 5, 8)] + [("DOCK.JK", dt.date(2024, 1, 9), 1.0)],
                                 "ticker string, date date, close double")
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    records = spark.createDataFrame([
        record(2023, "tw1", at(2, 18), "a", revenue=1.0),  # already the 3rd in Jakarta
        record(2023, "audit", at(4, 1), "b", revenue=2.0),
        record(2023, "tw3", at(5, 1), "c", revenue=3.0),  # an older report that lands late
        record(2023, "audit", at(8, 1), "d"),  # downloaded again, without the figure
    ], SCHEMA)
    got = {(r.ticker, r.date.day): (r.close, r.path, r.revenue) for r in research.as_known(bars, records).collect()}
    assert got == {("MILL.JK", 2): (2.0, None, None), ("MILL.JK", 3): (3.0, "a", 1.0), ("MILL.JK", 4): (4.0, "b", 2.0),
                   ("MILL.JK", 5): (5.0, "b", 2.0), ("MILL.JK", 8): (8.0, "d", None), ("DOCK.JK", 9): (1.0, None, None)}


def test_one_row_per_bar(spark, sf01):
    bars = research.bars_with_financials(spark, sf01)
    assert bars.count() == prices.daily_bars_all(spark, sf01).count()
    assert bars.where("path IS NOT NULL").count() > 0
    assert bars.where("landed_at >= date_add(date, 1)").count() == 0


def test_quarters_add_up(spark):
    records = spark.createDataFrame([
        record(2023, "tw1", revenue=10.0, cash=1.0), record(2023, "tw2", revenue=25.0, cash=2.0),
        record(2023, "tw3", revenue=45.0), record(2023, "audit", revenue=70.0, cash=4.0),
        record(2024, "tw2", revenue=9.0, cash=5.0), record(2024, "tw3", revenue=None), record(2024, "audit", revenue=20.0),
        record(2024, "other", revenue=1.0)], SCHEMA)
    got = {(r.year, r.quarter): (r.revenue, r.cash) for r in research.single_quarters(records).collect()}
    assert got == {(2023, 1): (10.0, 1.0), (2023, 2): (15.0, 2.0), (2023, 3): (20.0, None), (2023, 4): (25.0, 4.0),
                   (2024, 2): (None, 5.0), (2024, 3): (None, None), (2024, 4): (None, None)}
