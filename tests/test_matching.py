"""Ticker resolution and mention matching."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators.matching import with_first_code
from marketlake.operators.mentions import mentions


def _tickers(spark, codes):
    return spark.createDataFrame([(c, i + 1, "n", "s", dt.date(2000, 1, 1), True) for i, c in enumerate(codes)],
                                 schemas.TICKERS)


@pytest.mark.parametrize("more", [0, 2_500])
def test_first_code_in_universe_order(spark, more):
    # Made-up codes and identifiers for the test.
    codes = ["LAMP", "CART", "CA", "XYZW", "CARTX", *(f"N{i:05d}" for i in range(more))]
    texts = ["CART_LAMP", "XCARTX", "ZZZ", "", None, "CA", "CARTXYZW", "lamp"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, t string")
    found = with_first_code(df, F.col("t"), "code", _tickers(spark, codes))
    assert {r.k: r.code for r in found.collect()} == {
        0: "LAMP", 1: "CART", 2: None, 3: None, 4: None, 5: "CA", 6: "CART", 7: None}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_mentions_with_boundaries_and_odd_codes(spark):
    # Made-up news titles and codes for the test.
    t = _tickers(spark, ["MILL", "DOCK", "TO-Y"])
    titles = [("u1", "MILL: laba naik"), ("u2", "PT X Tbk (DOCK) dan MILL"), ("u3", "XMILL tidak"),
              ("u4", "MILL2 bukan"), ("u5", "saham TO-Y naik"), ("u6", "XTO-Y bukan"), ("u7", None), ("u8", "")]
    df = spark.createDataFrame(titles, "url string, title string")
    got = sorted((r.url, r.mentioned) for r in mentions(df, "title", t).collect())
    assert got == [("u1", "MILL"), ("u2", "DOCK"), ("u2", "MILL"), ("u5", "TO-Y")]
