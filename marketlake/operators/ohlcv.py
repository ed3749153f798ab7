"""Ordered OHLCV aggregation.

``open`` and ``close`` are the values of the first and last row by
``(ts, seq)`` - nulls included - never an arbitrary ``first``/``last``.  The
two-part order is packed into one ``decimal(38,0)``
(``ts_micros * 10^20 + seq + 2^63``), which is order-preserving and keeps
``min_by``/``max_by`` in a hash aggregation with map-side partial aggregation;
a struct key would force a sort-based aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEQ_OFFSET = "9223372036854775808"
_TS_SCALE = "100000000000000000000"


def order_key(ts: str = "ts", seq: str = "seq") -> Column:
    """Order-preserving scalar key for the pair ``(ts, seq)``."""
    return F.expr(
        f"CAST(unix_micros({ts}) AS DECIMAL(38,0)) * CAST({_TS_SCALE} AS DECIMAL(38,0))"
        f" + (CAST({seq} AS DECIMAL(38,0)) + CAST({_SEQ_OFFSET} AS DECIMAL(38,0)))"
    )


def ohlcv_aggs() -> list[Column]:
    k = order_key()
    return [
        F.min_by("open", k).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", k).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def ohlcv(rows: DataFrame, keys: list[str | Column]) -> DataFrame:
    """One OHLCV bar per group of ``keys`` over cleaned quote rows."""
    return rows.groupBy(*keys).agg(*ohlcv_aggs())
