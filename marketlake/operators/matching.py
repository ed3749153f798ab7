"""Resolving a free-text identifier to the first universe code it contains.

"First" is universe order (``priority``).  The universe travels to every task
as one ordered array, and the match is a projection over it: no join and no
shuffle, so documents are parsed once whatever the size of the universe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_first_code(df: DataFrame, text: Column, out: str, tickers: DataFrame) -> DataFrame:
    """Add column ``out``: the first universe code contained in ``text``, or null."""
    codes = tickers.agg(F.array_sort(F.collect_list(F.struct("priority", "ticker")))).scalar()
    found = F.get(F.filter("_codes", lambda code: text.contains(code["ticker"])), 0)
    return df.withColumn("_codes", codes).withColumn(out, found["ticker"]).drop("_codes")
