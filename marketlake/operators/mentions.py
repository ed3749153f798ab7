"""Ticker mentions in free text.

A text mentions code ``T`` when ``T`` occurs with no letter or digit directly
before or after it.  For a code made only of letters and digits that is the
same as ``T`` being one of the text's maximal letter-or-digit runs, so the
match is an equi join between exploded runs and the universe - no pairwise
comparison of texts and codes.  Codes holding other characters (none in a
normal universe) are looked up in place by a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.dimensions import sized_broadcast

_NOT_ALNUM = r"[^\p{L}\p{Nd}]+"
_ALNUM_ONLY = r"^[\p{L}\p{Nd}]+$"


def _boundary_pattern(code: Column) -> Column:
    return F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), code, F.lit(r"\E(?![\p{L}\p{Nd}])"))


def mentions(df: DataFrame, text_col: str, tickers: DataFrame) -> DataFrame:
    """Rows of ``df`` paired with each universe code their ``text_col`` mentions,
    as column ``mentioned`` (one row per row and code)."""
    codes = tickers.select(F.col("ticker").alias("mentioned")).distinct()
    plain = sized_broadcast(codes.filter(F.col("mentioned").rlike(_ALNUM_ONLY)))
    other = codes.filter(~F.col("mentioned").rlike(_ALNUM_ONLY)).agg(F.collect_set("mentioned")).scalar()
    runs = df.withColumn("_run", F.explode(F.array_distinct(F.split(F.col(text_col), _NOT_ALNUM))))
    by_run = (runs.join(plain, runs["_run"] == plain["mentioned"], "inner").drop("_run"))
    named = F.filter("_codes", lambda code: F.regexp_like(F.col(text_col), _boundary_pattern(code)))
    by_pattern = df.withColumn("_codes", other).withColumn("mentioned", F.explode(named)).drop("_codes")
    return by_run.unionByName(by_pattern)
