"""How closely the prices of two companies move together.

Joining returns by date would make a row for every pair of companies and date.
Here each company's returns are one row; companies are dealt to blocks, and a
task correlates all companies of two blocks with a few matrix products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.quotes import universe_rows
from marketlake.plans.adjusted_prices import daily_returns
from marketlake.sources.tables import read_table

#: Dates on which both companies must have a return.
MIN_DATES = 3
#: Companies in a block, on average.
BLOCK = 100

#: Below this share of the squares a variance is mostly rounding, and is worked out again from the returns.
_ROUNDING = 1e-9


def correlate(held: np.ndarray, changes: np.ndarray, i: np.ndarray, j: np.ndarray, min_dates: int) -> tuple[np.ndarray, ...]:
    """``i``, ``j``, common dates and correlation (NaN: none) of row pairs with enough common dates.

    ``held`` marks the dates (columns) on which a row has a return; ``changes`` is 0 elsewhere.
    """
    count, own, square, both = held @ held.T, changes @ held.T, changes ** 2 @ held.T, changes @ changes.T
    enough = count[i, j] >= min_dates
    i, j = i[enough], j[enough]
    n = count[i, j]
    spread_i, spread_j = square[i, j] - own[i, j] ** 2 / n, square[j, i] - own[j, i] ** 2 / n
    unsure = (spread_i <= _ROUNDING * square[i, j]) | (spread_j <= _ROUNDING * square[j, i])
    flat = (square[i, j] == 0) | (square[j, i] == 0)
    value = np.full(len(i), np.nan)
    fine = ~unsure
    value[fine] = (both[i, j] - own[i, j] * own[j, i] / n)[fine] / np.sqrt(spread_i[fine] * spread_j[fine])
    for k in np.flatnonzero(unsure & ~flat):
        common = (held[i[k]] * held[j[k]]).astype(bool)
        x, y = changes[i[k], common], changes[j[k], common]
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            value[k] = np.corrcoef(x, y)[0, 1]
    return i, j, n.astype(np.int64), np.clip(value, -1, 1)


def pair_correlations(returns: DataFrame, companies: int, min_dates: int = MIN_DATES, block: int = BLOCK) -> DataFrame:
    """Pearson correlation of each pair of tickers over the dates on which both have a return.

    ``returns`` has ``ticker``, ``date`` and ``change``, once per ticker and date;
    ``companies``, about how many tickers there are, only decides the number of blocks.
    Pairs with fewer than ``min_dates`` common dates are left out; the correlation
    is null where one side's returns are all equal.
    """
    series = returns.groupBy("ticker").agg(F.collect_list(F.struct(F.unix_date("date").alias("day"), "change")).alias("s"))
    blocks = max(1, math.ceil(companies / block))
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)),
                        lambda other: F.struct(F.least(other, "block").alias("low"), F.greatest(other, "block").alias("high")))
    cells = (series.select("ticker", own.alias("block"), F.col("s.day").alias("days"), F.col("s.change").alias("changes"))
             .select("ticker", "block", "days", "changes", F.inline(meets)))

    def within(group: pa.Table) -> pa.Table:
        group = group.sort_by("ticker").combine_chunks()
        sizes = group.column("days").combine_chunks().value_lengths().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        days, column = np.unique(group.column("days").combine_chunks().flatten().to_numpy(), return_inverse=True)
        held, changes = np.zeros((2, len(sizes), len(days)))
        held[row, column] = 1
        changes[row, column] = group.column("changes").combine_chunks().flatten().to_numpy()
        i, j = np.triu_indices(len(sizes), 1)
        if group.column("low")[0] != group.column("high")[0]:  # pairs of one block meet in its own cell
            of = group.column("block").to_numpy()
            i, j = i[of[i] != of[j]], j[of[i] != of[j]]
        i, j, dates, value = correlate(held, changes, i, j, min_dates)
        names = group.column("ticker").combine_chunks()
        return pa.table([names.take(pa.array(i)), names.take(pa.array(j)), pa.array(dates), pa.array(value, from_pandas=True)],
                        names=["ticker_a", "ticker_b", "dates", "correlation"])

    return cells.groupBy("low", "high").applyInArrow(within, "ticker_a string, ticker_b string, dates long, correlation double")


def ticker_correlations(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of companies, how closely their daily returns follow one another."""
    tickers = read_table(spark, root, "tickers")
    return pair_correlations(daily_returns(universe_rows(read_table(spark, root, "quotes"), tickers)), tickers.count())
