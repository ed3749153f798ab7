"""Joins against small dimension tables (the ticker universe), and a filter
that finds the few wanted rows of a table with large columns.

A dimension side is broadcast only after its row count has been checked
against a bound; beyond the bound the join is left to Spark's planner
(sort-merge or shuffled hash, re-planned at runtime by AQE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast to every task: about 10-20 MB of short keys.  A
# listed-company universe is a few thousand rows; per-ticker and per-date
# lookups are bounded by the universe and the calendar.
BROADCAST_MAX_ROWS = 200_000

# Hash buckets that keys are compared by in ``possible_matches``.
KEY_BUCKETS = 1 << 16


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it stops early on a
    large input.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def possible_matches(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` occurs in ``wanted``, and a few others.

    Keys are compared by hash bucket, so every task receives at most
    ``KEY_BUCKETS`` numbers however many keys are wanted.  Large columns can
    then be parsed where they are read, and an exact join on ``key`` follows on
    what was parsed from them.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    return rows.filter(F.array_contains(wanted.agg(F.collect_set(bucket)).scalar(), bucket))
