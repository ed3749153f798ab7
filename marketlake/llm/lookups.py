"""Joining many rows with the values of their keys when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that hold more than one row in so many are sent to every task; there are fewer than this.
HOT_KEYS = 1000


def with_values(rows: DataFrame, values: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """``rows`` joined with ``values``, which has each key once.

    ``weight`` is the column of ``values`` with the number of rows that have the
    key, and ``total`` at least their sum.  The frequent keys are broadcast, so
    no task receives all rows of one of them; fewer than ``HOT_KEYS`` can be.
    """
    many = F.col(weight) * HOT_KEYS > total
    hot = F.broadcast(values.where(many))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(values.where(~many), keys)
    return rows.join(hot, keys).unionByName(rest).drop(weight)
