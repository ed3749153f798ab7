"""Working through a batch of texts a few rows at a time.

Spark hands a task's rows to Python in batches of up to 10,000.  What is made of
a text, such as a parsed page or an article's phrases, takes many times its room,
so a task passes its results on after each piece of a batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Executors get this module's code with each UDF (pickled by value), so they
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_ROWS = 100


def pieces(*columns: pa.Array) -> Iterator[tuple[list, ...]]:
    """The rows of equally long ``columns``, ``PIECE_ROWS`` at a time, as one list for each column."""
    for start in range(0, len(columns[0]), PIECE_ROWS):
        yield tuple(column.slice(start, PIECE_ROWS).to_pylist() for column in columns)
