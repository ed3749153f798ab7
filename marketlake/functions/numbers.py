"""Lenient numeric conversion of reported values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and
# an optional exponent.  Words such as 'n/a', 'NaN' or 'Infinity', hex floats
# and digit separators are not numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(text: Column | str) -> Column:
    """``text`` as a double when it is a decimal number, else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DECIMAL_NUMBER), c.cast("double"))
