"""Text measures used by the news jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are neither Unicode whitespace nor
# the information separators U+001C..U+001F (the separators a Python-style
# split also treats as whitespace).
_WORD = r"(?U)[^\s\x{1C}-\x{1F}]+"

# Summary length budget: upper bound at most 150, lower bound at most 80.
MAX_SUMMARY_CAP = 150
MIN_SUMMARY_CAP = 80


def word_count(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(c, F.lit(_WORD)).cast("int")


def summary_max_len(words: Column) -> Column:
    """min(150, words div 2 + 20)."""
    return F.least(F.lit(MAX_SUMMARY_CAP), (words / 2).cast("int") + F.lit(20)).cast("int")


def summary_min_len(words: Column) -> Column:
    """min(80, words div 4)."""
    return F.least(F.lit(MIN_SUMMARY_CAP), (words / 4).cast("int")).cast("int")


def strip_unicode(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse every whitespace run (no-break spaces included) to one space and strip."""
    c = F.col(text) if isinstance(text, str) else text
    return strip_unicode(F.regexp_replace(c, r"(?U)\s+", " "))
