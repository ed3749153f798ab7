"""Calendar keys for an exchange that trades in one time zone.

Quote times are UTC instants.  Local dates are computed from the raw
microseconds, so the result never depends on the session time zone.  Period
filters are turned into half-open UTC ranges on the stored ``ts`` column so
that Parquet can skip row groups (they show up as ``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import collapse_whitespace

EXCHANGE_TZ = "Asia/Jakarta"
MICROS_PER_DAY = 86_400_000_000

# Text written into the date field when a listing item has no date
# ("unknown" in Indonesian).
UNKNOWN_DATE = "Tidak Diketahui"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Wall-clock microseconds of instant ``ts`` in zone ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    days = F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_instant(micros: int) -> Column:
    """A timestamp literal from UTC microseconds (constant-folded by Catalyst)."""
    return F.timestamp_micros(F.lit(int(micros)))


def to_utc_micros(t: dt.datetime | str) -> int:
    """UTC microseconds of an instant; naive datetimes and ISO strings are read as UTC."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_local(as_of: dt.datetime | dt.date | str, tz: str = EXCHANGE_TZ) -> dt.datetime:
    """``as_of`` as an aware datetime in ``tz``.  Naive values and strings are
    read as wall-clock time in ``tz``."""
    zone = ZoneInfo(tz)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=zone)
    return as_of.astimezone(zone)


@dataclass(frozen=True)
class Period:
    """A calendar month or year in the exchange zone, with its UTC bounds."""

    year: int
    month: int | None
    start_utc: int
    end_utc: int

    def ts_filter(self, ts: Column | str = "ts") -> Column:
        c = _col(ts)
        return (c >= utc_instant(self.start_utc)) & (c < utc_instant(self.end_utc))


def previous_month(as_of, tz: str = EXCHANGE_TZ) -> Period:
    """The calendar month before the month that contains ``as_of`` in ``tz``."""
    local = as_local(as_of, tz)
    zone = ZoneInfo(tz)
    year, month = (local.year, local.month - 1) if local.month > 1 else (local.year - 1, 12)
    start = dt.datetime(year, month, 1, tzinfo=zone)
    end = dt.datetime(local.year, local.month, 1, tzinfo=zone)
    return Period(year, month, to_utc_micros(start), to_utc_micros(end))


def previous_year(as_of, tz: str = EXCHANGE_TZ) -> Period:
    """The calendar year before the year that contains ``as_of`` in ``tz``."""
    local = as_local(as_of, tz)
    zone = ZoneInfo(tz)
    year = local.year - 1
    start = dt.datetime(year, 1, 1, tzinfo=zone)
    end = dt.datetime(local.year, 1, 1, tzinfo=zone)
    return Period(year, None, to_utc_micros(start), to_utc_micros(end))


def local_day_of(micros: int, tz: str = EXCHANGE_TZ) -> tuple[dt.date, int, int]:
    """Local date of the instant ``micros`` (UTC microseconds) and the UTC
    microsecond bounds ``[start, end)`` of that local day."""
    zone = ZoneInfo(tz)
    instant = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    day = instant.astimezone(zone).date()
    start = dt.datetime(day.year, day.month, day.day, tzinfo=zone)
    nxt = day + dt.timedelta(days=1)
    end = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)
    return day, to_utc_micros(start), to_utc_micros(end)


def local_day_bounds(day: dt.date, tz: str = EXCHANGE_TZ) -> tuple[int, int]:
    """UTC microsecond bounds ``[start, end)`` of local calendar day ``day``."""
    zone = ZoneInfo(tz)
    nxt = day + dt.timedelta(days=1)
    return (to_utc_micros(dt.datetime(day.year, day.month, day.day, tzinfo=zone)),
            to_utc_micros(dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=zone)))


# Leading ISO date of a stored article date text, followed by nothing, a space
# or 'T' (time part).
_LEADING_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[ T])"


def article_date(date_text: Column | str) -> Column:
    """Date of an article from its stored date text, or null when undated.

    The text is trimmed of Unicode whitespace; the leading ``yyyy-mm-dd`` must
    be a real calendar date.  Anything else (including the unknown marker) is
    undated.
    """
    trimmed = F.regexp_replace(_col(date_text), r"(?U)^\s+|\s+$", "")
    iso = F.regexp_extract(trimmed, _LEADING_ISO_DATE, 1)
    return F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))


# Indonesian month names, January to December.
MONTH_NAMES = ["Januari", "Februari", "Maret", "April", "Mei", "Juni", "Juli", "Agustus", "September", "Oktober",
               "November", "Desember"]
_SLASHED_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{2})(?:$| )"
_NAMED_DATE = r"(?i)^(?:[^ ,]+, )?([0-9]{1,2}) (" + "|".join(MONTH_NAMES) + r") ([0-9]{4})(?:$| )"


def listing_date(date_text: Column | str) -> Column:
    """The date that a listing's date text names in any of its forms, or null.

    Besides the ISO dates of ``article_date`` these are ``DD/MM/YY`` (from 2000
    on) and a day, an Indonesian month name and a year, which a weekday and a
    comma may precede.  White space runs count as one space; text after the date
    is ignored, and impossible dates are null.
    """
    text = collapse_whitespace(_col(date_text))

    def day_of(pattern: str, year: Column, month: Column) -> Column:
        day = F.lpad(F.regexp_extract(text, pattern, 1), 2, "0")
        return F.when(text.rlike(pattern), F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd"))

    names = F.array(*(F.lit(name.lower()) for name in MONTH_NAMES))
    named_month = F.array_position(names, F.lower(F.regexp_extract(text, _NAMED_DATE, 2)))
    return F.coalesce(
        article_date(text),
        day_of(_SLASHED_DATE, F.concat(F.lit("20"), F.regexp_extract(text, _SLASHED_DATE, 3)),
               F.regexp_extract(text, _SLASHED_DATE, 2)),
        day_of(_NAMED_DATE, F.regexp_extract(text, _NAMED_DATE, 3), F.lpad(named_month.cast("string"), 2, "0")))
