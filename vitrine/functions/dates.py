"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(day), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` (dates), negative when end is earlier."""
    return F.datediff(_c(end), _c(start)).cast("long")


def months_between_starts(start: Column | str, end: Column | str) -> Column:
    """Calendar months from the month of ``start`` to the month of ``end``."""
    s, e = _c(start), _c(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("long")


def day_start(day: Column | str) -> Column:
    """The instant at which a UTC day begins."""
    return F.timestamp_micros(F.unix_date(_c(day)).cast("long") * F.lit(_MICROS_PER_DAY))
