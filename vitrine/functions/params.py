"""Query parameters as columns: a Python value becomes a literal, a Column stays lazy.

Passing a Column (for example a scalar subquery such as the newest load
instant) keeps the parameter inside the plan, so Spark computes it only if the
result needs it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = dt.datetime | Column
Day = dt.date | Column


def timestamp_param(value: Instant) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def date_param(value: Day) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value).cast("date")


def days_before(value: Instant, days: int) -> Column:
    """The instant ``days`` whole days earlier."""
    return timestamp_param(value) - F.make_dt_interval(F.lit(days))
