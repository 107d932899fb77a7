"""Column expressions on the words of a text, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where lambdas inside refer to it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def words(text: Column) -> Column:
    """Runs of characters outside ``SPACES``, in order."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def grams(keys: Column, width: int) -> Column:
    """One key for every ``width`` neighbouring keys."""
    return F.transform(F.slice(keys, F.lit(1), F.greatest(F.size(keys) - (width - 1), F.lit(0))),
                       lambda k, i: F.xxhash64(k, *[F.get(keys, i + j) for j in range(1, width)]))
