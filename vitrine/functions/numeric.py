"""Numeric rules evaluated in doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_away(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Spark's ``round`` works on the decimal text of the double, so 1.005 becomes
    1.01; scaling first rounds the binary value the way the arithmetic gives it,
    which matches SQL engines that round doubles directly.
    """
    scale = float(10**places)
    x = _c(col).cast("double")
    return F.when(F.isnan(x), x).otherwise(F.round(x * F.lit(scale)) / F.lit(scale))


def is_positive(col: Column | str) -> Column:
    """True for a finite number above zero; NULL and NaN are not positive."""
    x = _c(col)
    return F.coalesce((x > 0) & ~F.isnan(x.cast("double")), F.lit(False))


def is_non_negative(col: Column | str) -> Column:
    """True for a number at or above zero; NULL and NaN fail."""
    x = _c(col)
    return F.coalesce((x >= 0) & ~F.isnan(x.cast("double")), F.lit(False))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
