"""Seeded pseudo-random draws that depend only on their inputs.

Each draw hashes the seed with identifying columns (a field tag and a row id),
so a row gets the same value on any cluster, partitioning or rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 53


def uniform_draw(seed: int, *parts: Column) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of the seed and ``parts``."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def uniform_int(seed: int, low: int, high: int, *parts: Column) -> Column:
    """A uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(uniform_draw(seed, *parts) * F.lit(high - low + 1))).cast("long")


def weighted_choice(draw: Column, values: Sequence, weights: Sequence[float]) -> Column:
    """Pick ``values[i]`` when ``draw`` falls in the i-th cumulative-weight interval."""
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for i, (v, w) in enumerate(zip(values, weights)):
        acc += w / total
        if i == len(values) - 1:
            expr = F.lit(v) if expr is None else expr.otherwise(F.lit(v))
        else:
            expr = F.when(draw < F.lit(acc), F.lit(v)) if expr is None else expr.when(draw < F.lit(acc), F.lit(v))
    return expr
