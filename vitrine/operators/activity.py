"""Attach per-key activity of a fact table to a dimension.

The reports count and sum completed sales per customer or product, keeping
dimension rows without sales. Aggregating the fact by key *before* the join
lets the partial aggregate collapse a hot key (one guest account may place a
large share of all sales) on the map side, and the join then pairs one row per
key on each side. This is valid because cleansed dimension keys are unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_activity(dim: DataFrame, fact: DataFrame, key: str,
                    measures: Sequence[Column], zero_fill: Sequence[str] = ()) -> DataFrame:
    """Left-join the per-key aggregate ``measures`` of ``fact`` onto ``dim``.

    ``zero_fill`` names measures that read 0 rather than NULL for keys without
    facts (counts and sums); the others (means, extremes) stay NULL.
    """
    agg = fact.groupBy(key).agg(*measures)
    out = dim.join(agg, on=key, how="left")
    if zero_fill:
        out = out.fillna(0, subset=list(zero_fill))
    return out
