"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.schema import NEWEST_FIRST


def latest_per_key(df: DataFrame, keys: Sequence[str] | str,
                   order_by: Sequence[str] = NEWEST_FIRST) -> DataFrame:
    """Keep the newest whole row per key; ``order_by`` columns are compared descending.

    Uses ``row_number`` over a window and keeps rank 1, which Spark plans as a
    group limit on both sides of the shuffle, so only one row per key and map
    task crosses the network. Rows still tied on every ordering column are
    treated as copies and one of them is kept. Never ``dropDuplicates``, which
    keeps an arbitrary row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(c).desc_nulls_last() for c in order_by if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
