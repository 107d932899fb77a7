"""Joining facts to a dimension whose keys may be very unequally used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_unique(fact: DataFrame, dim: DataFrame, key: str, by: str, how: str = "inner", parts: int = 8) -> DataFrame:
    """Join on ``key``, where ``dim`` has one or a few rows per key, with each key's facts dealt over ``parts`` parts.

    A deduplicated dimension is already partitioned by its key, so a plain join
    would put all facts of a key into one task, and Spark could not split it.
    Here every dimension row is repeated once per part. A part follows from the
    column ``by``, which should tell the facts of a key apart, so a repeated task
    deals the same way. ``how`` is "inner" or "left".

    Spark guesses the size of ``dim`` without its repetition, and would gather
    large dimensions on the driver to broadcast them; so the join is a merge join.
    """
    part = F.pmod(F.xxhash64(by), F.lit(parts)).cast("int")
    repeated = dim.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    return fact.withColumn("_part", part).join(repeated, [key, "_part"], how).drop("_part")
