"""Operators on small tables built here, with odd rows, against brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from vitrine.functions.numeric import round_half_away
from vitrine.functions.text import clean_text
from vitrine.operators.graph import connected_components
from vitrine.operators.spread import join_unique


def _brute_pairs(rows, min_groups):
    baskets = {}
    for g, i in rows:
        if g is not None and i is not None:
            baskets.setdefault(g, set()).add(i)
    counts = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: v for k, v in counts.items() if v >= min_groups}


def test_connected_components_chain_and_star(spark):
    # a-b share x, b-c share y, c-d share z (a chain); e alone; f-g-h share w (a star)
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("c", "z"), ("d", "z"),
            ("f", "w"), ("g", "w"), ("h", "w"), ("h", "w")]
    got = {r["n"]: r["componente"] for r in connected_components(spark.createDataFrame(rows, "n string, l string"), "n", "l").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "f": "f", "g": "f", "h": "f"}


def test_trim_removes_unicode_white_space_only_at_the_ends(spark):
    # made-up strings with tabs, no-break and ideographic spaces around and inside
    rows = [("\t  Ana  Maria　\n",), ("   ",), (None,), ("​x​",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_text("s")).collect()]
    assert got == ["Ana  Maria", "", None, "​x​"]


def test_round_half_away_from_zero(spark):
    rows = [(2.5,), (-2.5,), (0.125,), (10.005,), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "x double").select(round_half_away("x", 2)).collect()]
    assert got[0] == 2.5 and got[1] == -2.5 and got[2] == 0.13 and got[4] is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_unique_spreads_a_hot_key_and_keeps_every_row(spark, how):
    fact = spark.range(2000).select("id", F.when(F.col("id") < 1500, "hot").when(F.col("id") < 1990, F.concat(F.lit("k"), F.col("id") % 50)).alias("key"))
    dim = spark.createDataFrame([("hot", 1), ("k1", 2), (None, 3), ("unused", 4)], "key string, v int").dropDuplicates(["key"])
    joined = join_unique(fact, dim.hint("merge"), "key", "id", how)
    assert joined.columns == ["key", "id", "v"]
    assert sorted(map(str, joined.collect())) == sorted(map(str, fact.join(dim, "key", how).collect()))
    assert "_part" in joined._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(")[1]


def test_join_unique_gathers_no_dimension_on_the_driver(spark):
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "key string, v int")
    joined = join_unique(spark.range(10).withColumn("key", F.lit("a")), dim, "key", "id", "left")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_components_of_a_long_chain(spark):
    rows = [(f"n{i:03}", f"l{i + j}") for i in range(60) for j in (0, 1)]
    found = connected_components(spark.createDataFrame(rows, "n string, l string"), "n", "l").collect()
    assert len(found) == 60 and {r["componente"] for r in found} == {"n000"}
