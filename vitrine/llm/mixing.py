"""Mixing sources to target weights by temperature, within a repetition limit.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised. The exponent is searched by
repeated section: the flattest mix is taken that neither exceeds the target
entropy nor repeats any source of some size more often than allowed. Sources
with less than one in ``SOME_SIZE`` tokens do not hold the others back; they are
repeated as often as allowed.

The weights are then realised over blocks. A source's documents lie in
``BLOCKS`` blocks; every full pass takes all of them, and the last, partial pass
takes blocks in a permuted order until the source's token budget is met.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.columns import SPACES
from vitrine.llm.tables import stored

BLOCKS, SOME_SIZE = 256, 100


def tokens(text: Column) -> Column:
    """Words of a text, at least one, so that no document is free."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.greatest(F.size(F.filter(F.split(spaced, " +"), lambda w: w != "")), F.lit(1)).cast("long")


def find_exponent(sources: DataFrame, max_repeats: float, max_entropy: float | None = None) -> float:
    """The smallest exponent in [0, 1] under both limits, from (source, tokens).

    Repeats are counted for a budget that passes the largest source once.
    ``max_entropy`` is in bits. Every step is one aggregation over the sources
    that tries 16 exponents at once.
    """
    total, largest = sources.where("tokens > 0").agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return 1.0
    smallest = sources.where(F.col("tokens") * SOME_SIZE >= total).agg(F.min("tokens")).first()[0] or largest
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(float(total))
    for _ in range(6):
        tried = [low + (high - low) * i / 16 for i in range(17)]
        sums = sources.where("tokens > 0").agg(*[x for a in tried for x in (
            F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * a * F.log2(share)))]).first() if max_entropy is not None else None

        def allowed(i: int) -> bool:
            repeats = (largest / smallest) ** (1 - tried[i])
            entropy = math.log2(sums[2 * i]) - sums[2 * i + 1] / sums[2 * i] if sums else 0
            return repeats <= max_repeats and entropy <= (max_entropy if max_entropy is not None else 0)

        first = next((i for i in range(17) if allowed(i)), 16)
        low, high = tried[max(0, first - 1)], tried[first]
    return high


def mix_sources(docs: DataFrame, max_repeats: float = 1.5, max_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with one row for each time a document is used, and columns pass and mix_order.

    The budget passes the largest source exactly once, so every document is used
    at least once and smaller sources are repeated, up to ``max_repeats`` times.
    Sorting by mix_order gives the mixed, block-wise permuted order. Rows without
    source form a source of their own. A null or blank text counts as one token,
    and an empty table gives no rows. Columns named pass and mix_order are
    replaced; all others stay, whatever they are called.
    """
    docs = docs.drop("pass", "mix_order")
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    blocks = stored(docs.select(name.alias("_source"), block.alias("_block"), tokens(F.col("text")).alias("tokens"))
                    .groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")), "blocks")
    sources = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens"))
    exponent = find_exponent(sources, max_repeats, max_entropy)
    largest = sources.agg(F.max("tokens")).scalar()
    wanted = F.least(F.pow(largest / F.col("tokens"), F.lit(1 - exponent)), F.lit(float(max_repeats)))
    repeats = sources.select("_source", F.col("tokens").alias("_all"), wanted.alias("_repeats"))
    order = Window.partitionBy("_source").orderBy(F.xxhash64("_source", "_block", F.lit(seed + 1)))
    before = F.sum("tokens").over(order) - F.col("tokens") / 2
    plan = blocks.join(repeats, "_source").select(
        "_source", "_block", (F.floor("_repeats") + F.when(before <= (F.col("_repeats") % 1) * F.col("_all"), 1).otherwise(0)).alias("_times"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    used = (docs.select(row, F.col("doc_id").alias("_id"), name.alias("_source"), block.alias("_block")).join(stored(plan, "mix"), ["_source", "_block"])
            .withColumn("pass", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))))
    mixed = F.concat(F.lpad(F.hex(F.xxhash64("_source", "_block", "pass")), 16, "0"), F.lpad(F.hex(F.xxhash64("_id", "pass")), 16, "0"))
    return used.select("_row.*", "pass", mixed.alias("mix_order"))
