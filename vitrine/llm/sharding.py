"""Cutting a corpus into shards of nearly equal size without parting equal texts.

Equal texts form one atomic group. Groups are ordered by a hash of their text,
and the order is cut into contiguous shards so that the largest shard is as
small as possible: a binary search finds the smallest capacity for which a
greedy pass needs no more shards than asked.

The driver never sees all groups. It starts from the sums of 1,024 ranges of the
order and asks for finer sums only where a cut can fall, until such ranges are
single groups. The result is the same as with all group sizes at hand.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.tables import stored

KEY_BITS, STEP_BITS = 60, 10
SLOT_RANGES = 4096


def _ends(totals: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Greedy pass: how many items are placed after each shard."""
    done, ends = 0, []
    for _ in range(shards):
        done = int(np.searchsorted(totals, (totals[done - 1] if done else 0) + capacity, "right"))
        ends.append(done)
    return ends


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity for which ordered, atomic sizes fit into so many contiguous shards."""
    if not len(sizes):
        return 0
    totals = np.cumsum(sizes, dtype=np.int64)
    low, high = max(int(sizes.max()), -(-int(totals[-1]) // shards)), int(totals[-1])
    while low < high:
        middle = (low + high) // 2
        if _ends(totals, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def _cuts(rows: DataFrame, shards: int) -> list[int]:
    """First group key of every shard but the first."""
    def sums(df: DataFrame, bits: int) -> list[tuple]:
        start = F.shiftright("key", KEY_BITS - bits)
        return [tuple(r) for r in df.groupBy(start.alias("range")).agg(
            F.min("key"), F.max("key"), F.sum("size")).select(F.lit(bits), "range", "min(key)", "max(key)", "sum(size)").collect()]

    ranges = sorted(sums(rows, STEP_BITS), key=lambda r: r[2])
    while True:
        sizes = np.array([r[4] for r in ranges], np.int64)
        if not len(sizes):
            return []
        totals, single = np.cumsum(sizes), np.array([r[2] == r[3] for r in ranges])
        high = smallest_capacity(sizes, shards)
        low = max(-(-int(totals[-1]) // shards), int(sizes[single].max(initial=0)))
        # Any best cut k lies between the k-th greedy ends of the two capacities, rounded outwards.
        first = last = 0
        open_ranges = set()
        for _ in range(shards - 1):
            first = int(np.searchsorted(totals, (totals[first - 1] if first else 0) + low, "right"))
            last = min(len(sizes), int(np.searchsorted(totals, (totals[last - 1] if last else 0) + high, "right")) + 1)
            open_ranges.update(range(first, last))
        finer = [i for i in open_ranges if not single[i]]
        if not finer:
            return [ranges[e][2] for e in _ends(totals, high, shards)[:-1] if e < len(ranges)]
        by_bits: dict[int, list[int]] = {}
        for i in finer:
            by_bits.setdefault(ranges[i][0], []).append(ranges[i][1])
        new = [r for i, r in enumerate(ranges) if i not in set(finer)]
        for bits, starts in by_bits.items():
            inside = rows.where(F.shiftright("key", KEY_BITS - bits).isin(starts))
            new += sums(inside, bits + STEP_BITS)
        ranges = sorted(new, key=lambda r: r[2])


def shard_texts(docs: DataFrame, shards: int = 8) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    size is the text's UTF-8 bytes plus one (null: one). Slots number a shard's
    rows from 0 without gaps, in an order that depends on doc_id and text only.
    An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS).alias("key")), "sizes")
    shard = sum((F.when(F.col("key") >= cut, 1).otherwise(0) for cut in _cuts(rows, shards)), F.lit(0))
    mixed = F.xxhash64("doc_id", "key")
    placed = rows.select("*", shard.cast("int").alias("shard"), mixed.alias("_mixed"), F.pmod(mixed, F.lit(SLOT_RANGES)).alias("_range"))
    held = placed.groupBy("shard", "_range").agg(F.count("*").alias("_held"))
    before = held.select("shard", "_range", (F.sum("_held").over(Window.partitionBy("shard").orderBy("_range")) - F.col("_held")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_mixed", "doc_id"))
    return (placed.withColumn("_inside", inside).join(before, ["shard", "_range"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_inside") - 1).alias("slot")))
