"""Document fingerprints by winnowing, and their likeness to an edited text and a neighbour's.

The hashes of all ``GRAM`` neighbouring words are rolled over the text. Of every
``WINDOW`` neighbouring hashes the smallest is chosen, the rightmost if tied,
and kept, in 32 bits, with its position. Two texts that share a passage of
``GRAM + WINDOW - 1`` words or more therefore share a fingerprint entry.

Words of more than ``LONG`` characters, such as sentences of languages written
without spaces, count as that many words of one character. So do all words of a
text that has fewer words than a gram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.columns import grams, let, words

GRAM, WINDOW, LONG = 5, 8, 32


def _pieces(w: Column, gram: int) -> Column:
    """The words, or characters where words are too long or too few."""
    few = F.size(w) < gram
    return F.when(few | F.exists(w, lambda x: F.length(x) > LONG), F.flatten(F.transform(
        w, lambda x: F.when(few | (F.length(x) > LONG), F.split(x, "")).otherwise(F.array(x))))).otherwise(w)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Array of (position, hash) of the chosen word grams, by position.

    A text with fewer characters than a gram is one gram; with fewer grams than a
    window, its smallest gram is chosen. A text without words has no entries.
    """
    def chosen(h: Column) -> Column:
        def rightmost(i: Column) -> Column:
            near = [F.get(h, i + j) for j in range(window)]
            smallest = F.least(*near)
            pick = F.when(near[-1] == smallest, i + (window - 1))
            for j in range(window - 2, -1, -1):
                pick = pick.when(near[j] == smallest, i + j)
            return pick

        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - window, F.lit(0)))
        return F.when(F.size(h) == 0, F.array().cast("array<struct<position:int,hash:int>>")).otherwise(
            F.transform(F.array_distinct(F.transform(starts, rightmost)),
                        lambda p: F.struct(p.alias("position"), F.hash(F.get(h, p)).alias("hash"))))

    def rolled(k: Column) -> Column:
        whole = F.aggregate(k, F.lit(0).cast("long"), lambda a, b: F.xxhash64(a, b))
        return F.when(F.size(k) >= gram, grams(k, gram)).when(F.size(k) > 0, F.array(whole)).otherwise(k)

    return let(let(let(words(text), lambda w: F.transform(_pieces(w, gram), lambda x: F.xxhash64(x))), rolled), chosen)


def written(positions: Column, hashes: Column) -> Column:
    """A fingerprint as text: hash in hexadecimal, @, position."""
    return F.array_join(F.zip_with(hashes, positions, lambda h, p: F.concat(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), F.lit("@"), p.cast("string"))), " ")


def likeness(x: Column, y: Column) -> Column:
    """Shared part of two fingerprints' hashes, 0 to 1; two empty ones are alike."""
    return let(F.size(F.array_intersect(x, y)), lambda n: F.when(F.size(x) + F.size(y) == 0, 1.0).otherwise(
        n / (F.size(F.array_distinct(x)) + F.size(F.array_distinct(y)) - n)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with next_<column> of the following row in descending doc_id; the last row is followed by the first.

    Rows go to ranges of doc_id, one per shuffle partition, and each range also
    gets the row that follows it. Rows without doc_id come last; equal ids are
    ordered by their text.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_at", F.coalesce("doc_id", F.lit(-(1 << 63))))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.select("_at").approxQuantile("_at", [i / n for i in range(1, n)], 0.2 / n)))
    ranges = F.array(*map(F.lit, bounds)).cast("array<double>")
    docs = docs.withColumn("_range", F.size(F.filter(ranges, lambda b: b <= F.col("_at").cast("double"))))
    heads = sorted(docs.groupBy("_range").agg(F.max("_at")).collect(), reverse=True)
    guests = spark.createDataFrame([(a[0], b[1]) for a, b in zip(heads, heads[1:] + heads[:1], strict=True)], "_range int, _at long")
    guests = docs.drop("_range").join(F.broadcast(guests), "_at")  # one row per range
    order = Window.partitionBy("_range").orderBy("_guest", F.desc("_at"), F.xxhash64("text"))
    rows = docs.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    following = F.lead(F.struct(*columns)).over(order)
    rows = rows.withColumn("_next", following).where("not _guest")
    return rows.withColumns({f"next_{c}": F.col("_next")[c] for c in columns}).drop("_at", "_range", "_guest", "_next")
