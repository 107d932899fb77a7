"""Quality rules for texts: countable rules and a log-likelihood ratio against a trusted sample.

Words and pairs of neighbouring words are hashed into a fixed number of buckets.
Two multinomials over the buckets are counted, one over the trusted documents
and one over the whole corpus. As the corpus grows, a bucket's shares of both
settle, and with them its log ratio, so one table of bounded size and one fixed
threshold serve every corpus. Buckets with few words are drawn towards a ratio
of one. A document's score is the mean log ratio of its buckets, so length does
not matter. A document is kept if its score reaches the threshold; nothing is
drawn at random.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import SPACES, grams, let, words
from vitrine.llm.tables import join_small

BUCKETS = 1 << 16
#: Words that every bucket has on top, in the same proportion of trusted ones as the corpus.
SMOOTHING = 10
SYMBOLS = "#*$%&|<>"
MIN_SCORE = -0.135


def _features(keys: Column) -> Column:
    """Keys of all words and of all pairs of neighbouring words."""
    return F.concat(keys, grams(keys, 2))


def _bucket(key: Column) -> Column:
    return key.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _word_keys(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.xxhash64(w))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """log(trusted share / corpus share) of each bucket.

    ``trusted`` has the doc_id of every trusted document. Without trusted
    documents every ratio is zero.
    """
    marked = join_small(docs.select("doc_id", "text"), trusted.select("doc_id", F.lit(1).alias("_trusted")).distinct(), "doc_id", "left")
    keys = let(_word_keys(words(F.coalesce("text", F.lit("")))), _features)
    counts = (marked.select(F.explode(keys).alias("key"), "_trusted").groupBy(_bucket(F.col("key")).alias("bucket"))
              .agg(F.count("*").alias("all"), F.count("_trusted").alias("good")).toPandas())
    every, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    every[counts["bucket"]], good[counts["bucket"]] = counts["all"], counts["good"]
    if not good.any():
        return [0.0] * BUCKETS
    return np.log((good * (every.sum() / good.sum()) + SMOOTHING) / (every + SMOOTHING)).tolist()


def _count(text: Column, characters: str) -> Column:
    """How many of the characters are in the text."""
    return len(characters) * F.length(text).cast("long") - sum(F.length(F.replace(text, F.lit(c))) for c in characters)


def _repeated_words(keys: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.transform(F.filter(s, lambda x, i: F.coalesce(
            F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"]))
        return let(F.array_sort(again), lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(3)), F.lit(3))), F.lit(0), lambda a, b: a + b))

    return let(grams(keys, 3), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def rule_quality(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with the rules' figures, the score and the verdict of every document.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score and kept; columns of these names are replaced. A null or
    blank text has no words, fails the base rules and scores zero.
    """
    text = F.coalesce("text", F.lit(""))
    ratios = docs.sparkSession.createDataFrame([(log_ratios(docs, trusted),)], "ratios array<double>").scalar()
    has_word = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def figures(keys: Column) -> Column:
        score = let(F.col("_ratios"), lambda r: let(_features(keys), lambda f: F.when(F.size(f) > 0, F.aggregate(
            f, F.lit(0.0), lambda total, key: total + F.get(r, _bucket(key))) / F.size(f)).otherwise(0.0)))
        return F.struct(F.size(keys).cast("long").alias("n_words"), _repeated_words(keys).cast("long").alias("n_repeat_words"), score.alias("score"))

    base = docs.withColumn("_ratios", ratios).withColumns({
        "_f": let(_word_keys(words(text)), figures),
        "word_chars": F.length(text).cast("long") - _count(text, SPACES),
        "n_symbols": _count(text, SYMBOLS),
        "n_dup_lines": let(has_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    })
    base = base.withColumns({c: F.col(f"_f.{c}") for c in ("n_words", "n_repeat_words", "score")}).drop("_f", "_ratios")
    base = base.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return base.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
