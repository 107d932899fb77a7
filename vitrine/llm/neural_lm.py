"""Log-probabilities of texts from a log-bilinear neural model and global word counts.

Every word has a place in the model. The common words have one each, and their
number grows with the vocabulary; the others are dealt over ``SHARED`` places by
their keys, and take their part of a place by their counts in the corpus. The
model predicts the next place from the vectors of the preceding ones, in two
steps: a group of places, then a place in it. Both steps are normalised, at the
cost of about the square root of all places.

It is trained in numpy by noise-contrastive estimation on all training texts:
every partition trains its own copy, and the copies are averaged by their tokens.

Tokens are the lower-cased words of a text and one end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import stored
from vitrine.llm.words import slices, split_words

SHARED, WIDTH, CONTEXT, NOISE, BATCH = 4096, 16, 3, 64, 8192
#: Noise places of the same group that each token is told from in training.
NEAR_NOISE = 2
#: Tokens scored at once, and scores held at once, few enough to stay in the processor's cache.
SCORED, SCORES = 1 << 16, 1 << 17
#: Words at least this common have a place of their own, and their counts on every executor; there are never more of them than this.
COMMON_ONE_IN = 200_000
#: Values of the model in one row while copies are averaged.
BLOCK = 4096
#: Bytes of text that a task holds at once.
SLICE = 4 << 20
END = np.int64(-(1 << 63))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, token key) of all tokens, with an end mark after each text's words."""
    words = split_words(texts)
    n = np.bincount(words.text, minlength=words.n_texts)
    ends = np.cumsum(n)
    return np.insert(words.text, ends, np.arange(words.n_texts)), np.insert(words.key.view(np.int64), ends, END)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the sorted table, whether it is there)."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def _contexts(text: np.ndarray, ids: np.ndarray, start: int) -> np.ndarray:
    """Places of the CONTEXT tokens before each token, nearest first; ``start`` before the text's start."""
    out = np.full((CONTEXT, len(ids)), start, ids.dtype)
    for j in range(1, CONTEXT + 1):
        same = text[j:] == text[:-j]
        out[j - 1, j:][same] = ids[:-j][same]
    return out


def _columns(part: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The rows ``at`` as columns: numpy gathers rows faster, and calculates faster along them when they are long."""
    return np.ascontiguousarray(part.take(at, axis=0).T)


def _climb(part: np.ndarray, squares: np.ndarray, at: np.ndarray, grads: np.ndarray, rate: float) -> None:
    """One AdaGrad step on the rows ``at`` of ``part``, by gradients in columns; those of repeated rows are summed."""
    order = np.argsort(at, kind="stable")
    at = at.take(order)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    at, g = at[first], np.add.reduceat(grads.take(order, axis=1), first, axis=1).T
    s = squares.take(at, axis=0)
    s += g * g
    squares[at] = s
    g *= np.float32(rate)
    g /= np.sqrt(s)
    part[at] += g


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Places:
    """Where words stand in the model: places by falling count, in groups of about equal counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, rest: np.ndarray, rest_words: np.ndarray):
        """``keys`` and ``counts`` of the common words, sorted by key; total count and number of the other words by shared place."""
        self.keys, self.counts = (keys, counts) if len(keys) else (np.array([END]), np.array([0]))
        held = np.concatenate((self.counts, rest))
        order = np.argsort(-held, kind="stable")
        #: Tokens hold their places in as few bytes as possible, which also sorts them faster.
        self.place = np.argsort(order).astype(np.uint16 if len(held) < 65535 else np.int32)
        self.log_count = np.log10(self.counts + 0.1)
        # An unseen word counts 0.1 of a token, as in the word frequencies.
        self.log_rest = np.log10(rest + 0.1 * (rest_words + 1))
        share = held[order] + 0.5
        self.share = share / share.sum()
        group = ((np.cumsum(self.share) - self.share / 2) * (isqrt(len(held)) + 1)).astype(np.int64)
        self.group = np.unique(group, return_inverse=True)[1].astype(np.int16)
        self.first = np.searchsorted(self.group, np.arange(self.group[-1] + 2))
        self.group_share = np.add.reduceat(self.share, self.first[:-1])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the model, place in the table of counts, whether that is the word's own) of each token."""
        at, own = _find(self.keys, keys)
        at = np.where(own, at, len(self.keys) + (keys & (SHARED - 1)))
        return self.place[at], at, own


class LogBilinear:
    """Vectors of context places, position weights, and output vectors of places and of their groups, whose last value is a bias."""

    def __init__(self, places: Places, seed: int = 0):
        draw, n, groups = np.random.default_rng(seed).standard_normal, len(places.share), len(places.group_share)
        self.places, self.within = places, np.log(places.share / places.group_share[places.group]).astype(np.float32)
        self.parts = [(draw((n + 1, WIDTH)) * 0.1).astype(np.float32), np.ones((CONTEXT, WIDTH), np.float32),
                      np.column_stack((draw((groups, WIDTH)) * 0.1, np.log(places.group_share))).astype(np.float32),
                      np.column_stack((draw((n, WIDTH)) * 0.1, self.within)).astype(np.float32)]

    def copy(self) -> LogBilinear:
        return self.changed(np.zeros(sum(p.size for p in self.parts), np.float32))

    def changed(self, change: np.ndarray) -> LogBilinear:
        """A new model with ``change`` added to all parts in turn."""
        other = copy(self)
        ends = np.cumsum([p.size for p in self.parts])[:-1]
        other.parts = [p + x.reshape(p.shape) for p, x in zip(self.parts, np.split(change, ends), strict=True)]
        return other

    def contexts(self, text: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return _contexts(text, ids, len(self.within))

    def _predicted(self, near: list[np.ndarray]) -> np.ndarray:
        """Predicted vectors from those of the context, with a last value of 1 for the bias."""
        out = np.ones((WIDTH + 1, near[0].shape[1]), np.float32)
        out[:-1] = sum(v * w[:, None] for v, w in zip(near, self.parts[1], strict=True))
        return out

    @staticmethod
    def _chosen(guess: np.ndarray, outputs: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Log-probability of the right one of all ``outputs``."""
        out, step = np.empty(len(right), np.float32), max(1, SCORES // len(outputs))
        for at in range(0, len(right), step):
            score = outputs @ guess[:, at:at + step]
            chosen = score[right[at:at + step], np.arange(score.shape[1])]
            np.exp(score, out=score)
            out[at:at + step] = chosen - np.log(np.ones(len(score), np.float32) @ score)
        return out

    def log_probabilities(self, context: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural log-probability of each place after its context, normalised over all places."""
        vectors, _, groups, outputs = self.parts
        out, first = np.empty(len(ids), np.float32), self.places.first
        for at in range(0, len(ids), SCORED):
            right = ids[at:at + SCORED]
            order = np.argsort(self.places.group[right], kind="stable")
            right = right[order]
            group = self.places.group[right]
            guess = self._predicted([_columns(vectors, c[order]) for c in context[:, at:at + SCORED]])
            chance = self._chosen(guess, groups, group)
            ends = np.searchsorted(group, np.arange(len(first), dtype=group.dtype))
            for a, b, low, high in zip(ends, ends[1:], first, first[1:], strict=False):
                if b > a and high - low > 1:
                    chance[a:b] += self._chosen(guess[:, a:b], outputs[low:high], right[a:b] - low)
            out[at + order] = chance
        return out

    def fit(self, context: np.ndarray, ids: np.ndarray, rng: np.random.Generator, rate: float, squares: list[np.ndarray]) -> None:
        """One pass of noise-contrastive estimation.

        Each batch shares its noise groups. The noise places of a token are those of
        other tokens of its group in the batch, so they too are drawn by their counts.
        """
        vectors, weights, groups, outputs = self.parts
        log_group = np.log(NOISE * self.places.group_share).astype(np.float32)
        log_within = self.within + np.float32(np.log(NEAR_NOISE))
        several = (np.diff(self.places.first) > 1).astype(np.float32)
        for start in rng.permutation(np.arange(0, len(ids), BATCH)):
            c, right = context[:, start:start + BATCH], ids[start:start + BATCH]
            order = np.argsort(self.places.group[right], kind="stable")
            c, right = c[:, order], right[order]
            group, near = self.places.group[right], [_columns(vectors, x) for x in c]
            guess = self._predicted(near)

            noise = rng.choice(len(log_group), NOISE, p=self.places.group_share)
            out, wrong = _columns(groups, group), groups[noise]
            up = _sigmoid(log_group[group] - np.einsum("ij,ij->j", guess, out))
            down = _sigmoid(wrong @ guess - log_group[noise][:, None])
            back = up * out - wrong.T @ down
            group_grads = np.concatenate((up * guess, -(guess @ down.T)), axis=1)

            at, out, log_noise, choice = np.arange(len(right)), _columns(outputs, right), log_within[right], several[group]
            bounds = np.searchsorted(group, np.arange(len(log_group) + 1, dtype=group.dtype))
            first, size = bounds[group], np.diff(bounds)[group]
            up = choice * _sigmoid(log_noise - np.einsum("ij,ij->j", guess, out))
            back += up * out
            grads = up * guess
            for step in range(1, NEAR_NOISE + 1):
                other, source = first + (at - first + step) % size, first + (at - first - step) % size
                wrong = out.take(other, axis=1)
                down = choice * _sigmoid(np.einsum("ij,ij->j", guess, wrong) - log_noise[other])
                back -= down * wrong
                grads -= (down * guess).take(source, axis=1)

            back = back[:-1]
            _climb(weights, squares[1], np.arange(CONTEXT), np.stack([np.einsum("ij,ij->i", back, v) for v in near], axis=1), rate)
            _climb(vectors, squares[0], c.ravel(), np.concatenate([back * w[:, None] for w in weights], axis=1), rate)
            _climb(groups, squares[2], np.concatenate((group, noise.astype(group.dtype))), group_grads, rate)
            _climb(outputs, squares[3], right, grads, rate)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=SLICE):
            key, n = np.unique(_tokens(part.column("text"))[1], return_counts=True)
            yield pa.record_batch([pa.array(key), pa.array(n)], ["key", "n"])


def _placer(places):
    """Rows of two kinds: a text's places with its figures, and its words whose counts are not at hand."""
    names = ["row", "doc_id", "held_out", "key", "n", "n_known", "log_count", "log_rest", "places"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, held = TaskContext.get().partitionId() << 40, places.value
        # Logarithm of the count of each common word, and of the total that other words take their part of.
        log_count = np.concatenate((held.log_count, held.log_rest))
        for batch in batches:
            for part in slices(batch, size=SLICE):
                text, keys = _tokens(part.column("text"))
                ids, at, own = held.find(keys)
                n = len(part)
                rows = np.arange(row, row + n)
                row += n
                tokens = np.bincount(text, minlength=n)
                ends = np.concatenate(([0], np.cumsum(tokens))) * ids.itemsize
                packed = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())
                logs = log_count[at]
                yield pa.record_batch([pa.array(rows), part.column("doc_id").cast(pa.int64()), part.column("held_out"), pa.nulls(n, pa.int64()), pa.array(tokens),
                                       pa.array(np.bincount(text, own, n)), pa.array(np.bincount(text, logs * own, n)), pa.array(np.bincount(text, logs * ~own, n)), packed],
                                      names)
                rare = np.lexsort((keys[~own], text[~own]))
                t, k = text[~own][rare], keys[~own][rare]
                first = np.flatnonzero(np.concatenate(([True], (t[1:] != t[:-1]) | (k[1:] != k[:-1])))[:len(t)])
                m = len(first)
                none = pa.nulls(m, pa.float64())
                yield pa.record_batch([pa.array(rows[t[first]]), pa.nulls(m, pa.int64()), pa.nulls(m, pa.bool_()), pa.array(k[first]),
                                       pa.array(np.diff(np.append(first, len(t)))), none, none, none, pa.nulls(m, pa.binary())], names)
    return run


def _placed(batches: Iterator[pa.RecordBatch], places: Places) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, text index, place) of the tokens of some texts at a time."""
    kind = places.place.dtype
    for batch in batches:
        for part in slices(batch, "places", SLICE // 4 * kind.itemsize):
            data, ends = part.column("places").cast(pa.large_binary()), pc.binary_length(part.column("places")).to_numpy()
            start = np.frombuffer(data.buffers()[1], np.int64)[data.offset]
            ids = np.frombuffer(data.buffers()[2], kind, int(ends.sum()) // kind.itemsize, int(start))
            yield part, np.repeat(np.arange(len(part)), ends // kind.itemsize), ids


def _trainer(model, rate: float):
    """What a copy of the model learns from a partition, in blocks, and the tokens it saw."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = model.value, 0
        learner = own.copy()
        squares = [np.ones_like(p) for p in own.parts]
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for _, text, ids in _placed(batches, own.places):
            learner.fit(learner.contexts(text, ids), ids, rng, rate, squares)
            seen += len(ids)
        if seen:
            # Most changes are small or zero, which half precision holds and compression shrinks.
            change = np.concatenate([(p - q).ravel() for p, q in zip(learner.parts, own.parts, strict=True)]).astype(np.float16)
            blocks = [change[at:at + BLOCK].tobytes() for at in range(0, len(change), BLOCK)]
            yield pa.record_batch([pa.array(np.arange(len(blocks))), pa.array(blocks, pa.binary()), pa.array(np.full(len(blocks), seen))], ["block", "change", "seen"])
    return run


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of each block over all copies, by their tokens."""
    total: dict[int, np.ndarray] = {}
    seen: dict[int, int] = {}
    for batch in batches:
        for block, change, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(change, np.float16).astype(float) * n
            seen[block] = seen.get(block, 0) + n
    yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array([(total[b] / seen[b]).astype(np.float32).tobytes() for b in total], pa.binary())], ["block", "change"])


def _scorer(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, ids in _placed(batches, model.value.places):
            chance = model.value.log_probabilities(model.value.contexts(text, ids), ids)
            yield part.drop_columns(["places"]).append_column("chance", pa.array(np.bincount(text, chance, len(part)) / np.log(10)))
    return run


def word_places(counts: DataFrame, n_all: int) -> Places:
    """Places for all words of ``counts`` (key, n); only common words and the totals of shared places are gathered."""
    common = F.col("n") * COMMON_ONE_IN >= n_all
    own = counts.where(common).orderBy("key").toPandas()
    shared = (counts.where(~common).groupBy(F.col("key").bitwiseAND(F.lit(SHARED - 1)).alias("place"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
    rest, words = np.zeros(SHARED, np.int64), np.zeros(SHARED, np.int64)
    rest[shared["place"]], words[shared["place"]] = shared["n"], shared["words"]
    return Places(own["key"].to_numpy(np.int64), own["n"].to_numpy(np.int64), rest, words)


def score_texts(docs: DataFrame, passes: int = 2, rate: float = 0.1) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text, held_out), learned from the rows not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (smoothed word frequencies) and score (the model's
    log10 probability). A null or blank text is one end mark. Without training
    rows every word is equally unknown.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = stored(docs.where("not held_out").select("text").mapInArrow(_count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "counts")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    places = word_places(counts, n_all)
    rows = stored(docs.mapInArrow(_placer(spark.sparkContext.broadcast(places)), "row long, doc_id long, held_out boolean, key long, n long, "
                                  "n_known double, log_count double, log_rest double, places binary"), "places")
    texts = rows.where("key is null")

    model = LogBilinear(places)
    for step in range(passes):
        changes = texts.where("not held_out").select("places").mapInArrow(_trainer(spark.sparkContext.broadcast(model), rate / (1 + step)), "block long, change binary, seen long")
        mean = changes.repartition("block").mapInArrow(_mean, "block long, change binary").toPandas().sort_values("block")
        if len(mean):
            model = model.changed(np.frombuffer(b"".join(mean["change"]), np.float32))

    scored = texts.drop("key").mapInArrow(_scorer(spark.sparkContext.broadcast(model)), "row long, doc_id long, held_out boolean, n long, "
                                          "n_known double, log_count double, log_rest double, chance double")
    rare = (rows.where("key is not null").select("row", "key", F.col("n").alias("times")).join(counts, "key", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"),
                                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_count")))
    return scored.join(rare, "row", "left").fillna(0.0, ["rare_known", "rare_count"]).select(
        "doc_id", "held_out", F.col("n").alias("n_tokens"), (F.col("n_known") + F.col("rare_known")).cast("long").alias("n_known"),
        F.lit(int(n_all)).alias("train_tokens"),
        (F.col("log_count") + F.col("rare_count") - F.col("n") * float(np.log10(n_all + 0.1 * (n_distinct + 1)))).alias("base_score"),
        (F.col("chance") + F.col("rare_count") - F.col("log_rest")).alias("score"))
