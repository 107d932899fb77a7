"""Language of texts from a bidirectional gated recurrent network over bytes.

The network reads a word's bytes forwards and backwards and gives every byte
position a probability for each language. A document's probabilities are the
mean over all its letter positions. The state starts anew at white space, so
the network runs once for each distinct word of a slice of texts, however often
the word occurs. It is trained here in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import slices, span_keys, split_words

HIDDEN, PIECE = 16, 24
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_IS_LETTER = np.array([97 <= b <= 122 or 65 <= b <= 90 or b >= 128 for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteTagger:
    """Weights and passes of the network. Words are rows of bytes, padded at the end."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        draw = np.random.default_rng(seed).standard_normal
        self.languages, self.hidden = languages, hidden
        self.weights = {f"{part}{way}": (draw(shape) * scale).astype(np.float32) for way in "fb" for part, shape, scale in (
            ("in", (256, 3 * hidden), 0.3), ("state", (hidden, 3 * hidden), hidden ** -0.5), ("out", (hidden, len(languages)), 0.3))}
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    @staticmethod
    def rows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(bytes forwards, bytes backwards, lengths); the first axis is the position."""
        length = end - start
        at = np.arange(length.max())[:, None]
        last = len(data) - 1
        return data[np.minimum(start + at, last)], data[np.maximum(end - 1 - at, 0)], length

    def _read(self, way: str, rows: np.ndarray, keep: list | None = None) -> np.ndarray:
        n, into, state = self.hidden, self.weights[f"in{way}"], self.weights[f"state{way}"]
        h, out = np.zeros((rows.shape[1], n), np.float32), []
        for x in rows:
            a, s = into[x], h @ state
            gates = _sigmoid(a[:, :2 * n] + s[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(a[:, 2 * n:] + reset * s[:, 2 * n:])
            if keep is not None:
                keep.append((h, update, reset, new, s[:, 2 * n:]))
            h = new + update * (h - new)
            out.append(h)
        return np.stack(out)

    @staticmethod
    def _turn(values: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Reverses each row within its own length."""
        at = np.maximum(length - 1 - np.arange(len(values))[:, None], 0)
        return np.take_along_axis(values, at[:, :, None], axis=0)

    def label(self, forwards: np.ndarray, backwards: np.ndarray, length: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probabilities by position, word and language."""
        keep = {} if keep is None else keep
        hf = self._read("f", forwards, keep.get("f"))
        hb = self._turn(self._read("b", backwards, keep.get("b")), length)
        keep["states"] = hf, hb
        score = hf @ self.weights["outf"] + hb @ self.weights["outb"] + self.weights["bias"]
        score = np.exp(score - score.max(axis=2, keepdims=True))
        return score / score.sum(axis=2, keepdims=True)

    def gradients(self, forwards: np.ndarray, backwards: np.ndarray, length: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        keep: dict = {"f": [], "b": []}
        error = self.label(forwards, backwards, length, keep)
        error[:, np.arange(len(target)), target] -= 1
        error *= (np.arange(len(error))[:, None] < length)[:, :, None] / length.sum()
        out = {"bias": error.sum(axis=(0, 1))}
        for way, rows, h in zip("fb", (forwards, backwards), keep["states"], strict=True):
            out[f"out{way}"] = np.einsum("tbh,tbl->hl", h, error)
            back = error @ self.weights[f"out{way}"].T
            back = back if way == "f" else self._turn(back, length) * (np.arange(len(error))[:, None] < length)[:, :, None]
            state = self.weights[f"state{way}"]
            d_in, d_state, d_h = np.zeros_like(self.weights[f"in{way}"]), np.zeros_like(state), 0
            for t in range(len(rows) - 1, -1, -1):
                before, update, reset, new, s = keep[way][t]
                d_h = d_h + back[t]
                d_new = d_h * (1 - update) * (1 - new * new)
                d_update = d_h * (before - new) * update * (1 - update)
                d_reset = d_new * s * reset * (1 - reset)
                np.add.at(d_in, rows[t], np.concatenate((d_update, d_reset, d_new), axis=1))
                d_s = np.concatenate((d_update, d_reset, d_new * reset), axis=1)
                d_state += before.T @ d_s
                d_h = d_h * update + d_s @ state.T
            out[f"in{way}"], out[f"state{way}"] = d_in, d_state
        return out

    def fit(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, target: np.ndarray, epochs: int = 3, batch: int = 256,
            rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled words."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(start))
            for at in range(0, len(order), batch):
                part, step = order[at:at + batch], step + 1
                for k, g in self.gradients(*self.rows(data, start[part], end[part]), target[part]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text index, start, end, all bytes) of all words; longer ones are cut every PIECE bytes."""
    words = split_words(texts)
    parts = -(-(words.end - words.start) // PIECE)
    of = np.repeat(np.arange(len(parts)), parts)
    start = words.start[of] + (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * PIECE
    return words.text[of], start, np.minimum(start + PIECE, words.end[of]), words.data


def train(docs: DataFrame, docs_per_language: int = 300, words: int = 30_000, seed: int = 0) -> ByteTagger:
    """A network trained on text and lang of ``docs``.

    About ``docs_per_language`` whole documents of each language are drawn by a
    hash of their text, copies counting once, and ``words`` of their words. Null
    texts and languages are left out.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    held = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    part = F.lit(0.0)
    for lang, n in held.items():
        part = F.when(F.col("lang") == lang, min(1.0, docs_per_language / n)).otherwise(part)
    drawn = docs.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < part * (1 << 30)).distinct().toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = sorted(held)
    model = ByteTagger(languages, seed=seed)
    if len(drawn):
        text, start, end, data = _pieces(drawn["text"].combine_chunks())
        target = np.searchsorted(np.array(languages), drawn["lang"].to_numpy().astype(str))[text]
        weight = 1 / np.bincount(target, minlength=len(languages))[target]
        chosen = np.random.default_rng(seed).choice(len(start), min(words, 4 * len(start)), p=weight / weight.sum())
        model.fit(data, start[chosen], end[chosen], target[chosen], seed=seed)
    return model


def _predict(texts: pa.Array, model: ByteTagger) -> np.ndarray:
    """Pooled probabilities of each text by language."""
    text, start, end, data = _pieces(texts)
    _, first, which = np.unique(span_keys(data, start, end), return_index=True, return_inverse=True)
    start, end = start[first], end[first]
    by_length = np.argsort(end - start, kind="stable")
    word = np.zeros((len(first), len(model.languages) + 1))
    for at in range(0, len(first), 4096):
        part = by_length[at:at + 4096]
        forwards, backwards, length = model.rows(data, start[part], end[part])
        counted = (np.arange(len(forwards))[:, None] < length) & _IS_LETTER[forwards]
        word[part, :-1] = np.einsum("tbl,tb->bl", model.label(forwards, backwards, length), counted)
        word[part, -1] = counted.sum(axis=0)
    pooled = np.stack([np.bincount(text, word[which, j], len(texts)) for j in range(word.shape[1])], axis=1)
    return pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)


def with_language(docs: DataFrame, model: ByteTagger) -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1), from its text alone.

    A null text or one without a letter is "und" with score 0. Existing columns
    of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch):
                has_letter = np.array([bool(t and _LETTER.search(t)) for t in part.column("text").to_pylist()], bool)
                chance = _predict(part.column("text"), sent.value) if len(names) > 1 else np.zeros((len(part), 1))
                best = np.where(has_letter & (len(names) > 1), chance.argmax(axis=1), len(names) - 1)
                score = np.where(has_letter, np.clip(chance.max(axis=1), 0, 1), 0.0)
                yield pa.record_batch([*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                      [*part.schema.names, "lang_pred", "lang_score"])

    empty = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(None).cast("double")})
    return docs.mapInArrow(run, empty.schema)
