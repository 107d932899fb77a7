"""Words and shingles of whole Arrow text columns as numpy arrays.

A word is a run of bytes outside space, tab, line feed, vertical tab, form feed
and carriage return. Every function works on a slice of a column at a time, so
memory follows the slice and the longest text, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PRIME = np.uint64(0x100000001B3)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of ``n_texts`` texts in order: text index, byte span in ``data``, 64-bit key."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    data: np.ndarray


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most ``size`` bytes of text each, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each text in them); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit keys over the whole result."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit key of each byte span: one pass per byte position over the spans that reach it."""
    length = end - start
    if not len(length):
        return np.zeros(0, np.uint64)
    longest = int(length.max())
    order = np.argsort(length.astype(np.uint16) if longest < 65536 else length, kind="stable")[::-1]
    at, keys = start[order], np.full(len(order), 0xCBF29CE484222325, np.uint64)
    reach = len(order) - np.cumsum(np.bincount(length, minlength=longest + 1))
    for k, n in enumerate(reach[:longest]):
        part = keys[:n]
        part ^= data[at[:n] + k]
        part *= _PRIME
    out = np.empty_like(keys)
    out[order] = mix(keys)
    return out


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = inside, inside
    before[offsets] = False
    after = after[1:].copy()
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(len(offsets) - 1, text, start, end, span_keys(data, start, end), data)


def shingle_sets(words: Words, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle keys of each text.

    A shingle is ``width`` consecutive words. A text with fewer words has its
    whole word sequence as its only shingle; one without words has none.
    """
    key, n = words.key, np.bincount(words.text, minlength=words.n_texts)
    first = np.cumsum(n) - n
    rolled = key[:max(0, len(key) - width + 1)].copy()
    for j in range(1, width):
        rolled *= _STEP
        rolled += key[j:j + len(rolled)]
    rolled = mix(rolled)
    out = []
    for at, count in zip(first.tolist(), n.tolist(), strict=True):
        if count >= width:
            part = np.sort(rolled[at:at + count - width + 1])
            out.append(part[np.concatenate(([True], part[1:] != part[:-1]))])
        elif count:
            whole = np.array([count], np.uint64)
            for k in key[at:at + count]:
                whole = whole * _STEP + k
            out.append(mix(whole))
        else:
            out.append(rolled[:0])
    return out
