"""Near-duplicate texts found by HyperMinHash registers and confirmed on their shingle sets.

A text's shingles are hashed into ``BUCKETS`` buckets. A bucket's register keeps
its smallest hash in 16 bits, as in a floating-point number: the count of
leading zeros, and the ``MANTISSA`` bits after them. Small sets leave buckets
empty; their shingles are thrown again, with other seeds, until every bucket has
one. Two registers are then equal about as often as the sets are alike.

``ROWS`` registers at a time form a band, and texts with an equal band become
candidates: two texts at the limit of 85 % share none with a probability of
about 2e-9. Candidates whose estimated likeness is far too low are dropped, and
the others are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.set_links import linked_classes, row_key, set_key, text_sets
from vitrine.llm.tables import discard, stored
from vitrine.llm.words import mix

BUCKETS, ROWS, MANTISSA = 252, 6, 10
#: Estimates may be so many standard errors below the limit before a pair is dropped.
ERRORS = 6
_EMPTY = np.uint16(0xFFFF)
_STEP, _TURN = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def _codes(hashes: np.ndarray) -> np.ndarray:
    """The leading zeros and next bits of each 64-bit hash; smaller hashes have smaller codes."""
    bits = hashes.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    return np.clip(bits.astype(np.int64) - (1023 << MANTISSA), 0, int(_EMPTY) - 1).astype(np.uint16)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set; those of an empty set stay empty."""
    size = np.array([len(s) for s in sets], np.int64)
    out = np.full((len(sets), BUCKETS), _EMPTY, np.uint16)
    todo, throws, seed = np.flatnonzero(size), 1, 0
    while len(todo):
        keys, row = np.concatenate([sets[i] for i in todo]), np.repeat(np.arange(len(todo)) * BUCKETS, size[todo])
        thrown = np.full((len(todo), BUCKETS), _EMPTY, np.uint16)
        for i in range(seed, seed + throws):
            hashes = mix(keys + np.uint64(i * _STEP & (1 << 64) - 1))
            bucket = ((hashes >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int64)
            np.minimum.at(thrown.reshape(-1), row + bucket, _codes(hashes * _TURN))
        out[todo] = np.where(out[todo] == _EMPTY, thrown, out[todo])
        todo = todo[(out[todo] == _EMPTY).any(axis=1)]
        seed, throws = seed + throws, 2 * throws
    return out


def bands(points: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row and band."""
    parts = points.reshape(len(points), -1, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for j in range(ROWS):
        keys = mix((keys << np.uint64(1)) ^ (parts[:, :, j] + np.uint64(_STEP)))
    return keys.view(np.int64)


def _matrix(points: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(points), np.uint16).reshape(len(points), BUCKETS)


def _zeros(points: np.ndarray) -> np.ndarray:
    """How the leading-zero counts of each row are spread, as shares."""
    at = np.arange(len(points))[:, None] * 64 + (points >> MANTISSA)
    return np.bincount(at.reshape(-1), minlength=64 * len(points)).reshape(-1, 64) / BUCKETS


def jaccard(equal: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Estimated likeness from the share of equal registers, less those that are equal by ``chance``."""
    return (equal - chance) / (1 - chance)


def _limit(percent: int) -> float:
    return percent / 100 - ERRORS * (percent * (100 - percent) / 10_000 / BUCKETS) ** 0.5


def pair_test(percent: int):
    """Test for rows of pairs, by size and estimate."""
    def test(left: list[bytes], right: list[bytes], size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        a, b = _matrix(left), _matrix(right)
        chance = (_zeros(a) * _zeros(b)).sum(axis=1) / (1 << MANTISSA)
        return (100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)) & (jaccard((a == b).mean(axis=1), chance) >= _limit(percent))
    return test


def tile_search(percent: int, rows: int = 32):
    """Test for all pairs of a tile with different labels, ``rows`` sets against all others at a time."""
    def search(sketches: list[bytes], size: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = _matrix(sketches)
        order, zeros, found = np.argsort(label, kind="stable"), _zeros(points), []
        points, size, label, zeros = points[order], size[order], label[order], zeros[order]
        for at in range(0, len(points), rows):
            end = min(at + rows, len(points))
            start = max(at + 1, int(np.searchsorted(label, label[at], "right")))
            equal = (points[at:end, None] == points[None, start:]).mean(axis=2)
            near = (jaccard(equal, zeros[at:end] @ zeros[start:].T / (1 << MANTISSA)) >= _limit(percent)) & (label[at:end, None] < label[start:]) & (
                100 * np.minimum(size[at:end, None], size[start:]) >= percent * np.maximum(size[at:end, None], size[start:]))
            x, y = np.nonzero(near)
            found.append((order[at + x], order[start + y]))
        return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])
    return search


def _sketches(width: int):
    names = ["row_key", "doc_id", "size", "set_key", "point", "cells"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in text_sets(batches, width):
            points = registers(sets)
            keys = bands(points)
            ends = np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.record_batch([part.column("row_key"), part.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([set_key(s) for s in sets], pa.int64()), pa.array([p.tobytes() for p in points], pa.binary()),
                                   pa.ListArray.from_arrays(ends, keys.reshape(-1))], names)
    return run


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs`` (doc_id, text).

    Texts are linked if the Jaccard likeness of their sets of ``width``-word
    shingles is ``percent`` / 100 or more; component_id is the smallest doc_id that
    links lead to, and that row is kept. A text with fewer words has its whole
    sequence as its only shingle; null and blank texts have none, are linked with
    nothing and stay. Rows without doc_id take part but never name a class, and are
    kept only if no row of their class has an id. Copies with the same doc_id
    share its verdict.
    """
    texts = docs.select(row_key().alias("row_key"), "doc_id", "text")
    rows = stored(texts.mapInArrow(_sketches(width), "row_key long, doc_id long, size long, set_key long, point binary, cells array<long>"), "sketches")
    sets = stored(rows.where("size > 0").groupBy("set_key").agg(F.min("row_key").alias("row_key"), *[F.first(c).alias(c) for c in ("size", "point", "cells")]), "sets")
    classes = linked_classes(sets.select(F.explode("cells").alias("cell"), "set_key"), sets.select("set_key", "row_key", "size", "point"),
                             texts.select("row_key", "text"), width, percent, pair_test(percent), tile_search(percent))
    labelled = stored(rows.select("doc_id", "size", "set_key").join(classes.withColumnRenamed("id", "set_key"), "set_key", "left")
                      .select("doc_id", "size", F.when(F.col("size") > 0, F.coalesce("label", "set_key")).alias("label")), "labelled")
    discard(rows, sets)
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return labelled.join(smallest, "label", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept"))
