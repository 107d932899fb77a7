"""Exact set-similarity join of texts on word shingles, through a count-vector R-tree.

Every distinct shingle set becomes a point: its shingles are hashed into
``GROUPS`` groups, and the group counts are the coordinates. For two points the
sum of the coordinate minima is an upper bound of the sets' intersection, and
for two boxes of points the same sum over their upper corners bounds every pair
between them.

The tree's root spreads points over cells so that no linked pair is separated:
sets with a Jaccard similarity of at least ``t`` share one of the first
``n - ceil(t * n) + 1`` shingles in any fixed order, so these shingles are the
cells a point lies in. Shingles that very many texts hold come last in that
order; the choice only moves work, never results. Inside a cell, a packed tree
is searched from its top: boxes against boxes, points against points of the
surviving boxes, and at last the shingle sets themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.set_links import linked_classes, row_key, set_key, text_sets
from vitrine.llm.tables import discard, stored

GROUPS = 256
#: Children of a node of the tree.
FAN = 16
#: A shingle comes late in the order if it is in one of this many texts or more.
FREQUENT_ONE_IN = 500
_LAST = np.uint64(1 << 63)
#: Pairs of boxes or points that are compared at once.
_PAIRS = 1 << 13


def _point(shingles: np.ndarray) -> bytes:
    """How many shingles of a set fall into each group, one byte a count, packed.

    Large sets have two, four or more times as many groups, so that their counts
    stay small enough to tell them apart. Most counts are small, so the code of
    each takes about two bits; a point is sent to every cell that its set lies in.
    """
    groups = GROUPS
    while 2 * groups < len(shingles):
        groups *= 2
    while (counts := np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups)).max() > 255:
        groups *= 2
    packer = zlib.compressobj(1, wbits=-9, memLevel=4, strategy=zlib.Z_HUFFMAN_ONLY)
    return packer.compress(counts.astype(np.uint8).tobytes()) + packer.flush()


def _counts(points: list[bytes]) -> list[bytes]:
    """Unpacked points, one byte a count."""
    return [zlib.decompress(p, wbits=-9) for p in points]


def _folded(point: bytes, groups: int = GROUPS) -> np.ndarray:
    """The counts of an unpacked point in fewer groups."""
    return np.frombuffer(point, np.uint8).reshape(-1, groups).sum(axis=0, dtype=np.int32)


def _profile(width: int):
    """Rows of two kinds: a text's figures, and a shingle that is frequent in a part of the texts."""
    names = ["row_key", "doc_id", "size", "set_key", "point", "frequent"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in text_sets(batches, width):
            yield pa.record_batch([part.column("row_key"), part.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([set_key(s) for s in sets], pa.int64()), pa.array([_point(s) for s in sets], pa.binary()),
                                   pa.nulls(len(sets), pa.int64())], names)
            shingle, held = np.unique(np.concatenate(sets), return_counts=True)
            often = held >= max(3, len(sets) // FREQUENT_ONE_IN)
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.record_batch([none, none, pa.array(held[often], pa.int64()), none, pa.nulls(len(none), pa.binary()), pa.array(shingle[often].view(np.int64))], names)
    return run


def _cells(width: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, seen = frequent.value, set()
        for _, sets in text_sets(batches, width):
            cells, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in sets:
                key = set_key(shingles)
                if len(shingles) and key not in seen:
                    seen.add(key)
                    order = np.where(np.isin(shingles, late, assume_unique=True), shingles | _LAST, shingles & ~_LAST)
                    first = len(order) - -(-percent * len(order) // 100) + 1
                    cells.append(np.partition(order, first - 1)[:first])
                    keys.append(np.full(first, key))
            yield pa.record_batch([pa.array(np.concatenate(cells).view(np.int64)), pa.array(np.concatenate(keys))], ["cell", "set_key"])
    return run


def _overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Upper bound of the shingles that two rows of counts can share."""
    return np.minimum(a, b).sum(axis=-1, dtype=np.int64)


def _point_test(percent: int):
    """Test for rows of pairs, by their unpacked points in as many groups as both have."""
    def test(a: list[bytes], b: list[bytes], size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        groups = [min(len(x), len(y)) for x, y in zip(a, b, strict=True)]
        shared = np.array([_overlap(_folded(x, n), _folded(y, n)) for x, y, n in zip(a, b, groups, strict=True)], np.int64)
        return (100 + percent) * shared >= percent * (size_a + size_b)
    return test


def pair_test(percent: int):
    """Test for rows of pairs, by their points in as many groups as both have."""
    test = _point_test(percent)
    return lambda a, b, size_a, size_b: test(_counts(a), _counts(b), size_a, size_b)


def tile_search(percent: int):
    """Search for the near pairs of a tile: through the tree, then by points in as many groups as both have."""
    test = _point_test(percent)

    def search(points: list[bytes], size: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points = _counts(points)
        x, y = near_points(np.stack([_folded(p) for p in points]), size, label, percent)
        fine = np.array([len(p) > GROUPS for p in points])
        near = ~(fine[x] & fine[y])
        again = np.flatnonzero(~near)
        near[again] = test([points[i] for i in x[again]], [points[i] for i in y[again]], size[x[again]], size[y[again]])
        return x[near], y[near]
    return search


def near_points(counts: np.ndarray, size: np.ndarray, label: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of different labels that neither box nor point bounds rule out.

    The points are packed into a tree by label and size. A node's box is its upper
    corner and its ranges of sizes and labels; pairs of nodes are followed from
    the root down to the points.
    """
    order = np.lexsort((size, label))
    levels = [(counts[order], size[order], size[order], label[order], label[order])]
    while len(levels[-1][0]) > 1:
        corner, low, high, first, last = levels[-1]
        starts = np.arange(0, len(corner), FAN)
        levels.append((np.maximum.reduceat(corner, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts),
                       np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)))
    a = b = np.zeros(1, np.int64)
    for corner, low, high, first, last in levels[-2::-1] if len(levels) > 1 else []:
        a, b = ((x[:, None, None] * FAN + child).repeat(FAN, axis=3 - axis).reshape(-1) for x, axis, child in (
            (a, 1, np.arange(FAN)[None, :, None]), (b, 2, np.arange(FAN)[None, None, :])))
        there = (a <= b) & (b < len(corner))
        a, b = a[there], b[there]
        near = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a]) & ((first[a] != last[b]) | (first[b] != last[a]))
        a, b = a[near], b[near]
        near = [(100 + percent) * _overlap(corner[a[i:i + _PAIRS]], corner[b[i:i + _PAIRS]]) >= percent * (low[a[i:i + _PAIRS]] + low[b[i:i + _PAIRS]])
                for i in range(0, len(a), _PAIRS)]
        near = np.concatenate(near) if near else np.zeros(0, bool)
        a, b = a[near], b[near]
    apart = label[order[a]] != label[order[b]]
    return order[a[apart]], order[b[apart]]


def text_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text) under the links "Jaccard similarity >= percent / 100".

    Returns one row per input row: row_key, doc_id, n_shingles (size of its set)
    and label, which all rows of a class share. A null, empty or blank text has no
    shingles and no label.
    """
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = stored(texts.mapInArrow(_profile(width), "row_key long, doc_id long, size long, set_key long, point binary, frequent long"), "profile")
    rows = profile.where("frequent is null")
    # Few by construction: texts hold FREQUENT_ONE_IN times their mean size of such shingles at most.
    frequent = (profile.where("frequent is not null").groupBy("frequent").agg(F.sum("size").alias("held"))
                .where(F.col("held") * FREQUENT_ONE_IN >= rows.count()).select("frequent").toPandas()["frequent"])
    late = spark.sparkContext.broadcast(np.sort(frequent.to_numpy(np.int64).view(np.uint64)))
    classes = linked_classes(texts.mapInArrow(_cells(width, percent, late), "cell long, set_key long"), rows.select("set_key", "row_key", "size", "point"),
                             texts.select("row_key", "text"), width, percent, pair_test(percent), tile_search(percent))
    labelled = stored(rows.join(classes.withColumnRenamed("id", "set_key"), "set_key", "left").select(
        "row_key", "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("label", "set_key")).alias("label")), "labelled")
    discard(profile)
    return labelled


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Class of every text, named by its smallest doc_id.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles and component_id (smallest doc_id reachable
    through links). A text without words is linked with nothing. Rows without
    doc_id take part like others but never name a class.
    """
    classes = text_classes(docs, width, percent)
    smallest = classes.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return classes.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row of every class: that with the smallest doc_id, or any one if no row has an id. Texts without words all stay.

    Columns of ``docs`` keep their names and values, whatever they are called.
    """
    classes = text_classes(docs)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    named = classes.where("label is not null").groupBy("label").agg(F.min(first)["row_key"].alias("row_key"))
    copies = classes.groupBy("row_key").agg(F.count("*").alias("copies"))
    kept = stored(named.join(copies, "row_key").select("row_key", (F.col("copies") > 1).alias("repeated"))
                  .union(classes.where("label is null").select("row_key", F.lit(False)).distinct()), "kept")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(row_key().alias("row_key"), row.alias("row"))
    once = keyed.join(kept.where("not repeated"), "row_key", "left_semi").select("row.*")
    repeated = keyed.join(kept.where("repeated"), "row_key", "left_semi").groupBy("row_key").agg(F.first("row").alias("row")).select("row.*")
    return once.union(repeated)
