"""Links between similar shingle sets that share a cell, without forming all pairs of a cell.

Callers deal every distinct set into cells so that linked sets share one, and
give each set a point: a short binary sketch from which a pair can be ruled out.

Groups of copies are settled first: every set is compared with one pivot of its
cell. Only cells that still hold more than one class are then searched in full,
in tiles of bounded size. Of cells with the same members one is searched. A tile
first finds the pairs of near points of different classes. Near sets meet in many
cells, so these pairs are collected, and each is checked once on its whole shingle
sets. A tile with very many of them names its sets instead: the whole sets then
meet in that tile, which gives the links that join classes there, never more than
it has sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.tables import discard, join_small, stored
from vitrine.llm.words import mix, shingle_sets, slices, split_words

#: Shingles of the sets that one side of a tile has, about 4 MB; a small set counts as LEAST.
BLOCK, LEAST = 1 << 19, 256
#: Pairs that are tested at once.
_PAIRS = 2048
#: A tile gives its near pairs one by one if it has at most so many for each of its near sets.
FEW = 8

#: (points a, points b, sizes a, sizes b) -> whether each pair may be similar enough.
PairTest = Callable[[list[bytes], list[bytes], np.ndarray, np.ndarray], np.ndarray]
#: (points, sizes, labels) -> places of the pairs of different labels that may be similar enough.
TileSearch = Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def row_key() -> Column:
    """Key of a row's doc_id and text; only full copies of both share it."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key of a whole set; 0 for an empty one."""
    if not len(shingles):
        return 0
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def text_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of the batches with the shingle set of every row."""
    for batch in batches:
        for part in slices(batch):
            yield part, shingle_sets(split_words(part.column("text")), width)


def _near(test: PairTest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _PAIRS):
                part = batch.slice(at, _PAIRS)
                near = test(part.column("point_a").to_pylist(), part.column("point_b").to_pylist(), part.column("size_a").to_numpy(), part.column("size_b").to_numpy())
                yield part.select(["a", "b"]).filter(pa.array(near))
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in text_sets(batches, width):
            yield pa.record_batch([pa.array([set_key(s) for s in sets], pa.int64()), part.column("set_key"),
                                   pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["found", "set_key", "shingles"])
    return run


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole tiles from batches sorted by (cell, tile)."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        cell, tile = rows["cell"].to_numpy(), rows["tile"].to_numpy()
        ends = (np.flatnonzero((cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1])) + 1).tolist()
        for a, b in zip([0, *ends], ends, strict=False):
            yield rows.slice(a, b - a)
        rest = rows.slice(ends[-1] if ends else 0)
    if rest is not None:
        yield rest


def _pairs(rows: pa.Table, search: TileSearch) -> tuple[np.ndarray, np.ndarray]:
    return search(rows["point"].to_pylist(), rows["size"].to_numpy(), rows["label"].to_numpy())


def _with_near(search: TileSearch):
    """The near pairs of different classes in a tile (set_key, other), or the rows of all sets in them if the pairs are too many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            if len(rows) > 1:
                x, y = _pairs(rows, search)
                held = np.unique(np.concatenate((x, y)))
                if len(x) > FEW * len(held):
                    near = rows.take(held).append_column("other", pa.nulls(len(held), pa.int64()))
                else:
                    key = rows["set_key"].to_numpy()
                    near = pa.table({c.name: pa.nulls(len(x), c.type) for c in rows.schema} | {
                        "set_key": np.minimum(key[x], key[y]), "other": np.maximum(key[x], key[y])})
                yield from near.combine_chunks().to_batches()
    return run


def _joining(search: TileSearch, percent: int):
    """Links that join the classes of a tile, checked on whole sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tiles(batches):
            sets = [s.values.to_numpy() for s in rows["shingles"]]
            key, of, links = rows["set_key"].to_numpy(), {x: x for x in rows["label"].to_pylist()}, []
            label = rows["label"].to_pylist()

            def class_of(x: int, of=of) -> int:
                while of[x] != x:
                    of[x] = x = of[of[x]]
                return x

            for x, y in zip(*(p.tolist() for p in _pairs(rows, search)), strict=True):
                a, b = class_of(label[x]), class_of(label[y])
                if a != b:
                    shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if (100 + percent) * shared >= percent * (len(sets[x]) + len(sets[y])):
                        of[a] = b
                        links.append((key[x], key[y]))
            yield pa.record_batch([pa.array([p[i] for p in links], pa.int64()) for i in (0, 1)], ["a", "b"])
    return run


def whole_sets(keys: DataFrame, points: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(set_key, shingles) of the given keys, stored; only texts that hold one of these sets are split into words."""
    wanted = stored(points.select("set_key", "row_key").join(keys, "set_key"), "wanted")
    sets = stored(join_small(texts, wanted, "row_key").select("text", "set_key")
                  .mapInArrow(_shingles(width), "found long, set_key long, shingles array<long>")
                  .where("found = set_key").groupBy("set_key").agg(F.first("shingles").alias("shingles")), "sets")
    discard(wanted)
    return sets


def _side(df: DataFrame, s: str) -> DataFrame:
    return df.select(*[F.col(c).alias(s if c == "set_key" else f"{c}_{s}") for c in df.columns])


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose whole sets are similar enough."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
            .where((100 + percent) * shared >= percent * (F.size("shingles_a") + F.size("shingles_b"))).select("a", "b"))


def confirmed(pairs: DataFrame, points: DataFrame, texts: DataFrame, width: int, percent: int, test: PairTest) -> DataFrame:
    """The (a, b) pairs, few for each set, whose sets really are similar enough, stored."""
    at = points.select("set_key", "size", "point")
    near = stored(pairs.join(_side(at, "a"), "a").join(_side(at, "b"), "b").mapInArrow(_near(test), "a long, b long"), "near")
    sets = whole_sets(near.select(F.explode(F.array("a", "b")).alias("set_key")).distinct(), points, texts, width)
    links = stored(_alike(near, sets, percent), "links")
    discard(near, sets)
    return links


def open_cells(members: DataFrame, points: DataFrame, links: DataFrame) -> DataFrame:
    """Members of cells that hold more than one class, with their size and label.

    Also major, the label with most shingles in the cell, and the numbers of blocks
    that its sets (majors) and the others (minors) are dealt into.
    """
    found = components(links)
    rows = (members.select("cell", "set_key").join(found.withColumnRenamed("id", "set_key"), "set_key", "left")
            .join(points.select("set_key", "size"), "set_key").withColumn("label", F.coalesce("label", "set_key")))
    by_label = rows.groupBy("cell", "label").agg(F.sum(F.greatest("size", F.lit(LEAST))).alias("held"), F.bit_xor(F.xxhash64("set_key")).alias("mark"))
    cells = by_label.groupBy("cell").agg(F.max(F.struct("held", "label")).alias("major"), F.sum("held").alias("held"), F.bit_xor("mark").alias("mark")).where("major.held < held")
    # Equal marks mean equal members.
    once = cells.groupBy("mark", "held").agg(F.min(F.struct("cell", "major")).alias("c")).select(
        "c.cell", F.col("c.major.label").alias("major"), F.ceil(F.col("c.major.held") / BLOCK).alias("majors"), F.ceil((F.col("held") - F.col("c.major.held")) / BLOCK).alias("minors"))
    return stored(rows.join(once, "cell"), "open-cells")


def joining_links(rows: DataFrame, points: DataFrame, texts: DataFrame, width: int, percent: int, search: TileSearch) -> DataFrame:
    """Links between the classes of open cells, enough to join all that belong together.

    The sets of a cell's major class lie in one tile each; the others meet them
    there, and each other in tiles of their own if they are many.
    """
    major, zero = F.col("label") == F.col("major"), F.lit(0).cast("long")
    own = F.pmod(F.xxhash64("set_key"), F.when(major, F.col("majors")).otherwise(F.col("minors")))
    among = F.when(F.col("minors") > 1, F.transform(F.sequence(zero, F.col("minors") - 1), lambda i: F.col("majors") + F.least(own, i) * F.col("minors") + F.greatest(own, i)))
    tiles = F.when(major, F.array(own)).otherwise(F.concat(F.sequence(zero, F.col("majors") - 1), F.coalesce(among, F.array().cast("array<long>"))))
    tiled = rows.select("cell", "set_key", "label", "size", F.explode(tiles).alias("tile")).join(points.select("set_key", "point"), "set_key")
    columns = "set_key long, cell long, label long, size long, tile long, point binary"

    def together(df: DataFrame) -> DataFrame:
        return df.repartition("cell", "tile").sortWithinPartitions("cell", "tile")

    near = stored(together(tiled).mapInArrow(_with_near(search), f"{columns}, other long"), "near")
    pairs = near.where("other is not null").select(F.col("set_key").alias("a"), F.col("other").alias("b")).distinct()
    crowded = near.where("other is null").drop("other")
    marks = crowded.groupBy("cell", "tile").agg(F.bit_xor(F.xxhash64("set_key")).alias("mark"), F.count("*").alias("n"))
    once = marks.groupBy("mark", "n").agg(F.min(F.struct("cell", "tile")).alias("c")).select("c.*")
    sets = whole_sets(near.select(F.explode(F.array("set_key", "other")).alias("set_key")).where("set_key is not null").distinct(), points, texts, width)
    met = together(crowded.join(once, ["cell", "tile"]).join(sets, "set_key")).mapInArrow(_joining(search, percent), "a long, b long")
    links = stored(_alike(pairs, sets, percent).union(met), "links")
    discard(near, sets)
    return links


def linked_classes(cells: DataFrame, sets: DataFrame, texts: DataFrame, width: int, percent: int, test: PairTest, search: TileSearch) -> DataFrame:
    """(id, label) of every set that is linked with another one: the smallest key of its class.

    ``cells`` has (cell, set_key), ``sets`` (set_key, row_key, size, point) of every
    row, and ``texts`` (row_key, text).
    """
    shared = cells.groupBy("cell").agg(F.min("set_key").alias("pivot"), F.max("set_key").alias("last")).where("pivot < last")
    members = stored(cells.join(shared.select("cell", "pivot"), "cell").distinct(), "members")
    points = stored(sets.join(members.select("set_key").distinct(), "set_key").groupBy("set_key")
                    .agg(F.min("row_key").alias("row_key"), F.first("size").alias("size"), F.first("point").alias("point")), "points")
    pairs = members.where("set_key <> pivot").groupBy(F.col("set_key").alias("a")).agg(F.min("pivot").alias("b"))
    links = confirmed(pairs, points, texts, width, percent, test)
    rows = open_cells(members, points, links)
    discard(members)
    # A second pivot, of the major class, settles most of what the first one missed.
    pivots = rows.where("label = major").groupBy("cell").agg(F.min_by("set_key", F.xxhash64("set_key")).alias("pivot"))
    pairs = rows.where("label <> major").join(pivots, "cell").groupBy(F.col("set_key").alias("a")).agg(F.min("pivot").alias("b"))
    links = links.union(confirmed(pairs, points, texts, width, percent, test))
    last = open_cells(rows, points, links)
    links = links.union(joining_links(last, points, texts, width, percent, search))
    found = components(links)
    discard(rows, last, points)
    return found
