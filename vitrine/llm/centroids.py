"""Clustering vectors around centroids, exact and repeatable on any number of machines.

Vectors are turned into whole numbers first, so every distance, sum and mean is
exact and the order in which machines add them up does not matter.

In every round a vantage-point tree over the centroids goes to all tasks. A
node holds one centroid, the vantage point, and splits the others by their
distance from it into a near and a far half. A vector's search visits the node
with the smallest lower bound first and ends when no bound reaches the best
distance any more. A bound equal to it is still searched, so that of equally
near centroids the one with the smallest number is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from vitrine.llm.tables import stored

SCALE = 1024
#: Components beyond this size could make squared distances too large for 64 bits.
LARGEST = 1 << 27
#: Vectors that are searched together.
BLOCK = 1024


class VantageTree:
    """Vantage-point tree over the rows of ``points`` (64-bit integers).

    Node i holds the point ``at[i]``. Its near child has the points with
    distances from it in [0, reach[i, 0]], its far child those from
    reach[i, 1] on. A child is -1 if there is none.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.at: list[int] = []
        self.near: list[int] = []
        self.far: list[int] = []
        self.reach: list[tuple[float, float]] = []
        self._build(np.arange(len(points)))
        self.reach = np.array(self.reach, np.float64).reshape(-1, 2)

    def _build(self, members: np.ndarray) -> int:
        if not len(members):
            return -1
        node, vantage, others = len(self.at), int(members[0]), members[1:]
        distance = np.sqrt(((self.points[others] - self.points[vantage]) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = (len(others) + 1) // 2
        self.at.append(vantage)
        self.near.append(-1)
        self.far.append(-1)
        self.reach.append((distance[order[half - 1]] if half else 0.0, distance[order[half]] if half < len(others) else 0.0))
        self.near[node] = self._build(others[order[:half]])
        self.far[node] = self._build(others[order[half:]])
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest point, squared distance) of every row; ties go to the smaller number."""
        n = len(vectors)
        best, found = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.at))
        bound = np.full((n, len(self.at)), np.inf)  # lower bounds of the nodes that each vector may still visit
        bound[:, 0] = 0
        at, near, far = map(np.array, (self.at, self.near, self.far))
        rows = np.arange(n)
        while len(rows):
            node = bound[rows, :].argmin(axis=1)
            least = bound[rows, node]
            open_rows = least * (1 - 1e-9) <= np.sqrt(best[rows].astype(np.float64))
            open_rows &= np.isfinite(least)
            rows, node, least = rows[open_rows], node[open_rows], least[open_rows]
            squared = ((vectors[rows] - self.points[at[node]]) ** 2).sum(axis=1)
            better = (squared < best[rows]) | ((squared == best[rows]) & (at[node] < found[rows]))
            best[rows[better]], found[rows[better]] = squared[better], at[node[better]]
            distance = np.sqrt(squared)
            bound[rows, node] = np.inf
            for child, gap in ((near, distance - self.reach[node, 0]), (far, self.reach[node, 1] - distance)):
                there = child[node] >= 0
                bound[rows[there], child[node[there]]] = np.maximum(least, gap)[there]
        return found, best


def whole_numbers(vectors: DataFrame, size: int = 64, scale: int = SCALE) -> DataFrame:
    """(vec_id, point) of the usable rows of ``vectors``: floor(scale * component) of each component.

    Rows are left out whose embedding is null, has not exactly ``size``
    components, or has one that is null, not finite or ``LARGEST`` / ``scale`` or more in size.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST), F.lit(False)))
    return vectors.where(usable).select("vec_id", scaled.cast("array<int>").alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """The points of the ``k`` rows that come first in the order of a hash of vec_id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(order.asc_nulls_last(), "point").limit(k).select("point").collect()
    return np.array([r.point for r in rows], np.int64)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            yield batch.slice(at, BLOCK)


def _sums(tree):
    """For each cluster of a task: how many vectors it has, at -1, and the sum of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(tree.value.points), tree.value.points.shape[1] + 1), np.int64)
        for block in _blocks(batches):
            vectors = _rows(block)
            cluster, _ = tree.value.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            cluster = cluster[order]
            first = np.flatnonzero(np.concatenate(([True], cluster[1:] != cluster[:-1])))
            total[cluster[first], 1:] += np.add.reduceat(vectors[order], first, axis=0)
            total[:, 0] += np.bincount(cluster, minlength=len(total))
        cluster, component = np.nonzero(np.broadcast_to(total[:, :1] > 0, total.shape))
        yield pa.record_batch([pa.array(cluster), pa.array(component - 1), pa.array(total[cluster, component])], ["cluster", "component", "total"])
    return run


def _nearest(tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            cluster, distance = tree.value.nearest(_rows(block))
            yield pa.record_batch([block.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable row of ``vectors``, and the final centroids.

    ``vectors`` has vec_id and embedding; ``whole_numbers`` says which rows are
    usable. Distances are squared. A centroid moves to the mean of its vectors,
    rounded down; one without vectors stays. Equal rows get equal clusters, and
    rows without vec_id are clustered but come last as first centroids. With fewer
    than ``k`` usable rows there are as many clusters as rows.
    """
    spark = vectors.sparkSession
    points = stored(whole_numbers(vectors, size), "points")
    centroids = first_centroids(points, k, seed)
    schema = StructType([points.schema["vec_id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not len(centroids):
        return spark.createDataFrame([], schema), centroids
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        # At most one row for each cluster and component reaches the driver.
        sums = (points.mapInArrow(_sums(tree), "cluster long, component long, total long")
                .groupBy("cluster", "component").agg(F.sum("total").alias("total")).toPandas())
        total = np.zeros((len(centroids), size + 1), np.int64)
        total[sums["cluster"], sums["component"] + 1] = sums["total"]
        moved = np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    return stored(points.mapInArrow(_nearest(tree), schema), "clusters"), centroids


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """Hexadecimal SHA-256 of each centroid's components, written as decimals between commas."""
    return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
