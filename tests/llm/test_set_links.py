"""How near sets of a tile are named and joined. All sets are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from vitrine.llm.set_links import FEW, _joining, _with_near
from vitrine.llm.similarity_join import _point, pair_test, tile_search


def _tile(sets: list[np.ndarray], cell: int = 1) -> pa.RecordBatch:
    n = len(sets)
    keys = pa.array(range(100, 100 + n), pa.int64())
    return pa.record_batch([keys, pa.array([cell] * n, pa.int64()), keys, pa.array([len(s) for s in sets], pa.int64()), pa.array([0] * n, pa.int64()),
                            pa.array([_point(s.view(np.uint64)) for s in sets], pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
                           ["set_key", "cell", "label", "size", "tile", "point", "shingles"])


def _chosen(pairs: list[tuple[int, int]]):
    return lambda points, size, label: (np.array([a for a, _ in pairs], np.int64), np.array([b for _, b in pairs], np.int64))


def test_near_pairs_of_many_cells_are_the_same_few_rows():
    sets = [np.arange(i, i + 300) for i in range(6)]
    tiles = [_tile(sets, cell).drop_columns(["shingles"]) for cell in range(20)]
    rows = pa.Table.from_batches(_with_near(_chosen([(0, 1), (5, 2)]))(iter(tiles))).to_pylist()
    assert len(rows) == 40 and {(r["set_key"], r["other"]) for r in rows} == {(100, 101), (102, 105)}
    assert all(r["point"] is None for r in rows)  # neither points nor whole sets go to every cell


def test_crowded_tile_names_each_set_once():
    n = 2 * FEW + 3
    tile = _tile([np.arange(i, i + 300) for i in range(n)]).drop_columns(["shingles"])
    rows = pa.Table.from_batches(_with_near(_chosen(list(combinations(range(n), 2))))(iter([tile]))).to_pylist()
    assert [r["set_key"] for r in rows] == list(range(100, 100 + n)) and {r["other"] for r in rows} == {None}


def test_crowded_tile_joins_the_classes_of_all_pairs():
    # Chains of sets that differ from the one before by a twentieth.
    sets = []
    for start in (0, 10_000, 20_000):
        sets += [np.arange(start + 15 * i, start + 15 * i + 300) for i in range(12)]
    links = pa.Table.from_batches(_joining(tile_search(80), 80)(iter([_tile(sets)]))).to_pylist()
    assert len(links) == 33 and all((r["a"] - 100) // 12 == (r["b"] - 100) // 12 for r in links)


def test_packed_points_bound_shared_shingles():
    a, b, c = (np.arange(x, x + 700).astype(np.uint64) for x in (0, 50, 5000))
    size = np.array([700, 700])
    assert pair_test(80)([_point(a), _point(a)], [_point(b), _point(c[::2] * np.uint64(256))], size, size).tolist() == [True, False]
    assert len(_point(a)) < 256
