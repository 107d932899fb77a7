"""HyperMinHash near-duplicates against all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from vitrine.llm.hyper_minhash import BUCKETS, bands, jaccard, near_duplicates, pair_test, registers, tile_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text: str | None) -> set:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _classes(texts: list[str | None], ids: list[int]) -> dict[int, tuple[int, int]]:
    """(set size, smallest id reachable) by id, from all pairs."""
    sets, label = [_shingles(t) for t in texts], list(ids)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return {i: (len(s), c) for i, s, c in zip(ids, sets, label, strict=True)}


def _texts() -> list[str | None]:
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice((2, 3, 5, 9, 40, 150)))) for _ in range(40)]
    shared = " ".join(rng.choices(vocabulary, k=60))  # a passage that many different texts hold
    out: list[str | None] = [None, "", " \n ", "One", "one", "É é", "a b", "A B", "x" * 4000, *base, *base[:8]]
    out += [f"{shared} {' '.join(rng.choices(vocabulary, k=rng.randint(5, 60)))}" for _ in range(40)]
    for text in base[:20]:
        for n in range(1, 6):
            words = text.split()
            for _ in range(n):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            out.append(" ".join(words))
    return out


def test_classes_equal_all_pairs(spark):
    texts = _texts()
    ids = list(range(1000, 1000 + 3 * len(texts), 3))
    random.Random(1).shuffle(ids)
    want = _classes(texts, ids)
    docs = spark.createDataFrame([(i, t, "kept out", 1) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, cell string, label int")
    rows = near_duplicates(docs.repartition(5)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert len(rows) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert len({c for _, c in want.values()}) < len(texts) - 15


def test_large_groups_of_copies_with_an_outlier(spark):
    """Each text differs from the next in one word, so a class holds pairs that are not alike themselves."""
    words = [f"w{i}" for i in range(120)]
    chain = []
    for i in range(60):
        words[2 * i] = f"c{i}"
        chain.append(" ".join(words))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(chain * 3)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_missing_and_repeated_ids(spark):
    rng = random.Random(3)
    a, b = (" ".join(rng.choices([f"w{i}" for i in range(400)], k=100)) for _ in range(2))
    docs = spark.createDataFrame([(None, a), (5, f"{a} more"), (7, b), (7, b), (None, None)], "doc_id long, text string")
    rows = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(None, 5, False), (5, 5, True), (7, 7, True), (7, 7, True), (None, None, True)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_registers_estimate_likeness():
    rng = np.random.default_rng(2)
    pool = np.unique(rng.integers(0, 1 << 63, 9000).astype(np.uint64))
    for size, share in ((400, 0.9), (400, 0.5), (2000, 0.85), (40, 0.0)):
        both = pool[:int(size * share)]
        left, right = np.concatenate((both, pool[3000:3000 + size - len(both)])), np.concatenate((both, pool[6000:6000 + size - len(both)]))
        points = registers([np.sort(left), np.sort(right), np.sort(left)])
        true = len(both) / (2 * size - len(both))
        assert jaccard((points[0] == points[1]).mean(), 0.001) == pytest.approx(true, abs=0.13)
        assert (bands(points)[0] == bands(points)[2]).all() and points.shape == (3, BUCKETS)


def test_tile_search_equals_pair_test():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    sets = [np.unique(rng.choice(pool, 250, replace=False)) for _ in range(70)]
    sets += [np.unique(np.concatenate((s[:240], pool[:3]))) for s in sets[:30]]
    points, size, label = registers(sets), np.array([len(s) for s in sets]), rng.integers(0, 40, len(sets))
    a, b = np.array([p for p in combinations(range(len(sets)), 2) if label[p[0]] != label[p[1]]]).T
    sketches = [p.tobytes() for p in points]
    near = pair_test(85)([sketches[i] for i in a], [sketches[i] for i in b], size[a], size[b])
    x, y = tile_search(85)(sketches, size, label)
    assert near.any() and {tuple(sorted(p)) for p in zip(x.tolist(), y.tolist(), strict=True)} == set(zip(a[near].tolist(), b[near].tolist(), strict=True))
