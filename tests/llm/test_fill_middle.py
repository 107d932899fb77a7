"""Rearranged texts against a plain version that works on characters. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from vitrine.llm.fill_middle import CharacterIndex, fill_middle, restored


def _plain(doc_id: int | None, text: str | None, pattern: str) -> tuple:
    """(units, form, prefix, middle, output), cut by units that match ``pattern``."""
    text = text or ""
    units = re.findall(pattern, text, re.S)
    drawn = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts() -> list[str | None]:
    rng = random.Random(7)
    signs = ["a", "b", " ", "\n", "é", "漢", "🙂", "\r", "<", "<P", ">", " "]
    made = ["".join(rng.choices(signs, k=rng.randint(1, 80))) for _ in range(300)]
    return [None, "", "\n", "\n\n", "x", "a<P>b\nc", "line\n" * 20_000, "漢字\n" * 3000 + "end", *made]


@pytest.mark.parametrize(("unit", "pattern"), [("line", r"[^\n]*\n|[^\n]+"), ("character", ".")])
def test_equals_plain_version_and_is_restored(spark, unit, pattern):
    rows = [(i if i % 9 else None, t, "clash", i) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, row int")
    out = fill_middle(docs, unit=unit)
    out = out.withColumn("back", restored(out.output, out.form)).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain(r.doc_id, r.text, pattern)
        assert r.back == (r.text or "")
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert fill_middle(docs.limit(0)).count() == 0


def test_share_of_rearranged_texts(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "concat('a\nb\nc ', id) text")
    forms = {r.form: r["count"] for r in fill_middle(docs, percent=40, suffix_first=25).groupBy("form").count().collect()}
    assert forms["plain"] == pytest.approx(2400, abs=150) and forms["spm"] == pytest.approx(400, abs=80)


def test_index_converts_both_ways():
    text = "aé漢🙂 b" * 50
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    index = CharacterIndex(data)
    assert (index.characters(starts) == np.arange(len(text) + 1)).all() and (index.bytes(np.arange(len(text) + 1)) == starts).all()
