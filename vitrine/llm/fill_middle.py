"""Rearranging texts so that a model learns to fill in a missing middle part.

A text is cut twice, at the ends of lines or between any two characters. The
parts are written in another order, with a mark before each, so that the middle
comes last. Cuts and order come from a hash of the document's id.

Cuts are chosen in lines or characters but made in bytes. ``CharacterIndex``
converts between the two: it lists only the characters of more than one byte,
with the bytes they have in excess, and everything between them is arithmetic.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.llm.columns import let
from vitrine.llm.words import slices, text_bytes

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_ADDED = "n_units long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Converts places in UTF-8 ``data`` between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(excess)))
        self.character = self.byte - self.excess[:-1]

    def characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte place, which must not lie inside a character."""
        return at - self.excess[np.searchsorted(self.byte, at)]

    def bytes(self, at: np.ndarray) -> np.ndarray:
        """The byte place of each character place."""
        return at + self.excess[np.searchsorted(self.character, at)]


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers drawn from the document's id."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(drawn[i:i + 4]) for i in (0, 4, 8, 12)]


def _line_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte places where lines end: after each line feed, and at a text's end."""
    unended = offsets[1:][(np.diff(offsets) > 0) & (data[offsets[1:] - 1] != 10)] if len(data) else offsets[:0]
    return np.sort(np.concatenate((np.flatnonzero(data == 10) + 1, unended)))


def _cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, by_line: bool, index: CharacterIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(units of each text, byte places of the first cuts, of the second cuts)."""
    if by_line:
        ends = _line_ends(data, offsets)
        before = np.searchsorted(ends, offsets, "right")
    else:
        before = index.characters(offsets)
    n, before = np.diff(before), before[:-1]
    units = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    if by_line:
        places = np.concatenate((offsets[:1], ends))
        at = np.where(units > 0, places[np.minimum(before[:, None] + units, len(places) - 1)], offsets[:-1, None])
    else:
        at = index.bytes(before[:, None] + units)
    return n, at[:, 0], at[:, 1]


def rearranged(texts: pa.Array, ids: list[int | None], seed: int, percent: int, suffix_first: int, by_line: bool, marks: tuple[str, str, str]) -> list[tuple]:
    """(n_units, form, prefix_chars, middle_chars, output) of every text."""
    data, offsets = text_bytes(texts)
    index = CharacterIndex(data)
    draws = np.array([_draws(i, seed) for i in ids], np.int64).reshape(-1, 4)
    n, first, second = _cuts(data, offsets, draws, by_line, index)
    prefix, middle = index.characters(first) - index.characters(offsets[:-1]), index.characters(second) - index.characters(first)
    whole, before_prefix, before_suffix, before_middle = data.tobytes(), *(m.encode() for m in marks)
    out = []
    for i, (start, a, b, end) in enumerate(zip(offsets[:-1].tolist(), first.tolist(), second.tolist(), offsets[1:].tolist(), strict=True)):
        text = whole[start:end]
        if not text or draws[i, 2] % 100 >= percent or before_prefix in text or before_suffix in text or before_middle in text:
            out.append((int(n[i]), PLAIN, None, None, text.decode()))
            continue
        parts = [before_prefix + whole[start:a], before_suffix + whole[b:end]]
        form = SUFFIX_FIRST if draws[i, 3] % 100 < suffix_first else PREFIX_FIRST
        output = b"".join([*(parts[::-1] if form == SUFFIX_FIRST else parts), before_middle, whole[a:b]])
        out.append((int(n[i]), form, int(prefix[i]), int(middle[i]), output.decode()))
    return out


def fill_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, unit: str = "line",
                marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with the rearranged text in output, and how it was made.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of them with
    the suffix before the prefix. ``unit`` is "line" or "character". Adds n_units
    (units of the text), form (plain, psm or spm), prefix_chars and middle_chars
    (characters; null if plain) and output; columns of these names are replaced.
    Empty and null texts, and texts that hold a mark, stay plain; the output of a
    null text is empty. Rows without doc_id share one draw.
    """
    if unit not in ("line", "character"):
        raise ValueError("unit is 'line' or 'character'")
    names = [c.split()[0] for c in _ADDED.split(", ")]
    docs = docs.drop(*names)
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = rearranged(part.column("text"), part.column("doc_id").to_pylist(), seed, percent, suffix_first, unit == "line", marks)
                yield pa.record_batch([*part.columns, *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))],
                                      [*part.schema.names, *names])

    return docs.mapInArrow(run, StructType([*docs.schema, *StructType.fromDDL(_ADDED)]))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a rearranged ``output`` was made from."""
    parts = F.when(form == PLAIN, F.array(output)).otherwise(F.split(output, "|".join(map(re.escape, marks)), -1))
    return let(parts, lambda p: F.when(form == PREFIX_FIRST, F.concat(p[1], p[3], p[2]))
               .when(form == SUFFIX_FIRST, F.concat(p[2], p[3], p[1])).otherwise(p[0]))
