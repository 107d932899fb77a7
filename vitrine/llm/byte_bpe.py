"""Byte-level BPE over whole texts in linear time, with exact decoding.

A text is cut by a split pattern, and each piece is encoded by itself. Bytes are
mapped to Latin-1 characters, so that a pyahocorasick automaton over the
vocabulary finds the longest token at every position. The encoder walks from
longest match to longest match and steps back where two neighbours are not
compatible, that is, where merging their joint bytes by rank would not give
exactly these two tokens. A token sequence whose neighbours are all compatible
is the one that rank-ordered merging gives. Compatibility of a pair is worked
out once and remembered.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from vitrine.llm.words import slices

#: The usual pattern, with the alternatives that most text takes first.
SPLIT_PATTERN = r""" ?\p{L}++| ?\p{N}++|'(?:s|t|re|ve|m|ll|d)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
#: Pieces whose ids one Python worker remembers, their greatest length, and pairs of tokens whose compatibility it
#: remembers. Full memories start anew, so a worker stays below about 100 MB whatever it reads.
KEPT_PIECES, KEPT_LENGTH, KEPT_PAIRS = 100_000, 32, 400_000


class ByteBPE:
    """Encoder and decoder for a table of lines "base64 token, space, rank"."""

    def __init__(self, table: bytes, pattern: str = SPLIT_PATTERN):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}
        self.token = {rank: token for token, rank in self.rank.items()}
        self._split = regex.compile(pattern).findall
        self._length = {rank: len(token) for rank, token in self.token.items()}
        self._none = max(self.token) + 1
        if any(bytes([b]) not in self.rank for b in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        matches = ahocorasick.Automaton()
        for token, rank in self.rank.items():
            matches.add_word(token.decode("latin-1"), rank)
        matches.make_automaton()
        self._longest = matches.iter_long
        self._shorter: dict[int, int | None] = {}
        self._compatible: dict[int, bool] = {}
        self._pieces: dict[str, tuple[int, ...]] = {}

    def _merge(self, data: bytes) -> list[bytes]:
        """Plain merging by lowest rank, for the few bytes of two tokens."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best, at = min((self.rank.get(a + b, self._none), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == self._none:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, pair: int) -> bool:
        """Whether merging leaves the two tokens of ``pair`` (left << 32 | right) as they are."""
        tokens = [self.token[pair >> 32], self.token[pair & 0xFFFFFFFF]]
        if len(self._compatible) >= KEPT_PAIRS:
            self._compatible.clear()
        known = self._compatible[pair] = self._merge(b"".join(tokens)) == tokens
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self._shorter:
            data = self.token[token]
            self._shorter[token] = next((self.rank[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.rank), None)
        return self._shorter[token]

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.rank:
            return (self.rank[piece],)
        text, known = piece.decode("latin-1"), self._compatible
        ids: list[int] = []
        for _, token in self._longest(text):
            if ids and not (known[pair] if (pair := ids[-1] << 32 | token) in known else self._follows(pair)):
                return self._step_back(text, ids, token)
            ids.append(token)
        return tuple(ids)

    def _step_back(self, text: str, ids: list[int], token: int | None) -> tuple[int, ...]:
        """Goes on where longest matches alone fail: ``token`` does not fit after ``ids``."""
        size, length, known = len(text), self._length, self._compatible
        at = sum(length[t] for t in ids)
        closed = set()  # positions that no token boundary can be at
        while at < size:
            while token is not None and (at + length[token] in closed or ids and not (
                    known[pair] if (pair := ids[-1] << 32 | token) in known else self._follows(pair))):
                token = self._next_shorter(token)
            if token is not None:
                ids.append(token)
                at += length[token]
                token = next(self._longest(text, at))[1] if at < size else None
            else:
                closed.add(at)
                token = ids.pop()
                at -= length[token]
                token = self._next_shorter(token)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self._pieces
        for piece in self._split(text):
            found = known.get(piece)
            if found is None:
                found = self.encode_piece(piece.encode())
                if len(piece) <= KEPT_LENGTH:
                    if len(known) >= KEPT_PIECES:
                        known.clear()
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


class SharedCoder:
    """A vocabulary to broadcast. Each Python worker makes its coder once.

    The coder and all that it remembers belong to the broadcast value, so a worker
    gives their memory back when it turns to tasks that do not encode.
    """

    def __init__(self, table: bytes, pattern: str = SPLIT_PATTERN):
        self.table, self.pattern = table, pattern

    @cached_property
    def coder(self) -> ByteBPE:
        return ByteBPE(self.table, self.pattern)


def _with_column(part: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.record_batch([*part.columns, values], [*part.schema.names, name])


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """``docs`` with a column token_ids (array<int>) for its column text.

    With ``decoded``, a column decoded (binary) follows: the bytes that the ids
    stand for, made in the same pass. Null and empty texts have no tokens.
    Existing columns of these names are replaced. The rank file is read once here
    and sent to the executors, which need no access to its path.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(SharedCoder(file.read(), pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.coder
        for batch in batches:
            for part in slices(batch):
                ids = [np.array(coder.encode(text or ""), np.int32) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                part = _with_column(part, "token_ids", pa.ListArray.from_arrays(ends, np.concatenate(ids)))
                yield _with_column(part, "decoded", pa.array([coder.decode(i.tolist()) for i in ids], pa.binary())) if decoded else part

    added = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())][:1 + decoded]
    docs = docs.drop(*[field.name for field in added])
    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a column decoded (binary): the bytes that token_ids stand for; null ids give none."""
    with open(ranks_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(SharedCoder(file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value.coder
        for batch in batches:
            column = batch.column("token_ids")
            ids = column.flatten().to_numpy().tolist()
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()]).tolist()
            data = [coder.decode(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield _with_column(batch, "decoded", pa.array(data, pa.binary()))

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
