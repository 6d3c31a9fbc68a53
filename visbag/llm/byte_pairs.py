"""Byte-level BPE: texts to token ids and back, for a published vocabulary.

Encoded strings form a monoid: two neighbours are joined by encoding anew only
what lies at their border. A string is therefore halved down to a few bytes and
its parts are joined pairwise on the way back, so a run of a million letters
costs little more per byte than a word.

A join knows when to stop. Merges in different tokens never touch each other,
so a sequence is the encoding of its bytes exactly when every two neighbours in
it, taken alone, encode to themselves. The window at the border grows until its
outermost tokens fit the ones outside; those then cannot change.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visbag.session import ship_package

# How texts split before encoding: contractions, words, numbers and other
# signs, each with one space before it, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 6
BLOCK_CHARS = 1 << 18
KEPT_PIECES = 1_000_000  # entries of each cache of a Python worker


class _Kept(dict):
    """Results of ``make`` by argument, forgotten when there are too many."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= KEPT_PIECES:
            self.clear()
        value = self[key] = self.make(key)
        return value


class BytePairs:
    """A vocabulary of byte strings by rank, ``{bytes: id}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.strings = {i: b for b, i in ranks.items()}
        self.pieces = _Kept(self._piece)
        self._fits = _Kept(lambda pair: self.merge(self.strings[pair[0]] + self.strings[pair[1]]) == pair)
        self._leaves = _Kept(self.merge)

    def merge(self, data: bytes) -> tuple[int, ...]:
        """The defining rule: join the neighbours whose string has the lowest
        rank, leftmost first, until no two make a token."""
        parts = [data[i : i + 1] for i in range(len(data))]
        rank, none = self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            found = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            least = min(found)
            if least == none:
                break
            at = found.index(least)
            joined = parts[at] + parts[at + 1]
            if found.count(least) == 1:
                parts[at : at + 2] = [joined]
                continue
            # The same pair further right is next, unless the new token
            # makes a pair of lower rank.
            done, rest = parts[:at], at
            while rest < len(parts):
                if rest == len(found) or found[rest] != least:
                    done.append(parts[rest])
                    rest += 1
                    continue
                around = [done[-1] + joined] if done else []
                around += [joined + parts[rest + 2]] if rest + 2 < len(parts) else []
                done.append(joined)
                rest += 2
                if any(rank(b, none) < least for b in around):
                    break
            parts = done + parts[rest:]
        return tuple(self.ranks[p] for p in parts)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring encoded strings."""
        if self._fits[left[-1], right[0]]:
            return left + right
        a = b = 1
        while True:
            window = self.merge(b"".join(self.strings[i] for i in left[-a:] + right[:b]))
            left_holds = a == len(left) or self._fits[left[-a - 1], window[0]]
            right_holds = b == len(right) or self._fits[window[-1], right[b]]
            if left_holds and right_holds:
                return left[:-a] + window + right[b:]
            a = a if left_holds else min(2 * a, len(left))
            b = b if right_holds else min(2 * b, len(right))

    def reduce(self, data: bytes) -> tuple[int, ...]:
        """Encode a byte string by halves."""
        if len(data) <= LEAF_BYTES:
            return self._leaves[data]
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def _piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        return self.reduce(data) if whole is None else (whole,)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; each match of ``PATTERN`` is encoded by
        itself. A long text is cut where white space follows another sign,
        which always ends a match, and its blocks are concatenated."""
        blocks, start = [], 0
        while start < len(text):
            cut = _EDGE.search(text, start + BLOCK_CHARS)
            end = cut.start() + 1 if cut else len(text)
            found = _PIECES.findall(text, start, end)
            blocks.append(np.fromiter(chain.from_iterable(map(self.pieces.__getitem__, found)), np.int32))
            start = end
        return np.concatenate(blocks) if blocks else np.zeros(0, np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence, concatenated by halves."""
        if len(ids) <= BLOCK_CHARS:
            return b"".join(map(self.strings.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_PIECES = regex.compile(PATTERN)
_EDGE = regex.compile(r"\S\s")


def read_vocabulary(path: str) -> bytes:
    """A file of tokens in base64 and their ranks, one a line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> BytePairs:
    """The vocabulary and its caches, which outlast a task of a worker."""
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about a megabyte in ``column`` each."""
    size = max(batch.column(column).nbytes, 1)
    rows = max(1, batch.num_rows * (1 << 20) // size)
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def encode_texts(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``.

    One row per row of ``docs``, repeated rows too; null and empty texts have no
    ids. Strings that name special tokens are ordinary text.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(vocabulary)
        for batch in batches:
            for rows in _slices(batch, 1):
                ids = [pairs.encode(text or "") for text in rows.column(1).to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists], names=["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, vocabulary: bytes) -> DataFrame:
    """The columns of ``tokens`` with ``ids`` replaced by ``decoded``, the bytes
    that they stand for. Null ids are null bytes; an unknown id is an error."""
    ship_package(tokens.sparkSession)
    others = [c for c in tokens.columns if c not in ("ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(vocabulary)
        for batch in batches:
            for rows in _slices(batch, len(others)):
                lists = rows.column(len(others))
                decoded = [None if ids is None else pairs.decode(ids) for ids in lists.to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(decoded, pa.binary())], names=[*others, "decoded"])

    schema = T.StructType([*[tokens.schema[c] for c in others], T.StructField("decoded", T.BinaryType())])
    return tokens.select(*others, F.col("ids")).mapInArrow(run, schema)
