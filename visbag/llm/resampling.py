"""Draw the documents that look most like a target text collection.

Features are runs of words, hashed into buckets. A bucket's gain is the log of
how much more often the target has it than the documents do; a document's
weight is the mean gain of its features. Adding Gumbel noise to the weights and
keeping the largest sums draws documents without replacement, likelier ones
more often; the noise comes from the document's id, so reruns agree.

Texts are handled as UTF-8 bytes: one 256-byte table lower-cases A to Z and
blanks every separator, ``split`` gives the words, and a run's CRC-32 continues
from that of its first words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visbag.operators.ranking import rank_in_groups
from visbag.session import ship_package
from visbag.sources.stored import saved

# ASCII letters and digits and all bytes of other letters stay; the rest is blank.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
HELD_WORDS = 500_000
UNIT = 1000  # gains, weights and scores are whole thousandths
NOISE_RANGE = 1 << 32


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, in ``buckets`` buckets."""

    longest: int = 2
    buckets: int = 10_000

    def hashes(self, words: list[bytes]) -> Iterator[int]:
        """CRC-32 of each run, its words joined by one space."""
        runs = list(map(crc32, words))
        yield from runs
        spaced = [b" " + word for word in words] if self.longest > 1 else []
        for length in range(1, self.longest):
            runs = list(map(crc32, spaced[length:], runs))
            yield from runs


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def count_features(docs: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, words = np.zeros(features.buckets, np.int64), Counter()

        def settle() -> None:
            if words:
                at = np.fromiter(map(crc32, words), np.int64, len(words)) % features.buckets
                np.add.at(totals, at, np.fromiter(words.values(), np.int64, len(words)))
                words.clear()

        for batch in batches:
            for text in batch.column(0):
                found = split_words(text.as_py())
                words.update(found)
                if len(words) > HELD_WORDS:
                    settle()
                if features.longest > 1:
                    longer = islice(features.hashes(found), len(found), None)
                    totals += np.bincount(np.fromiter(longer, np.int64) % features.buckets, minlength=features.buckets)
        settle()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(features.buckets, np.int64)
    for row in found.collect():  # at most one row a bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> list[int]:
    """Log of the target's share of each bucket over the documents' share, one
    count added to every bucket, in floored thousandths."""
    buckets, all_docs, all_target = len(docs), float(docs.sum()), float(target.sum())
    shares = ((t + 1.0) * (all_docs + buckets) / ((s + 1.0) * (all_target + buckets)) for s, t in zip(docs.tolist(), target.tolist()))
    return [math.floor(UNIT * math.log(share)) for share in shares]


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise of a document, from a hash of seed and id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((h + 0.5) / NOISE_RANGE)))


class _Gains(dict):
    """The gain of each word met, by the word."""

    def __init__(self, gains: list[int]):
        self.gains = gains

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
        gain = self[word] = self.gains[crc32(word) % len(self.gains)]
        return gain


def score_documents(docs: DataFrame, gains: list[int], features: Features, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_gain = _Gains(gains)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                total, n = sum(map(word_gain.__getitem__, words)), len(words)
                if features.longest > 1:
                    for h in islice(features.hashes(words), len(words), None):
                        total += gains[h % len(gains)]
                        n += 1
                weight = total // n if n else 0
                rows.append((doc_id, len(words), n, weight, weight + noise(doc_id, seed)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema([(c, pa.int64()) for c in names]))

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def resample(docs: DataFrame, target: DataFrame, features: Features = Features(), percent: int = 10, least_words: int = 20, seed: int = 0) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_features``,
    ``weight``, ``score`` and ``rank``, 1 for the first drawn, null if undrawn.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are
    drawn, rounded down; equal scores go to the smaller id. A null text has no
    words and weighs 0. An empty ``target`` has one count in every bucket, so
    documents of common words weigh least.
    """
    gains = bucket_gains(count_features(docs, features), count_features(target, features))
    scores = saved(score_documents(docs, gains, features, seed), "scores")
    short = F.col("n_words") < least_words
    drawn = scores.where(~short).count() * percent // 100
    ordered = scores.select("*", short.alias("short"), (-F.col("score")).alias("order"))
    placed = rank_in_groups(ordered, [], ["short", "order", "doc_id"])
    rank = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
