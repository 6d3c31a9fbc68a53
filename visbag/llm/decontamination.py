"""Benchmark decontamination by latent semantic retrieval.

Benchmark passages are TF-IDF vectors over their own words. A distributed
randomised SVD finds the directions in which they vary most; these span a latent
space that has far fewer dimensions than there are passages. A few random
directions stand for what the SVD leaves out, so that no passage lacks a place.
Windows of every document are projected and compared with the passages by
cosine. Candidates must then share a long common subsequence of words with the
passage and contain its answer, which finds paraphrases and leaves documents on
the same topic alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visbag.functions.names import unused_name
from visbag.llm.bytewise import LOWER, find_words, hash_words, text_blocks
from visbag.session import ship_package

# ASCII punctuation separates words like white space does.
_PLAIN = LOWER.copy()
_PLAIN[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20

BATCH = 2048  # words projected at a time, so that their vectors stay in the cache
STEP = 64  # of these, words whose vectors are added up in a row


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(document, word hash)``, case and punctuation ignored."""
    data = _PLAIN[data]
    doc, start, end = find_words(data, offsets)
    return doc, hash_words(data, start, end)


@dataclass(frozen=True)
class Rules:
    """What counts as a copy of a benchmark passage."""

    longest: int = 64  # words of a passage; longer items are cut into several
    dimensions: int = 128  # of the latent space
    others: int = 64  # random directions for what the latent space leaves out
    cosine: float = 0.5  # of a candidate; its square is the least share of benchmark words
    common: float = 0.6  # share of the passage's words in the common subsequence
    answer: float = 0.5  # share of the last fifth of its words that must occur


@dataclass(frozen=True)
class PassageIndex:
    rules: Rules
    items: np.ndarray  # item of each passage
    passages: list[np.ndarray]  # term of each word, by length
    vocabulary: np.ndarray  # sorted word hashes
    weight: np.ndarray  # per term, and last for all other words
    basis: np.ndarray  # term x dimension: what a word adds to a vector; last for all other words
    latent: np.ndarray  # passage x dimension, unit length

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, float]]:
        """``(document, item position, share in common)`` of the copies found."""
        if not len(self.passages):
            return []
        doc, word = _words(data, offsets)
        if not len(doc):
            return []
        term = lookup(self.vocabulary, word)
        mass = self.weight[term] ** 2
        first = np.searchsorted(doc, np.arange(len(offsets)))
        lengths = np.array([len(p) for p in self.passages])
        total = np.r_[0, np.cumsum(mass)]
        known = np.r_[0, np.cumsum(np.where(term < len(self.vocabulary), mass, 0))]
        groups = []
        for size, start, end in _windows(doc, first, int(lengths.min()), int(lengths.max())):
            some = known[end] - known[start] >= self.rules.cosine**2 * (total[end] - total[start])
            start, end = start[some], end[some]
            # Passages are sorted by length; those much shorter or longer than a window are no match.
            low, high = np.searchsorted(lengths, size * 0.7), np.searchsorted(lengths, size * 1.5, "right")
            groups.append((start, end, low, self.latent[low:high], np.searchsorted(start, np.arange(0, len(doc) + BATCH, BATCH))))
        hits: dict[tuple[int, int], list[tuple[float, int, int]]] = {}
        for at in range(-(-len(doc) // BATCH)):
            inside = [(start[c[at] : c[at + 1]], end[c[at] : c[at + 1]], low, latent) for start, end, low, latent, c in groups]
            last = max(end.max(initial=0) for _, end, *_ in inside)
            if not last:
                continue
            # A window's vector is the difference of two running sums.
            sums = _running_sums(self.basis, term[at * BATCH : last])
            for start, end, low, latent in inside:
                a, b = start - at * BATCH, end - at * BATCH
                cosine = _unit(sums[b % STEP, b // STEP] - sums[a % STEP, a // STEP]) @ latent.T
                for i, p in zip(*np.nonzero(cosine >= self.rules.cosine)):
                    hits.setdefault((int(doc[start[i]]), int(low + p)), []).append((-float(cosine[i, p]), int(start[i]), int(end[i])))
        found: dict[tuple[int, int], float] = {}
        for (d, p), windows in hits.items():
            for _, s, e in sorted(windows):
                margin = len(self.passages[p]) // 2
                share = self._verified(self.passages[p], term[max(s - margin, first[d]) : min(e + margin, first[d + 1])])
                if share:
                    found[d, int(self.items[p])] = max(share, found.get((d, int(self.items[p])), 0))
                    break
        return [(d, i, s) for (d, i), s in sorted(found.items())]

    def _verified(self, passage: np.ndarray, window: np.ndarray) -> float:
        """Share of the passage in the common subsequence, 0 if not a copy."""
        answer = passage[-max(len(passage) // 5, 1) :]
        if (answer[:, None] == window).any(1).mean() < self.rules.answer:
            return 0.0
        longest = np.zeros(len(window) + 1, int)
        for t in passage:
            longest[1:] = np.maximum(longest[1:], np.where(window == t, longest[:-1] + 1, 0))
            longest = np.maximum.accumulate(longest)
        share = longest[-1] / len(passage)
        return float(share) if share >= self.rules.common else 0.0


def _windows(doc: np.ndarray, first: np.ndarray, size: int, largest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, start, end)`` of overlapping windows, for each of several sizes."""
    opens, closes = first[:-1][first[:-1] < first[1:]], first[1:][first[:-1] < first[1:]]
    while True:
        # Windows start anew in each document; the last one ends with it.
        start = np.unique(np.r_[np.arange(0, len(doc), max(size // 4, 1)), opens, np.maximum(closes - size, opens)])
        yield size, start, np.minimum(start + size, first[doc[start] + 1])
        if size >= largest:
            break
        size = min(int(size * 1.4) + 1, largest)


def _running_sums(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of the first n of ``vectors[rows]`` at ``[n % STEP, n // STEP]``; the last
    of ``vectors`` is zero. Runs of ``STEP`` rows are added up side by side, as
    ``np.cumsum`` is slow down columns."""
    runs = np.full((len(rows) // STEP + 1, STEP), len(vectors) - 1)
    runs.reshape(-1)[1 : len(rows) + 1] = rows
    sums = vectors[runs.T].astype(np.float64)
    for i in range(1, STEP):
        sums[i] += sums[i - 1]
    sums[:, 1:] += np.cumsum(sums[-1, :-1], 0)
    return sums


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; those without length stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def lookup(vocabulary: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Position of each word in the sorted vocabulary, its length if absent."""
    at = np.searchsorted(vocabulary, word)
    at[at == len(vocabulary)] = 0
    return np.where(vocabulary[at] == word, at, len(vocabulary)) if len(vocabulary) else np.zeros(len(word), int)


def build_index(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules(), largest: int = 1_000_000) -> PassageIndex:
    """Index the passages of ``benchmark`` (``text``); word weights come from
    all documents.

    The benchmark is shipped to every task, so more than ``largest`` rows are
    refused: split it then. Null and empty items have no passages.
    """
    ship_package(docs.sparkSession)
    items = [r[0] for r in benchmark.select("text").orderBy("item_id", "text").limit(largest + 1).collect()]
    if len(items) > largest:
        raise ValueError(f"the benchmark has more than {largest} rows")
    owner, passages = [], []
    for row, data, offsets in text_blocks(pa.array(items, pa.string())):
        doc, word = _words(data, offsets)
        for d in np.unique(doc):
            mine = word[doc == d]
            for part in np.array_split(mine, -(-len(mine) // rules.longest)):
                owner.append(row + int(d))
                passages.append(part)
    order = sorted(range(len(passages)), key=lambda p: len(passages[p]))
    owner, passages = [owner[p] for p in order], [passages[p] for p in order]
    vocabulary = np.unique(np.concatenate(passages)) if passages else np.zeros(0, np.uint64)
    n_docs, seen = _document_frequencies(docs, vocabulary)
    # Words outside the benchmark count as fairly rare, as most are.
    weight = np.log((n_docs + 1) / (np.r_[seen, n_docs / 100] + 1)) + 0.01
    terms = [lookup(vocabulary, p) for p in passages]
    basis = _latent_basis(docs.sparkSession, terms, weight[:-1], rules) * weight[:, None]
    latent = _unit(np.array([basis[t].sum(0) for t in terms]).reshape(len(terms), basis.shape[1]))
    return PassageIndex(rules, np.array(owner, int), terms, vocabulary, weight, basis.astype(np.float32), latent)


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of documents, and of those with each word, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen = 0, np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                doc, word = _words(data, offsets)
                term = lookup(vocabulary, word)
                use = term < len(vocabulary)
                pairs = np.unique(doc[use] * (len(vocabulary) + 1) + term[use])
                seen += np.bincount(pairs % (len(vocabulary) + 1), minlength=len(seen))
                rows += len(offsets) - 1
        seen[-1] = rows
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], names=["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    seen = np.zeros(len(vocabulary) + 1)
    for term, n in sums:
        seen[term] = n
    return int(seen[-1]), seen[:-1]


def _latent_basis(spark: SparkSession, passages: list[np.ndarray], weight: np.ndarray, rules: Rules) -> np.ndarray:
    """Term x direction, with a last row of zeros for words outside the
    benchmark: the first singular vectors of the TF-IDF matrix, and random
    directions at right angles to them, which count half as much."""
    rng, n = np.random.default_rng(1), len(weight)
    vectors = np.zeros((n, 0))
    if passages:
        rows = pa.table({"terms": pa.array(passages, pa.list_(pa.int64()))})
        matrix = spark.createDataFrame(rows).repartition(min(spark.sparkContext.defaultParallelism, -(-len(passages) // 100)))
        vectors = np.linalg.qr(rng.normal(size=(n, min(rules.dimensions, len(passages), n))))[0]
        for _ in range(2):  # power rounds, which part large singular values from small ones
            vectors = np.linalg.qr(_gram_product(matrix, weight, vectors))[0]
        square, turn = np.linalg.eigh(vectors.T @ _gram_product(matrix, weight, vectors))
        vectors = vectors @ turn[:, square > 1e-9 * square[-1]]
    others = rng.normal(size=(n, rules.others)) / np.sqrt(rules.others)
    others -= vectors @ (vectors.T @ others)
    return np.vstack([np.hstack([vectors, others / 2]), np.zeros((1, vectors.shape[1] + rules.others))])


def _gram_product(matrix: DataFrame, weight: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``A' A vectors`` for the TF-IDF matrix A, whose rows are the passages in
    ``matrix`` scaled to unit length. Each batch adds up the terms it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            size = lists.value_lengths().to_numpy()
            passage, term = np.repeat(np.arange(len(size)), size), lists.flatten().to_numpy()
            own, place = np.unique(term, return_inverse=True)
            rows = np.zeros((len(size), vectors.shape[1]))
            np.add.at(rows, passage, vectors[term] * weight[term, None])
            rows /= np.bincount(passage, weight[term] ** 2, len(size))[:, None]
            sums = np.zeros((len(own), vectors.shape[1]))
            np.add.at(sums, place, rows[passage] * weight[term, None])
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(list(sums))], names=["term", "sums"])

    parts = matrix.mapInArrow(run, "term long, sums array<double>").select("term", array_to_vector("sums").alias("sums"))
    out = np.zeros_like(vectors)
    for term, sums in parts.groupBy("term").agg(Summarizer.sum(F.col("sums"))).collect():
        out[term] = sums.toArray()
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``(doc_id, item_id, common)``: documents that contain a benchmark item,
    word by word or reworded, and the share of its words they have in order.

    Documents without a copy give no row. Null and empty texts hold nothing.
    An empty benchmark or table gives an empty result.
    """
    index = build_index(docs, benchmark, rules)
    names = [r[0] for r in benchmark.select("item_id").orderBy("item_id", "text").collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                found = index.find(data, offsets)
                ids = batch.column(0).take(pa.array([row + d for d, _, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([names[i] for _, i, _ in found], pa.int64()), pa.array([s for *_, s in found], pa.float64())],
                    names=["doc_id", "item_id", "common"],
                )

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(run, "doc_id long, item_id long, common double")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all
    columns are kept, and the rows never leave their task."""
    index = build_index(docs, benchmark, rules)
    packed = docs.select(*docs.columns, F.col("text").alias(unused_name(docs, "_text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for row, data, offsets in text_blocks(batch.column(batch.num_columns - 1)):
                clean[[row + d for d, _, _ in index.find(data, offsets)]] = False
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(clean))

    return packed.mapInArrow(run, T.StructType(docs.schema.fields))
