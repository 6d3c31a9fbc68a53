"""Removal of long byte strings that occur more than once in a collection.

Every window of ``width`` bytes picks an anchor: the position in it where a
short byte string has the smallest hash. Equal windows pick the same anchor, so
a text falls into runs of windows with one anchor each. Runs are compared as a
whole first. Only where an anchor stands in different runs are their windows
compared one by one, so rows grow with the text's length over some 75 bytes,
not with its windows, and the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visbag.llm.bytewise import BASE, BASE_INVERSE, mix, powers, text_blocks
from visbag.operators.joins import broadcast_if_small
from visbag.session import ship_package
from visbag.sources.stored import saved, saved_for_now

PLACE = np.uint64((1 << 28) - 1)  # low bits that hold a position
PIECE = 1 << 24  # bytes of a long text that are searched for anchors at once


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray, salt: int) -> np.ndarray:
    """Hash of the bytes from each start to its end, wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(BASE_INVERSE, len(sums))[start], salt)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """``(document, first window, last window, anchor hash, run hash)``."""
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(data) < width:
        return none
    gram = max(width // 4, 1)
    sums = _prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    value = (sums[gram:] - sums[:-gram]) * powers(BASE_INVERSE, len(at))
    least = (mix(value) & ~PLACE) | at.astype(np.uint64)
    span, reach = width - gram + 1, 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if span > reach:
        least = np.minimum(least[: reach - span], least[span - reach :])
    doc = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - width + 1, 0))
    sizes = np.maximum(np.diff(offsets) - width + 1, 0)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[doc]
    if not len(start):
        return none
    anchor = (least[start] & PLACE).astype(np.int64)
    opens = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])
    first, last = start[opens], start[np.r_[opens[1:], len(start)] - 1]
    anchor, doc = anchor[opens], doc[opens]
    run = mix(_hashes(sums, first, last + width, 3) + (anchor - first).astype(np.uint64), 4)
    run = mix(run + (last - first).astype(np.uint64), 5)
    return doc, first - offsets[doc], last - offsets[doc], _hashes(sums, anchor, anchor + gram, 2).view(np.int64), run.view(np.int64)


def _pieces(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts as they are, or a long one in pieces that share no window. A run cut
    in two still counts: its windows are compared with those of whole runs."""
    if len(data) <= PIECE:
        yield 0, data, offsets
        return
    for start in range(0, len(data) - width + 1, PIECE - width + 1):
        piece = data[start : start + PIECE]
        yield start, piece, np.array([0, len(piece)])


def _find_runs(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                for start, piece, ends in _pieces(data, offsets, width):
                    doc, first, last, anchor, run_ = anchored_runs(piece, ends, width)
                    columns = [batch.column(0).take(pa.array(doc + row)), *[pa.array(x, pa.int64()) for x in (first + start, last - first, anchor, run_)]]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "first", "more", "anchor", "run"])

    return run


def _expand_windows(width: int):
    """text and some of its runs to one row per window of those runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, runs in zip(batch.column(0), batch.column(1).to_pylist()):
                sums = _prefix_sums(np.frombuffer(text.as_py().encode(), np.uint8))
                more = np.array([r["more"] + 1 for r in runs])
                which = np.repeat(np.arange(len(runs)), more)
                step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
                start = np.array([r["first"] for r in runs])[which] + step
                window = _hashes(sums, start, start + width, 6).view(np.int64)
                name, n = (np.array([r[c] for r in runs])[which] for c in ("run", "n"))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (name, step, window, n)], names=["run", "step", "window", "n"])

    return run


def _cut(width: int):
    """Texts and the ranges of repeated windows to what is left of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, [r["a"] for r in ranges or ()], 1)
                np.add.at(edge, [r["b"] + width for r in ranges or ()], -1)
                gone = np.cumsum(edge)[:-1] > 0
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = data[~gone].tobytes()
                rows.append((doc_id, len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return run


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_bytes``,
    ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the UTF-8 bytes
    that no repeated string of ``width`` bytes covers.

    A string counts as repeated if it starts at another place too, in the same
    document or another, overlaps included; repeated rows count as documents.
    Null is empty. Texts shorter than ``width`` stay whole.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    named = docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    runs = named.select("key", "text").mapInArrow(_find_runs(width), "key long, first long, more long, anchor long, run long")
    with saved_for_now(runs, "runs") as found:
        # Anchors that stand in different runs, and one place of each such run.
        mixed = found.groupBy("anchor").agg(F.min("run").alias("a"), F.max("run").alias("b")).where("a <> b").select("anchor")
        kinds = found.join(mixed, "anchor", "left_semi").groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "more")).alias("at"))
        some = saved(kinds.groupBy("at.key").agg(F.collect_list(F.struct("run", "n", "at.first", "at.more")).alias("runs")), "runs")
        alike = found.groupBy("run").agg(F.count("*").alias("n"), F.first("more").alias("b")).where("n > 1")
        alike = saved(alike.select("run", F.lit(0).cast("long").alias("a"), "b"), "alike")
    held = named.join(broadcast_if_small(some.select("key")), "key", "left_semi").dropDuplicates(["key"])
    expanded = held.join(some, "key").select("text", "runs").mapInArrow(_expand_windows(width), "run long, step long, window long, n long")
    with saved_for_now(expanded, "windows") as windows:
        again = saved(windows.groupBy("window").agg(F.sum("n").alias("all")).where("all > 1").select("window"), "again")
        # Repeated windows of a run that is itself unique, as ranges of steps.
        steps = windows.where("n = 1").join(again, "window").groupBy("run").agg(F.array_sort(F.collect_list("step")).alias("s"))
        opens = F.filter("s", lambda x, i: (i == 0) | (F.get("s", i - 1) != x - 1))
        closes = F.filter("s", lambda x, i: (i == F.size("s") - 1) | (F.get("s", i + 1) != x + 1))
        partly = steps.select("run", F.explode(F.arrays_zip(opens.alias("a"), closes.alias("b"))).alias("r")).select("run", "r.a", "r.b")
        partly = saved(partly, "partly")
    # All runs are found anew here: that takes less than keeping them on disk.
    place = F.struct((F.col("first") + F.col("a")).alias("a"), (F.col("first") + F.col("b")).alias("b")).alias("r")
    ranges = runs.select("key", "first", "run").join(alike.union(partly), "run").groupBy("key").agg(F.collect_set(place).alias("ranges"))
    ranges = saved(ranges, "ranges")
    keys = broadcast_if_small(ranges.select("key"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = named.join(keys, "key", "left_semi").join(ranges, "key").select("doc_id", "text", "ranges")
    whole = named.join(keys, "key", "left_anti").select("doc_id", "text", F.lit(None).cast("array<struct<a:long,b:long>>").alias("ranges"))
    return cut.union(whole).mapInArrow(_cut(width), schema)
