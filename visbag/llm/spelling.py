"""Group the spelling variants of a corpus's words.

Two words are near if one insertion, deletion or replacement turns one into the
other. A rare word near a much more frequent one is taken for its variant.

The words of a block are bits. For every position and letter a bit set names
the words with that letter there. Reading a word letter by letter, four sets
follow at once which words agree so far, and which agree after one replaced,
one extra or one missing letter; the latter two look one position further or
back. Each step handles 64 words with one machine operation.

Blocks come from cutting words into segments: where one edit is all, the other
segments are equal, so near words meet in the group that leaves out the segment
with the edit. Each pair counts only where its first difference lies, hence
once, and the letters left out bound a group's size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.session import ship_package
from visbag.sources.stored import saved

RUN = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(range(256)).lower()  # A to Z only; bytes of other letters stay
HELD_WORDS = 500_000
SEGMENTS = 3
BLOCK_WORDS = 1024  # small groups are read together until a block has this many
BLOCK_LETTERS = 1 << 20  # or this many letters
CELLS = 1 << 17  # machine words of one bit matrix
ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A to Z lower-cased, of every
    whole ``text``. Null texts have none."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update(RUN.findall((text.as_py() or "").encode().translate(LOWER).decode()))
                if len(counts) > HELD_WORDS:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _groups(words: DataFrame) -> DataFrame:
    """Each word once for every group in which a near word may stand.

    A group holds words of ``size`` and ``size - 1`` letters that agree but for
    the letters from ``low`` to ``high``.
    """
    length = F.length("word")
    size = F.explode(F.array(length, length + 1)).alias("size")
    rows = words.select("word", "n", size).select("*", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("segment"))

    def edge(k: Column) -> Column:
        return F.floor(F.col("size") * k / SEGMENTS).cast("int")

    rows = rows.withColumn("low", edge(F.col("segment"))).withColumn("high", edge(F.col("segment") + 1))
    tail = F.col("size") - F.col("high")
    ends = F.concat(F.expr("left(word, low)"), F.lit(" "), F.when(tail > 0, F.expr("right(word, size - high)")).otherwise(""))
    return rows.select(F.concat_ws(" ", "size", "segment", ends).alias("key"), "word", "n", "size", "low", "high")


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    room = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, room)]).view(np.uint64)


def near_in_block(group: np.ndarray, words: list[str], size: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For runs of a block's words, which others of their group are near:
    ``(first row, booleans by row and word)``."""
    width = int(size.max()) + 2
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), width)
    # index[position, letter]: the block's words with that letter there. A word
    # goes on with an empty letter after its end.
    index = np.stack([_bits(codes[:, p] == np.arange(len(letters))[:, None]) for p in range(width)])
    is_long = np.char.str_len(np.array(words)) == size
    long_words = _bits(is_long[None])[0]
    step = max(1, CELLS // index.shape[2])
    for first in range(0, len(words), step):
        rows = slice(first, first + step)
        letter = codes[rows]
        agree = _bits(group[rows, None] == group)
        replaced, extra, missing = np.zeros((3, *agree.shape), np.uint64)
        for p in range(width - 1):
            here = index[p, letter[:, p]]
            differ = agree & ~here
            differ[(p < low[rows]) | (p >= high[rows])] = 0
            replaced = replaced & here | differ
            extra = (extra | differ) & index[p + 1, letter[:, p]]
            missing = missing & index[max(p - 1, 0), letter[:, p]] | differ
            agree &= here
        # Two words of ``size - 1`` letters meet in groups of that size.
        near = (replaced | extra | missing) & np.where(is_long[rows, None], ALL, long_words)
        yield first, np.unpackbits(near.view(np.uint8), axis=1, count=len(words), bitorder="little").view(bool)


def _opens(rows: pa.Table) -> np.ndarray:
    """Whether a group begins at each of the sorted rows."""
    keys = rows["key"].combine_chunks()
    return np.r_[True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows cut into blocks of whole groups."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        size, start = held["size"].to_numpy(), 0
        for at in np.flatnonzero(_opens(held))[1:]:
            if at - start >= BLOCK_WORDS or (at - start) * size[at - 1] >= BLOCK_LETTERS:
                yield held.slice(start, at - start)
                start = at
        held = held.slice(start)
    if held:
        yield held


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by group to each word's near words there: their number and
    the most frequent one, the first in code-point order of equals."""
    for rows in _whole_groups(batches):
        rows = rows.append_column("group", pa.array(np.cumsum(_opens(rows))))
        # Bits in order of preference: the first near one is the form.
        rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        for first, near in near_in_block(rows["group"].to_numpy(), words, *(rows[c].to_numpy() for c in ("size", "low", "high"))):
            found = np.flatnonzero(near.any(axis=1))
            form = near[found].argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([words[first + i] for i in found], pa.string()),
                    pa.array(near[found].sum(axis=1), pa.int64()),
                    pa.array(n[form], pa.int64()),
                    pa.array([words[i] for i in form], pa.string()),
                ],
                names=["word", "n_near", "form_n", "form"],
            )


def _follow(links: DataFrame, hops: float) -> DataFrame:
    """``word`` and ``root``, the last word that the links lead to."""
    roots = links
    for _ in range(ceil(log2(max(hops, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def group_variants(counts: DataFrame, least_letters: int = 6, least_n: int = 5, factor: int = 5) -> DataFrame:
    """One row per word of ``counts`` (``word``, ``n``, each word once) with
    ``least_letters`` letters and ``least_n`` occurrences.

    ``n_near`` counts its near words. ``form`` is the most frequent of them, the
    first in code-point order of equals, if it has ``factor`` times (2 at least)
    the occurrences, and ``form_n`` its number; else both are null. ``root`` is
    where the forms of forms end, the word itself if it has none. Null words
    are left out.
    """
    ship_package(counts.sparkSession)
    words = saved(counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_n)).select("word", "n"), "words")
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = _groups(words).repartition(tasks, "key").sortWithinPartitions("size", "key")
    found = placed.mapInArrow(_search, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    clear = -F.col("best.less") >= factor * F.col("n")
    rows = saved(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(clear, F.col("best.form")).alias("form"),
            F.when(clear, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each form has ``factor`` times the occurrences, so chains are short.
    most = rows.agg(F.max("form_n")).first()[0] or 1
    links = rows.where("form is not null").select("word", F.col("form").alias("root"))
    roots = _follow(links, log(most, factor))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
