"""Near-duplicate documents by a parity-sketch join on word shingles.

Every shingle flips one bit of a document's sketch, so two sketches differ in
at most as many bits as their shingle sets do. Sets of known sizes that are
similar enough differ in at most D shingles: with more than D blocks in the
sketch, one block is equal in both. Documents are joined on equal blocks, D + 1
of each, and the pairs are verified, first on compact whole sketches and then on
their shingle sets, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.llm.bytewise import mix, shingle_sets, text_blocks
from visbag.operators.components import connected_components
from visbag.operators.joins import broadcast_if_small
from visbag.session import ship_package
from visbag.sources.stored import saved

# Blocks of a sketch for each shingle of the largest set in its band, in the
# order of trying.
TIERS = [1, 4, 16, 64]
# Blocks are frequent by this many of about SAMPLE documents.
SAMPLE, FREQUENT = 20_000, 3
# Up to this many documents that share a block are compared in pairs at once. In
# a larger group all are first compared with one of them, which links most near
# copies, and only those left outside are compared with the others.
FEW = 16
TILE = 512
# A parity sketch of 256 bits for every set, small enough to travel with each
# shared block. It rules out most pairs of sets of up to some 500 shingles.
SHORT = ["s0", "s1", "s2", "s3"]


@dataclass(frozen=True)
class Likeness:
    """Sets are linked when ``den * |A and B| >= num * |A or B|``."""

    words: int = 5
    num: int = 80
    den: int = 100

    def band_edges(self, largest: int) -> np.ndarray:
        """Sizes where bands begin; linked sets lie in one band or in neighbours."""
        edges = [1]
        while edges[-1] <= largest:
            edges.append(max(edges[-1] + 1, edges[-1] * self.den // self.num + 1))
        return np.array(edges)

    def most_different(self, n: np.ndarray, partner: np.ndarray) -> np.ndarray:
        """Most shingles in which linked sets of these sizes differ."""
        return (self.den - self.num) * (n + partner) // (self.den + self.num)


def sketch_blocks(
    doc: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, like: Likeness, common: tuple[np.ndarray, np.ndarray] | None
) -> tuple[np.ndarray, np.ndarray]:
    """``(document, key)`` of the sketch blocks by which shingle sets meet.

    A sketch has about as many blocks as its set has shingles. A block is named
    by the XOR of its shingles, so it is equal in two sets unless they differ in
    one of its shingles. Linked sets differ in at most D shingles and so in at
    most D blocks. With all blocks in one order, the first that two such sets
    share is then among the first D + 1 of either, and only those are returned.
    The order begins with blocks that few documents have: ``common`` holds the
    keys (sorted) and ranks of the others. If it is None, all blocks of the
    first sketch are returned, for counting them.

    Sketches are made for bands of sizes. A set is sketched for its own band
    and, near the lower edge, for the one below, where it is the larger partner.
    Empty blocks are left out, so a sketch serves a set with more than D others.
    A set that it does not serve gets the next one of ``TIERS`` too, as does any
    partner that it could only meet there.
    """
    step = max(4, like.den // like.num + 1)
    edges = step ** np.arange(2 + int(np.log(max(sizes.max(initial=1), 1)) / np.log(step)) + 1)
    band = np.searchsorted(edges, sizes, "right") - 1
    found_doc, found_key = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for lower in (0, 1):
        scheme = np.clip(band - lower, 0, None)
        top = edges[scheme + 1]  # sets of this scheme's own band are smaller
        partner = np.minimum(sizes, top - 1) if lower else sizes * like.den // like.num
        differ = like.most_different(sizes, partner)
        open_ = (differ > 0) & (band >= lower) & (like.den * partner >= like.num * sizes)
        for tier, times in enumerate(TIERS):
            use = open_[doc]
            if not use.any():
                break
            d, h = doc[use], mix(shingle[use].astype(np.uint64), 10 + tier)
            blocks = np.where(open_, np.maximum(top, 16) * times, 0)
            first = np.cumsum(blocks) - blocks
            at = first[d] + ((h >> np.uint64(20)) % blocks[d].astype(np.uint64)).astype(np.int64)
            order = np.argsort(at)
            at = at[order]
            opens = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            value, owner = np.bitwise_xor.reduceat(h[order], opens), d[order][opens]
            key = mix(value ^ mix((at[opens] - first[owner]).astype(np.uint64) + (scheme[owner].astype(np.uint64) << np.uint64(40)), tier))
            if common is not None:
                order = np.argsort((owner.astype(np.uint64) << np.uint64(54)) | (_ranks(key, *common) << np.uint64(48)) | (key >> np.uint64(16)))
                owner, key = owner[order], key[order]
            counts = np.bincount(owner, minlength=len(sizes))
            if common is None:
                found_doc.append(owner)
                found_key.append(key)
                break
            place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
            early = place <= differ[owner]
            found_doc.append(owner[early])
            found_key.append(key[early])
            open_ = open_ & (counts <= differ)
        if common is not None:
            late = np.flatnonzero(open_)  # none of the sketches served: these meet by their band
            found_doc.append(late)
            found_key.append(mix(scheme[late].astype(np.uint64), 99))
    return np.concatenate(found_doc), np.concatenate(found_key).view(np.int64)


def _ranks(key: np.ndarray, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The rank of each key, 0 for those that are not ``common`` (sorted)."""
    if not len(common):
        return np.zeros(len(key), np.uint64)
    at = np.minimum(np.searchsorted(common, key), len(common) - 1)
    return np.where(common[at] == key, rank[at], 0).astype(np.uint64)


def whole_sketches(doc: np.ndarray, shingle: np.ndarray, sizes: np.ndarray, scheme: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words per document, words)``: one parity bit sketch per set, two bits
    to a shingle of the largest set that its scheme compares."""
    words = np.where((sizes > 0) & (scheme >= 0), (2 * edges[np.clip(scheme, 0, None) + 1] + 63) // 64, 0)
    use = words[doc] > 0
    first = np.cumsum(words) - words
    bit = mix(shingle[use].astype(np.uint64), 55) % (words[doc[use]].astype(np.uint64) * np.uint64(64))
    odd = np.bincount(first[doc[use]] * 64 + bit.astype(np.int64), minlength=int(words.sum()) * 64) & 1
    return words, np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def short_sketches(doc: np.ndarray, shingle: np.ndarray, n: int) -> np.ndarray:
    """The 64-bit words of ``SHORT`` (columns) for each of ``n`` sets."""
    width = 64 * len(SHORT)
    bit = mix(shingle.astype(np.uint64), 56) % np.uint64(width)
    odd = np.bincount(doc * width + bit.astype(np.int64), minlength=n * width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).reshape(n, len(SHORT))


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int64()))


def _marks(doc: np.ndarray, shingle: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name of each shingle set, 0 for the empty one."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingle.astype(np.uint64), 1), dtype=np.uint64)]
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64), 2), np.uint64(0)).view(np.int64)


Batches = Iterator[pa.RecordBatch]


def _describe(like: Likeness) -> Callable[[Batches], Batches]:
    """id and text to one row per document: set size, name and sketches."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                doc, shingle = shingle_sets(data, offsets, like.words)
                sizes = np.bincount(doc, minlength=n)
                edges = like.band_edges(int(sizes.max(initial=1)))
                band = np.searchsorted(edges, sizes, "right") - 1
                sketches = [_lists(*whole_sketches(doc, shingle, sizes, band - lower, edges)) for lower in (0, 1)]
                columns = [pa.array(sizes, pa.int64()), pa.array(_marks(doc, shingle, sizes)), pa.array(band, pa.int64()), *sketches]
                columns += [pa.array(word) for word in short_sketches(doc, shingle, n).T]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), *columns], names=["id", "n_shingles", "mark", "band", "own", "lower", *SHORT]
                )

    return run


Common = tuple[np.ndarray, np.ndarray]


def _common_blocks(docs: DataFrame, rows: int, like: Likeness) -> Common:
    """Keys of blocks that many documents have, sorted, and how many (as a power
    of two), from a sample of about ``SAMPLE`` documents, so the list stays
    within some MB. Which ones it has decides only how fast the join is, not
    what it finds."""
    some = docs.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 20)) < SAMPLE * (1 << 20) // max(rows, SAMPLE))
    blocks = some.select("text").mapInArrow(_emit_blocks(like, None), "key long, mark long")
    counts = blocks.groupBy("key").count().where(F.col("count") >= FREQUENT).select("key", F.log2("count").cast("long").alias("rank")).toArrow()
    key, rank = (counts[c].to_numpy() for c in ("key", "rank"))
    order = np.argsort(key.view(np.uint64))
    return key.view(np.uint64)[order], rank[order].astype(np.uint8)


def _emit_blocks(like: Likeness, common: Common | None) -> Callable[[Batches], Batches]:
    """text to one row per sketch block: its key and the name of the set."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                doc, shingle = shingle_sets(data, offsets, like.words)
                sizes = np.bincount(doc, minlength=len(offsets) - 1)
                owner, key = sketch_blocks(doc, shingle, sizes, like, common)
                mark = _marks(doc, shingle, sizes)[owner]
                yield pa.RecordBatch.from_arrays([pa.array(key, pa.int64()), pa.array(mark, pa.int64())], names=["key", "mark"])

    return run


def _emit_sets(words: int) -> Callable[[Batches], Batches]:
    """mark and text to mark and shingle set."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                doc, shingle = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), _lists(np.bincount(doc, minlength=n), shingle)], names=["mark", "shingles"]
                )

    return run


def _near(a: str, b: str, like: Likeness) -> Column:
    """Whether the sizes and short sketches of two structs allow a link."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SHORT)
    alike = (like.den + like.num) * differ <= (like.den - like.num) * (n_a + n_b)
    return alike & (like.den * F.least(n_a, n_b) >= like.num * F.greatest(n_a, n_b))


def _possible(pairs: DataFrame, known: DataFrame, like: Likeness) -> DataFrame:
    """Pairs that their sizes and whole sketches do not rule out: sketches
    differ in at most as many bits as the sets do in shingles."""
    sides = [known.select(*[F.col(c).alias(f"{c}_{s}") for c in ("mark", "n_shingles", "band", "own", "lower")]) for s in "ab"]
    n_a, n_b = F.col("n_shingles_a"), F.col("n_shingles_b")
    sketch = lambda s, other: F.when(F.col(f"band_{s}") > F.col(f"band_{other}"), F.col(f"lower_{s}")).otherwise(F.col(f"own_{s}"))
    differ = F.aggregate(F.zip_with(sketch("a", "b"), sketch("b", "a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, n: t + n)
    return (
        pairs.join(sides[0], F.col("a") == F.col("mark_a"))
        .join(sides[1], F.col("b") == F.col("mark_b"))
        .where(like.den * F.least(n_a, n_b) >= like.num * F.greatest(n_a, n_b))
        .where((like.den + like.num) * differ <= (like.den - like.num) * (n_a + n_b))
        .select("a", "b")
    )


def _links(pairs: DataFrame, docs: DataFrame, known: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough. Sets are made
    anew from the texts, and only for the documents in ``pairs``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct()
    wanted = saved(known.join(needed, "mark", "left_semi").select("mark", F.col("rep").alias("id")), "wanted")
    texts = docs.join(broadcast_if_small(wanted), "id").select("mark", "text")
    sets = saved(texts.mapInArrow(_emit_sets(like.words), "mark long, shingles array<long>").dropDuplicates(["mark"]), "shingles")
    a = sets.select(F.col("mark").alias("a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("mark").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    linked = like.den * both >= like.num * (F.size("sa") + F.size("sb") - both)
    return saved(pairs.join(a, "a").join(b, "b").where(linked).select("a", "b"), "links")


def _components(docs: DataFrame, known: DataFrame, like: Likeness) -> DataFrame:
    """``(node, component)`` of the distinct sets that have links."""
    common = _common_blocks(docs, known.count(), like)
    rows = docs.where("id is not null").select("text").mapInArrow(_emit_blocks(like, common), "key long, mark long")
    # Filtered first, so that both uses below have the same exchange and share it.
    rows = rows.where("key is not null and mark is not null").repartition("key").distinct()
    # Near copies share most of their blocks; one block stands for all that
    # exactly the same documents share.
    same = rows.groupBy("key").agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("mark", F.lit(s))).alias(f"x{s}") for s in (1, 2)])
    one = same.where("n > 1").groupBy("n", "x1", "x2").agg(F.min("key").alias("key")).select("key")
    member = F.struct("n_shingles", "mark", *SHORT)
    members = saved(rows.join(one, "key").join(known.select("mark", "n_shingles", *SHORT), "mark"), "members")
    parts = members.groupBy("key").agg(F.count("*").alias("n"), F.max(member).alias("pivot"))
    groups = saved(parts.select("key", (F.col("n") <= FEW).alias("few"), "pivot"), "groups")
    grouped = members.join(groups, "key").select("key", member.alias("a"), "few", "pivot")
    small = grouped.where("few").select("key", "a")
    pairs = small.join(small.withColumnRenamed("a", "b"), "key").where("a.mark < b.mark").where(_near("a", "b", like))
    star = grouped.where("not few and a.mark <> pivot.mark").where(_near("a", "pivot", like))
    star = star.select(F.least("a.mark", "pivot.mark").alias("a"), F.greatest("a.mark", "pivot.mark").alias("b"))
    pairs = pairs.select(F.col("a.mark").alias("a"), F.col("b.mark").alias("b")).union(star).distinct()
    pairs = saved(_possible(pairs, known, like), "pairs")
    large = saved(grouped.where("not few").select("key", "a.mark"), "members")
    links = _links(pairs, docs, known, like)
    components = connected_components(links)
    if large.isEmpty():
        return components
    # The closest pairs first: they join most of a large group, so that few
    # members are left to be compared in all pairs.
    for closest in (True, False):
        rest = saved(_compare_tiles(large, components, known, like, closest), "pairs")
        if rest.isEmpty():
            break
        links = links.union(_links(rest, docs, known, like))
        components = connected_components(links)
    return components


def _spanning(pairs: np.ndarray, names: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Of ``pairs``, the closest ones that join the components in ``names`` as
    far as all of them do."""
    parent: dict[int, int] = {}
    kept = []
    order = np.argsort(differ, kind="stable")
    for i, (x, y) in zip(order.tolist(), names[order].tolist()):
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        while (up := parent.get(y, y)) != y:
            parent[y] = y = parent.get(up, up)
        if x != y:
            parent[x] = y
            kept.append(i)
    return pairs[kept]


def _compare_tiles(large: DataFrame, components: DataFrame, known: DataFrame, like: Likeness, closest: bool) -> DataFrame:
    """Possible pairs ``(a, b)`` between the components of each large group.

    Those outside a group's largest component are held against all its members
    by their whole sketches. A group is cut into tiles of about ``TILE``
    members, one task call sees two tiles at most, and only the pairs that the
    sketches do not rule out leave it; with ``closest``, only as many as it takes
    to join the components.
    """
    named = large.join(components, F.col("mark") == F.col("node"), "left").select("key", "mark", F.coalesce("component", "mark").alias("c"))
    named = saved(named, "members")
    parts = named.groupBy("key", "c").agg(F.count("*").alias("n"))
    groups = parts.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "c"))["c"].alias("top"), F.count("*").alias("parts"))
    groups = groups.where("parts > 1").select("key", "top", F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    rows = named.join(groups, "key").join(known, "mark").withColumn("tile", F.pmod(F.xxhash64("mark"), F.col("tiles")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    columns = ["mark", "c", "n_shingles", "band", "own", "lower"]
    asks = rows.where("c <> top").select("key", F.col("tile").alias("i"), every.alias("j"), F.lit(True).alias("asks"), *columns)
    told = rows.select("key", every.alias("i"), F.col("tile").alias("j"), F.lit(False).alias("asks"), *columns)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found, names, apart = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)]
        left, right = group[group["asks"]], group[~group["asks"]]
        for band, some in left.groupby("band"):
            for other, name, against in ((band - 1, "lower", "own"), (band, "own", "own"), (band + 1, "own", "lower")):
                near = right[right["band"] == other]
                if not len(near):
                    continue
                # Unsigned, as the bits of a negative number would be those of its absolute value.
                a, b = (np.stack(x.to_list()).view(np.uint64) for x in (some[name], near[against]))
                n_b, c_b, m_b = (near[c].to_numpy() for c in ("n_shingles", "c", "mark"))
                for sketch, n, c, mark in zip(a, some["n_shingles"], some["c"], some["mark"]):
                    differ = np.bitwise_count(b ^ sketch).sum(1, dtype=np.int64)
                    ok = (c_b != c) & ((like.den + like.num) * differ <= (like.den - like.num) * (n + n_b))
                    ok &= like.den * np.minimum(n, n_b) >= like.num * np.maximum(n, n_b)
                    found.append(np.stack([np.minimum(m_b[ok], mark), np.maximum(m_b[ok], mark)], 1))
                    names.append(np.stack([c_b[ok], np.full(ok.sum(), c)], 1))
                    apart.append(differ[ok])
        pairs = np.concatenate(found)
        if closest:
            pairs = _spanning(pairs, np.concatenate(names), np.concatenate(apart))
        return pd.DataFrame(np.unique(pairs, axis=0), columns=["a", "b"])

    return asks.union(told).groupBy("key", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_copies(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (distinct) and
    ``component_id``, the smallest id that links lead to.

    Documents without words (null, empty, blank) have no shingles and are
    linked with nothing. Equal sets are compared once. Ids are integers and
    name one text each; a row with a null id is linked with nothing and has a
    null component. An empty table gives an empty table.
    """
    ship_package(docs.sparkSession)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, mark long, band long, own array<long>, lower array<long>, " + ", ".join(f"{s} long" for s in SHORT)
    described = saved(named.mapInArrow(_describe(like), schema), "sketches")
    linkable = described.where("n_shingles > 0 and id is not null")
    reps = linkable.groupBy("mark").agg(F.min("id").alias("rep"))
    known = linkable.join(reps.withColumnRenamed("mark", "m"), (F.col("mark") == F.col("m")) & (F.col("id") == F.col("rep"))).drop("m", "id")
    known = saved(known.dropDuplicates(["mark"]), "sets")
    found = _components(named, known, like)
    sets = known.select("mark", "rep").join(found, F.col("mark") == F.col("node"), "left").select("mark", "rep", F.coalesce("component", "mark").alias("c"))
    least = sets.groupBy("c").agg(F.min("rep").alias("component_id"))
    named_sets = saved(sets.join(least, "c").select("mark", "component_id"), "components")
    return described.join(named_sets, "mark", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )
