"""Even shards by histogram sort.

Rows are ordered by a key. The job counts the exact bytes below candidate key
boundaries, narrows the interval around each wanted boundary and counts again,
until every boundary is within tolerance. Only then do the rows move, once.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.functions.names import unused_name
from visbag.sources.stored import saved

STEP = 2  # hex digits that one counting pass resolves: 256 candidate boundaries per interval


def splitters(keys: DataFrame, parts: int, tolerance: float = 0.001) -> list[str]:
    """The ``parts - 1`` boundaries that cut ``keys`` (``key`` hex string,
    ``size`` long) into ranges of equal total size.

    A boundary is off by at most ``tolerance`` of a range, or by one key where
    a single key is larger than that. The driver sees at most ``256 * parts``
    counts a pass, whatever the number of rows.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if parts < 2 or not total:
        return []
    found: dict[int, str] = {}
    # prefix -> (bytes below it, indexes of the boundaries that lie within it)
    active = {"": (0, list(range(1, parts)))}
    while active:
        bins = F.lit(None).cast("string")
        for length in sorted({len(p) for p in active}):
            within = [p for p in active if len(p) == length]
            digits = F.substring("key", 1, length + STEP)
            bins = F.when(F.substring("key", 1, length).isin(within), digits).otherwise(bins) if length else digits
        counted = (
            keys.select(bins.alias("bin"), "size", F.substring("key", 1, 16).alias("hi"), F.substring("key", 17, 16).alias("lo"))
            .where("bin is not null")
            .select("bin", "size", *[F.conv(c, 16, -10).cast("long").alias(c) for c in ("hi", "lo")])
            .groupBy("bin")
            .agg(F.sum("size").alias("size"), *[f(c).alias(f"{n}_{c}") for c in ("hi", "lo") for n, f in (("min", F.min), ("max", F.max))])
            .collect()
        )
        following: dict[str, tuple[int, list[int]]] = {}
        for prefix, (below, wanted) in active.items():
            rows = sorted((r for r in counted if r["bin"].startswith(prefix)), key=lambda r: r["bin"])
            ends, at = [], below
            for r in rows:
                at += r["size"]
                ends.append(at)
            for j in wanted:
                goal = total * j / parts
                i = min(bisect_left(ends, goal), len(rows) - 1)
                r, end = rows[i], ends[i]
                start = end - r["size"]
                single = r["min_hi"] == r["max_hi"] and r["min_lo"] == r["max_lo"]
                if min(goal - start, end - goal) <= tolerance * total / parts or single:
                    found[j] = r["bin"] if goal - start < end - goal else r["bin"] + "g"  # "g": after all keys of the bin
                else:
                    following.setdefault(_common(r), (start, []))[1].append(j)
        active = following
    return [found[j] for j in range(1, parts)]


def _common(r) -> str:
    """The longest prefix that all keys of a counted bin share."""
    word = lambda v: f"{v & 0xFFFFFFFFFFFFFFFF:016x}".upper()
    if r["min_hi"] == r["max_hi"]:
        first, last, head = word(r["min_lo"]), word(r["max_lo"]), word(r["min_hi"])
    else:
        first, last, head = word(r["min_hi"]), word(r["max_hi"]), ""
    n = next((i for i in range(16) if first[i] != last[i]), 16)
    return max(head + first[:n], r["bin"], key=len)


def range_of(key: Column, cuts: list[str]) -> Column:
    """Index of the range that ``key`` falls in: how many cuts are not above it.

    The first two digits give the cuts before and within their cell, so a row
    is compared with a few cuts however many there are.
    """
    if not cuts:
        return F.lit(0)
    cells = [f"{i:02X}" for i in range(256)]
    lowest = [bisect_left(cuts, c) for c in cells]
    within = [[s for s in cuts[a:b] if s] for a, b in zip(lowest, [*lowest[1:], len(cuts)])]
    cell = F.conv(F.substring(key, 1, 2), 16, 10).cast("int")
    base = F.get(F.array(*[F.lit(n) for n in lowest]), cell)
    some = F.get(F.array(*[F.array(*[F.lit(s) for s in w]).cast("array<string>") for w in within]), cell)
    return base + F.size(F.filter(some, lambda s: s <= key))


def shard_rows(
    rows: DataFrame,
    group: Column,
    row_id: Column,
    size: Column,
    n_shards: int = 8,
    tolerance: float = 0.001,
) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``n_shards - 1``, sizes near equal) and
    ``slot`` (gapless from 0 within the shard).

    Rows are ordered by a hash of ``group``, then by ``row_id``: rows of one
    group lie side by side, and a group larger than a shard is cut between its
    rows. A shard is sorted by several tasks, so its rows are never in one.
    Rows equal in both stay together. Existing ``shard`` and ``slot`` columns
    are replaced. An empty table gives an empty table.
    """
    spark = rows.sparkSession
    key = F.concat(
        F.lpad(F.hex(F.xxhash64(group)), 16, "0"), F.lpad(F.hex(F.coalesce(row_id.cast("long"), F.lit(0))), 16, "0")
    )
    keys = saved(rows.select(key.alias("key"), size.cast("long").alias("size")), "shard-keys")
    tasks = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // n_shards))
    parts = tasks * n_shards
    cuts = splitters(keys, parts, tolerance)
    counts = dict(keys.groupBy(range_of(F.col("key"), cuts).alias("part")).count().collect())
    first, at = [], 0
    for p in range(parts):
        at = 0 if p % tasks == 0 else at
        first.append(at)
        at += counts.get(p, 0)
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    by, part, slot = (unused_name(rows, name) for name in ("_key", "_part", "_slot"))
    moved = (
        rows.withColumn(by, key)
        .withColumn(part, range_of(F.col(by), cuts))
        .repartitionById(parts, F.col(part).cast("int"))
        .sortWithinPartitions(by)
    )
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return moved.withColumn(slot, within).select(
        *keep,
        F.floor(F.col(part) / tasks).cast("int").alias("shard"),
        (F.get(F.array(*[F.lit(n).cast("long") for n in first]), F.col(part)) + F.col(slot)).alias("slot"),
    )


def shard_documents(docs: DataFrame, n_shards: int = 8) -> DataFrame:
    """``documents`` in shards of near equal UTF-8 bytes; a row counts one byte
    more than its text, so empty and null texts are spread too."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return shard_rows(docs, F.coalesce("text", F.lit("")), F.col("doc_id"), size, n_shards)
