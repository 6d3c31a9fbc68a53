"""Mixing sources to target weights by entropy balancing.

The mix is the one closest to the corpus (in relative entropy over words) that
meets the word targets. Its dual is convex with one multiplier per target, and
each Newton step needs only sums over the corpus. A document's rate is then
``exp`` of its multipliers, and rates become whole copies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.operators.joins import broadcast_if_small
from visbag.operators.ranking import rank_in_groups
from visbag.sources.stored import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sizes: list[float], weights: list[float], total: float, cap: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``cap`` times its size; what a
    capped one leaves goes to the others by weight."""
    full: set[int] = set()
    while True:
        open_ = [i for i in range(len(sizes)) if i not in full]
        left = total - sum(cap * sizes[i] for i in full)
        unit = left / sum(weights[i] for i in open_) if open_ else 0.0
        over = {i for i in open_ if unit * weights[i] > cap * sizes[i]}
        if not over:
            return [cap * sizes[i] if i in full else unit * weights[i] for i in range(len(sizes))]
        full |= over


def balance(cells: DataFrame, targets: dict[str, dict], tolerance: float = 1e-9, max_steps: int = 60) -> dict[str, dict]:
    """Multipliers, per column and value, under which the tilted word sums of
    ``cells`` (the columns of ``targets`` and ``words``) meet the targets.

    ``targets`` maps a column to wanted words per value; several columns may be
    balanced at once (sources and languages, say) if their totals agree. Values
    without words are left at 0. The driver holds one number per pair of values.
    """
    names = [(c, v) for c, wanted in targets.items() for v in wanted]
    at = {name: i for i, name in enumerate(names)}
    goal = np.array([targets[c][v] for c, v in names], float)
    columns = list(targets)
    sums = saved(cells.groupBy(*columns).agg(F.sum("words").cast("double").alias("words")).where("words > 0"), "margins")
    tilt = np.zeros(len(names))
    for _ in range(max_steps):
        rate = F.exp(sum((lookup(F.col(c), {v: tilt[at[c, v]] for v in targets[c]}) for c in columns), F.lit(0.0)))
        now, slope = np.zeros(len(names)), np.zeros((len(names), len(names)))
        for i, a in enumerate(columns):
            for b in columns[i:]:
                pairs = sums.groupBy(F.col(a).alias("a"), F.col(b).alias("b")).agg(F.sum(F.col("words") * rate).alias("s"))
                for r in pairs.collect():
                    j, k = at[a, r["a"]], at[b, r["b"]]
                    slope[j, k] += r["s"]
                    if a == b:
                        now[j] += r["s"]
                    else:
                        slope[k, j] += r["s"]
        gap = np.where(now > 0, goal - now, 0)
        if np.abs(gap).max(initial=0) <= tolerance * max(goal.sum(), 1):
            break
        tilt += np.clip(np.linalg.lstsq(slope, gap, rcond=None)[0], -2, 2)
    return {c: {v: float(tilt[at[c, v]]) for v in targets[c]} for c in columns}


def lookup(value: Column, table: dict) -> Column:
    """``table[value]`` as an expression; null is a value like any other."""
    known = {k: v for k, v in table.items() if k is not None}
    found = F.lit(0.0)
    if known:
        found = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in known.items() for x in kv]), value), found)
    return F.when(value.isNull(), F.lit(float(table.get(None, 0.0)))).otherwise(found)


@dataclass
class Mix:
    """``plan`` has, per source and size, the copies that each document gets
    (``base``) and the id hash up to which documents get one more (``cut``)."""

    plan: DataFrame
    targets: dict
    sizes: dict


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: int = 2) -> Mix:
    """Copies per document so that each source meets its target.

    ``rows`` has ``source``, ``size`` (words) and ``id_hash``. Sources in code
    point order (null last) weigh ``weights``, repeating, and share ``share``
    times all words; none gets more than ``cap`` times its size. The driver
    sees one row per source, as a mix is configured per source.

    Copies are settled per source from the longest documents to the shortest,
    each size making up for the rounding of the longer ones, so a source misses
    its target by about half of its shortest document.
    """
    cells = saved(rows.groupBy("source", "size").agg(F.count("*").alias("n")).withColumn("words", F.col("size") * F.col("n")), "sizes")
    known = sorted(cells.groupBy("source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    names, sizes = [r[0] for r in known], [float(r[1]) for r in known]
    wanted = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), cap)
    targets = dict(zip(names, wanted))
    tilt = balance(cells, {"source": targets})["source"]

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ascending=False)
        carry, copies = 0.0, []
        for size, n, rate in zip(group["size"], group["n"], group["rate"]):
            want = n * rate + (carry / size if size else 0.0)
            take = int(min(max(math.floor(want + 0.5), 0), cap * n))
            carry = (want - take) * size if size else carry
            copies.append(take)
        return group.assign(copies=copies)[["source", "size", "n", "copies"]]

    settled = saved(
        cells.withColumn("rate", F.exp(lookup(F.col("source"), tilt)))
        .groupBy("source")
        .applyInPandas(settle, "source string, size long, n long, copies long")
        .selectExpr("source", "size", "copies div n as base", "copies % n as more"),
        "copies",
    )
    some = settled.where("more > 0").select(F.col("source").alias("_s"), F.col("size").alias("_z"), "more")
    split = rows.join(some, rows["source"].eqNullSafe(some["_s"]) & (rows["size"] == some["_z"])).select("source", "size", "more", "id_hash")
    cuts = rank_in_groups(split, ["source", "size"], ["id_hash"]).where("rank = more - 1")
    cuts = cuts.select(F.col("source").alias("_s"), F.col("size").alias("_z"), F.col("id_hash").alias("cut"))
    same = settled["source"].eqNullSafe(cuts["_s"]) & (settled["size"] == cuts["_z"])
    return Mix(saved(settled.join(cuts, same, "left").select("source", "size", "base", "cut"), "mix"), targets, dict(zip(names, sizes)))


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words) and ``id_hash``."""
    return docs.withColumns({"size": word_count(F.col("text")), "id_hash": F.xxhash64("doc_id")})


def with_copies(rows: DataFrame, mix: Mix) -> DataFrame:
    """``rows`` (as for ``plan_mix``) with ``copies``, 0 for those left out."""
    plan = broadcast_if_small(mix.plan.select(F.col("source").alias("_s"), F.col("size").alias("_z"), "base", "cut"))
    same = rows["source"].eqNullSafe(plan["_s"]) & (rows["size"] == plan["_z"])
    more = F.when(F.col("id_hash") <= F.col("cut"), 1).otherwise(0)
    return rows.join(plan, same).withColumn("copies", F.col("base") + more).drop("_s", "_z", "base", "cut")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Null and empty texts have no words; they keep about the rate of their
    source. Rows that repeat an id share its copies. Columns named ``size``,
    ``id_hash`` or ``copies`` are kept as they are. An empty table gives an
    empty table.
    """
    packed = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "source", "text")
    rows = sized(packed).drop("text", "doc_id")
    mix = plan_mix(saved(rows.drop("_row"), "words"), **options)
    taken = with_copies(rows, mix).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_row.*")
