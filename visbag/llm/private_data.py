"""Personal data in texts: strict patterns plus boosted candidates.

Spans in a strict format that pass its checks always count. Looser generators
propose more spans, overlapping ones included; boosted trees judge their shape
and surroundings, having learnt from the spans that the checks confirmed or
refuted, and a threshold calibrated on spans set aside decides which to add.
Everything runs as built-in column expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.llm.trees import read_trees, tree_value
from visbag.sources.stored import saved

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where a run of its characters does, or right after the match
# before it: looking there alone finds the same as trying every position, and
# a long run is read once.
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold to be searched for a kind at all.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
LOOSE = {
    "email": r"(?<![\w.])[\w.]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[\w-]{1,64}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[\w-]{1,64}+){1,5}+",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\x20?[.,]\x20?[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{3,6}+(?:[\x20.-]?[0-9]{2,6}+){2,5}+(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+|00)?\(?[0-9]{2,4}+\)?[\x20./-]{1,2}[0-9]{3,4}+[\x20./-]?[0-9]{3,6}+(?![0-9])",
}
LOOSE_NEEDS = NEEDS | {"email": r"@|\((?:at)\)|\[(?:at)\]", "ip": r"[0-9]\x20?[.,]\x20?[0-9]", "phone": r"[0-9][\x20./)-]{1,3}[0-9]"}
HINTS = {"email": r"(?i)mail", "ip": r"(?i)\bip\b|host|server", "card": r"(?i)card|visa|konto", "phone": r"(?i)tel|phone|call|fax"}
AROUND = 16  # characters of context before a candidate
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    n = F.length(number)

    def add(total: Column, i: Column) -> Column:
        d = F.substr(number, n - i + 1, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, d * 2).otherwise(d)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def confirmed(kind: str, hit: Column) -> Column:
    """Whether a strict match of ``kind`` passes the checks of its format."""
    n = F.length(digits(hit))
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(n.between(14, 19), luhn(digits(hit))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


SPAN = "array<struct<start:int,rank:int,end:int,hit:string,before:string>>"


def spans(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """Leftmost matches of ``pattern`` that do not overlap, as structs with
    code point positions (end exclusive) and the text just before."""
    pieces = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.lit(None).cast(SPAN)
    empty = F.array().cast(SPAN)

    def step(state: Column, both: Column) -> Column:
        start = state["at"] + F.length(both["piece"])
        end = start + F.coalesce(F.length(both["hit"]), F.lit(0))
        before = F.right(both["piece"], F.lit(AROUND))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), both["hit"].alias("hit"), before.alias("before"))
        return F.struct(end.alias("at"), F.when(both["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    both = F.zip_with(pieces, hits, lambda p, h: F.struct(p.alias("piece"), h.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    found = F.aggregate(both, start, step, lambda s: s["found"])
    return F.coalesce(F.when(text.rlike(needs), found).otherwise(none), empty)


def _features(span: Column) -> list[Column]:
    hit, rank = span["hit"], span["rank"]
    hint = F.lit(False)
    for i, kind in enumerate(KINDS):
        hint = hint | ((rank == i) & span["before"].rlike(HINTS[kind]))
    features = [
        rank, F.length(hit), F.length(digits(hit)), F.length(F.regexp_replace(hit, "[0-9A-Za-z]", "")),
        F.length(F.regexp_replace(hit, r"[^\x20]", "")), F.size(F.split(hit, "[^0-9]+")), hint.cast("int"),
        span["before"].rlike(r"(?:^|\s)$").cast("int"), span["before"].rlike(r"[0-9]\W*$").cast("int"),
    ]
    return [f.cast("double") for f in features]


def labelled_candidates(rows: DataFrame) -> DataFrame:
    """``(x, label, h)``: features of the candidates that the checks confirmed
    (1) or refuted (0), and a hash that picks samples."""
    seen = rows.select(F.explode("loose").alias("s"), "base", "refuted")
    same = lambda other: F.exists(other, lambda b: (b["rank"] == F.col("s.rank")) & (b["start"] < F.col("s.end")) & (b["end"] > F.col("s.start")))
    seen = seen.withColumn("label", F.when(same(F.col("base")), 1.0).when(same(F.col("refuted")), 0.0)).where("label is not null")
    return seen.select(F.array(*_features(F.col("s"))).alias("x"), "label", F.pmod(F.xxhash64("s.hit", "s.start"), F.lit(1 << 20)).alias("h"))


def fit_scorer(rows: DataFrame, precision: float = 0.95, sample: int = 20_000):
    """``(trees, weights, threshold)`` learnt from the candidates of ``rows``,
    or None where the checks confirmed or refuted nothing.

    A fifth of all candidates, picked by a hash, sets the threshold: the lowest
    score from which at least ``precision`` of them are confirmed ones. The
    trees learn from the others, or from a sample of them where there are more
    than about ``sample`` candidates.
    """
    seen = saved(labelled_candidates(rows), "candidates")
    n = max(seen.count(), 1)
    train, aside = seen.where("h % 5 > 0"), seen.where("h % 5 = 0")
    train = train.where(F.col("h") < sample * (1 << 20) // max(n, sample))
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=3).fit(train.orderBy("h", "x").coalesce(1).select(array_to_vector("x").alias("features"), "label"))
    trees, weights = read_trees(model), list(model.treeWeights)
    score = F.round(_score(trees, weights, lambda i: F.get("x", F.lit(i))), 2)
    bins = sorted(aside.groupBy(score.alias("score")).agg(F.sum("label"), F.count("*")).collect(), reverse=True)
    good = all_ = 0
    threshold = float("inf")
    for value, confirmed_, count in bins:
        good, all_ = good + confirmed_, all_ + count
        if good >= precision * all_:
            threshold = value
    return trees, weights, threshold


def _score(trees: list, weights: list[float], feature) -> Column:
    total = F.lit(0.0)
    for tree, weight in zip(trees, weights):
        total = total + weight * tree_value(tree, feature)
    return total


def _written(found: Column) -> Column:
    name = lambda s: F.get(F.array(*[F.lit(k) for k in KINDS]), s["rank"])
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_private_data(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, how many strict spans of each
    kind it has (``n_email``, ...), ``base`` and ``spans``: the strict ones and
    all, written as ``kind:start:end`` by start.

    Null and empty texts have none. Candidates that overlap a strict span add
    nothing, and of overlapping candidates all that score well are kept.
    """
    text = F.coalesce("text", F.lit(""))
    strict = F.concat(*[spans(text, k, STRICT[k], NEEDS[k]) for k in KINDS])
    loose = F.concat(*[spans(text, k, LOOSE[k], LOOSE_NEEDS[k]) for k in KINDS])
    some = F.when(text.rlike("[0-9@]|at[)\\]]"), F.struct(strict.alias("strict"), loose.alias("loose")))
    rows = saved(docs.select("doc_id", some.alias("s")).select("doc_id", *[F.coalesce(f"s.{c}", F.array().cast(SPAN)).alias(c) for c in ("strict", "loose")]), "spans")

    def passes(s: Column) -> Column:
        ok = F.lit(False)
        for i, k in enumerate(KINDS):
            ok = F.when(s["rank"] == i, confirmed(k, s["hit"])).otherwise(ok)
        return ok

    rows = rows.select("doc_id", "loose", F.filter("strict", passes).alias("base"), F.filter("strict", lambda s: ~passes(s)).alias("refuted"))
    rows = saved(rows, "checked")
    scorer = fit_scorer(rows, **options)
    added = F.array().cast(SPAN)
    if scorer:
        trees, weights, threshold = scorer
        free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
        found = F.filter("loose", free)
        scored = F.transform(found, lambda s: F.struct(s.alias("s"), F.array(*_features(s)).alias("x")))
        chosen = F.filter(scored, lambda c: F.round(_score(trees, weights, lambda i: F.get(c["x"], F.lit(i))), 2) >= threshold)
        added = F.transform(chosen, lambda c: c["s"])
    count = lambda i: F.size(F.filter("base", lambda s: s["rank"] == i)).cast("long")
    return rows.withColumn("added", added).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)], _written(rows["base"]).alias("base"), _written(F.concat(rows["base"], "added")).alias("spans")
    )
