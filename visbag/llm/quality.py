"""Text quality by a sparse rule ensemble.

Trees fitted on statistics of labelled texts supply candidate rules, the paths
through them; a lasso logistic regression keeps few and weighs them. The result
is a sum of readable conditions, scored as one column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.llm.bytewise import find_words, hash_words, text_blocks
from visbag.llm.trees import path_holds, read_trees, tree_paths
from visbag.session import ship_package
from visbag.sources.stored import saved

STATISTICS = (
    "log_words", "word_length", "distinct_words", "short_words", "symbols", "marks_in_a_row",
    "upper_case", "digits", "bars", "stops", "repeated_neighbours",
)

_BYTES = np.arange(256)
_KINDS = {
    "symbols": np.isin(_BYTES, [*b"#$%&*@^~<>{}[]\\/|=+_"]),
    "upper_case": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "bars": _BYTES == ord("|"),
    "stops": np.isin(_BYTES, [*b".!?"]),
}
_MARK = np.isin(_BYTES, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)])


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    doc, start, end = find_words(data, offsets)
    word = hash_words(data, start, end)
    words = np.bincount(doc, minlength=n)
    some, size = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    pairs = np.sort((doc.astype(np.uint64) << np.uint64(54)) | (word >> np.uint64(10)))
    distinct = np.bincount((pairs[np.r_[True, pairs[1:] != pairs[:-1]]] >> np.uint64(54)).astype(np.int64), minlength=n) if len(pairs) else words
    again = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
    mark = _MARK[data]
    owner = np.repeat(np.arange(n), np.diff(offsets))
    share = {k: np.bincount(owner, v[data], n) / size for k, v in _KINDS.items()}
    columns = {
        "log_words": np.log1p(words),
        "word_length": np.bincount(doc, end - start, n) / some,
        "distinct_words": distinct / some,
        "short_words": np.bincount(doc, end - start <= 3, n) / some,
        "marks_in_a_row": np.bincount(owner[1:], mark[1:] & mark[:-1], n) / size,
        "repeated_neighbours": np.bincount(doc[1:], again, n) / some,
        **share,
    }
    return np.stack([columns[k] for k in STATISTICS], 1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats``, the ``STATISTICS`` of each whole text; null and
    empty texts have zeros."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                stats = _statistics(data, offsets)
                ends = pa.array(np.arange(len(stats) + 1, dtype=np.int32) * len(STATISTICS))
                values = pa.ListArray.from_arrays(ends, pa.array(stats.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(stats)), values], names=["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, stats array<double>")


@dataclass(frozen=True)
class RuleModel:
    """``rules`` are conjunctions over the statistics, each with a weight."""

    rules: list[tuple]
    weights: list[float]
    intercept: float

    def score(self, stats: Column) -> Column:
        """Probability of good quality."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(path_holds(rule, lambda i: F.get(stats, F.lit(i))), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        text = lambda r: " and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {t:.4g}" for i, t, above in r)
        order = sorted(range(len(self.rules)), key=lambda i: -abs(self.weights[i]))
        return [f"{self.weights[i]:+.3f} if {text(self.rules[i])}" for i in order]


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, sample: int = 20_000) -> RuleModel:
    """Fit on ``doc_id``, ``stats`` and ``label`` (0 or 1); null labels are
    passed over.

    At most about ``sample`` rows, picked by a hash of the id, are used. With
    one label or none the model is a constant: that label's share, or one half.
    """
    known = labelled.where("label in (0, 1) and doc_id is not null")
    rows = max(known.count(), 1)
    part = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) < sample * (1 << 20) // max(rows, sample)
    known = saved(known.where(part).select("doc_id", "stats", F.col("label").cast("double").alias("label")), "labelled")
    good = known.agg(F.avg("label")).first()[0]
    if good in (None, 0.0, 1.0):
        return RuleModel([], [], {None: 0.0, 0.0: -5.0, 1.0: 5.0}[good])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="onethird")
    model = forest.fit(known.orderBy("doc_id").coalesce(1).select(array_to_vector("stats").alias("features"), "label"))
    rules = sorted({path for tree in read_trees(model) for path in tree_paths(tree)})
    holds = F.array(*[path_holds(r, lambda i: F.get("stats", F.lit(i))).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=50)
    met = saved(known.select(holds.alias("met"), "label"), "rules")  # evaluated once, not in every step
    fitted = lasso.fit(met.coalesce(1).select(array_to_vector("met").alias("features"), "label"))
    kept = [(r, float(w)) for r, w in zip(rules, fitted.coefficients) if abs(w) > 1e-6]
    return RuleModel([r for r, _ in kept], [w for _, w in kept], float(fitted.intercept))
