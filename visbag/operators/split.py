"""Seeded, partition-independent train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visbag.functions.hashing import line_key, seeded_bucket

NAIVE_BAYES_SEED = "12345"
LOGISTIC_SEED = "11"


def assign_split(rows: DataFrame, seed: str = NAIVE_BAYES_SEED, train_share: float = 0.6, key=None) -> DataFrame:
    """Add ``split`` ('train' or 'test').

    A row trains when ``h(seed || ':' || key) mod 10000 < 10000 * train_share``
    with ``h`` the integer of the first 8 hex digits of an MD5 and ``key``
    defaulting to ``file || ':' || line_no``. The side depends only on the
    row's identity, never on partitioning or order.
    """
    key = line_key() if key is None else key
    cut = int(round(train_share * 10000))
    side = F.when(seeded_bucket(seed, key, 10000) < cut, "train").otherwise("test")
    return rows.withColumn("split", side)


def train_test_split(rows: DataFrame, seed: str = NAIVE_BAYES_SEED, train_share: float = 0.6, key=None):
    """The two sides of ``assign_split`` as two DataFrames."""
    tagged = assign_split(rows, seed, train_share, key)
    return (
        tagged.where(F.col("split") == "train").drop("split"),
        tagged.where(F.col("split") == "test").drop("split"),
    )


def assign_fold(rows: DataFrame, folds: int = 5, seed: str = "fold", key=None) -> DataFrame:
    """Add ``fold`` = ``h(seed || ':' || key) mod folds``."""
    key = line_key() if key is None else key
    return rows.withColumn("fold", seeded_bucket(seed, key, folds).cast("int"))


def split_counts(tagged: DataFrame) -> DataFrame:
    """Rows per side, with both 'train' and 'test' present even when empty."""
    counts = tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    sides = tagged.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return sides.join(F.broadcast(counts), "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
