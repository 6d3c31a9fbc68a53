"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.operators.partitioning import spread

LABELED_TRAIN_PREFIX = "histograms/train-"
LABELED_HOLDOUT_PREFIX = "histograms/holdout-"
VECTOR_TRAIN_PREFIX = "vectors/train-"
VECTOR_TEST_PREFIX = "vectors/test-"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and projections applied
    afterwards are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``read_table`` for steps that work hard on each row: a small table
    stored as a single piece is spread over the cluster."""
    return spread(read_table(spark, folder, name))


def lines_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix`` (pushed down as a
    ``StringStartsWith`` filter)."""
    return lines.where(F.col("file").startswith(prefix))
