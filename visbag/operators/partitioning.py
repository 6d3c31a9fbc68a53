"""Parallelism guard for the map-side Python stages."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than
    ``min_partitions`` (default: the default parallelism).

    A large input already arrives in many scan splits and is returned
    unchanged, so no shuffle is added; a small table stored as one Parquet
    row group would otherwise run its NumPy work in a single task.

    ``df`` must be a table as read, perhaps filtered or projected. To count the
    partitions that a shuffle leaves, Spark would run all steps before it.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
