"""Positions of rows in an order, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visbag.sources.stored import saved


def rank_in_groups(df: DataFrame, groups: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Add the 0-based position of each row within its group, for groups of
    any size.

    Rows are range-partitioned on (groups, order), so a group that holds a
    third of the table is spread over many tasks; each task numbers its own
    rows and the small per-task counts give the offsets.
    """
    keys = [*groups, *order]
    placed = saved(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()),
        "rank",
    ).withColumn("_task", F.shiftright("_row", 33))
    blocks = placed.groupBy(*groups, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    b = blocks.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_task").alias("_t"), "_first", "_before")
    same: Column = placed["_task"] == b["_t"]
    for i, g in enumerate(groups):
        same = same & placed[g].eqNullSafe(b[f"_g{i}"])
    rank = (F.col("_row") - F.col("_first") + F.col("_before")).alias(name)
    return placed.join(b, same).select(*df.columns, rank)
