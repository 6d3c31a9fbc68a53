"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visbag.session import ship_package
from visbag.sources.stored import saved

TASK_LINKS = 1_000_000


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(u, v)`` of one task to one link from each node to the smallest
    node that these links lead to."""
    links = [np.stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
    if not links:
        return
    nodes, code = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = code.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["u", "v"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links`` that has a link to
    another; the component is its smallest node.

    Every task first contracts its own links, about ``TASK_LINKS`` of them.
    Alternating star contraction joins the tasks' results: every node links its
    larger neighbours to the smallest node around it, then its smaller ones,
    until each node has one link, to a root. The number of passes grows with the
    logarithm of the longest path.
    """
    ship_package(links.sparkSession)

    def contracted(edges: DataFrame) -> DataFrame:
        tasks = edges.count() // TASK_LINKS + 1
        return saved(edges.coalesce(tasks).mapInArrow(_contract, "u long, v long"), "links")

    edges = contracted(links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v")).where("u <> v"))
    while True:
        roots = edges.select(F.col("v").alias("u"), "v")
        ends = edges.union(roots).groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"))
        if ends.where("low <> high").isEmpty():
            break
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = contracted(saved(small.select("e.*").where("u <> v").distinct(), "links"))
    return edges.union(roots).distinct().select(F.col("u").alias("node"), F.col("v").alias("component"))
