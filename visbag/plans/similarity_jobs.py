"""Similarity jobs over the unlabelled histograms: near-copy pairs (exact
and approximate) and nearest training histograms of held-out ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.operators import similarity as S
from visbag.plans.text_jobs import READ_VECTORS_SQL as _VECTORS
from visbag.plans.text_jobs import vector_rows
from visbag.session import new_work_dir
from visbag.sources.lines import vector_text, write_lines
from visbag.sources.stored import saved
from visbag.sources.tables import VECTOR_TEST_PREFIX, VECTOR_TRAIN_PREFIX, lines_with_prefix

MAX_DISTANCE = 10.0
TOP_K = 5
ID = ["file", "line_no"]


def _named(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "left_file",
        F.col("left_line_no").alias("left_line"),
        "right_file",
        F.col("right_line_no").alias("right_line"),
        "distance",
    )


def pairwise_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ordered pairs of histograms (self-pairs included) within Euclidean distance 10."""
    rows = vector_rows(spark, tables_dir)
    return _named(S.pairs_within(rows, MAX_DISTANCE, ID))


def approx_similar_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most pairs of distinct histograms within distance 10, found through
    locality-sensitive hashing instead of an all-pairs comparison."""
    rows = vector_rows(spark, tables_dir)
    return _named(S.approx_pairs_within(rows, MAX_DISTANCE, ID))


def similar_images_topk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest training histograms of every held-out histogram."""
    rows = vector_rows(spark, tables_dir)
    queries = lines_with_prefix(rows, VECTOR_TEST_PREFIX)
    candidates = lines_with_prefix(rows, VECTOR_TRAIN_PREFIX)
    top = S.nearest_k(queries, candidates, TOP_K, ID)
    return top.select(
        "file",
        "line_no",
        F.col("rank").cast("int").alias("rank"),
        "neighbor_file",
        F.col("neighbor_line_no").alias("neighbor_line"),
        "distance",
    )


def drop_near_copies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups of near-copy histograms (chains of distances up to 10) with the one
    that stays, the first of each; those are written as vector text lines."""
    rows = vector_rows(spark, tables_dir)
    groups = S.near_copy_groups(rows, MAX_DISTANCE, ID)
    first = (F.col("file") == F.col("group_file")) & (F.col("line_no") == F.col("group_line_no"))
    result = saved(groups.select(*ID, "group_file", F.col("group_line_no").alias("group_line"), "n_group", first.alias("kept")), "groups")
    kept = rows.join(result.where("kept").select(*ID), ID)
    write_lines(vector_text(kept), f"{out_dir or new_work_dir(spark, 'drop_near_copies')}/lines")
    return result


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): brute force over all pairs.
PAIRWISE_DISTANCES_SQL = f"""
WITH v AS ({_VECTORS})
SELECT a.file AS left_file, a.line_no AS left_line, b.file AS right_file, b.line_no AS right_line,
       list_distance(a.features, b.features) AS distance
FROM v a CROSS JOIN v b
WHERE list_distance(a.features, b.features) <= 10
"""

SIMILAR_IMAGES_TOPK_SQL = f"""
WITH v AS ({_VECTORS}),
q AS (SELECT * FROM v WHERE starts_with(file, 'vectors/test-')),
c AS (SELECT * FROM v WHERE starts_with(file, 'vectors/train-')),
d AS (
  SELECT q.file, q.line_no, c.file AS neighbor_file, c.line_no AS neighbor_line,
         list_distance(q.features, c.features) AS distance
  FROM q CROSS JOIN c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY distance, neighbor_file, neighbor_line) AS rank FROM d
)
SELECT file, line_no, CAST(rank AS INTEGER) AS rank, neighbor_file, neighbor_line, distance FROM r WHERE rank <= 5
"""

DROP_NEAR_COPIES_SQL = f"""
WITH RECURSIVE v AS ({_VECTORS}),
k AS (SELECT *, row_number() OVER (ORDER BY file, line_no) AS id FROM v),
near AS (SELECT a.id AS a, b.id AS b FROM k a JOIN k b ON list_distance(a.features, b.features) <= 10),
reach AS (SELECT a, b FROM near UNION SELECT r.a, n.b FROM reach r JOIN near n ON r.b = n.a),
g AS (SELECT a AS id, min(b) AS first, count(*) AS n_group FROM reach GROUP BY a)
SELECT k.file, k.line_no, f.file AS group_file, f.line_no AS group_line, g.n_group, g.first = k.id AS kept
FROM k JOIN g USING (id) JOIN k f ON f.id = g.first
"""
