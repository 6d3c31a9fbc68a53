"""Jobs over the histogram text lines: parsing, quarantining, writing back,
repeated lines and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.operators.joins import broadcast_if_small
from visbag.session import new_work_dir
from visbag.sources import lines as L
from visbag.sources.tables import (
    LABELED_HOLDOUT_PREFIX,
    LABELED_TRAIN_PREFIX,
    lines_with_prefix,
    read_table,
)

# Classes whose labels are dropped to make clustering input.
CLUSTERING_CLASSES = ["portrait", "kettle", "lantern"]


def labeled_rows(spark: SparkSession, tables_dir: str, prefix: str | None = None, quarantine: bool = True) -> DataFrame:
    """Good labelled rows of ``labeled_lines`` (optionally of files with
    ``prefix``). The lines are parsed once into a fresh folder whose
    ``good=false`` part is the quarantine of bad lines with their reason."""
    lines = read_table(spark, tables_dir, "labeled_lines")
    if prefix is not None:
        lines = lines_with_prefix(lines, prefix)
    path = f"{new_work_dir(spark, 'labeled_lines')}/parsed" if quarantine else None
    return L.read_labeled_vectors(lines, quarantine_path=path)


def vector_rows(spark: SparkSession, tables_dir: str, prefix: str | None = None, quarantine: bool = True) -> DataFrame:
    """Good unlabelled rows of ``vector_lines``, parsed once into a fresh
    folder whose ``good=false`` part quarantines the bad lines."""
    lines = read_table(spark, tables_dir, "vector_lines")
    if prefix is not None:
        lines = lines_with_prefix(lines, prefix)
    path = f"{new_work_dir(spark, 'vector_lines')}/parsed" if quarantine else None
    return L.read_vectors(lines, quarantine_path=path)


def read_labeled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every labelled line into ``(file, line_no, label, file_name,
    features)``, sending bad lines with their reason to a quarantine table."""
    return labeled_rows(spark, tables_dir)


def labeled_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled line that fails parsing, with the first rule it breaks."""
    return L.labeled_line_errors(read_table(spark, tables_dir, "labeled_lines"))


def read_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every unlabelled line into ``(file, line_no, features)``,
    quarantining bad lines."""
    return vector_rows(spark, tables_dir)


def write_labeled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the parsed labelled rows back as text lines (one folder per
    source file) and return ``(file, line_no, value)``."""
    rows = labeled_rows(spark, tables_dir)
    text = L.labeled_text(rows)
    out = new_work_dir(spark, "labeled_text")
    L.write_lines(text, f"{out}/lines")
    return text


def write_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering input: the training rows of a few chosen classes, with
    their labels dropped, written as bare vector lines."""
    rows = labeled_rows(spark, tables_dir, LABELED_TRAIN_PREFIX)
    chosen = (
        read_table(spark, tables_dir, "class_names")
        .where(F.col("class_name").isin(CLUSTERING_CLASSES))
        .select(F.col("position").cast("double").alias("label"))
    )
    picked = rows.join(broadcast_if_small(chosen), "label", "left_semi")
    text = L.vector_text(picked)
    out = new_work_dir(spark, "vector_text")
    L.write_lines(text, f"{out}/lines")
    return text


def duplicate_labeled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose trimmed text repeats another line's, with the group size
    and a ``first`` flag on the smallest ``(file, line_no)``.

    The group statistics come from a hash aggregate keyed by a SHA-256 of the
    text (partial aggregation absorbs a heavily repeated line), joined back
    to the lines on that key.
    """
    lines = read_table(spark, tables_dir, "labeled_lines")
    keyed = lines.select("file", "line_no", L.trimmed(F.col("value")).alias("t")).where(F.col("t") != "")
    keyed = keyed.select("file", "line_no", F.sha2("t", 256).alias("k"))
    groups = (
        keyed.groupBy("k")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("file", "line_no")).alias("_first"))
        .where(F.col("n_copies") > 1)
    )
    return keyed.join(groups, "k").select(
        "file",
        "line_no",
        F.col("n_copies").cast("bigint").alias("n_copies"),
        ((F.col("_first.file") == F.col("file")) & (F.col("_first.line_no") == F.col("line_no"))).alias("first"),
    )


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label in the training files and in the holdout files, with
    the class name at that dictionary position."""
    rows = labeled_rows(spark, tables_dir)
    counts = rows.groupBy("label").agg(
        F.sum(F.col("file").startswith(LABELED_TRAIN_PREFIX).cast("int")).cast("bigint").alias("n_train_files"),
        F.sum(F.col("file").startswith(LABELED_HOLDOUT_PREFIX).cast("int")).cast("bigint").alias("n_holdout_files"),
    )
    classes = read_table(spark, tables_dir, "class_names").select(
        F.col("position").cast("double").alias("label"), "class_name"
    )
    return counts.join(broadcast_if_small(classes), "label", "left").select(
        "label", "class_name", "n_train_files", "n_holdout_files"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

# Labelled lines with their parsed fields and the first rule each breaks.
PARSED_LABELED_LINES_SQL = r"""
WITH _t AS (
  SELECT file, line_no, value,
         regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM labeled_lines
), _f AS (
  SELECT *, string_split(t, ',') AS fields FROM _t
), _p AS (
  SELECT file, line_no, value, t, len(fields) AS nf,
         fields[1] AS label_text,
         CASE WHEN len(fields) = 3 THEN fields[2] END AS name,
         list_filter(string_split(fields[len(fields)], ' '), lambda x: x <> '') AS tokens
  FROM _f
), _r AS (
  SELECT *,
    CASE
      WHEN t = '' THEN 'blank'
      WHEN nf NOT IN (2, 3) THEN 'fields'
      WHEN NOT coalesce(regexp_full_match(label_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(TRY_CAST(label_text AS DOUBLE))
                        AND TRY_CAST(label_text AS DOUBLE) = floor(TRY_CAST(label_text AS DOUBLE)), false)
        THEN 'label'
      WHEN NOT coalesce(list_bool_and(list_transform(tokens, lambda x:
                 regexp_full_match(x, '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(x AS DOUBLE)))), true)
        THEN 'token'
      WHEN len(tokens) <> 200 THEN 'width'
    END AS reason
  FROM _p
)
SELECT file, line_no, value, reason,
       CASE WHEN reason IS NULL THEN TRY_CAST(label_text AS DOUBLE) END AS label,
       CASE WHEN reason IS NULL THEN name END AS file_name,
       CASE WHEN reason IS NULL THEN list_transform(tokens, lambda x: TRY_CAST(x AS DOUBLE)) END AS features
FROM _r
"""

# Unlabelled lines with their parsed vector and the first rule each breaks.
PARSED_VECTOR_LINES_SQL = r"""
WITH _p AS (
  SELECT file, line_no, value,
         list_filter(string_split(regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), ' '), lambda x: x <> '') AS tokens
  FROM vector_lines
), _r AS (
  SELECT *,
    CASE
      WHEN len(tokens) = 0 THEN 'blank'
      WHEN NOT coalesce(list_bool_and(list_transform(tokens, lambda x:
                 regexp_full_match(x, '[+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(x AS DOUBLE)))), true)
        THEN 'token'
      WHEN len(tokens) <> 200 THEN 'width'
    END AS reason
  FROM _p
)
SELECT file, line_no, value, reason,
       CASE WHEN reason IS NULL THEN list_transform(tokens, lambda x: TRY_CAST(x AS DOUBLE)) END AS features
FROM _r
"""

READ_LABELED_VECTORS_SQL = f"""
SELECT file, line_no, label, file_name, features
FROM ({PARSED_LABELED_LINES_SQL}) WHERE reason IS NULL
"""

LABELED_LINE_ERRORS_SQL = f"""
SELECT file, line_no, reason, value
FROM ({PARSED_LABELED_LINES_SQL}) WHERE reason IS NOT NULL
"""

READ_VECTORS_SQL = f"""
SELECT file, line_no, features
FROM ({PARSED_VECTOR_LINES_SQL}) WHERE reason IS NULL
"""

# Whole numbers print as integers, others in their shortest form.
_FMT = "CASE WHEN v = floor(v) THEN CAST(CAST(v AS BIGINT) AS VARCHAR) ELSE CAST(v AS VARCHAR) END"

WRITE_LABELED_VECTORS_SQL = f"""
SELECT file, line_no,
       CAST(CAST(label AS BIGINT) AS VARCHAR)
       || CASE WHEN file_name IS NULL THEN '' ELSE ',' || file_name END
       || ',' || array_to_string(list_transform(features, lambda v: {_FMT}), ' ') AS value
FROM ({READ_LABELED_VECTORS_SQL})
"""

WRITE_VECTORS_SQL = f"""
SELECT file, line_no, array_to_string(list_transform(features, lambda v: {_FMT}), ' ') AS value
FROM ({READ_LABELED_VECTORS_SQL})
WHERE starts_with(file, 'histograms/train-')
  AND label IN (SELECT position FROM class_names WHERE class_name IN ('portrait', 'kettle', 'lantern'))
"""

DUPLICATE_LABELED_LINES_SQL = r"""
WITH t AS (
  SELECT file, line_no, regexp_replace(value, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM labeled_lines
), g AS (
  SELECT file, line_no, t,
         count(*) OVER (PARTITION BY t) AS n_copies,
         row_number() OVER (PARTITION BY t ORDER BY file, line_no) AS rn
  FROM t WHERE t <> ''
)
SELECT file, line_no, n_copies, rn = 1 AS first FROM g WHERE n_copies > 1
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT r.label, c.class_name,
       count(*) FILTER (WHERE starts_with(r.file, 'histograms/train-')) AS n_train_files,
       count(*) FILTER (WHERE starts_with(r.file, 'histograms/holdout-')) AS n_holdout_files
FROM ({READ_LABELED_VECTORS_SQL}) r LEFT JOIN class_names c ON c.position = r.label
GROUP BY r.label, c.class_name
"""
