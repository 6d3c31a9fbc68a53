"""Histogram text lines: parsing with a quarantine, and writing back.

Two formats are read:

* labelled lines ``label,file_name,c0 c1 ... c{dim-1}`` (the file name is
  optional: ``label,c0 ...``);
* unlabelled lines ``c0 c1 ... c{dim-1}``.

Parsing is a single projection of built-in expressions (no Python), so it
runs inside whole-stage code generation and never shuffles. Each line gets a
``reason`` column that is null for a good line and otherwise names the first
rule it breaks; ``split_good_bad`` turns that into the good rows and a
quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.functions.numbers import format_number, join_numbers

DEFAULT_DIM = 200

# Leading and trailing white space removed before parsing: spaces, tabs,
# carriage returns and newlines.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A count: the same without a minus sign, written so that a string can match
# it in only one way, with possessive quantifiers, so the field pattern below
# runs in linear time even on a long bad line.
_COUNT = r"[+]?(?:[0-9]++(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?+"
# A field of counts separated by any number of spaces.
_COUNTS = rf"^ *+(?:{_COUNT}(?: ++{_COUNT})*+)? *+$"

_INF = float("inf")


def trimmed(value: Column) -> Column:
    """``value`` without leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(value, _EDGE_SPACE, "")


def _tokens(text: Column) -> Column:
    """Space-separated tokens, empty ones dropped."""
    inner = F.regexp_replace(text, "^ +| +$", "")
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, " +", -1))


def _counts_ok(text: Column, values: Column) -> Column:
    """Every token of ``text`` is a finite non-negative number.

    One regular expression over the whole field and a maximum over the cast
    values (which catches exponents that overflow), with no per-element
    lambda, so the check stays inside generated code.
    """
    finite = F.coalesce(F.array_max(values) < F.lit(_INF), F.lit(True))
    return text.rlike(_COUNTS) & finite


def _to_doubles(tokens: Column) -> Column:
    return tokens.try_cast("array<double>")


def _evaluated_once(df: DataFrame, cols: list) -> DataFrame:
    """Project ``cols`` through a one-element ``inline``.

    Filters on the parse result (good rows, bad rows) would otherwise be
    pushed below the projection with the whole parse expression inlined into
    each conditional branch, where common subexpressions are not shared;
    behind the generator each line is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def parse_labeled_lines(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Parse labelled lines.

    Input columns: ``file``, ``line_no``, ``value``. Output adds ``label``,
    ``file_name``, ``features`` (filled for good lines) and ``reason``: the
    first of ``blank``, ``fields``, ``label``, ``token``, ``width`` that
    applies, null for a good line.
    """
    staged = lines.select("*", trimmed(F.col("value")).alias("_t"))
    staged = staged.select("*", F.split(F.col("_t"), ",", -1).alias("_fields"))
    fields = F.col("_fields")
    n_fields = F.size(fields)
    staged = staged.select("*", F.get(fields, 0).alias("_label_text"))
    label_text = F.col("_label_text")
    label_num = label_text.try_cast("double")
    label_ok = (
        label_text.rlike(_NUMBER)
        & (F.abs(label_num) < F.lit(_INF))
        & (label_num == F.floor(label_num))
    )
    staged = staged.select(
        *[F.col(c) for c in lines.columns],
        "_t",
        n_fields.alias("_n"),
        label_ok.alias("_label_ok"),
        label_num.alias("_label"),
        F.when(n_fields == 3, F.get(fields, 1)).alias("_name"),
        F.coalesce(F.get(fields, n_fields - 1), F.lit("")).alias("_counts"),
    )
    staged = staged.withColumn("_tokens", _tokens(F.col("_counts")))
    staged = staged.withColumn("_values", _to_doubles(F.col("_tokens")))
    reason = (
        F.when(F.col("_t") == "", "blank")
        .when(~F.col("_n").isin(2, 3), "fields")
        .when(~F.col("_label_ok"), "label")
        .when(~_counts_ok(F.col("_counts"), F.col("_values")), "token")
        .when(F.size("_tokens") != dim, "width")
    )
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return _evaluated_once(
        staged,
        [
            *[F.col(c) for c in lines.columns],
            F.when(good, F.col("_label")).alias("label"),
            F.when(good, F.col("_name")).alias("file_name"),
            F.when(good, F.col("_values")).alias("features"),
            F.col("reason"),
        ],
    )


def parse_vector_lines(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Parse unlabelled lines: ``features`` for good lines and a ``reason``
    (``blank``, ``token`` or ``width``) for bad ones."""
    staged = lines.select("*", trimmed(F.col("value")).alias("_counts"))
    staged = staged.withColumn("_tokens", _tokens(F.col("_counts")))
    staged = staged.withColumn("_values", _to_doubles(F.col("_tokens")))
    reason = (
        F.when(F.size("_tokens") == 0, "blank")
        .when(~_counts_ok(F.col("_counts"), F.col("_values")), "token")
        .when(F.size("_tokens") != dim, "width")
    )
    staged = staged.withColumn("reason", reason)
    return _evaluated_once(
        staged,
        [
            *[F.col(c) for c in lines.columns],
            F.when(F.col("reason").isNull(), F.col("_values")).alias("features"),
            F.col("reason"),
        ],
    )


def split_good_bad(parsed: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Good rows (the ``keep`` columns) and the quarantine (raw line and reason)."""
    good = parsed.where(F.col("reason").isNull()).select(*keep)
    bad = parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "value")
    return good, bad


def parse_once(parsed: DataFrame, keep: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Write a parse result once, as one table partitioned by ``good``, and
    return its good rows (``keep`` columns) and its quarantine (file,
    line_no, reason, value) read back from there.

    Later steps (a fit, a scoring pass, a report) read the parsed rows with
    partition pruning instead of parsing the text again, and the written
    table cuts the lineage.
    """
    staged = parsed.select(
        *keep, "reason", F.when(F.col("reason").isNull(), F.lit(None)).otherwise(F.col("value")).alias("value"),
        F.col("reason").isNull().alias("good"),
    )
    staged.write.mode("overwrite").partitionBy("good").parquet(path)
    # The schema is given so that a parse with no rows at all reads back empty.
    table = parsed.sparkSession.read.schema(staged.schema).parquet(path)
    good = table.where(F.col("good")).select(*keep)
    bad = table.where(~F.col("good")).select("file", "line_no", "reason", "value")
    return good, bad


def read_labeled_vectors(lines: DataFrame, dim: int = DEFAULT_DIM, quarantine_path: str | None = None) -> DataFrame:
    """Good labelled rows ``(file, line_no, label, file_name, features)``.

    With ``quarantine_path``, the parse is written there once (bad lines with
    their reason in the ``good=false`` part) and the good rows are read back.
    """
    keep = ["file", "line_no", "label", "file_name", "features"]
    parsed = parse_labeled_lines(lines, dim)
    if quarantine_path is None:
        return split_good_bad(parsed, keep)[0]
    return parse_once(parsed, keep, quarantine_path)[0]


def read_vectors(lines: DataFrame, dim: int = DEFAULT_DIM, quarantine_path: str | None = None) -> DataFrame:
    """Good unlabelled rows ``(file, line_no, features)``; with
    ``quarantine_path`` the parse is written once as for labelled lines."""
    keep = ["file", "line_no", "features"]
    parsed = parse_vector_lines(lines, dim)
    if quarantine_path is None:
        return split_good_bad(parsed, keep)[0]
    return parse_once(parsed, keep, quarantine_path)[0]


def read_text_lines(spark, path: str) -> DataFrame:
    """Text files below ``path`` as ``(file, line_no, value)`` with 1-based
    line numbers. Each file is read whole and split at line breaks, so the
    numbering does not depend on how files are split into tasks; a file
    must fit in one task's memory."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    files = files.select(F.input_file_name().alias("file"), "value")
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select("file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "text")).select(
        "file", (F.col("pos") + 1).cast("bigint").alias("line_no"), F.col("text").alias("value")
    )


def _apply_on_error(parsed: DataFrame, keep: list[str], on_error: str, quarantine_path: str | None) -> DataFrame:
    if on_error == "keep":
        return parsed.select(*keep, "reason")
    if on_error == "fail":
        check = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("bad line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"), F.lit(": "), F.col("reason"))),
        )
        # A filter is always evaluated (a dropped column would be pruned).
        return parsed.where(check.isNull()).select(*keep)
    if on_error == "drop":
        if quarantine_path is None:
            return split_good_bad(parsed, keep)[0]
        return parse_once(parsed, keep, quarantine_path)[0]
    raise ValueError("on_error must be 'fail', 'drop' or 'keep'")


def read_labeled_text(
    spark, path: str, dim: int = DEFAULT_DIM, on_error: str = "drop", quarantine_path: str | None = None
) -> DataFrame:
    """Labelled histogram text files below ``path``. ``on_error``: 'drop'
    (bad lines go to ``quarantine_path`` when given), 'keep' (every line,
    with a ``reason`` column) or 'fail' (the job stops at the first bad line)."""
    parsed = parse_labeled_lines(read_text_lines(spark, path), dim)
    return _apply_on_error(parsed, ["file", "line_no", "label", "file_name", "features"], on_error, quarantine_path)


def read_vector_text(
    spark, path: str, dim: int = DEFAULT_DIM, on_error: str = "drop", quarantine_path: str | None = None
) -> DataFrame:
    """Unlabelled histogram text files below ``path``, with ``on_error`` as
    for ``read_labeled_text``."""
    parsed = parse_vector_lines(read_text_lines(spark, path), dim)
    return _apply_on_error(parsed, ["file", "line_no", "features"], on_error, quarantine_path)


def labeled_line_errors(lines: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Every labelled line that fails parsing, with the first rule it breaks."""
    return parse_labeled_lines(lines, dim).where(F.col("reason").isNotNull()).select(
        "file", "line_no", "reason", "value"
    )


# ---------------------------------------------------------------------------
# Writers


def labeled_text(rows: DataFrame) -> DataFrame:
    """Format labelled rows as text lines ``label,file_name,c0 ... c{dim-1}``.

    The file name and its comma are left out when it is null. Input columns:
    ``file``, ``line_no``, ``label``, ``file_name``, ``features``.
    """
    label = format_number(F.col("label").cast("double"))
    counts = join_numbers(F.col("features"))
    value = F.when(F.col("file_name").isNull(), F.concat_ws(",", label, counts)).otherwise(
        F.concat_ws(",", label, F.col("file_name"), counts)
    )
    return rows.select("file", "line_no", value.alias("value"))


def vector_text(rows: DataFrame) -> DataFrame:
    """Format vectors as text lines ``c0 c1 ... c{dim-1}``."""
    return rows.select("file", "line_no", join_numbers(F.col("features")).alias("value"))


def output_part(key: Column, spark, parts: int | None = None) -> Column:
    """Name of the output file a row goes to: ``part-<n>.txt`` from a hash of
    ``key``, with ``parts`` files (default: the shuffle partition count), so
    that writing new lines is spread over many tasks."""
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.format_string("part-%05d.txt", F.pmod(F.xxhash64(key), F.lit(n)))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``value`` lines as a text folder, one sub-folder per source file.

    Rows are range-partitioned on ``(file, line_no)`` and sorted within each
    partition, so every part file holds consecutive lines in order and a
    very large source file is written by several tasks, not one.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, "file", "line_no")
        .sortWithinPartitions("file", "line_no")
        .select("file", "value")
        .write.mode("overwrite")
        .partitionBy("file")
        .text(path)
    )


def rejects_file_names(rows: DataFrame) -> DataFrame:
    """Labelled rows whose file name cannot be written: a comma in it would
    split the line into too many fields."""
    name = F.col("file_name")
    return rows.where(name.isNotNull() & name.contains(","))
