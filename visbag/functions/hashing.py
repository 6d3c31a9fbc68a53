"""Deterministic hashing used for splits, folds and samples.

Splitting on a hash of a row's identity (rather than ``randomSplit``) makes
the side of a row independent of partitioning, file order and retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first 8 hex digits of the MD5 of ``text`` (UTF-8)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_bucket(seed: str, key: Column, buckets: int) -> Column:
    """``md5_prefix_int(seed || ':' || key) mod buckets``."""
    return F.pmod(md5_prefix_int(F.concat(F.lit(f"{seed}:"), key)), F.lit(buckets))


def line_key(file_col: str = "file", line_col: str = "line_no") -> Column:
    """Identity of a text line: ``file || ':' || line_no``."""
    return F.concat(F.col(file_col), F.lit(":"), F.col(line_col).cast("string"))
