"""Number formatting for the histogram text format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers below this magnitude print through a 64-bit integer.
_WHOLE_LIMIT = 1e18


def format_number(v: Column) -> Column:
    """Whole numbers without a decimal point (12, not 12.0); others in the
    JVM's shortest round-trip form (4.5, 1.0E-7)."""
    whole = (v == F.floor(v)) & (F.abs(v) < F.lit(_WHOLE_LIMIT))
    return F.when(whole, v.cast("bigint").cast("string")).otherwise(v.cast("string"))


def join_numbers(values: Column) -> Column:
    """Numbers of an array joined by single spaces."""
    return F.array_join(F.transform(values, format_number), " ")
