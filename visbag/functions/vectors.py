"""Array-of-double vector expressions evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum of a numeric array as a double (0 for an empty array)."""
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v.cast("double"))


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    return array_sum(F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))))


def euclidean_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two equally long arrays."""
    return F.sqrt(squared_distance(a, b))


def dense_from_counts(counts: Column, dim: int) -> Column:
    """Expand a ``map<int, bigint>`` of word counts to ``dim`` doubles, zeros included."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: F.coalesce(F.try_element_at(counts, i), F.lit(0)).cast("double"),
    )
