"""Path expressions.

Paths are split at '/' and kept exactly as written: no percent-decoding,
trimming or case change, so that a folder name is compared byte for byte with
the class dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(path: Column) -> Column:
    return F.split(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Second-to-last '/' segment (the class folder), null when absent."""
    parts = _parts(path)
    return F.when(F.size(parts) >= 2, F.element_at(parts, F.size(parts) - 1))


def file_name_of(path: Column) -> Column:
    """Last '/' segment of a path."""
    parts = _parts(path)
    return F.element_at(parts, F.size(parts))


def segment_after(path: Column, marker: str) -> Column:
    """The segment that follows the first segment equal to ``marker``."""
    parts = _parts(path)
    pos = F.array_position(parts, marker)
    return F.when(pos > 0, F.get(parts, pos.cast("int")))


def is_hidden_name(file_name: Column) -> Column:
    """Names starting with '_' or '.' are hidden, as Hadoop file listings treat them."""
    return file_name.startswith("_") | file_name.startswith(".")
