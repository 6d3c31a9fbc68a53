"""Column expressions shared by the operators."""

from visbag.functions.hashing import md5_prefix_int, seeded_bucket
from visbag.functions.numbers import format_number, join_numbers
from visbag.functions.paths import file_name_of, folder_of, segment_after
from visbag.functions.vectors import (
    array_sum,
    euclidean_distance,
    squared_distance,
)

__all__ = [
    "md5_prefix_int",
    "seeded_bucket",
    "format_number",
    "join_numbers",
    "file_name_of",
    "folder_of",
    "segment_after",
    "array_sum",
    "euclidean_distance",
    "squared_distance",
]
