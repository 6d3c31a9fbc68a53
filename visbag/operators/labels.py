"""Class labels from folder names.

A folder's label is the dictionary position of the class name equal to it
byte for byte (case, spaces and accents matter); a missing or unknown folder
gets -1. The dictionary is a small dimension table, joined by broadcast after
a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visbag.operators.joins import broadcast_if_small

UNKNOWN = -1


def with_label(df: DataFrame, folder_col: str, classes: DataFrame, out: str = "label") -> DataFrame:
    """Add ``out``: the position of ``classes.class_name == df[folder_col]``, or -1."""
    dictionary = classes.select(F.col("class_name").alias("_cn"), F.col("position").cast("int").alias("_pos"))
    joined = df.join(broadcast_if_small(dictionary), df[folder_col] == F.col("_cn"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_pos"), F.lit(UNKNOWN))).drop("_cn", "_pos")


def encode_labels(df: DataFrame, folder_col: str = "folder", classes: DataFrame | None = None, out: str = "label") -> DataFrame:
    """Add the dictionary label of ``folder_col``. Without ``classes`` the
    dictionary is derived from the distinct folder names themselves, in
    case-insensitive alphabetical order."""
    if classes is None:
        classes = dictionary_from_names(df.select(F.col(folder_col).alias("class_name")))
    return with_label(df, folder_col, classes, out)


def dictionary_from_names(names: DataFrame, name_col: str = "class_name") -> DataFrame:
    """Number distinct class names by ``(lower(name), name)`` from 0, the
    case-insensitive alphabetical order of a class dictionary.

    Used when a dictionary must be derived from folder names; the window runs
    over the distinct names only.
    """
    from pyspark.sql import Window

    distinct = names.select(F.col(name_col).alias("class_name")).where(F.col("class_name").isNotNull()).distinct()
    order = Window.orderBy(F.lower("class_name"), "class_name")
    return distinct.select("class_name", (F.row_number().over(order) - 1).cast("int").alias("position"))


def suggest_class(folders: DataFrame, classes: DataFrame, folder_col: str = "folder") -> DataFrame:
    """Add ``suggestion``: the smallest class name equal to the folder after
    trimming spaces and ignoring case, or null."""
    keyed = classes.select(F.lower(F.trim("class_name")).alias("_k"), "class_name")
    best = keyed.groupBy("_k").agg(F.min("class_name").alias("suggestion"))
    return folders.join(
        broadcast_if_small(best), F.lower(F.trim(F.col(folder_col))) == F.col("_k"), "left"
    ).drop("_k")
