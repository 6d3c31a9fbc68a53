"""Exact de-duplication by chunk recipes.

A text is cut into chunks where its own content says so. Each distinct chunk
gets an identifier that is verified to stand for one text only, and documents
are then compared by their ordered lists of identifiers. The text itself moves
once, as distinct chunks; a long document is afterwards a short list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visbag.sources.stored import saved

SPACES = r"[\x20\x09-\x0D]+"
# At least 252 characters, then up to the first place where the letters around
# a space fall in these ranges; 4096 characters where there is no such place.
CHUNK = r"(?s).{252,4092}?[a-m][n-z] [a-m]|.{1,4096}"


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def chunks(text: Column) -> Column:
    """Content-defined chunks of a text; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int) -> Column:
    return F.array(F.xxhash64(chunk, F.lit(seed)), F.xxhash64(F.lit(seed), chunk))


def verified_seed(texts: DataFrame, text: Column) -> int:
    """A seed under which no two different chunks share an identifier.

    Every distinct chunk is compared as text with those of the same
    identifier; if any differ, the next seed is tried.
    """
    parts = texts.select(F.explode(chunks(text)).alias("chunk"))
    seed = 0
    while True:
        known = parts.select(_identifier("chunk", seed).alias("id"), "chunk").distinct()
        if known.groupBy("id").count().where("count > 1").isEmpty():
            return seed
        seed += 1


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (smallest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they differ only in white space; null equals empty.
    Rows that repeat an id and its text are the same document and share its
    ``kept``. A null id never stays unless all ids of the group are null.
    Other columns are ignored; an empty table gives an empty table.
    """
    text = normalised(F.col(text_col))
    seed = verified_seed(docs, text)
    recipe = F.flatten(F.transform(chunks(F.col("_text")), lambda c: _identifier(c, seed)))
    recipes = saved(
        docs.select(F.col(id_col), text.alias("_text")).select(
            id_col, F.sha2(F.col("_text"), 256).alias("text_sha256"), recipe.alias("recipe")
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
