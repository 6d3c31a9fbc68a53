"""Visual words and word-count histograms.

Stored keypoints may repeat (the same ``(image_id, keypoint_id)`` written
twice as identical rows). Word assignment is map-side and deterministic, so
the repeats are removed *after* assignment, on narrow rows of ids, words and
distances, instead of shuffling the 128-value descriptors.

The histogram is three aggregations over narrow rows, each with bounded
groups even when one image holds a large share of all keypoints: pairs are
de-duplicated by ``(image_id, keypoint_id)``, words are counted by
``(image_id, word_id)`` with map-side partial counts, and only then are an
image's (at most vocabulary-size) word counts gathered into its map.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visbag.functions.vectors import dense_from_counts
from visbag.operators.nearest import assign_nearest

DESCRIPTOR_DIM = 128


def collect_codebook(codebook: DataFrame, max_words: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """Word ids and centroids of a vocabulary table ``(word_id, centroid)``,
    after checking its size."""
    n = codebook.limit(max_words + 1).count()
    if n > max_words:
        raise ValueError(f"vocabulary has more than {max_words} words")
    rows = sorted(codebook.select("word_id", "centroid").collect(), key=lambda r: r["word_id"])
    ids = np.array([r["word_id"] for r in rows], dtype=np.int32)
    dim = len(rows[0]["centroid"]) if rows else DESCRIPTOR_DIM
    cents = np.array([r["centroid"] for r in rows], dtype=np.float64).reshape(len(rows), dim)
    return ids, cents


def assign_words(
    keypoints: DataFrame,
    ids: np.ndarray,
    centroids: np.ndarray,
    keep: tuple[str, ...] = ("image_id", "keypoint_id"),
    shortlist: int | None = None,
    basis: np.ndarray | None = None,
) -> DataFrame:
    """``keep`` columns plus ``word_id`` and ``distance`` of each keypoint row
    (repeats not yet removed)."""
    return assign_nearest(
        keypoints, "descriptor", centroids, ids, list(keep), "word_id", "distance", shortlist, basis
    )


def distinct_words(assigned: DataFrame) -> DataFrame:
    """One row per ``(image_id, keypoint_id)``."""
    return assigned.dropDuplicates(["image_id", "keypoint_id"])


def image_histograms(assigned: DataFrame) -> DataFrame:
    """``(image_id, n_keypoints, counts)`` for every image with keypoints;
    ``counts`` maps each word with at least one keypoint to its count."""
    words = (
        distinct_words(assigned.select("image_id", "keypoint_id", "word_id"))
        .groupBy("image_id", "word_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return words.groupBy("image_id").agg(
        F.sum("n").cast("bigint").alias("n_keypoints"),
        F.map_from_entries(F.collect_list(F.struct("word_id", F.col("n").cast("bigint")))).alias("counts"),
    )


def histograms_for_images(images: DataFrame, hist: DataFrame) -> DataFrame:
    """One row per image of ``images``; images without keypoints get
    ``n_keypoints = 0`` and an empty map."""
    return images.select("image_id").join(hist, "image_id", "left").select(
        "image_id",
        F.coalesce("n_keypoints", F.lit(0)).cast("bigint").alias("n_keypoints"),
        F.coalesce("counts", F.create_map().cast("map<int,bigint>")).alias("counts"),
    )


def dense_histograms(hist: DataFrame, dim: int) -> DataFrame:
    """``(image_id, features)`` with ``dim`` doubles per image."""
    return hist.select("image_id", dense_from_counts(F.col("counts"), dim).alias("features"))


def codebook_basis(centroids: np.ndarray, rank: int = 32) -> np.ndarray:
    """Leading principal directions of the centroids (``dim x rank``), used to
    shortlist candidate words cheaply."""
    centred = centroids - centroids.mean(axis=0, keepdims=True)
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    return np.ascontiguousarray(vt[: min(rank, vt.shape[0])].T)
