"""Nearest-centroid assignment over Arrow batches.

Assigning a descriptor or histogram to its nearest centroid is a
broadcast nearest-neighbour join: the centroid table is small and of fixed
size (a vocabulary, a k-means model), while the vectors are the big side.
Each task receives the centroids once, reads its rows in Arrow batches and
computes all distances of a batch with one matrix product, so the work is
map-side and nothing is shuffled.

Distances are found with ``|x|^2 - 2 x.c + |c|^2``; where two centroids come
within rounding of each other the tie is settled on exactly computed
distances, lowest id first. The reported distance is always recomputed
exactly from the differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from visbag.session import ship_package

# A broadcast model above this size is refused rather than sent to every task.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
_CHUNK_ROWS = 4096


def check_broadcast_size(array: np.ndarray, what: str, limit: int = MAX_BROADCAST_BYTES) -> None:
    """Refuse to ship a model larger than ``limit`` bytes to every task."""
    if array.nbytes > limit:
        raise ValueError(f"{what} is {array.nbytes} bytes, above the broadcast limit of {limit}")


def list_column_to_matrix(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """A list column as an ``n x dim`` float64 matrix and a validity mask.

    Rows that are null, have another length or hold a null value are invalid;
    their matrix rows are zeros.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    out = np.zeros((n, dim), dtype=np.float64)
    if n == 0:
        return out, np.zeros(0, dtype=bool)
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    valid = lengths == dim
    if valid.all() and column.values.null_count == 0 and column.offset == 0:
        flat = column.values.to_numpy(zero_copy_only=False)
        start = column.offsets[0].as_py()
        out[:] = flat[start : start + n * dim].reshape(n, dim)
        return out, valid
    for i in np.nonzero(valid)[0]:
        item = column[int(i)].values
        if item.null_count:
            valid[i] = False
            continue
        out[i] = item.to_numpy(zero_copy_only=False)
    return out, valid


def nearest_rows(x: np.ndarray, centroids: np.ndarray, c_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid (lowest index on ties) and its exact distance."""
    d2 = (x * x).sum(axis=1)[:, None] - 2.0 * (x @ centroids.T) + c_norms[None, :]
    best = d2.min(axis=1)
    tol = 1e-9 * np.maximum(1.0, np.abs(best)) + 1e-9
    near = d2 <= (best + tol)[:, None]
    idx = near.argmax(axis=1)
    multi = np.nonzero(near.sum(axis=1) > 1)[0]
    for r in multi:
        cand = np.nonzero(near[r])[0]
        diff = centroids[cand] - x[r]
        exact = (diff * diff).sum(axis=1)
        idx[r] = cand[int(np.argmin(exact))]
    diff = x - centroids[idx]
    dist = np.sqrt((diff * diff).sum(axis=1))
    return idx, dist


def shortlist_rows(
    x: np.ndarray, centroids: np.ndarray, basis: np.ndarray, c_proj: np.ndarray, shortlist: int
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate nearest centroid: rank centroids in a low-dimensional
    projection, keep the ``shortlist`` closest there, and pick the exactly
    nearest of those."""
    xp = x @ basis
    d2 = (xp * xp).sum(axis=1)[:, None] - 2.0 * (xp @ c_proj.T) + (c_proj * c_proj).sum(axis=1)[None, :]
    m = min(shortlist, centroids.shape[0])
    cand = np.argpartition(d2, m - 1, axis=1)[:, :m]
    diff = centroids[cand] - x[:, None, :]
    exact = (diff * diff).sum(axis=2)
    pick = np.argmin(exact, axis=1)
    rows = np.arange(x.shape[0])
    return cand[rows, pick], np.sqrt(exact[rows, pick])


def assign_nearest(
    df: DataFrame,
    vector_col: str,
    centroids: np.ndarray,
    ids: np.ndarray,
    keep: list[str],
    id_name: str = "word_id",
    distance_name: str = "distance",
    shortlist: int | None = None,
    basis: np.ndarray | None = None,
) -> DataFrame:
    """Add the nearest centroid's id and the exact distance to it.

    ``keep`` columns pass through unchanged. Rows whose vector is null or of
    the wrong length, and all rows if there are no centroids, get null id and
    distance. With ``shortlist`` and
    ``basis`` the search is approximate (see ``shortlist_rows``).
    """
    centroids = np.ascontiguousarray(centroids, dtype=np.float64)
    ids = np.asarray(ids, dtype=np.int32)
    check_broadcast_size(centroids, "centroid table")
    dim = centroids.shape[1]
    c_norms = (centroids * centroids).sum(axis=1)
    c_proj = centroids @ basis if basis is not None else None
    approx = shortlist is not None and basis is not None

    fields = [df.schema[c] for c in keep]
    schema = T.StructType(
        fields
        + [
            T.StructField(id_name, T.IntegerType(), True),
            T.StructField(distance_name, T.DoubleType(), True),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            out_id = np.zeros(n, dtype=np.int32)
            out_dist = np.zeros(n, dtype=np.float64)
            x, valid = list_column_to_matrix(batch.column(vector_col), dim)
            valid &= len(centroids) > 0
            for s in range(0, n if len(centroids) else 0, _CHUNK_ROWS):
                e = min(n, s + _CHUNK_ROWS)
                if approx:
                    idx, dist = shortlist_rows(x[s:e], centroids, basis, c_proj, shortlist)
                else:
                    idx, dist = nearest_rows(x[s:e], centroids, c_norms)
                out_id[s:e] = ids[idx]
                out_dist[s:e] = dist
            arrays = [batch.column(c) for c in keep]
            arrays.append(pa.array(out_id, type=pa.int32(), mask=~valid))
            arrays.append(pa.array(out_dist, type=pa.float64(), mask=~valid))
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [id_name, distance_name])

    ship_package(df.sparkSession)
    return df.select(*dict.fromkeys(keep + [vector_col])).mapInArrow(run, schema)


def assign_nearest_multi(
    df: DataFrame,
    vector_col: str,
    codebooks: list[np.ndarray],
    keep: list[str],
    out: str = "words",
) -> DataFrame:
    """Nearest centroid index in each of several centroid tables, in one pass.

    Adds ``out``: an ``array<int>`` with one index per table, in order (null
    for rows whose vector is invalid). Reading the vectors once serves every
    table, which matters when the vectors are the big side.
    """
    books = [np.ascontiguousarray(c, dtype=np.float64) for c in codebooks]
    for b in books:
        check_broadcast_size(b, "centroid table")
    dim = books[0].shape[1]
    norms = [(b * b).sum(axis=1) for b in books]
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField(out, T.ArrayType(T.IntegerType(), False), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            x, valid = list_column_to_matrix(batch.column(vector_col), dim)
            idx = np.zeros((n, len(books)), dtype=np.int32)
            for s in range(0, n, _CHUNK_ROWS):
                e = min(n, s + _CHUNK_ROWS)
                for j, (b, nb) in enumerate(zip(books, norms)):
                    idx[s:e, j] = nearest_rows(x[s:e], b, nb)[0]
            offsets = pa.array(np.arange(0, n * len(books) + 1, len(books), dtype=np.int32))
            words = pa.ListArray.from_arrays(offsets, pa.array(idx.reshape(-1), pa.int32()), mask=pa.array(~valid))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [words], names=keep + [out])

    ship_package(df.sparkSession)
    return df.select(*dict.fromkeys(keep + [vector_col])).mapInArrow(run, schema)
