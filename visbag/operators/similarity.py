"""Distance joins between histograms.

* ``pairs_between`` / ``pairs_within``: exact range join. The rows of each side
  are ordered by their total count and packed into tiles; tiles whose totals are
  too far apart for any pair are skipped (for any unit vector ``u``,
  ``|u.a - u.b| <= ||a - b||``), all others are compared with one matrix product.
* ``nearest_k``: exact k-nearest neighbours, from the k nearest of each tile.
* ``approx_pairs_within``: candidates share a cell of the total count and a
  random-projection bucket from Spark ML's ``BucketedRandomProjectionLSH``, in
  one of several hash tables. They are a small fraction of all pairs; every
  returned pair carries its exact distance.

Tiles meet in a Cartesian product of two stored tables. Its tasks read the tiles
that they compare, so nothing is written or sent for each pair.

Buckets that hold a large share of the rows are split: rows of a hot bucket on
one side are spread over ``salts`` sub-keys and the other side is
replicated to each, so a hot bucket becomes many tasks (``salted_keys``).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visbag.functions.vectors import array_sum
from visbag.operators.components import connected_components
from visbag.operators.joins import broadcast_if_small
from visbag.operators.ranking import rank_in_groups
from visbag.session import ship_package
from visbag.sources.stored import saved

# Rows per cell above which a cell is split into salted sub-keys.
HOT_CELL_ROWS = 200_000
# Rows of the left and of the right tiles of an exact search.
TILE_ROWS = (4096, 16_384)
CHUNK_ROWS = 512
EXACT_PAIRS = 32_768  # whose differences are in memory at once
# Holds for enough tile pairs of one table to meet each pair of rows once.
IN_ORDER = "left_first <= right_last"


def _projection(features: str, dim: int) -> F.Column:
    return array_sum(F.col(features)) / F.lit(math.sqrt(dim))


def hot_key_salts(df: DataFrame, key: str, hot_rows: int | None = None) -> dict:
    """Keys of ``df`` with more than ``hot_rows`` rows, each with its number
    of salts ``ceil(rows / hot_rows)``. At most ``rows / hot_rows`` keys can
    qualify, so the result is small enough for the driver."""
    hot_rows = HOT_CELL_ROWS if hot_rows is None else hot_rows
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    return {r[key]: math.ceil(r["_n"] / hot_rows) for r in counts.collect()}


def apply_salts(split: DataFrame, fanned: DataFrame, key: str, salts: dict):
    """Add ``_salt``: rows of ``split`` get one salt of their key (from a row
    hash), rows of ``fanned`` are replicated to every salt of their key.
    Keys without salts get salt 0 on both sides."""
    if not salts:
        return split.withColumn("_salt", F.lit(0)), fanned.withColumn("_salt", F.lit(0))
    table = F.create_map(*[x for k, n in salts.items() for x in (F.lit(k), F.lit(n))])
    n_salt = F.coalesce(F.element_at(table, F.col(key)), F.lit(1))
    split = split.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in split.columns]), n_salt).cast("int"))
    fanned = fanned.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salt - 1)))
    return split, fanned


def salted_keys(left: DataFrame, right: DataFrame, key: str, hot_rows: int | None = None):
    """Add ``_salt`` to both sides of an equi-join on ``key``: keys with more
    than ``hot_rows`` rows on the left are split over several salts (left rows
    spread by a hash, right rows replicated to each), so a hot key becomes
    several tasks."""
    return apply_salts(left, right, key, hot_key_salts(left, key, hot_rows))


def _placed(rows: DataFrame, key: F.Column, id_cols: list[str], features: str, dim: int) -> DataFrame:
    """The rows with their ``_key`` and their ``_place`` in its order, stored once
    for all tiles that are made of them."""
    rows = rows.where(F.size(features) == dim).select(*id_cols, features, key.alias("_key"))
    return rank_in_groups(rows, [], ["_key", *id_cols], "_place")


def _tiles(placed: DataFrame, id_cols: list[str], features: str, size: int, name: str) -> DataFrame:
    """Tiles of ``size`` rows with neighbouring keys: ``name``, an array of (id
    columns, features) in id order, the range ``name_low`` to ``name_high`` of the
    keys, and the range ``name_first`` to ``name_last`` of the places."""
    packed = F.sort_array(F.collect_list(F.struct(*id_cols, features))).alias(name)
    ranges = [end(c).alias(f"{name}_{at}") for c, ends in (("_key", ("low", "high")), ("_place", ("first", "last"))) for end, at in zip((F.min, F.max), ends)]
    return saved(placed.groupBy(F.floor(F.col("_place") / size).alias("_tile")).agg(packed, *ranges).drop("_tile"), "tiles")


def _compare_tiles(
    left: DataFrame,
    right: DataFrame,
    id_cols: list[str],
    dim: int,
    near: F.Column,
    search: Callable[[np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]],
) -> DataFrame:
    """What ``search`` finds between the rows of each two tiles that are
    ``near``: ``left_<id>``, ``right_<id>`` and ``distance``."""
    ship_package(left.sparkSession)
    sides = {side: tiles.schema[side].dataType.elementType for side, tiles in (("left", left), ("right", right))}
    ids = [T.StructField(f"{side}_{c}", row[c].dataType) for side, row in sides.items() for c in id_cols]
    schema = T.StructType([*ids, T.StructField("distance", T.DoubleType())])

    def rows_of(column: pa.Array, i: int) -> tuple[list[pa.Array], np.ndarray]:
        *names, features = column[i].values.flatten()
        return names, features.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in range(batch.num_rows):
                (a_ids, a), (b_ids, b) = (rows_of(batch.column(side), t) for side in ("left", "right"))
                for i, j, distance in search(a, b):
                    found = [c.take(pa.array(i)) for c in a_ids] + [c.take(pa.array(j)) for c in b_ids]
                    yield pa.RecordBatch.from_arrays([*found, pa.array(distance)], names=schema.names)

    # The hint asks for a Cartesian product, which never sends a whole side to a task.
    pairs = left.join(right.hint("shuffle_replicate_nl"), near)
    return pairs.select("left", "right").mapInArrow(run, schema)


def _gaps(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, squared distances, their largest error)`` for some rows of
    ``a`` at a time and all of ``b``. Single precision is enough to choose the
    pairs worth an exact distance."""
    kind = np.float32 if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) < 1e15 else np.float64
    size, others = (a * a).sum(axis=1), (b * b).sum(axis=1)
    # One product of longer rows gives |a|^2 + |b|^2 - 2 a.b.
    left = np.column_stack([-2 * a, size, np.ones(len(a))]).astype(kind)
    right = np.column_stack([b, np.ones(len(b)), others]).astype(kind).T
    error = (a.shape[1] + 10) * 1.2e-7 * (size + others.max(initial=0))
    for s in range(0, len(a), CHUNK_ROWS):
        yield s, left[s : s + CHUNK_ROWS] @ right, error[s : s + CHUNK_ROWS, None].astype(kind)


def _exact(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distances of the pairs ``(i, j)``."""
    parts = [((a[i[s : s + EXACT_PAIRS]] - b[j[s : s + EXACT_PAIRS]]) ** 2).sum(axis=1) for s in range(0, len(i), EXACT_PAIRS)]
    return np.sqrt(np.concatenate([np.zeros(0), *parts]))


def _reach(gap: np.ndarray, k: int) -> np.ndarray:
    """For each row a bound that ``k`` of its values keep, or all if there are
    fewer. The columns are dealt to groups, and the k-th smallest of the groups'
    least values is such a bound; finding it is faster than sorting the row."""
    n = max(4 * k, 128)
    least = gap[:, :n].copy()
    for s in range(n, gap.shape[1], n):
        part = gap[:, s : s + n]
        np.minimum(least[:, : part.shape[1]], part, out=least[:, : part.shape[1]])
    last = min(k, gap.shape[1]) - 1
    return np.partition(least, last, axis=1)[:, last, None]


def _within(r: float) -> Callable:
    """A search for all pairs of two tiles within distance ``r``."""

    def search(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for s, gap, error in _gaps(a, b):
            i, j = np.divmod(np.flatnonzero(gap <= r * r + error), len(b))
            distance = _exact(a, b, i + s, j)
            near = distance <= r
            yield i[near] + s, j[near], distance[near]

    return search


def _near_tiles(left: DataFrame, right: DataFrame, max_distance: float, id_cols: list[str], features: str, dim: int, once: bool = False) -> DataFrame:
    """Pairs within ``max_distance`` of rows placed by their totals. With ``once``,
    both sides are the same rows, and a pair may come in one order only."""
    r = float(max_distance)
    tiles = _tiles(left, id_cols, features, TILE_ROWS[0], "left"), _tiles(right, id_cols, features, TILE_ROWS[1], "right")
    reach = r * (1 + 1e-9) + 1e-9
    near = (F.col("left_low") <= F.col("right_high") + reach) & (F.col("right_low") <= F.col("left_high") + reach)
    return _compare_tiles(*tiles, id_cols, dim, near & F.expr(IN_ORDER) if once else near, _within(r))


def pairs_between(
    left_rows: DataFrame,
    right_rows: DataFrame,
    max_distance: float,
    id_cols: list[str],
    features: str = "features",
    dim: int = 200,
) -> DataFrame:
    """Every pair (a from ``left_rows``, b from ``right_rows``) with
    ``||a - b|| <= max_distance``.

    Output: ``left_<id>``, ``right_<id>`` for each id column and ``distance``.
    """
    left, right = (_placed(rows, _projection(features, dim), id_cols, features, dim) for rows in (left_rows, right_rows))
    return _near_tiles(left, right, max_distance, id_cols, features, dim)


def pairs_within(rows: DataFrame, max_distance: float, id_cols: list[str], features: str = "features", dim: int = 200, once: bool = False) -> DataFrame:
    """Every ordered pair (a, b) of ``rows``, a = b included, with
    ``||a - b|| <= max_distance``. With ``once``, only one of (a, b) and (b, a) is
    sure to be there, which takes about half the work."""
    placed = _placed(rows, _projection(features, dim), id_cols, features, dim)
    return _near_tiles(placed, placed, max_distance, id_cols, features, dim, once)


def near_copy_groups(rows: DataFrame, max_distance: float, id_cols: list[str], features: str = "features", dim: int = 200) -> DataFrame:
    """The id columns of every row, those of the first row of its group as
    ``group_<id>``, and ``n_group``, the group's number of rows.

    Rows within ``max_distance`` are in one group, and so are all that a chain of
    such rows connects. Equal rows are joined first and searched once, so a
    vector repeated a million times makes no pairs.
    """
    kind = F.sha2(F.array_join(F.col(features).cast("array<string>"), " "), 256).alias("_kind")
    ranked = rank_in_groups(rows.select(*id_cols, features), [], id_cols, "_id").select("*", kind)
    ranked = saved(ranked, "ranked")
    kinds = saved(ranked.groupBy("_kind").agg(F.min("_id").alias("_head"), F.min_by(features, "_id").alias(features)), "kinds")
    pairs = pairs_within(kinds, max_distance, ["_head"], features, dim, once=True).where("left__head <> right__head")
    # Stored, as the search for components reads its links in few tasks, and twice.
    groups = connected_components(saved(pairs.drop("distance"), "pairs"), "left__head", "right__head")
    groups = kinds.join(groups, F.col("_head") == F.col("node"), "left").select("_kind", F.coalesce("component", "_head").alias("_group"))
    members = saved(ranked.select(*id_cols, "_id", "_kind").join(broadcast_if_small(groups), "_kind"), "members")
    heads = members.groupBy("_group").agg(F.count("*").alias("n_group"), *[F.min_by(c, "_id").alias(f"group_{c}") for c in id_cols])
    several = broadcast_if_small(heads.where("n_group > 1"))
    own = [F.coalesce(f"group_{c}", c).alias(f"group_{c}") for c in id_cols]
    return members.join(several, "_group", "left").select(*id_cols, *own, F.coalesce("n_group", F.lit(1)).cast("long").alias("n_group"))


def approx_pairs_within(
    rows: DataFrame,
    max_distance: float,
    id_cols: list[str],
    features: str = "features",
    dim: int = 200,
    tables: int = 4,
    bucket_length: float = 4.0,
    seed: int = 13,
) -> DataFrame:
    """Most unordered pairs of distinct rows within ``max_distance``, each once,
    ``left`` before ``right`` in id order, with exact distances."""
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import array_to_vector, vector_to_array

    r = float(max_distance)
    if rows.isEmpty():
        return pairs_within(rows, r, id_cols, features, dim)
    vecs = rows.select(*id_cols, features, array_to_vector(features).alias("_v"))
    lsh = BucketedRandomProjectionLSH(
        inputCol="_v", outputCol="_h", bucketLength=bucket_length, numHashTables=tables, seed=seed
    ).fit(vecs)
    hashed = lsh.transform(vecs).select(
        *id_cols,
        features,
        F.floor(_projection(features, dim) / F.lit(r)).alias("_cell"),
        F.posexplode(F.transform("_h", lambda h: vector_to_array(h)[0])).alias("_t", "_b"),
    )
    # Rows of one bucket are neighbours, so a tile holds several small buckets or
    # a part of a large one. Tiles without a common bucket aren't compared.
    bucket = F.struct("_t", "_cell", "_b")
    placed = _placed(hashed, bucket, id_cols, features, dim)
    left, right = (_tiles(placed, id_cols, features, size, side) for size, side in zip(TILE_ROWS, ("left", "right")))
    shared = (F.col("left_low") <= F.col("right_high")) & (F.col("right_low") <= F.col("left_high"))
    found = _compare_tiles(left, right, id_cols, dim, shared & F.expr(IN_ORDER), _within(r))
    one, other = (F.struct(*[F.col(f"{side}_{c}").alias(c) for c in id_cols]) for side in ("left", "right"))
    pairs = found.where(one != other).select(F.least(one, other).alias("left"), F.greatest(one, other).alias("right"), "distance")
    named = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("left", "right") for c in id_cols]
    return pairs.dropDuplicates(["left", "right"]).select(*named, "distance")


def nearest_k(queries: DataFrame, candidates: DataFrame, k: int, id_cols: list[str], features: str = "features", dim: int = 200) -> DataFrame:
    """Exact k nearest candidates of every query (ties by candidate id).

    Output: the query's id columns, ``rank`` (1 = nearest), ``neighbor_<id>``
    for each id column, and ``distance``. A query gets every candidate when
    fewer than ``k`` exist.

    Of equal candidates only the first ``k`` can be among the nearest; the others
    are left out, so that a histogram stored many times makes no long ties.
    """
    copy = F.row_number().over(Window.partitionBy(features).orderBy(*id_cols))
    first = candidates.select(*id_cols, features, copy.alias("_copy")).where(F.col("_copy") <= k).drop("_copy")
    sides = zip((queries, first), TILE_ROWS, ("left", "right"))
    left, right = (_tiles(_placed(rows, _projection(features, dim), id_cols, features, dim), id_cols, features, size, side) for rows, size, side in sides)

    def search(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for s, gap, error in _gaps(a, b):
            i, j = np.divmod(np.flatnonzero(gap <= _reach(gap, k) + 2 * error), len(b))
            distance = _exact(a, b, i + s, j)
            order = np.lexsort((j, distance, i))  # j is in id order
            i, j, distance = i[order], j[order], distance[order]
            nearest = np.arange(len(i)) - np.searchsorted(i, i) < k
            yield i[nearest] + s, j[nearest], distance[nearest]

    found = _compare_tiles(left, right, id_cols, dim, F.lit(True), search)
    named = found.select(*[F.col(f"left_{c}").alias(c) for c in id_cols], *[F.col(f"right_{c}").alias(f"neighbor_{c}") for c in id_cols], "distance")
    order = Window.partitionBy(*id_cols).orderBy("distance", *[f"neighbor_{c}" for c in id_cols])
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*id_cols, "rank", *[f"neighbor_{c}" for c in id_cols], "distance")
