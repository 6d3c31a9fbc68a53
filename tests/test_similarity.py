"""Distance joins checked against brute force on generated histograms."""

from __future__ import annotations

import numpy as np
import pytest

from visbag.operators import similarity as S

SCHEMA = "file string, line_no bigint, features array<double>"


def _data(seed: int = 1, n: int = 120, dim: int = 20):
    rng = np.random.default_rng(seed)
    base = rng.poisson(3.0, size=(n, dim)).astype(float)
    base[10:40] = base[10]  # a crowd of identical rows in one cell
    base[50] = base[49] + np.r_[1, 0, -1, np.zeros(dim - 3)]  # a near copy
    base[60] = base[59]
    base[70:75] = rng.poisson(60.0, size=(5, dim))
    return base


def _frame(spark, x, prefix="f"):
    return spark.createDataFrame([(prefix, i, [float(v) for v in row]) for i, row in enumerate(x)], SCHEMA)


def _dist(a, b):
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


@pytest.mark.parametrize("hot_rows", [1_000_000, 5])
def test_pairs_within_matches_brute_force(spark, hot_rows, monkeypatch):
    monkeypatch.setattr(S, "HOT_CELL_ROWS", hot_rows)
    x = _data()
    got = S.pairs_within(_frame(spark, x), 6.0, ["file", "line_no"], dim=x.shape[1])
    pairs = {(r["left_line_no"], r["right_line_no"]): r["distance"] for r in got.collect()}
    d = _dist(x, x)
    want = {(i, j): d[i, j] for i in range(len(x)) for j in range(len(x)) if d[i, j] <= 6.0}
    assert set(pairs) == set(want)
    assert all(pairs[k] == pytest.approx(v) for k, v in want.items())


def test_salted_keys_split_hot_cells(spark):
    left = spark.createDataFrame([(1, i) for i in range(20)] + [(2, 0)], "k int, v int")
    right = spark.createDataFrame([(1, 100), (2, 200)], "k int, w int")
    l2, r2 = S.salted_keys(left, right, "k", hot_rows=5)
    assert r2.where("k = 1").count() == 4 and r2.where("k = 2").count() == 1
    joined = l2.join(r2, ["k", "_salt"])
    assert joined.count() == 21


def test_approx_pairs_are_exact_and_recall_most(spark):
    x = _data(seed=2)
    got = S.approx_pairs_within(_frame(spark, x), 6.0, ["file", "line_no"], dim=x.shape[1]).collect()
    d = _dist(x, x)
    want = {(i, j) for i in range(len(x)) for j in range(i + 1, len(x)) if d[i, j] <= 6.0}
    keys = [(r["left_line_no"], r["right_line_no"]) for r in got]
    assert len(keys) == len(set(keys))
    assert set(keys) <= want
    assert all(r["distance"] == pytest.approx(d[r["left_line_no"], r["right_line_no"]]) for r in got)
    assert len(set(keys)) >= 0.9 * len(want)


@pytest.mark.parametrize("n_candidates,hot_rows", [(3, 1_000_000), (80, 1_000_000), (80, 4)])
def test_nearest_k_matches_brute_force(spark, n_candidates, hot_rows, monkeypatch):
    monkeypatch.setattr(S, "HOT_CELL_ROWS", hot_rows)
    x = _data(seed=3)
    cand, qry = x[:n_candidates], x[80:]
    got = S.nearest_k(_frame(spark, qry, "q"), _frame(spark, cand, "c"), 5, ["file", "line_no"], dim=x.shape[1])
    rows = {}
    for r in got.collect():
        rows.setdefault(r["line_no"], []).append((r["rank"], r["neighbor_line_no"], r["distance"]))
    d = _dist(qry, cand)
    for q in range(len(qry)):
        order = sorted(range(len(cand)), key=lambda c: (round(d[q, c], 9), c))[:5]
        mine = sorted(rows[q])
        assert [c for _, c, _ in mine] == order
        assert [rank for rank, _, _ in mine] == list(range(1, len(order) + 1))


def test_pairs_between_two_tables(spark):
    x = _data(seed=4)
    left, right = x[:60], x[50:]
    got = S.pairs_between(_frame(spark, left, "a"), _frame(spark, right, "b"), 6.0, ["file", "line_no"], dim=x.shape[1])
    pairs = {(r["left_line_no"], r["right_line_no"]): r["distance"] for r in got.collect()}
    d = _dist(left, right)
    want = {(i, j): d[i, j] for i in range(len(left)) for j in range(len(right)) if d[i, j] <= 6.0}
    assert set(pairs) == set(want) and len(want) > 0
    assert all(pairs[k] == pytest.approx(v) for k, v in want.items())


def test_pairs_within_compares_tiles_of_any_size(spark, monkeypatch):
    monkeypatch.setattr(S, "TILE_ROWS", (7, 11))
    x = _data(seed=5)
    got = S.pairs_within(_frame(spark, x), 6.0, ["file", "line_no"], dim=x.shape[1]).collect()
    d = _dist(x, x)
    assert sorted((r["left_line_no"], r["right_line_no"]) for r in got) == sorted(zip(*np.nonzero(d <= 6.0)))


def test_nearest_k_merges_tiles_and_many_equal_candidates(spark, monkeypatch):
    monkeypatch.setattr(S, "TILE_ROWS", (7, 11))
    x = _data(seed=6)
    got = S.nearest_k(_frame(spark, x, "q"), _frame(spark, x, "c"), 5, ["file", "line_no"], dim=x.shape[1]).collect()
    d = _dist(x, x)
    want = {(q, rank + 1, c) for q in range(len(x)) for rank, c in enumerate(np.lexsort((np.arange(len(x)), d[q]))[:5])}
    assert {(r["line_no"], r["rank"], r["neighbor_line_no"]) for r in got} == want


def test_reach_keeps_the_nearest_and_few_others():
    gap = np.random.default_rng(8).random((50, 1000))
    for n, k in [(1000, 5), (1000, 200), (130, 5), (3, 5)]:
        kept = (gap[:, :n] <= S._reach(gap[:, :n], k)).sum(axis=1)
        assert kept.min() >= min(k, n) and kept.mean() <= 2 * k


def test_near_copy_groups_span_tiles(spark, monkeypatch):
    monkeypatch.setattr(S, "TILE_ROWS", (7, 11))
    x = np.zeros((60, 4))
    x[:, 0] = np.arange(60) // 20 * 1000 + np.arange(60) % 20 * 5  # three chains
    got = S.near_copy_groups(_frame(spark, x), 6.0, ["file", "line_no"], dim=4).collect()
    assert {(r["line_no"], r["group_line_no"], r["n_group"]) for r in got} == {(i, i // 20 * 20, 20) for i in range(60)}


def _count_compared(spark, monkeypatch):
    """Counts the pairs of rows that range searches compare."""
    compared, within = spark.sparkContext.accumulator(0), S._within

    def counted(r):
        search = within(r)

        def run(a, b):
            compared.add(len(a) * len(b))
            return search(a, b)

        return run

    monkeypatch.setattr(S, "_within", counted)
    return compared


def test_near_copy_groups_compare_each_two_rows_once(spark, monkeypatch):
    compared = _count_compared(spark, monkeypatch)
    monkeypatch.setattr(S, "TILE_ROWS", (10, 10))
    x = np.arange(60)[:, None] / [30, 60, 60, 60]  # one chain; all tiles are near each other
    assert {r["n_group"] for r in S.near_copy_groups(_frame(spark, x), 6.0, ["file", "line_no"], dim=4).collect()} == {60}
    assert compared.value == 6 * 7 / 2 * 100


def test_approx_pairs_are_found_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(S, "TILE_ROWS", (7, 11))
    x = _data(seed=7)
    got = S.approx_pairs_within(_frame(spark, x), 6.0, ["file", "line_no"], dim=x.shape[1]).collect()
    d = np.triu(_dist(x, x) <= 6.0, 1)
    keys = [(r["left_line_no"], r["right_line_no"]) for r in got]
    assert len(keys) == len(set(keys)) and all(d[k] for k in keys) and len(keys) >= 0.9 * d.sum()


def test_approx_pairs_compare_each_two_tiles_once(spark, monkeypatch):
    compared = _count_compared(spark, monkeypatch)
    monkeypatch.setattr(S, "TILE_ROWS", (10, 10))
    x = np.ones((60, 4))  # all in one bucket of the one table
    pairs = S.approx_pairs_within(_frame(spark, x), 6.0, ["file", "line_no"], dim=4, tables=1).collect()
    assert {(r["left_line_no"], r["right_line_no"]) for r in pairs} == {(i, j) for j in range(60) for i in range(j)}
    assert len(pairs) == 60 * 59 / 2 and compared.value == 6 * 7 / 2 * 100
