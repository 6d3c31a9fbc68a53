"""K-means fits, nearest-centroid assignment and vocabularies."""

from __future__ import annotations

import numpy as np
import pytest
from visbag.operators import histograms as H
from visbag.operators.nearest import assign_nearest

SCHEMA = "id int, features array<double>"


def test_words_histograms_and_ties(spark):
    vocab = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    kp = spark.createDataFrame(
        [
            (1, 0, [1, 1]),
            (1, 1, [9, 0]),
            (1, 2, [5, 0]),
            (2, 0, [0, 9]),
            (2, 1, [1, 12]),
            (2, 1, [1, 12]),
        ],
        "image_id bigint, keypoint_id int, descriptor array<smallint>",
    )
    words = H.assign_words(kp, np.arange(3, dtype=np.int32), vocab)
    got = {(r["image_id"], r["keypoint_id"]): r["word_id"] for r in H.distinct_words(words).collect()}
    assert got == {(1, 0): 0, (1, 1): 1, (1, 2): 0, (2, 0): 2, (2, 1): 2}
    images = spark.createDataFrame([(1,), (2,), (3,)], "image_id bigint")
    hist = H.histograms_for_images(images, H.image_histograms(words))
    dense = {r["image_id"]: r["features"] for r in H.dense_histograms(hist, 3).collect()}
    assert dense == {1: [2.0, 1.0, 0.0], 2: [0.0, 0.0, 2.0], 3: [0.0, 0.0, 0.0]}
    counts = {r["image_id"]: (r["n_keypoints"], r["counts"]) for r in hist.collect()}
    assert counts[3] == (0, {})


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    cents = rng.integers(0, 255, size=(20, 16)).astype(float)
    cents[7] = cents[3]
    x = rng.integers(0, 255, size=(300, 16)).astype(float)
    x[:5] = cents[3]
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], SCHEMA)
    got = {r["id"]: (r["c"], r["d"]) for r in assign_nearest(df, "features", cents, np.arange(20), ["id"], "c", "d").collect()}
    d = np.sqrt(((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
    for i in range(len(x)):
        assert got[i][0] == int(np.argmin(d[i]))
        assert got[i][1] == pytest.approx(d[i].min())
    assert all(got[i][0] == 3 for i in range(5))


def test_shortlist_assignment_is_close(spark):
    rng = np.random.default_rng(2)
    cents = rng.normal(100, 40, size=(50, 32))
    x = cents[rng.integers(0, 50, 400)] + rng.normal(0, 15, size=(400, 32))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], SCHEMA)
    basis = H.codebook_basis(cents, 8)
    approx = assign_nearest(df, "features", cents, np.arange(50), ["id"], "c", "d", shortlist=10, basis=basis)
    d = np.sqrt(((x[:, None, :] - cents[None]) ** 2).sum(axis=2))
    got = {r["id"]: (r["c"], r["d"]) for r in approx.collect()}
    hits = sum(got[i][0] == int(np.argmin(d[i])) for i in range(400))
    assert hits >= 0.95 * 400
    assert all(got[i][1] <= 1.2 * d[i].min() + 1e-9 for i in range(400))
    assert all(got[i][1] == pytest.approx(d[i, got[i][0]]) for i in range(400))


def test_multi_codebook_assignment_matches_single(spark):
    from visbag.operators.nearest import assign_nearest_multi

    rng = np.random.default_rng(9)
    books = [rng.normal(0, 5, size=(k, 6)) for k in (3, 7, 11)]
    x = rng.normal(0, 5, size=(200, 6))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], SCHEMA)
    multi = {r["id"]: r["words"] for r in assign_nearest_multi(df, "features", books, ["id"]).collect()}
    for j, b in enumerate(books):
        single = {r["id"]: r["c"] for r in assign_nearest(df, "features", b, np.arange(len(b)), ["id"], "c", "d").collect()}
        assert all(multi[i][j] == single[i] for i in single)
