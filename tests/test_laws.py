"""Laws of the jobs whose results are not fixed row for row, on the test tables."""

from __future__ import annotations

import numpy as np
import pytest

from visbag.plans import archive_jobs, logistic_jobs, text_jobs


def _vectors(spark, folder, prefix):
    rows = text_jobs.vector_rows(spark, folder, prefix, quarantine=False).collect()
    return np.array([r["features"] for r in rows]), rows


def test_vocabulary_laws_on_keypoints(spark, sf001):
    vocab = archive_jobs.fit_vocabulary_sampled(spark, sf001).collect()
    kp = spark.read.parquet(f"{sf001}/keypoints.parquet")
    sample = archive_jobs.distinct_descriptors(archive_jobs.sample_images(kp)).collect()
    desc = np.array([r["descriptor"] for r in sample], dtype=float)
    cents = np.array([r["centroid"] for r in sorted(vocab, key=lambda r: r["word_id"])])
    assert sum(r["size"] for r in vocab) == len(desc)
    assert min(r["size"] for r in vocab) > 0
    assert len(vocab) == min(200, len({tuple(d) for d in desc}))
    nearest = np.argmin(((desc[:, None, :] - cents[None]) ** 2).sum(axis=2), axis=1)
    for w in range(len(cents)):
        assert np.abs(desc[nearest == w].mean(axis=0) - cents[w]).max() <= 0.5


def test_sampled_vocabulary_histograms_sum(spark, sf001):
    hist = archive_jobs.featurize_archive_sampled_vocabulary(spark, sf001).collect()
    assert len(hist) == spark.read.parquet(f"{sf001}/archive_images.parquet").count()
    assert all(sum(r["counts"].values()) == r["n_keypoints"] for r in hist)


def test_logistic_reload_predicts_the_same(spark, sf001):
    pred = {(r["file"], r["line_no"]): r for r in logistic_jobs.predict_logistic(spark, sf001).collect()}
    same = logistic_jobs.save_load_logistic_model(spark, sf001).collect()
    assert len(same) == len(pred)
    for r in same:
        assert r["prediction_before"] == r["prediction_after"] == pred[(r["file"], r["line_no"])]["prediction"]
    assert all(0 < p["probability"] <= 1 for p in pred.values())


def test_vocabulary_usage_totals(spark, sf001):
    usage = archive_jobs.vocabulary_usage(spark, sf001).collect()
    kp = spark.read.parquet(f"{sf001}/keypoints.parquet").select("image_id", "keypoint_id").distinct().count()
    assert len(usage) == 200 and sum(r["n_keypoints"] for r in usage) == kp
