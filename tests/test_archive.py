"""Archive jobs on the test tables: approximations, validation, resume."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from visbag.plans import archive_jobs as A
from visbag.sources import lines as L


def test_approx_words_within_stated_accuracy(spark, sf001):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in A.assign_visual_words(spark, sf001).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in A.approx_assign_visual_words(spark, sf001).collect()}
    assert set(exact) == set(approx)
    same = sum(exact[k][0] == approx[k][0] for k in exact)
    assert same >= 0.95 * len(exact)
    assert all(approx[k][1] <= 1.2 * exact[k][1] + 1e-9 for k in exact)


def test_approx_quantiles_within_rank_error(spark, sf001):
    m = A._image_m(spark, sf001).collect()
    groups = {}
    for r in m:
        groups.setdefault(r["class_folder"], []).append(r["m"])
    for r in A.approx_keypoint_quantiles(spark, sf001).collect():
        values = sorted(groups[r["class_folder"]])
        n = len(values)
        assert r["n_images"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = int(np.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    kp = spark.read.parquet(f"{sf001}/keypoints.parquet")
    exact = {r[0]: r[1] for r in kp.groupBy("class_folder").agg(F.count_distinct("descriptor")).collect()}
    for r in A.approx_distinct_descriptors(spark, sf001).collect():
        assert abs(r["approx_distinct"] - exact[r["class_folder"]]) <= 0.05 * exact[r["class_folder"]]


def test_validate_keypoints_writes_clean_and_quarantine(spark, sf001, scratch):
    issues = A.validate_keypoints(spark, sf001, scratch)
    kp = spark.read.parquet(f"{sf001}/keypoints.parquet")
    pairs = kp.select("image_id", "keypoint_id").distinct().count()
    clean = spark.read.parquet(f"{scratch}/clean")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert clean.count() + quarantine.count() == pairs
    assert clean.select("image_id", "keypoint_id").distinct().count() == clean.count()
    repeated = issues.where("issue = 'repeated'").collect()
    assert all(r["n_rows"] > 1 for r in repeated)


def test_featurize_archive_resumes_and_reads_back(spark, sf001, scratch):
    first = A.featurize_archive_images(spark, sf001, scratch)
    again = A.featurize_archive_images(spark, sf001, scratch)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    lines = spark.read.text(f"{scratch}/lines").select(
        F.lit("f").alias("file"), F.monotonically_increasing_id().alias("line_no"), "value"
    )
    back = L.read_labeled_vectors(lines).select(F.col("label").cast("int"), "file_name", "features")
    want = first.select("label", "file_name", "features")
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))
    assert all(sum(r["features"]) >= 0 for r in first.collect())


def test_histograms_sum_to_keypoints(spark, sf001):
    for r in A.word_histograms(spark, sf001).collect():
        assert sum(r["counts"].values()) == r["n_keypoints"]
