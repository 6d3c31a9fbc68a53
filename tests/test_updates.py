"""Stored tables and the jobs that update them, on images made for the tests."""

from __future__ import annotations

import datetime
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import jpeg_bytes, png_bytes, row_set
from visbag.operators import similarity as S
from visbag.plans import archive_jobs, batch_jobs, landing_jobs, review_jobs, update_jobs
from visbag.sources.stored import KeyedTable, publish, published
from visbag.sources.tables import read_table

FILES = "path string, modification_time timestamp, length bigint, content binary"


def image_files(spark, items):
    t = datetime.datetime(2026, 1, 5)
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, c in items], FILES)


def files_below(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_rows_are_replaced_by_key(spark, scratch):
    table, schema = KeyedTable(spark, f"{scratch}/t", "k", buckets=4), "k long, v string"
    assert not table.exists() and table.read(schema).collect() == []
    table.upsert(spark.createDataFrame([], schema))
    assert table.exists() and table.read(schema).collect() == []
    table.upsert(spark.createDataFrame([(i, "a") for i in range(20)], schema))
    before, old = files_below(f"{scratch}/t/data"), table.read(schema)
    for _ in range(2):  # the second time changes nothing
        table.upsert(spark.createDataFrame([(3, "b"), (99, None)], schema))
        want = {i: "a" for i in range(20)} | {3: "b", 99: None}
        assert sorted(map(tuple, table.read(schema).collect())) == sorted(want.items())
    assert before.items() <= files_below(f"{scratch}/t/data").items()
    assert {r.v for r in old.collect()} == {"a"}  # a reader keeps its version
    # An update that stopped before its log entry isn't seen.
    spark.createDataFrame([(5, "x", 0)], "k long, v string, bucket int").write.partitionBy("bucket").parquet(f"{scratch}/t/data/stopped")
    assert table.read(schema).where("v = 'x'").isEmpty()


def test_publishing_names_the_last_folder(spark, scratch):
    assert published(spark, scratch) is None
    for folder in ("a", "c", "b"):
        publish(spark, folder, scratch)
        assert published(spark, scratch) == folder


def test_a_repeated_histogram_update_changes_nothing(spark, sf0001, scratch):
    first = row_set(update_jobs.update_archive_histograms(spark, sf0001, scratch).collect())
    assert row_set(update_jobs.update_archive_histograms(spark, sf0001, scratch).collect()) == first
    assert {r[1] for r in first} == {"archive", "new", "replaced"}


def test_batches_land_once_and_again_after_a_stop(spark, sf0001, scratch):
    files, classes = read_table(spark, sf0001, "image_files"), read_table(spark, sf0001, "class_names")
    some = sorted({r.path.split("/landing/")[1].split("/")[0] for r in files.select("path").collect()})
    first = files.where(F.col("path").contains(f"/landing/{some[0]}/"))
    batch_jobs.ingest_batches(first, classes, scratch)
    landed = files_below(f"{scratch}/files")
    # What a stopped run left behind: rows of an attempt that the manifest lacks.
    batch_jobs.ingest_batches(files, classes, f"{scratch}/other")
    other = spark.read.schema(batch_jobs.FILES).parquet(f"{scratch}/other/files/table=images").where(F.col("batch") == some[1])
    other.withColumn("table", F.lit("images")).write.partitionBy("table", "batch").mode("append").parquet(f"{scratch}/files")
    assert {r.batch for r in batch_jobs.landed_files(spark, scratch, "images").collect()} <= {some[0]}
    for _ in range(2):
        batch_jobs.ingest_batches(files, classes, scratch)
        now = files_below(f"{scratch}/files")
        assert all(now[path] == t for path, t in landed.items() if "batch=" in path)
        cols = ["path", "folder", "file_name", "label", "status", "width", "height", "n_channels"]
        tables = [batch_jobs.landed_files(spark, scratch, t) for t in ("images", "quarantine")]
        assert row_set(tables[0].select(cols).collect() + tables[1].select(cols).collect()) == row_set(landing_jobs.ingest_image_files(spark, sf0001).select(cols).collect())
        assert tables[0].where("content is null or length(content) = 0").isEmpty()
    counts = batch_jobs.manifest(spark, scratch).collect()
    assert [r.batch for r in sorted(counts)] == some
    assert all(r.n_files == r.n_ok + r.n_hidden + r.n_empty + r.n_undecodable for r in counts)


def test_published_images_read_back(spark, scratch):
    rng = np.random.default_rng(1)
    rgb, grey = rng.integers(0, 255, (5, 7, 3), np.uint8), rng.integers(0, 255, (4, 4), np.uint8)
    photo = jpeg_bytes(spark, rgb)
    images = {
        "file:/l/landing/b1/Ant hill/a%20+ (1).jpg": (photo, "Ant hill", 7, 5, 3),
        "file:/l/landing/b2/Ant hill/a%20+ (1).jpg": (photo, "Ant hill", 7, 5, 3),
        "file:/l/landing/b1/bee/" + "x" * 220 + ".PNG": (png_bytes(grey), "bee", 4, 4, 1),
    }
    others = {"file:/l/landing/b1/misc/a.png": png_bytes(rgb), "file:/l/landing/b1/bee/_a.png": png_bytes(rgb), "file:/l/landing/b1/bee/cut.jpg": photo[:-9]}
    files = image_files(spark, [(p, v[0]) for p, v in images.items()] * 2 + list(others.items()))
    classes = spark.createDataFrame([("Ant hill", 0), ("bee", 1)], "class_name string, position int")
    for _ in range(2):
        got = batch_jobs.publish_images(files, classes, f"{scratch}/tree").collect()
        assert {r.path: (r.class_name, r.width, r.height, r.n_channels) for r in got} == {p: v[1:] for p, v in images.items()}
        on_disk = {f for f in files_below(f"{scratch}/tree") if not f.endswith(".crc")}
        assert on_disk == {f"{scratch}/tree/{r.class_name}/{r.file_name}" for r in got}
        for r in got:
            with open(f"{scratch}/tree/{r.class_name}/{r.file_name}", "rb") as file:
                assert file.read() == images[r.path][0]
    assert batch_jobs.publish_images(files.limit(0), classes, f"{scratch}/none").collect() == []


def test_near_copies_form_chains(spark):
    rng = random.Random(4)
    points = [[float(9 * i), 0.0, 0.0] for i in range(6)] + [[500.0, 1.0, 2.0]] * 40 + [[rng.uniform(0, 300), rng.uniform(50, 90), 3.0] for _ in range(60)]
    rng.shuffle(points)
    rows = [(f"f{i % 3}", i, p) for i, p in enumerate(points)]
    order = sorted(rows)
    root = list(range(len(order)))
    for _ in order:
        for i, a in enumerate(order):
            root[i] = min(root[j] for j, b in enumerate(order) if sum((x - y) ** 2 for x, y in zip(a[2], b[2])) <= 100)
    want = {(r[0], r[1], *order[root[i]][:2], root.count(root[i])) for i, r in enumerate(order)}
    got = S.near_copy_groups(spark.createDataFrame(rows, "file string, line_no long, features array<double>"), 10.0, ["file", "line_no"], dim=3)
    assert set(map(tuple, got.collect())) == want


@pytest.fixture()
def no_valid_lines(spark, scratch):
    """Tables whose vector lines are all blank."""
    lines = [("vectors/train-1.txt", 1, " "), ("vectors/test-1.txt", 1, "")]
    spark.createDataFrame(lines, "file string, line_no long, value string").write.parquet(f"{scratch}/vector_lines.parquet")
    return scratch


def naive_bayes(train, x):
    """Labels by the formulas: ``train`` has (label, features)."""
    labels = sorted({l for l, _ in train})
    scores = []
    for label in labels:
        own = np.array([f for l, f in train if l == label])
        sums = own.sum(axis=0)
        scores.append(x @ (np.log(sums + 115) - np.log(sums.sum() + 200 * 115)) + np.log(len(own) + 115) - np.log(len(train) + len(labels) * 115))
    return np.array(labels)[np.argmax(scores, axis=0)]


def test_backtest_trains_on_earlier_months_only(spark, sf0001):
    images = [(r.image_id, r.extracted_at.strftime("%Y-%m")) for r in read_table(spark, sf0001, "archive_images").collect()]
    known = dict(images)
    fresh = {r.image_id: r.extracted_at.strftime("%Y-%m") for r in read_table(spark, sf0001, "landed_images").collect() if r.image_id not in known}
    rows = [(known[r.image_id], r.label, r.features) for r in archive_jobs.archive_features(spark, sf0001).collect()]
    rows += [(fresh[r.image_id], r.label, r.features) for r in update_jobs.landed_features(spark, sf0001).collect() if r.image_id in fresh]
    rows = [r for r in rows if r[1] != -1]
    want = set()
    for month in {r[0] for r in rows}:
        train, test = [r[1:] for r in rows if r[0] < month], [r[1:] for r in rows if r[0] == month]
        new = sum(label not in {t[0] for t in train} for label, _ in test)
        right = int((naive_bayes(train, np.array([f for _, f in test])) == [l for l, _ in test]).sum()) if train else None
        want.add((month, len(train), len(test), new, right, None if right is None else right / len(test)))
    assert set(map(tuple, review_jobs.monthly_backtest(spark, sf0001).collect())) == want


def test_the_better_classifier_is_saved(spark, sf001, scratch):
    rows = {r.model: r for r in review_jobs.choose_classifier(spark, sf001, scratch).collect()}
    name, model = review_jobs.load_chosen(spark, scratch)
    assert rows[name].chosen and rows[name].n_correct == max(r.n_correct for r in rows.values())
    assert sum(r.chosen for r in rows.values()) == 1
    lines = review_jobs.labeled_rows(spark, sf001).where("label <> -1").collect()
    train = [(r.label, r.features) for r in lines if r.file.startswith("histograms/train-")]
    test = [(r.label, r.features) for r in lines if r.file.startswith("histograms/holdout-")]
    right = naive_bayes(train, np.array([f for _, f in test])) == [l for l, _ in test]
    assert (rows["naive_bayes"].n_train, rows["naive_bayes"].n_test, rows["naive_bayes"].n_correct) == (len(train), len(test), right.sum())
