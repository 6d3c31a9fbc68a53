"""End to end: generated texture images of three classes through the image
chain, then naive Bayes on the resulting histograms."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from helpers import png_bytes
from visbag.operators.classify import fit_naive_bayes
from visbag.operators.sift import blur
from visbag.operators.split import assign_split
from visbag.plans import landing_jobs

FILES = "path string, modification_time timestamp, landed_at timestamp, length bigint, content binary"


def _texture(kind: int, seed: int) -> np.ndarray:
    """Made-up test images: stripes, checks or blobs, randomly shifted."""
    rng = np.random.default_rng(seed)
    yy, xx = np.mgrid[0:64, 0:64].astype(float)
    dx, dy = rng.uniform(0, 8, size=2)
    if kind == 0:
        img = 0.5 + 0.4 * np.sin((xx + dx) / 2.5)
    elif kind == 1:
        img = 0.5 + 0.4 * np.sign(np.sin((xx + dx) / 4.0) * np.sin((yy + dy) / 4.0))
    else:
        img = 0.2 + 0.0 * xx
        for _ in range(6):
            cx, cy = rng.uniform(8, 56, size=2)
            img += 0.6 * np.exp(-((xx - cx) ** 2 + (yy - cy) ** 2) / (2 * rng.uniform(2, 4) ** 2))
    img = blur(img + rng.normal(0, 0.02, img.shape), 0.7)
    return (np.clip(img, 0, 1) * 255).astype(np.uint8)


def test_textures_are_told_apart(spark, scratch):
    t = datetime.datetime(2026, 2, 1)
    names = ["checks", "spots", "stripes"]
    rows = []
    for kind, folder in enumerate(["stripes", "checks", "spots"]):
        for i in range(20):
            content = bytearray(png_bytes(_texture(kind, 100 * kind + i)))
            rows.append((f"file:/land/landing/b0/{folder}/img_{i}.png", t, t, len(content), content))
    spark.createDataFrame(rows, FILES).write.parquet(f"{scratch}/tables/image_files.parquet")
    spark.createDataFrame([(n, i) for i, n in enumerate(names)], "class_name string, position int").write.parquet(
        f"{scratch}/tables/class_names.parquet"
    )
    hist = landing_jobs.featurize_images(spark, f"{scratch}/tables", f"{scratch}/out", k=24)
    assert hist.count() == 60
    data = hist.select(F.col("path"), F.col("label").cast("double").alias("label"), "features")
    tagged = assign_split(data, "12345", key=F.col("path"))
    model = fit_naive_bayes(tagged.where("split = 'train'"), smoothing=1.0, dim=24)
    pred = model.predict(tagged.where("split = 'test'"), ["label"])
    acc = pred.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.6


def test_featurize_with_a_given_vocabulary(spark, scratch):
    t = datetime.datetime(2026, 2, 1)
    rows = []
    for kind, folder in enumerate(["stripes", "checks"]):
        for i in range(3):
            content = bytearray(png_bytes(_texture(kind, 7 * kind + i)))
            rows.append((f"file:/land/landing/b0/{folder}/img_{i}.png", t, t, len(content), content))
    flat = bytearray(png_bytes(np.full((40, 40), 128, np.uint8)))
    rows.append(("file:/land/landing/b0/checks/flat.png", t, t, len(flat), flat))
    spark.createDataFrame(rows, FILES).write.parquet(f"{scratch}/tables/image_files.parquet")
    spark.createDataFrame([("checks", 0), ("stripes", 1)], "class_name string, position int").write.parquet(
        f"{scratch}/tables/class_names.parquet"
    )
    rng = np.random.default_rng(0)
    vocab = spark.createDataFrame(
        [(w, [float(v) for v in rng.uniform(0, 60, 128)]) for w in range(3)], "word_id int, centroid array<double>"
    )
    hist = {"/".join(r["path"].rsplit("/", 2)[1:]): r for r in landing_jobs.featurize_images(
        spark, f"{scratch}/tables", f"{scratch}/out", vocabulary=vocab
    ).collect()}
    assert len(hist) == 7 and all(len(r["features"]) == 3 for r in hist.values())
    assert hist["checks/flat.png"]["features"] == [0.0, 0.0, 0.0]
    kp = spark.read.parquet(f"{scratch}/out/keypoints").where("keypoint_id is not null")
    counts = {"/".join(r["path"].rsplit("/", 2)[1:]): r["count"] for r in kp.groupBy("path").count().collect()}
    assert all(sum(hist[name]["features"]) == n for name, n in counts.items())
