"""Decoding landed files and grey conversion, on generated images."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import bmp_bytes, jpeg_bytes, png_bytes
from visbag.operators.labels import suggest_class, with_label
from visbag.plans import landing_jobs
from visbag.sources import images as I

FILES = "path string, modification_time timestamp, length bigint, content binary"


def _files(spark, items):
    import datetime

    t = datetime.datetime(2026, 1, 5)
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, c in items], FILES)


def _formula(key: int, channels: int, size: int = 8) -> np.ndarray:
    y, x, c = np.mgrid[0:size, 0:size, 0:channels]
    return ((key * 31 + x * 7 + y * 13 + c * 50) % 256).astype(np.uint8)


def test_decode_sizes_channels_and_failures(spark):
    grey = _formula(3, 1)[:, :, 0]
    rgb = _formula(4, 3)
    rgba = _formula(5, 4)
    good_png = png_bytes(rgb)
    items = [
        ("file:/l/b/ant/grey.png", png_bytes(grey)),
        ("file:/l/b/ant/rgb.png", good_png),
        ("file:/l/b/ant/rgba.PNG", png_bytes(rgba)),
        ("file:/l/b/ant/pic.bmp", bmp_bytes(_formula(6, 3, 5))),
        ("file:/l/b/ant/cut.png", good_png[: len(good_png) // 2]),
        ("file:/l/b/ant/junk.png", b"\xf5\x92A!d\x12junk"),
        ("file:/l/b/ant/p.pgm", b"P5\n2 2\n255\n\x00\x01\x02\x03"),
        ("file:/l/b/ant/empty.png", b""),
        ("file:/l/b/ant/Thumbs.db", b"not an image"),
    ]
    got = {r["path"].rsplit("/", 1)[1]: r for r in I.decode_images(_files(spark, items)).collect()}
    assert (got["grey.png"]["width"], got["grey.png"]["height"], got["grey.png"]["n_channels"]) == (8, 8, 1)
    assert got["rgb.png"]["n_channels"] == 3 and got["rgba.PNG"]["n_channels"] == 4
    assert (got["pic.bmp"]["width"], got["pic.bmp"]["height"], got["pic.bmp"]["n_channels"]) == (5, 5, 3)
    for bad in ("cut.png", "junk.png", "p.pgm", "empty.png", "Thumbs.db"):
        assert not got[bad]["decodable"] and got[bad]["width"] is None


def test_grey_values(spark):
    rgb = np.zeros((1, 1, 3), dtype=np.uint8)
    rgb[0, 0] = (10, 20, 30)
    grey = _formula(9, 1)[:, :, 0]
    bmp = _formula(2, 3, 4)
    items = [("file:/x/a/one.png", png_bytes(rgb)), ("file:/x/a/g.png", png_bytes(grey)), ("file:/x/a/b.bmp", bmp_bytes(bmp))]
    got = {r["path"].rsplit("/", 1)[1]: r for r in I.grey_pixels(_files(spark, items)).collect()}
    assert got["one.png"]["pixels"][0] == pytest.approx((0.299 * 10 + 0.587 * 20 + 0.114 * 30) / 255, abs=1e-6)
    assert got["g.png"]["pixels"] == pytest.approx(list(grey.reshape(-1) / 255.0), abs=1e-6)
    expected = (0.299 * bmp[:, :, 0] + 0.587 * bmp[:, :, 1] + 0.114 * bmp[:, :, 2]) / 255.0
    assert got["b.bmp"]["pixels"] == pytest.approx(list(expected.reshape(-1)), abs=1e-6)


def test_path_parts_and_labels(spark):
    paths = spark.createDataFrame(
        [("file:/l/b c/deep/x y+z.png",), ("file:/l/b/Bee/a%20b.png",), ("file:/l/b/bee /c.png",), ("noslash",)],
        "path string",
    )
    parts = {r["path"]: (r["folder"], r["file_name"]) for r in I.with_path_parts(paths).collect()}
    assert parts["file:/l/b c/deep/x y+z.png"] == ("deep", "x y+z.png")
    assert parts["file:/l/b/Bee/a%20b.png"] == ("Bee", "a%20b.png")
    assert parts["noslash"] == (None, "noslash")
    classes = spark.createDataFrame([("ant", 0), ("Bee", 1), ("cat", 2)], "class_name string, position int")
    folders = spark.createDataFrame([("ant",), ("Bee",), ("bee",), ("dog",), (None,)], "folder string")
    labels = {r["folder"]: r["label"] for r in with_label(folders, "folder", classes).collect()}
    assert labels == {"ant": 0, "Bee": 1, "bee": -1, "dog": -1, None: -1}
    sugg = {r["folder"]: r["suggestion"] for r in suggest_class(folders.where("folder is not null"), classes).collect()}
    assert sugg["bee"] == "Bee" and sugg["dog"] is None


def test_ingest_quarantines_and_reruns_without_duplicates(spark, scratch):
    png = png_bytes(_formula(1, 3))
    items = [
        ("file:/l/b/ant/a.png", png),
        ("file:/l/b/ant/a.png", png),
        ("file:/l/b/ant/_hidden.png", png),
        ("file:/l/b/ant/.dot.png", png),
        ("file:/l/b/ant/empty.png", b""),
        ("file:/l/b/misc/bad.png", b"garbage"),
        ("file:/l/b/ant/copy.png", png),
    ]
    files = _files(spark, items)
    classes = spark.createDataFrame([("ant", 0)], "class_name string, position int")
    landing_jobs.ingest_files(files, classes, scratch)
    landing_jobs.ingest_files(files, classes, scratch)
    table = {r["path"].rsplit("/", 1)[1]: r for r in landing_jobs.landed_table(spark, scratch).collect()}
    assert len(table) == 6
    assert table["a.png"]["status"] == "ok" and table["a.png"]["label"] == 0 and table["a.png"]["width"] == 8
    assert table["_hidden.png"]["status"] == "hidden" and table[".dot.png"]["status"] == "hidden"
    assert table["empty.png"]["status"] == "empty"
    assert table["bad.png"]["status"] == "undecodable" and table["bad.png"]["label"] == -1
    assert table["bad.png"]["width"] is None
    assert spark.read.parquet(f"{scratch}/images").count() == 2


def test_read_images_error_modes(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    items = [("file:/l/b/ant/ok.png", png_bytes(_formula(1, 3))), ("file:/l/b/ant/bad.png", b"junk")]
    files = _files(spark, items)
    assert I.read_images(files, "keep").count() == 2
    assert [r["path"] for r in I.read_images(files, "drop").collect()] == ["file:/l/b/ant/ok.png"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        I.read_images(files, "fail").collect()


def test_dictionary_derived_from_folder_names(spark):
    from visbag.operators.labels import dictionary_from_names, encode_labels

    folders = spark.createDataFrame([("cat",), ("ant",), ("Bee",), ("ant",)], "folder string")
    got = {r["folder"]: r["label"] for r in encode_labels(folders).collect()}
    assert got == {"ant": 0, "Bee": 1, "cat": 2}
    dictionary = dictionary_from_names(folders.withColumnRenamed("folder", "class_name"))
    others = spark.createDataFrame([("bee",), ("dog",)], "folder string")
    assert {r["label"] for r in encode_labels(others, classes=dictionary).collect()} == {-1}


def test_palette_png_decodes_to_colour(spark):
    import struct
    import zlib

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    palette = bytes([10, 20, 30, 200, 100, 50])
    raw = b"\x00\x00\x01" + b"\x00\x01\x00"
    png = (
        b"\x89PNG\r\n\x1a\n"
        + chunk(b"IHDR", struct.pack(">IIBBBBB", 2, 2, 8, 3, 0, 0, 0))
        + chunk(b"PLTE", palette)
        + chunk(b"IDAT", zlib.compress(raw))
        + chunk(b"IEND", b"")
    )
    got = I.grey_pixels(_files(spark, [("file:/l/b/ant/p.png", png)])).first()
    grey0 = (0.299 * 10 + 0.587 * 20 + 0.114 * 30) / 255
    grey1 = (0.299 * 200 + 0.587 * 100 + 0.114 * 50) / 255
    assert got["pixels"] == pytest.approx([grey0, grey1, grey1, grey0], abs=1e-6)
    meta = I.decode_images(_files(spark, [("file:/l/b/ant/p.png", png)])).first()
    assert meta["n_channels"] == 3


def test_photos_decode_like_other_images(spark):
    rgb = np.zeros((6, 9, 3), np.uint8) + np.array([200, 100, 50], np.uint8)
    photo, grey = jpeg_bytes(spark, rgb), 0.299 * 200 + 0.587 * 100 + 0.114 * 50
    items = [
        ("file:/l/b/ant/a b.JPG", photo),
        ("file:/l/b/ant/a b.JPG", photo),
        ("file:/l/b/ant/copy", photo),
        ("file:/l/b/ant/cut.jpg", photo[: len(photo) // 2]),
        ("file:/l/b/ant/junk.jpg", b"\xff\xd8\xffjunk\xff\xd9"),
        ("file:/l/b/ant/c.png", png_bytes(rgb)),
    ]
    files = _files(spark, items)
    got = {r["path"].rsplit("/", 1)[1]: tuple(r)[1:] for r in I.decode_images(files).collect()}
    assert got == {n: (True, 9, 6, 3) for n in ("a b.JPG", "copy", "c.png")} | {n: (False, None, None, None) for n in ("cut.jpg", "junk.jpg")}
    pixels = I.grey_pixels(files).collect()
    assert sorted(r["path"].rsplit("/", 1)[1] for r in pixels) == ["a b.JPG", "c.png", "copy"]
    assert all(len(r["pixels"]) == 54 and abs(r["pixels"][7] * 255 - grey) < 3 for r in pixels)


def test_keypoint_search_has_several_tasks_per_core(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    files = _files(spark, [(f"/landing/b/c/{i}.png", png_bytes(_formula(i, 1))) for i in range(2 * cores)])
    files.repartition(cores + 1).write.parquet(f"{scratch}/image_files.parquet")
    grey = landing_jobs._grey_images(spark, scratch)
    assert grey.count() == 2 * cores
    assert grey.rdd.getNumPartitions() >= 4 * cores
