"""Image files: listing, decoding and grey conversion as DataFrame operators.

Landed files are rows ``(path, modification_time, length, content)``, the
schema of Spark's ``binaryFile`` source. ``scan_image_folder`` produces that
table from a folder tree; the other operators take such a table, so they
work the same on a fresh listing and on a stored landing table.

PNG and BMP are decoded in ``mapInArrow`` tasks over small Arrow batches (an
image's bytes never leave its task), JPEG by Spark's image source. Only metadata
comes out, or grey pixels when asked. Repeated listing rows are removed on narrow
columns, so neither bytes nor pixels are shuffled for it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visbag.functions.paths import file_name_of, folder_of
from visbag.operators.joins import broadcast_if_small
from visbag.session import ship_package
from visbag.sources import codec
from visbag.sources.photos import decode_photos, is_photo


def scan_image_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file below ``root`` at any depth as ``(path, modification_time,
    length, content)``. Hadoop listing skips names starting with '_' or '.'."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root)


def one_row_per_path(files: DataFrame) -> DataFrame:
    """``files`` without repeated rows of a path. Only rows whose path repeats
    are shuffled, not all bytes."""
    repeated = files.groupBy("path").count().where("count > 1").select("path")
    repeated = broadcast_if_small(repeated)
    again = files.join(repeated, "path", "left_semi").dropDuplicates(["path"])
    return files.join(repeated, "path", "left_anti").unionByName(again)


def distinct_files(files: DataFrame) -> DataFrame:
    """Path, size and modification time, one row per distinct path."""
    return files.select("path", "length", "modification_time").dropDuplicates(["path"])


_META = [
    T.StructField("decodable", T.BooleanType(), False),
    T.StructField("width", T.IntegerType(), True),
    T.StructField("height", T.IntegerType(), True),
    T.StructField("n_channels", T.IntegerType(), True),
]


def read_images(files: DataFrame, on_error: str = "keep", with_pixels: bool = False) -> DataFrame:
    """Decoded files, one row per input row. ``on_error``: 'keep' (an
    undecodable file stays with ``decodable`` false), 'drop' (it is left
    out) or 'fail' (the job stops at the first one)."""
    decoded = decode_images(files, ["path"], with_pixels)
    if on_error == "keep":
        return decoded
    if on_error == "drop":
        return decoded.where("decodable")
    if on_error == "fail":
        check = F.when(~F.col("decodable"), F.raise_error(F.concat(F.lit("cannot decode "), F.col("path"))))
        # A filter is always evaluated (a dropped column would be pruned).
        return decoded.where(check.isNull())
    raise ValueError("on_error must be 'fail', 'drop' or 'keep'")


def decode_images(files: DataFrame, keep: list[str] | None = None, with_pixels: bool = False) -> DataFrame:
    """Decode ``content`` of every row: ``keep`` columns (default ``path``)
    plus ``decodable``, ``width``, ``height``, ``n_channels`` and, with
    ``with_pixels``, ``pixels``: the grey band as ``array<float>``, row by
    row from the top. Sizes and pixels are null for undecodable rows.

    Photos among the rows are written as files for Spark's image source, when
    this is called; that reads ``content`` once more.

    Each Arrow batch holds ``spark.sql.execution.arrow.maxRecordsPerBatch``
    files' bytes; keep it small (``visbag.session`` uses 1024) when files
    are large."""
    keep = keep or ["path"]
    fields = [files.schema[c] for c in keep] + list(_META)
    if with_pixels:
        fields.append(T.StructField("pixels", T.ArrayType(T.FloatType(), False), True))
    schema = T.StructType(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content").to_pylist()
            ok, ws, hs, cs, px = [], [], [], [], []
            for content in contents:
                try:
                    w, h, c, kind, pixels = codec.decode(content, with_pixels)
                    ok.append(True)
                    ws.append(w)
                    hs.append(h)
                    cs.append(c)
                    px.append(codec.to_grey(pixels, kind).reshape(-1) if with_pixels else None)
                except (codec.DecodeError, ValueError, struct.error):
                    ok.append(False)
                    ws.append(None)
                    hs.append(None)
                    cs.append(None)
                    px.append(None)
            arrays = [batch.column(c) for c in keep] + [
                pa.array(ok, pa.bool_()),
                pa.array(ws, pa.int32()),
                pa.array(hs, pa.int32()),
                pa.array(cs, pa.int32()),
            ]
            names = keep + ["decodable", "width", "height", "n_channels"]
            if with_pixels:
                arrays.append(pa.array(px, pa.list_(pa.float32())))
                names.append("pixels")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    ship_package(files.sparkSession)
    cols = list(dict.fromkeys(keep + ["content"]))
    photos = decode_photos(files.where(is_photo(F.col("content"))), keep, with_pixels)
    if photos is None:
        return files.select(*cols).mapInArrow(run, schema)
    return files.where(~is_photo(F.col("content"))).select(*cols).mapInArrow(run, schema).unionByName(photos)


def file_format(content: F.Column, length: F.Column) -> F.Column:
    """'empty', 'png', 'bmp', 'pgm' or 'other' from the leading bytes."""
    head = F.hex(F.substring(content, 1, 8))
    return (
        F.when(length == 0, "empty")
        .when(head == "89504E470D0A1A0A", "png")
        .when(head.startswith("424D"), "bmp")
        .when(head.startswith("5035"), "pgm")
        .otherwise("other")
    )


def with_path_parts(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``folder`` (second-to-last '/' segment) and ``file_name`` (last)."""
    return df.withColumn("folder", folder_of(F.col(path))).withColumn("file_name", file_name_of(F.col(path)))


def grey_pixels(files: DataFrame) -> DataFrame:
    """``(path, width, height, pixels)`` of every decodable distinct path."""
    decoded = decode_images(one_row_per_path(files), ["path"], with_pixels=True)
    return decoded.where("decodable").select("path", "width", "height", "pixels")
