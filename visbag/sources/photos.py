"""JPEG photos that are stored as bytes in a table, and files made from rows.

Spark's ``image`` source decodes JPEG, but only from files. Photos among the
rows of a table are therefore written as files first and read back through it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visbag.operators.joins import broadcast_if_small
from visbag.session import new_work_dir, ship_package
from visbag.sources import codec
from visbag.sources.stored import open_store, saved


def is_photo(content: Column) -> Column:
    """Bytes from a JPEG's start marker to its end marker. A photo cut short
    lacks the latter; a decoder would fill the missing part with grey."""
    return F.hex(F.substring(content, 1, 3)).eqNullSafe("FFD8FF") & F.hex(F.substring(content, -2, 2)).eqNullSafe("FFD9")


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write ``content`` of each row to the file ``name`` below ``folder`` and
    return the other columns, once all files are there.

    A file appears complete, under its final name. Tasks that run twice, and
    rows of equal name, write the same file again.
    """
    ship_package(files.sparkSession)
    others = [c for c in files.columns if c != "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        made = set()
        for batch in batches:
            for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
                parent = f"{root}/{name}".rsplit("/", 1)[0]
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                part = f"{parent}/_{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write(content.as_buffer())
                store.move(part, f"{root}/{name}")
            yield batch.select(others)

    schema = T.StructType([files.schema[c] for c in others])
    return saved(files.select(*others, "content").mapInArrow(run, schema), "written")


def read_image_folder(spark: SparkSession, root: str, drop_invalid: bool = False) -> DataFrame:
    """Spark's image source over a folder tree: ``image`` structs with
    origin, size, channels and BGR bytes."""
    return (
        spark.read.format("image")
        .option("recursiveFileLookup", "true")
        .option("dropInvalid", str(drop_invalid).lower())
        .load(root)
    )


def _grey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decoded bytes, blue first, to one grey band."""
    for batch in batches:
        bands = []
        for data, channels in zip(batch.column("data"), batch.column("n_channels").to_pylist()):
            pixels = None
            if channels:
                pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(1, -1, channels)
                pixels = codec.to_grey(pixels if channels == 1 else pixels[:, :, 2::-1], "grey" if channels == 1 else "rgb")[0]
            bands.append(pixels)
        columns = [batch.column(c) for c in batch.schema.names if c != "data"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(bands, pa.list_(pa.float32()))], names=[c for c in batch.schema.names if c != "data"] + ["pixels"])


def decode_photos(photos: DataFrame, keep: list[str], with_pixels: bool) -> DataFrame | None:
    """The ``keep`` columns of rows whose ``content`` is a JPEG, with what
    ``images.decode_images`` adds; None if there are no rows.

    Equal photos are written and decoded once.
    """
    spark = photos.sparkSession
    folder = new_work_dir(spark, "photos")
    named = photos.select(*keep, F.concat(F.sha2("content", 256), F.lit(".jpg")).alias("name"), "content")
    written = write_files(named.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(keep)}), folder)
    if written.isEmpty():
        return None
    found = read_image_folder(spark, folder).select("image.*")
    size = {"width": "width", "height": "height", "n_channels": "nChannels"}
    valid = F.col("height") > 0
    decoded = found.select(
        F.substring_index("origin", "/", -1).alias("name"),
        valid.alias("decodable"),
        *[F.when(valid, F.col(c)).alias(name) for name, c in size.items()],
        *(["data"] if with_pixels else []),
    )
    if with_pixels:
        fields = [f for f in decoded.schema if f.name != "data"]
        decoded = decoded.mapInArrow(_grey, T.StructType([*fields, T.StructField("pixels", T.ArrayType(T.FloatType(), False))]))
    joined = decoded.join(broadcast_if_small(written), "name")
    return joined.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], *[c for c in decoded.columns if c != "name"])
