"""Keypoint extraction as a table job: grey images in, keypoint rows out.

Each task reads its images in small Arrow batches, runs the NumPy detector
of ``visbag.operators.sift`` on each and yields that image's keypoints, so
the operator is a one-to-many narrow map with no shuffle. Images are
independent, so a lost task simply recomputes its own images.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from visbag.operators import sift
from visbag.session import ship_package

KEYPOINT_FIELDS = [
    T.StructField("keypoint_id", T.IntegerType(), False),
    T.StructField("x", T.FloatType(), False),
    T.StructField("y", T.FloatType(), False),
    T.StructField("scale", T.FloatType(), False),
    T.StructField("orientation", T.FloatType(), False),
    T.StructField("descriptor", T.ArrayType(T.ShortType(), False), False),
]


def extract_keypoints(images: DataFrame, key: str = "path", keep_empty: bool = False) -> DataFrame:
    """Keypoints of every image row ``(key, width, height, pixels)``, where
    ``pixels`` is the grey band row by row from the top.

    Output: ``key``, ``keypoint_id`` (0-based, in (y, x, scale, orientation)
    order), ``x``, ``y``, ``scale``, ``orientation`` and ``descriptor``
    (128 values in 0..255). With ``keep_empty``, an image without keypoints
    still gives one row, with null keypoint fields, so that one pass lists
    every image as well.
    """
    fields = KEYPOINT_FIELDS
    if keep_empty:
        fields = [T.StructField(f.name, f.dataType, True) for f in KEYPOINT_FIELDS]
    schema = T.StructType([images.schema[key]] + fields)
    def arrow_schema_for(key_type: pa.DataType) -> pa.Schema:
        return pa.schema(
            [
                pa.field(key, key_type),
                pa.field("keypoint_id", pa.int32(), keep_empty),
                pa.field("x", pa.float32(), keep_empty),
                pa.field("y", pa.float32(), keep_empty),
                pa.field("scale", pa.float32(), keep_empty),
                pa.field("orientation", pa.float32(), keep_empty),
                pa.field("descriptor", pa.list_(pa.field("element", pa.int16(), False)), keep_empty),
            ]
        )

    desc_len = sift.DESC_WIDTH * sift.DESC_WIDTH * sift.DESC_BINS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            arrow_schema = arrow_schema_for(keys.type)
            widths = batch.column("width").to_numpy(zero_copy_only=False)
            heights = batch.column("height").to_numpy(zero_copy_only=False)
            pixels = batch.column("pixels")
            for i in range(batch.num_rows):
                cell = pixels[i]
                if not cell.is_valid:
                    continue
                w, h = int(widths[i]), int(heights[i])
                grey = cell.values.to_numpy(zero_copy_only=False).astype(np.float32)
                if grey.size != w * h:
                    continue
                x, y, s, o, d = sift.detect(grey.reshape(h, w))
                n = len(x)
                if n == 0:
                    if keep_empty:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([keys[i].as_py()], type=keys.type)]
                            + [pa.nulls(1, type=f.type) for f in list(arrow_schema)[1:]],
                            schema=arrow_schema,
                        )
                    continue
                offsets = pa.array(np.arange(0, n * desc_len + 1, desc_len, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([keys[i].as_py()] * n, type=keys.type),
                        pa.array(np.arange(n, dtype=np.int32)),
                        pa.array(x, pa.float32()),
                        pa.array(y, pa.float32()),
                        pa.array(s, pa.float32()),
                        pa.array(o, pa.float32()),
                        pa.ListArray.from_arrays(offsets, pa.array(d.reshape(-1).astype(np.int16))).cast(
                            arrow_schema.field("descriptor").type
                        ),
                    ],
                    schema=arrow_schema,
                )

    ship_package(images.sparkSession)
    return images.select(key, "width", "height", "pixels").mapInArrow(run, schema)
