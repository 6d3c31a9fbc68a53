"""Landing image files batch by batch, and arranging them for other programs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.functions.paths import segment_after
from visbag.operators.joins import broadcast_if_small
from visbag.plans.landing_jobs import ingest_status
from visbag.session import new_work_dir
from visbag.sources.images import one_row_per_path
from visbag.sources.photos import read_image_folder, write_files
from visbag.sources.stored import read_log, saved
from visbag.sources.tables import read_table, spread_table

STATUSES = ["ok", "hidden", "empty", "undecodable"]
MANIFEST = ", ".join(["batch string", "attempt string", "n_files long", *[f"n_{s} long" for s in STATUSES]])
FILES = (
    "path string, folder string, file_name string, label int, status string, width int, height int, n_channels int,"
    " content binary, attempt string, batch string"
)


def manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The batches that are complete below ``out_dir``, with their file counts."""
    found = read_log(spark, f"{out_dir}/manifest", MANIFEST)
    return spark.createDataFrame([], MANIFEST) if found is None else found


def landed_files(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Table 'images' or 'quarantine' below ``out_dir``, complete batches only."""
    done = broadcast_if_small(manifest(spark, out_dir).select(F.col("batch").alias("_b"), F.col("attempt").alias("_a")))
    rows = read_log(spark, f"{out_dir}/files/table={table}", FILES)
    rows = spark.createDataFrame([], FILES) if rows is None else rows
    return rows.join(done, F.col("batch").eqNullSafe(F.col("_b")) & (F.col("attempt") == F.col("_a"))).drop("_a", "_b", "attempt")


def ingest_batches(files: DataFrame, classes: DataFrame, out_dir: str) -> None:
    """Land the batches of ``files`` that the manifest below ``out_dir`` lacks.

    A batch is the folder right below ``landing``. 'ok' images go with their bytes
    to the table 'images', other files to 'quarantine'; both have one partition a
    batch, so that landing a batch again replaces what it left behind. The
    manifest gains all batches of a run in one file, when all their rows are
    written; until then readers don't see them. Complete batches are neither read
    nor changed: only the range of paths that holds the missing ones is.
    """
    spark = files.sparkSession
    batch = segment_after(F.col("path"), "landing").alias("batch")
    done = broadcast_if_small(manifest(spark, out_dir).select(F.col("batch").alias("_done")))
    missing = files.select("path", batch).join(done, F.col("batch").eqNullSafe(F.col("_done")), "left_anti")
    first, last = missing.agg(F.min("path"), F.max("path")).first()
    if first is None:
        return
    near = files.where(F.col("path").between(first, last)).select("*", batch)
    fresh = one_row_per_path(near.join(done, F.col("batch").eqNullSafe(F.col("_done")), "left_anti"))
    status = saved(ingest_status(fresh, classes), "status")
    attempt, ok = uuid.uuid4().hex, F.col("status") == "ok"
    rows = fresh.select("path", "batch", "content").join(broadcast_if_small(status), "path").select(
        *status.columns,
        F.when(ok, F.col("content")).alias("content"),
        F.lit(attempt).alias("attempt"),
        F.when(ok, "images").otherwise("quarantine").alias("table"),
        "batch",
    )
    # Rebalancing gives each batch a few files of good size, however large it is.
    out = rows.hint("rebalance", "table", "batch").write.partitionBy("table", "batch").mode("overwrite")
    out.option("partitionOverwriteMode", "dynamic").parquet(f"{out_dir}/files")
    counts = status.select(batch, "status").groupBy("batch").agg(
        F.lit(attempt).alias("attempt"), F.count("*").alias("n_files"), *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES]
    )
    counts.coalesce(1).write.mode("append").parquet(f"{out_dir}/manifest")


def ingest_image_files_by_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the image files by batch; the manifest with each batch's file counts."""
    out = out_dir or new_work_dir(spark, "ingest_image_files_by_batch")
    ingest_batches(spread_table(spark, tables_dir, "image_files"), read_table(spark, tables_dir, "class_names"), out)
    return manifest(spark, out).drop("attempt")


def publish_images(files: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """Write the decodable images of known classes to ``folder`` as files in class
    folders, read them back as images and return, per file, ``path``, its row's,
    ``class_name``, ``file_name``, ``width``, ``height`` and ``n_channels``.

    Bytes are unchanged. A name is a hash of the path, so equal names from
    different batches don't meet, and publishing again writes the same files.
    Files of images that ``files`` no longer has stay; a changed collection is
    best published to a folder of its own.
    """
    files = one_row_per_path(files)
    good = ingest_status(files, classes).where("status = 'ok' and label <> -1")
    kind = F.lower(F.regexp_extract("file_name", r"\.([A-Za-z]{3,4})$", 1))
    name = F.concat(F.sha2("path", 256), F.when(kind != "", F.concat(F.lit("."), kind)).otherwise(""))
    # The label stands for the folder's exact name.
    good = saved(good.select("path", F.col("folder").alias("class_name"), name.alias("file_name")), "published")
    rows = files.select("path", "content").join(broadcast_if_small(good), "path")
    written = write_files(rows.withColumn("name", F.concat_ws("/", "class_name", "file_name")), folder)
    if written.isEmpty():
        return written.select("path", "class_name", "file_name", *[F.lit(None).cast("int").alias(c) for c in ("width", "height", "n_channels")])
    images = read_image_folder(written.sparkSession, folder).select(
        F.substring_index("image.origin", "/", -1).alias("file_name"), "image.width", "image.height", F.col("image.nChannels").alias("n_channels")
    )
    return images.join(broadcast_if_small(written), "file_name").select("path", "class_name", "file_name", "width", "height", "n_channels")


def publish_image_tree(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The landed images of known classes as a tree of class folders, as read
    back from there."""
    out = out_dir or new_work_dir(spark, "publish_image_tree")
    return publish_images(spread_table(spark, tables_dir, "image_files"), read_table(spark, tables_dir, "class_names"), f"{out}/tree")
