"""Jobs over the landing folder: listing, path parts, labels, duplicates,
formats, arrival delays, decoding and ingest.

``image_files`` may list a file twice (identical rows). Jobs reduce rows to
narrow metadata first (path, sizes, hashes, decode results) and only then
remove repeats, so file bytes are not shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.functions.paths import is_hidden_name, segment_after
from visbag.operators import histograms as H
from visbag.operators import keypoints as K
from visbag.operators.clustering import fit_vocabulary as fit_vocab
from visbag.operators.labels import suggest_class, with_label
from visbag.operators.partitioning import spread
from visbag.session import new_work_dir
from visbag.sources import images as I
from visbag.sources.lines import labeled_text, output_part, write_lines
from visbag.sources.tables import read_table, spread_table

LATE_SECONDS = 86_400
TASKS_PER_CORE = 4  # of the keypoint search


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "image_files")


def _contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_table(spark, tables_dir, "image_files")


def _paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _files(spark, tables_dir).select("path").distinct()


def scan_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file once, with its size and modification time."""
    return I.distinct_files(_files(spark, tables_dir))


def with_path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class folder and file name of every distinct path, kept as written."""
    return I.with_path_parts(_paths(spark, tables_dir)).select("path", "folder", "file_name")


def _folder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = I.with_path_parts(_paths(spark, tables_dir))
    return parts.groupBy("folder").agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary label of every landing folder (-1 when it matches no class exactly)."""
    classes = read_table(spark, tables_dir, "class_names")
    return with_label(_folder_counts(spark, tables_dir), "folder", classes).select("folder", "label", "n_files")


def unknown_class_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folders matching no class name exactly, with the class they match
    after trimming spaces and ignoring case, if any."""
    classes = read_table(spark, tables_dir, "class_names")
    labelled = with_label(_folder_counts(spark, tables_dir), "folder", classes)
    unknown = labelled.where(F.col("label") == -1).select("folder", "n_files")
    return suggest_class(unknown, classes).select("folder", "n_files", "suggestion")


def duplicate_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty files whose bytes equal another path's, grouped by SHA-256,
    with the smallest path of each group marked as keeper.

    File bytes are read and hashed once; the narrow ``(path, length,
    hash)`` table is written and both the group counts and the per-path rows
    are read from it.
    """
    out = new_work_dir(spark, "duplicate_image_files")
    (
        _files(spark, tables_dir)
        .where(F.col("length") > 0)
        .select("path", "length", F.sha2("content", 256).alias("content_sha256"))
        .dropDuplicates(["path"])
        .write.parquet(f"{out}/hashes")
    )
    hashed = spark.read.parquet(f"{out}/hashes")
    groups = (
        hashed.groupBy("content_sha256", "length")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_paths"), F.min("path").alias("_keeper"))
        .where(F.col("n_paths") >= 2)
    )
    return hashed.join(groups, ["content_sha256", "length"]).select(
        "path", "content_sha256", "n_paths", (F.col("path") == F.col("_keeper")).alias("keeper")
    )


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paths with their size, format and decode result."""
    files = _contents(spark, tables_dir).withColumn("format", I.file_format(F.col("content"), F.col("length")))
    decoded = I.decode_images(files, ["path", "length", "format"])
    return decoded.dropDuplicates(["path"])


def read_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode result and pixel size of every distinct landed path."""
    return _decoded(spark, tables_dir).select("path", "decodable", "width", "height", "n_channels")


def image_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that do not decode, with 'empty' or 'undecodable' as reason."""
    bad = _decoded(spark, tables_dir).where(~F.col("decodable"))
    return bad.select(
        "path", "length", F.when(F.col("length") == 0, "empty").otherwise("undecodable").alias("reason")
    )


def image_format_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and decodable files per detected format."""
    return _decoded(spark, tables_dir).groupBy("format").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.sum(F.col("decodable").cast("int")).cast("bigint").alias("n_decodable"),
    )


def to_grayscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One grey band of floats in [0, 1] for every decodable landed image."""
    return I.grey_pixels(_contents(spark, tables_dir))


def landing_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing batch: files, unknown arrival times, late (> 1 day) and
    early arrivals, and the largest known delay in seconds."""
    files = _files(spark, tables_dir).select("path", "modification_time", "landed_at").dropDuplicates(["path"])
    delay = (F.unix_micros("landed_at") - F.unix_micros("modification_time")) / F.lit(1_000_000.0)
    staged = files.select(segment_after(F.col("path"), "landing").alias("batch"), "landed_at", delay.alias("delay"))
    return staged.groupBy("batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum(F.col("landed_at").isNull().cast("int")).cast("bigint").alias("n_unknown"),
        F.sum((F.col("delay") > LATE_SECONDS).cast("int")).cast("bigint").alias("n_late"),
        F.sum((F.col("delay") < 0).cast("int")).cast("bigint").alias("n_early"),
        F.max("delay").alias("max_delay_seconds"),
    )


# ---------------------------------------------------------------------------
# Ingest


def ingest_status(files: DataFrame, classes: DataFrame) -> DataFrame:
    """Per distinct path: folder, file name, label, status ('hidden',
    'empty', 'undecodable' or 'ok') and, for 'ok' images, their size and
    channels. Only metadata is returned."""
    decoded = I.decode_images(files, ["path", "length"]).dropDuplicates(["path"])
    parts = I.with_path_parts(decoded)
    status = (
        F.when(is_hidden_name(F.col("file_name")), "hidden")
        .when(F.col("length") == 0, "empty")
        .when(~F.col("decodable"), "undecodable")
        .otherwise("ok")
    )
    ok = status == "ok"
    staged = parts.select(
        "path",
        "folder",
        "file_name",
        status.alias("status"),
        F.when(ok, F.col("width")).alias("width"),
        F.when(ok, F.col("height")).alias("height"),
        F.when(ok, F.col("n_channels")).alias("n_channels"),
    )
    return with_label(staged, "folder", classes).select(
        "path", "folder", "file_name", "label", "status", "width", "height", "n_channels"
    )


def ingest_files(files: DataFrame, classes: DataFrame, out_dir: str) -> DataFrame:
    """Land ``files`` below ``out_dir``: 'ok' images with their bytes go to
    ``images``, all other files to ``quarantine``. Paths already landed there
    are skipped, so a rerun adds no duplicate rows. Returns the metadata of
    the files landed by this call."""
    import uuid

    spark = files.sparkSession
    landed = _landed_paths(spark, out_dir)
    fresh = files if landed is None else files.join(landed, "path", "left_anti")
    # The decode results are written once and read back, so that the two
    # outputs below do not decode again.
    staged_path = f"{out_dir}/_staged/{uuid.uuid4().hex}"
    ingest_status(fresh, classes).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    payload = I.one_row_per_path(fresh.select("path", "content"))
    staged.where(F.col("status") == "ok").join(payload, "path").write.mode("append").parquet(f"{out_dir}/images")
    staged.where(F.col("status") != "ok").write.mode("append").parquet(f"{out_dir}/quarantine")
    return staged


def _landed_paths(spark: SparkSession, out_dir: str) -> DataFrame | None:
    frames = []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in ("images", "quarantine"):
        path = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{name}")
        if path.getFileSystem(conf).exists(path):
            frames.append(spark.read.parquet(f"{out_dir}/{name}").select("path"))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def landed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Metadata of everything landed below ``out_dir``."""
    cols = ["path", "folder", "file_name", "label", "status", "width", "height", "n_channels"]
    ok = spark.read.parquet(f"{out_dir}/images").select(*cols)
    return ok.unionByName(spark.read.parquet(f"{out_dir}/quarantine").select(*cols))


def ingest_image_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw files into a clean image table (with bytes) and a
    quarantine for hidden, empty and undecodable files; report every
    distinct path with its folder, label, status and size."""
    out = out_dir or new_work_dir(spark, "ingest_image_files")
    ingest_files(_contents(spark, tables_dir), read_table(spark, tables_dir, "class_names"), out)
    return landed_table(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_DISTINCT_FILES_SQL = """
WITH f AS (
  SELECT path, any_value(length) AS length, any_value(modification_time) AS modification_time,
         any_value(landed_at) AS landed_at, any_value(content) AS content
  FROM image_files GROUP BY path
), parts AS (
  SELECT *, string_split(path, '/') AS seg FROM f
), pf AS (
  SELECT *, CASE WHEN len(seg) >= 2 THEN seg[len(seg) - 1] END AS folder, seg[len(seg)] AS file_name FROM parts
)
"""

SCAN_IMAGE_FILES_SQL = _DISTINCT_FILES_SQL + "SELECT path, length, modification_time FROM pf"

WITH_PATH_PARTS_SQL = _DISTINCT_FILES_SQL + "SELECT path, folder, file_name FROM pf"

ENCODE_LABELS_SQL = _DISTINCT_FILES_SQL + """
SELECT pf.folder, coalesce(any_value(c.position), -1) AS label, count(*) AS n_files
FROM pf LEFT JOIN class_names c ON c.class_name = pf.folder GROUP BY pf.folder
"""

UNKNOWN_CLASS_FOLDERS_SQL = _DISTINCT_FILES_SQL + """
, unknown AS (
  SELECT folder, count(*) AS n_files FROM pf
  WHERE folder NOT IN (SELECT class_name FROM class_names) GROUP BY folder
)
SELECT u.folder, u.n_files,
       (SELECT min(class_name) FROM class_names c WHERE lower(trim(c.class_name)) = lower(trim(u.folder))) AS suggestion
FROM unknown u
"""

DUPLICATE_IMAGE_FILES_SQL = _DISTINCT_FILES_SQL + """
, h AS (SELECT path, length, sha256(content) AS content_sha256 FROM pf WHERE length > 0),
g AS (SELECT content_sha256, length, count(*) AS n_paths, min(path) AS keeper FROM h GROUP BY content_sha256, length HAVING count(*) >= 2)
SELECT h.path, h.content_sha256, g.n_paths, h.path = g.keeper AS keeper
FROM h JOIN g USING (content_sha256, length)
"""

LANDING_LATENCY_REPORT_SQL = _DISTINCT_FILES_SQL + """
, d AS (
  SELECT seg[list_position(seg, 'landing') + 1] AS batch, landed_at,
         (epoch_us(landed_at) - epoch_us(modification_time)) / 1000000.0 AS delay
  FROM pf
)
SELECT batch, count(*) AS n_files, count(*) FILTER (WHERE landed_at IS NULL) AS n_unknown,
       count(*) FILTER (WHERE delay > 86400) AS n_late, count(*) FILTER (WHERE delay < 0) AS n_early,
       max(delay) AS max_delay_seconds
FROM d GROUP BY batch
"""


# ---------------------------------------------------------------------------
# Keypoints and labelled histograms of landed images


def _grey_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grey pixels for the keypoint search, which takes far longer than reading a
    file. Several tasks per core let all cores end at about the same time; with
    slightly more tasks than cores, most would wait for a second turn."""
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return I.grey_pixels(spread(_files(spark, tables_dir), tasks))


def extract_keypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale-invariant keypoints with 128-value descriptors of every
    decodable landed image (one row per keypoint, keyed by path)."""
    return K.extract_keypoints(_grey_images(spark, tables_dir))


def featurize_images(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    k: int = 200,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Landed image files to labelled ``k``-word histograms.

    Decode, grey, keypoints (written once to a table), a vocabulary fitted
    on all their descriptors (or the given ``vocabulary`` table of
    ``word_id, centroid``), nearest words, counts per image (zeros for
    images without keypoints), labels from the folder names, and the rows
    written as labelled text lines.
    """
    out = out_dir or new_work_dir(spark, "featurize_images")
    # One decode and extraction pass; images without keypoints keep a row.
    K.extract_keypoints(_grey_images(spark, tables_dir), keep_empty=True).write.mode("overwrite").parquet(f"{out}/keypoints")
    extracted = spark.read.parquet(f"{out}/keypoints")
    kp = extracted.where(F.col("keypoint_id").isNotNull())
    if vocabulary is None:
        vocab = fit_vocab(kp.select("descriptor"), k=k)
        vocab.to_frame(spark).write.mode("overwrite").parquet(f"{out}/vocabulary")
        ids, cents = np.arange(len(vocab.centroids), dtype=np.int32), vocab.centroids
    else:
        ids, cents = H.collect_codebook(vocabulary)
    k = len(ids)
    words = H.assign_words(kp.withColumnRenamed("path", "image_id"), ids, cents)
    hist = H.image_histograms(words)
    images = extracted.select("path").distinct()
    dense = H.dense_histograms(
        H.histograms_for_images(images.withColumnRenamed("path", "image_id"), hist), k
    ).withColumnRenamed("image_id", "path")
    classes = read_table(spark, tables_dir, "class_names")
    rows = with_label(I.with_path_parts(dense), "folder", classes).select("path", "label", "file_name", "features")
    rows.write.mode("overwrite").parquet(f"{out}/histograms")
    rows = spark.read.parquet(f"{out}/histograms")
    lines = labeled_text(
        rows.select(
            output_part(F.col("path"), spark).alias("file"), F.col("path").alias("line_no"), "label", "file_name", "features"
        )
    )
    write_lines(lines, f"{out}/lines")
    return rows
