"""Jobs over the archive: stored keypoints, the published codebook and the
class dictionary.

Keypoint rows may repeat (an image's keypoints written twice); every job
counts a ``(image_id, keypoint_id)`` pair once. Word assignment is a
broadcast nearest-neighbour join against the codebook, run map-side.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.functions.hashing import md5_prefix_int
from visbag.functions.paths import file_name_of
from visbag.operators import histograms as H
from visbag.operators.classify import fit_naive_bayes as fit_nb
from visbag.operators.clustering import fit_vocabulary as fit_vocab
from visbag.operators.labels import with_label
from visbag.operators.nearest import assign_nearest_multi
from visbag.operators.split import assign_split
from visbag.session import new_work_dir
from visbag.sources.lines import labeled_text, output_part, write_lines
from visbag.sources.tables import read_table, spread_table

VOCABULARY_SIZE = 200


def _codebook(spark: SparkSession, tables_dir: str):
    return H.collect_codebook(read_table(spark, tables_dir, "codebook"))


def _keypoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keypoints")


def _descriptors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keypoints, for steps that search words for every row."""
    return spread_table(spark, tables_dir, "keypoints")


def _words(spark: SparkSession, tables_dir: str, keep=("image_id", "keypoint_id")) -> DataFrame:
    ids, cents = _codebook(spark, tables_dir)
    return H.assign_words(_descriptors(spark, tables_dir), ids, cents, keep)


def _per_image_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(image_id, m)``: distinct keypoints per image with keypoints.

    Pairs are made distinct first and then counted per image, so an image
    with very many keypoints is counted with partial aggregation rather than
    gathered into one task's distinct set."""
    pairs = _keypoints(spark, tables_dir).select("image_id", "keypoint_id").distinct()
    return pairs.groupBy("image_id").agg(F.count(F.lit(1)).cast("bigint").alias("m"))


def _image_m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive image with its class folder and distinct keypoint count (0 if none)."""
    images = read_table(spark, tables_dir, "archive_images").select("image_id", "class_folder")
    return images.join(_per_image_counts(spark, tables_dir), "image_id", "left").select(
        "image_id", "class_folder", F.coalesce("m", F.lit(0)).cast("bigint").alias("m")
    )


def assign_visual_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest codebook word and its distance for every distinct stored keypoint."""
    return H.distinct_words(_words(spark, tables_dir))


def approx_assign_visual_words(spark: SparkSession, tables_dir: str, rank: int = 48, shortlist: int = 24) -> DataFrame:
    """Approximate word assignment: candidate words are shortlisted by
    distance in the codebook's leading principal directions, and the exactly
    nearest of the shortlist is kept (with its exact distance)."""
    ids, cents = _codebook(spark, tables_dir)
    basis = H.codebook_basis(cents, rank)
    words = H.assign_words(_descriptors(spark, tables_dir), ids, cents, shortlist=shortlist, basis=basis)
    return H.distinct_words(words)


def word_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse word counts of every archived image (empty for images without keypoints)."""
    hist = H.image_histograms(_words(spark, tables_dir))
    return H.histograms_for_images(read_table(spark, tables_dir, "archive_images"), hist)


def dense_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every archived image as 200 doubles, zeros included."""
    return H.dense_histograms(word_histograms(spark, tables_dir), VOCABULARY_SIZE)


# Exact fixed-point type for sums of squared distances: 26 integer digits
# and 12 decimals, so the total does not depend on the order of addition.
EXACT_SUM = "decimal(38,12)"


def cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keypoints and the sum of their squared distances to the
    nearest codebook word. The sum is taken in fixed point, so it is the
    same however the keypoints are partitioned."""
    words = assign_visual_words(spark, tables_dir)
    squared = (F.col("distance") * F.col("distance")).cast(EXACT_SUM)
    return words.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_keypoints"),
        F.coalesce(F.sum(squared).cast("double"), F.lit(0.0)).alias("wssse"),
    )


def vocabulary_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keypoints and images per codebook word, unused words included."""
    words = assign_visual_words(spark, tables_dir)
    # Keypoints per (word, image) first, with map-side partial counts; then
    # per word the keypoints are the sum and the images the number of rows,
    # so one pass serves both and no word gathers a distinct set of images.
    per_image = words.groupBy("word_id", "image_id").agg(F.count(F.lit(1)).alias("n"))
    usage = per_image.groupBy("word_id").agg(
        F.sum("n").cast("bigint").alias("n_keypoints"), F.count(F.lit(1)).cast("bigint").alias("n_images")
    )
    book = read_table(spark, tables_dir, "codebook").select("word_id")
    return book.join(usage, "word_id", "left").select(
        "word_id",
        F.coalesce("n_keypoints", F.lit(0)).cast("bigint").alias("n_keypoints"),
        F.coalesce("n_images", F.lit(0)).cast("bigint").alias("n_images"),
    )


def quantisation_error_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class folder: distinct keypoints, mean and largest distance to the nearest word."""
    words = H.distinct_words(_words(spark, tables_dir, ("image_id", "keypoint_id", "class_folder")))
    return words.groupBy("class_folder").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_keypoints"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def class_image_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived images and their distinct keypoints per dictionary class,
    with empty classes and a -1 row for unknown folders."""
    classes = read_table(spark, tables_dir, "class_names")
    images = _image_m(spark, tables_dir)
    labelled = with_label(images, "class_folder", classes)
    counts = labelled.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_images"), F.sum("m").cast("bigint").alias("n_keypoints")
    )
    rows = classes.select(F.col("position").alias("label"), "class_name").unionByName(
        spark.createDataFrame([(-1, None)], "label int, class_name string")
    )
    return rows.join(counts, "label", "left").select(
        "label",
        "class_name",
        F.coalesce("n_images", F.lit(0)).cast("bigint").alias("n_images"),
        F.coalesce("n_keypoints", F.lit(0)).cast("bigint").alias("n_keypoints"),
    )


def keypoint_count_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class folder of the archive: images, images without keypoints,
    and min / max / mean keypoints per image."""
    return _image_m(spark, tables_dir).groupBy("class_folder").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_images"),
        F.sum((F.col("m") == 0).cast("int")).cast("bigint").alias("n_without_keypoints"),
        F.min("m").cast("bigint").alias("min_keypoints"),
        F.max("m").cast("bigint").alias("max_keypoints"),
        F.avg("m").alias("mean_keypoints"),
    )


def approx_keypoint_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of keypoints per image per class folder."""
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return (
        _image_m(spark, tables_dir)
        .groupBy("class_folder")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_images"), q.alias("q"))
        .select(
            "class_folder",
            "n_images",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_descriptors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct descriptors per class folder
    (HyperLogLog++ with 1% relative standard deviation, merged map-side)."""
    return (
        _keypoints(spark, tables_dir)
        .groupBy("class_folder")
        .agg(F.approx_count_distinct("descriptor", rsd).cast("bigint").alias("approx_distinct"))
    )


# ---------------------------------------------------------------------------
# Validation

ISSUE_ORDER = ["repeated", "unknown_image", "descriptor", "position", "scale"]


def keypoint_issues(keypoints: DataFrame, images: DataFrame) -> DataFrame:
    """One row per distinct pair with its first row's fields, its row count
    and the array of issues it has."""
    pairs = keypoints.groupBy("image_id", "keypoint_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.any_value(F.struct("x", "y", "scale", "orientation", "descriptor", "class_folder")).alias("kp"),
    )
    sizes = images.select("image_id", "width", "height", F.lit(True).alias("_known"))
    joined = pairs.join(sizes, "image_id", "left")
    desc = F.col("kp.descriptor")
    bad_desc = (
        desc.isNull()
        | (F.size(desc) != 128)
        | F.exists(desc, lambda v: v.isNull() | (v < 0) | (v > 255))
    )
    x, y = F.col("kp.x"), F.col("kp.y")
    bad_pos = (
        F.col("width").isNotNull()
        & F.col("height").isNotNull()
        & (x.isNull() | y.isNull() | (x < 0) | (x > F.col("width")) | (y < 0) | (y > F.col("height")) | F.isnan(x) | F.isnan(y))
    )
    s = F.col("kp.scale")
    bad_scale = s.isNull() | F.isnan(s) | (s <= 0) | (s == F.lit(float("inf")))
    issues = F.array_compact(
        F.array(
            F.when(F.col("n_rows") > 1, F.lit("repeated")),
            F.when(F.col("_known").isNull(), F.lit("unknown_image")),
            F.when(bad_desc, F.lit("descriptor")),
            F.when(bad_pos, F.lit("position")),
            F.when(bad_scale, F.lit("scale")),
        )
    )
    return joined.select("image_id", "keypoint_id", "n_rows", "kp", issues.alias("issues"))


def validate_keypoints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Issues of stored keypoints (repeats, unknown images, bad descriptors,
    positions and scales). Pairs free of issues other than repetition are
    written once each to a clean table; the others to a quarantine table.

    The per-pair check (one shuffle of the keypoint rows) is written once and
    both tables and the returned issues are read from it.
    """
    out = out_dir or new_work_dir(spark, "validate_keypoints")
    checked = keypoint_issues(_keypoints(spark, tables_dir), read_table(spark, tables_dir, "archive_images"))
    other = F.filter("issues", lambda i: i != "repeated")
    checked.select("image_id", "keypoint_id", "n_rows", "issues", other.alias("_other"), "kp.*").write.mode(
        "overwrite"
    ).parquet(f"{out}/pairs")
    flat = spark.read.parquet(f"{out}/pairs")
    flat.where(F.size("_other") == 0).drop("issues", "_other", "n_rows").write.mode("overwrite").parquet(
        f"{out}/clean"
    )
    flat.where(F.size("_other") > 0).drop("_other").write.mode("overwrite").parquet(f"{out}/quarantine")
    return flat.select("image_id", "keypoint_id", F.explode("issues").alias("issue"), "n_rows")


# ---------------------------------------------------------------------------
# Labelled histograms of the archive


def archive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(image_id, label, file_name, features)`` of every archived image."""
    images, classes = (read_table(spark, tables_dir, name) for name in ("archive_images", "class_names"))
    return labelled_features(images, _words(spark, tables_dir), classes)


def labelled_features(images: DataFrame, words: DataFrame, classes: DataFrame) -> DataFrame:
    """``(image_id, label, file_name, features)`` of every image of ``images``
    from the ``words`` of its keypoints."""
    hist = H.histograms_for_images(images, H.image_histograms(words))
    joined = images.select("image_id", "path", "class_folder").join(H.dense_histograms(hist, VOCABULARY_SIZE), "image_id")
    return with_label(joined, "class_folder", classes).select(
        "image_id", "label", file_name_of(F.col("path")).alias("file_name"), "features"
    )


def featurize_archive_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled word-count histograms of all archived images with the
    published codebook, also written as labelled text lines.

    The histogram table and the text lines are written in two committed
    steps below ``out_dir``; a rerun with the same folder skips a step whose
    output is complete, so a stopped job resumes without missing or
    repeating images.
    """
    out = out_dir or new_work_dir(spark, "featurize_archive_images")
    table_path = f"{out}/histograms"
    if not _complete(spark, table_path):
        archive_features(spark, tables_dir).write.mode("overwrite").parquet(table_path)
    rows = spark.read.parquet(table_path)
    text_path = f"{out}/lines"
    if not _complete(spark, text_path):
        lines = labeled_text(
            rows.select(
                output_part(F.col("image_id"), spark).alias("file"),
                F.col("image_id").alias("line_no"),
                "label",
                "file_name",
                "features",
            )
        )
        write_lines(lines, text_path)
    return rows


def _complete(spark: SparkSession, path: str) -> bool:
    """True when a committed write left its ``_SUCCESS`` marker at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# ---------------------------------------------------------------------------
# Vocabulary fitting


def distinct_descriptors(keypoints: DataFrame) -> DataFrame:
    """Descriptors of the distinct keypoints, dealt over all shuffle partitions:
    with a set number of them, the fit needs no second shuffle to spread."""
    tasks = int(keypoints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["image_id", "keypoint_id"]
    return keypoints.select(*key, "descriptor").repartition(tasks, *key).dropDuplicates(key).select("descriptor")


def sample_images(keypoints: DataFrame, one_in: int = 10, seed: str = "0") -> DataFrame:
    """Keypoints of the images with ``h(seed || ':' || image_id) mod one_in = 0``."""
    key = F.concat(F.lit(f"{seed}:"), F.col("image_id").cast("string"))
    return keypoints.where(F.pmod(md5_prefix_int(key), F.lit(one_in)) == 0)


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 200-word vocabulary fitted on the descriptors of all distinct keypoints."""
    vocab = fit_vocab(distinct_descriptors(_keypoints(spark, tables_dir)), k=VOCABULARY_SIZE)
    return vocab.to_frame(spark)


def fit_vocabulary_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 200-word vocabulary fitted on the keypoints of a one-in-ten hash sample of images."""
    sample = sample_images(_keypoints(spark, tables_dir))
    vocab = fit_vocab(distinct_descriptors(sample), k=VOCABULARY_SIZE)
    return vocab.to_frame(spark)


def featurize_archive_sampled_vocabulary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word-count histograms of all archived images with a vocabulary fitted
    on a one-in-ten image sample; vocabulary and histograms are written as tables."""
    out = out_dir or new_work_dir(spark, "featurize_archive_sampled_vocabulary")
    kp = _descriptors(spark, tables_dir)
    vocab = fit_vocab(distinct_descriptors(sample_images(kp)), k=VOCABULARY_SIZE)
    vocab.to_frame(spark).write.mode("overwrite").parquet(f"{out}/vocabulary")
    ids = np.arange(len(vocab.centroids), dtype=np.int32)
    hist = H.image_histograms(H.assign_words(kp, ids, vocab.centroids))
    result = H.histograms_for_images(read_table(spark, tables_dir, "archive_images"), hist)
    result.write.mode("overwrite").parquet(f"{out}/histograms")
    return spark.read.parquet(f"{out}/histograms")


def archive_naive_bayes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes (smoothing 115) on the archive's labelled histograms built
    with the published codebook: images of known classes split 60/40 by a
    seeded hash of the image id; ``(n_train, n_test, n_correct, accuracy)``.

    The labelled histograms (one word-assignment pass over the keypoints)
    are written once and read by both the fit and the scoring."""
    out = new_work_dir(spark, "archive_naive_bayes_report")
    archive_features(spark, tables_dir).where(F.col("label") >= 0).write.parquet(f"{out}/histograms")
    rows = spark.read.parquet(f"{out}/histograms")
    tagged = assign_split(
        rows.select("image_id", F.col("label").cast("double").alias("label"), "features"),
        "12345",
        key=F.col("image_id").cast("string"),
    )
    model = fit_nb(tagged.where(F.col("split") == "train"), 115.0, VOCABULARY_SIZE)
    test = tagged.where(F.col("split") == "test")
    pred = (
        model.predict(test, ["label"])
        if len(model.labels)
        else test.select("label", F.lit(None).cast("double").alias("prediction"))
    )
    correct = F.coalesce(F.sum((F.col("prediction") == F.col("label")).cast("int")), F.lit(0))
    return pred.agg(F.count(F.lit(1)).alias("n_test"), correct.alias("n_correct")).select(
        F.lit(int(model.n_rows.sum())).cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"),
    )


VOCABULARY_SIZES = [50, 100, 200, 400]


def vocabulary_size_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes accuracy on archive histograms built with vocabularies of
    50, 100, 200 and 400 words.

    Each vocabulary is fitted on the one-in-ten image sample of keypoints.
    All keypoints are then read once: one map-side pass finds each
    keypoint's word in every vocabulary, and the narrow result is written
    once for the four histogram builds. Histograms of archived images of
    known classes are split 60/40 by a hash of the image id.
    """
    kp = _descriptors(spark, tables_dir)
    sample = distinct_descriptors(sample_images(kp))
    vocabs = [fit_vocab(sample, k=k) for k in VOCABULARY_SIZES]
    out = new_work_dir(spark, "vocabulary_size_sweep")
    words = assign_nearest_multi(kp, "descriptor", [v.centroids for v in vocabs], ["image_id", "keypoint_id"])
    H.distinct_words(words).write.parquet(f"{out}/words")
    words = spark.read.parquet(f"{out}/words")
    images = read_table(spark, tables_dir, "archive_images")
    classes = read_table(spark, tables_dir, "class_names")
    labels = with_label(images.select("image_id", "class_folder"), "class_folder", classes).select("image_id", "label")
    results = []
    for i, (k, vocab) in enumerate(zip(VOCABULARY_SIZES, vocabs)):
        dim = len(vocab.centroids)
        hist = H.image_histograms(words.select("image_id", "keypoint_id", F.col("words")[i].alias("word_id")))
        rows = (
            H.dense_histograms(H.histograms_for_images(images, hist), dim)
            .join(labels, "image_id")
            .where(F.col("label") >= 0)
            .select("image_id", F.col("label").cast("double").alias("label"), "features")
        )
        tagged = assign_split(rows, "12345", key=F.col("image_id").cast("string"))
        model = fit_nb(tagged.where(F.col("split") == "train"), 115.0, dim)
        test = tagged.where(F.col("split") == "test")
        if len(model.labels):
            scored = model.predict(test, ["label"])
        else:
            scored = test.select("label", F.lit(None).cast("double").alias("prediction"))
        stats = scored.agg(
            F.count(F.lit(1)).alias("n_test"), F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("c")
        ).first()
        n_test, n_correct = int(stats["n_test"]), int(stats["c"] or 0)
        results.append((k, dim, int(model.n_rows.sum()), n_test, n_correct, n_correct / n_test if n_test else None))
    return spark.createDataFrame(
        results,
        "vocabulary_size int, n_words int, n_train bigint, n_test bigint, n_correct bigint, accuracy double",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): nearest words by brute force over all word pairs.

_NEAREST_WORDS_SQL = """
WITH kp AS (
  SELECT image_id, keypoint_id, any_value(descriptor) AS descriptor, any_value(class_folder) AS class_folder
  FROM keypoints GROUP BY image_id, keypoint_id
), d AS (
  SELECT k.image_id, k.keypoint_id, k.class_folder, c.word_id,
         list_distance(list_transform(k.descriptor, lambda x: CAST(x AS DOUBLE)), c.centroid) AS distance
  FROM kp k CROSS JOIN codebook c
), words AS (
  SELECT image_id, keypoint_id, class_folder, word_id, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id, keypoint_id ORDER BY distance, word_id) AS rn FROM d
  ) WHERE rn = 1
)
"""

ASSIGN_VISUAL_WORDS_SQL = _NEAREST_WORDS_SQL + "SELECT image_id, keypoint_id, word_id, distance FROM words"

_HIST_SQL = _NEAREST_WORDS_SQL + """
, wc AS (SELECT image_id, word_id, count(*) AS n FROM words GROUP BY image_id, word_id),
hist AS (SELECT image_id, sum(n) AS n_keypoints, map_from_entries(list((word_id, n))) AS counts FROM wc GROUP BY image_id)
"""

# Word counts of every image present in ``keypoints`` (archived or not).
WORD_COUNTS_BY_IMAGE_SQL = _HIST_SQL + "SELECT image_id, n_keypoints, counts FROM hist"

WORD_HISTOGRAMS_SQL = _HIST_SQL + """
SELECT a.image_id, coalesce(h.n_keypoints, 0)::BIGINT AS n_keypoints,
       coalesce(h.counts, MAP {}::MAP(INTEGER, BIGINT)) AS counts
FROM archive_images a LEFT JOIN hist h USING (image_id)
"""

DENSE_HISTOGRAMS_SQL = _NEAREST_WORDS_SQL + """
, wc AS (SELECT image_id, word_id, count(*) AS n FROM words GROUP BY image_id, word_id)
SELECT a.image_id,
       list(coalesce(wc.n, 0)::DOUBLE ORDER BY g.i) AS features
FROM archive_images a CROSS JOIN range(200) g(i)
LEFT JOIN wc ON wc.image_id = a.image_id AND wc.word_id = g.i
GROUP BY a.image_id
"""

CLUSTER_COST_SQL = _NEAREST_WORDS_SQL + """
SELECT count(*) AS n_keypoints,
       coalesce(CAST(sum(CAST(distance * distance AS DECIMAL(38, 12))) AS DOUBLE), 0.0) AS wssse
FROM words
"""

VOCABULARY_USAGE_SQL = _NEAREST_WORDS_SQL + """
SELECT c.word_id, count(w.word_id) AS n_keypoints, count(DISTINCT w.image_id) AS n_images
FROM codebook c LEFT JOIN words w USING (word_id) GROUP BY c.word_id
"""

QUANTISATION_ERROR_BY_CLASS_SQL = _NEAREST_WORDS_SQL + """
SELECT class_folder, count(*) AS n_keypoints, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM words GROUP BY class_folder
"""

_IMAGE_M_SQL = """
WITH m AS (SELECT image_id, count(DISTINCT keypoint_id) AS m FROM keypoints GROUP BY image_id),
im AS (SELECT a.image_id, a.class_folder, coalesce(m.m, 0) AS m FROM archive_images a LEFT JOIN m USING (image_id))
"""

CLASS_IMAGE_COUNTS_SQL = _IMAGE_M_SQL + """
, lab AS (SELECT coalesce(c.position, -1) AS label, im.m FROM im LEFT JOIN class_names c ON c.class_name = im.class_folder),
agg AS (SELECT label, count(*) AS n_images, sum(m) AS n_keypoints FROM lab GROUP BY label),
rows AS (SELECT position AS label, class_name FROM class_names UNION ALL SELECT -1, NULL)
SELECT r.label, r.class_name, coalesce(a.n_images, 0) AS n_images, coalesce(a.n_keypoints, 0)::BIGINT AS n_keypoints
FROM rows r LEFT JOIN agg a USING (label)
"""

KEYPOINT_COUNT_STATS_SQL = _IMAGE_M_SQL + """
SELECT class_folder, count(*) AS n_images, count(*) FILTER (WHERE m = 0) AS n_without_keypoints,
       min(m) AS min_keypoints, max(m) AS max_keypoints, avg(m) AS mean_keypoints
FROM im GROUP BY class_folder
"""

VALIDATE_KEYPOINTS_SQL = """
WITH p AS (
  SELECT image_id, keypoint_id, count(*) AS n_rows, any_value(x) AS x, any_value(y) AS y,
         any_value(scale) AS scale, any_value(descriptor) AS descriptor
  FROM keypoints GROUP BY image_id, keypoint_id
), j AS (
  SELECT p.*, a.image_id IS NOT NULL AS known, a.width, a.height
  FROM p LEFT JOIN archive_images a USING (image_id)
), issues AS (
  SELECT image_id, keypoint_id, n_rows, 'repeated' AS issue FROM j WHERE n_rows > 1
  UNION ALL SELECT image_id, keypoint_id, n_rows, 'unknown_image' FROM j WHERE NOT known
  UNION ALL SELECT image_id, keypoint_id, n_rows, 'descriptor' FROM j
    WHERE descriptor IS NULL OR len(descriptor) <> 128
       OR list_bool_or(list_transform(descriptor, lambda v: v IS NULL OR v < 0 OR v > 255))
  UNION ALL SELECT image_id, keypoint_id, n_rows, 'position' FROM j
    WHERE width IS NOT NULL AND height IS NOT NULL
      AND (x IS NULL OR y IS NULL OR isnan(x) OR isnan(y) OR x < 0 OR x > width OR y < 0 OR y > height)
  UNION ALL SELECT image_id, keypoint_id, n_rows, 'scale' FROM j
    WHERE scale IS NULL OR isnan(scale) OR scale <= 0 OR isinf(scale)
)
SELECT image_id, keypoint_id, issue, n_rows FROM issues
"""

FEATURIZE_ARCHIVE_IMAGES_SQL = DENSE_HISTOGRAMS_SQL.replace(
    "SELECT a.image_id,\n       list(",
    "SELECT a.image_id, coalesce(any_value(c.position), -1) AS label,\n"
    "       any_value(string_split(a.path, '/')[-1]) AS file_name,\n       list(",
).replace(
    "FROM archive_images a CROSS JOIN range(200) g(i)",
    "FROM archive_images a LEFT JOIN class_names c ON c.class_name = a.class_folder\nCROSS JOIN range(200) g(i)",
)
