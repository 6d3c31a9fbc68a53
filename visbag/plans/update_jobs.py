"""Jobs that bring the archive and newly landed images together.

A landed image may be one of the archive's that was extracted anew. Its
keypoints lie in ``landed_keypoints``, under ids of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.operators import histograms as H
from visbag.operators.classify import fit_naive_bayes
from visbag.operators.labels import with_label
from visbag.operators.matching import nearest_in_image
from visbag.plans.archive_jobs import ASSIGN_VISUAL_WORDS_SQL, FEATURIZE_ARCHIVE_IMAGES_SQL, archive_features, labelled_features
from visbag.plans.naive_bayes_jobs import naive_bayes_sql
from visbag.session import new_work_dir
from visbag.sources.stored import KeyedTable, saved
from visbag.sources.tables import read_table, spread_table

HISTOGRAMS = "image_id long, origin string, label int, file_name string, features array<double>"


def landed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(image_id, label, file_name, features)`` of every landed image."""
    images, classes, codebook = (read_table(spark, tables_dir, name) for name in ("landed_images", "class_names", "codebook"))
    words = H.assign_words(spread_table(spark, tables_dir, "landed_keypoints"), *H.collect_codebook(codebook))
    return labelled_features(images, words, classes)


def put_histograms(store: KeyedTable, landed: DataFrame) -> None:
    """Put the histograms of landed images in the stored table. ``origin`` tells
    images that the archive had before ('replaced') from others ('new'), also
    when the same images are put there again."""
    known = store.read(HISTOGRAMS).select("image_id", F.col("origin").alias("was"))
    is_new = F.coalesce(F.col("was"), F.lit("new")) == "new"
    rows = landed.join(known, "image_id", "left").withColumn("origin", F.when(is_new, "new").otherwise("replaced"))
    store.upsert(rows.select("image_id", "origin", "label", "file_name", "features"))


def update_archive_histograms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archive's labelled histograms with those of newly landed images, which
    replace the ones of images that landed again.

    The histograms stay in a stored table below ``out_dir``, made from the
    archive the first time. An update computes those of landed images only and
    rewrites only the buckets that they fall in.
    """
    store = KeyedTable(spark, f"{out_dir or new_work_dir(spark, 'update_archive_histograms')}/histograms", "image_id")
    if not store.exists():
        store.upsert(archive_features(spark, tables_dir).select("image_id", F.lit("archive").alias("origin"), "label", "file_name", "features"))
    put_histograms(store, landed_features(spark, tables_dir))
    return store.read(HISTOGRAMS)


def classify_landed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every landed image by naive Bayes (smoothing 115) trained on
    the archive, beside the label of its folder."""
    classes = read_table(spark, tables_dir, "class_names")
    train = archive_features(spark, tables_dir).where("label <> -1").select(F.col("label").cast("double").alias("label"), "features")
    landed = landed_features(spark, tables_dir).select("image_id", F.col("label").alias("folder_label"), "features")
    predicted = fit_naive_bayes(saved(train, "features")).predict(landed, ["image_id", "folder_label"])
    names = F.broadcast(classes.select(F.col("position").alias("prediction"), F.col("class_name").alias("predicted_class")))
    return predicted.withColumn("prediction", F.col("prediction").cast("int")).join(names, "prediction", "left").select("image_id", "folder_label", "prediction", "predicted_class")


def compare_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the keypoints of images that landed again lie from the stored
    ones: per image, the mean distance of the old keypoints to the nearest new
    position and to the most similar new descriptor."""
    old, new = (read_table(spark, tables_dir, name) for name in ("keypoints", "landed_keypoints"))
    both = read_table(spark, tables_dir, "landed_images").select("image_id").join(read_table(spark, tables_dir, "archive_images"), "image_id", "left_semi")

    def counts(keypoints: DataFrame, name: str) -> DataFrame:
        pairs = keypoints.select("image_id", "keypoint_id").join(both, "image_id", "left_semi").distinct()
        return pairs.groupBy("image_id").agg(F.count("*").alias(name))

    sizes = both.join(counts(old, "n_old"), "image_id", "left").join(counts(new, "n_new"), "image_id", "left").na.fill(0)
    sizes = saved(sizes, "sizes")
    nearest = nearest_in_image(old, new, sizes)
    means = nearest.groupBy("image_id").agg(F.avg("shift").alias("mean_shift"), F.avg("distance").alias("mean_descriptor_distance"))
    return sizes.join(means, "image_id", "left").select("image_id", "n_old", "n_new", "mean_shift", "mean_descriptor_distance")


def vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, how the visual words of new images differ from the archive's:
    their mean distance to the codebook and the share of words used otherwise.

    Keypoints are counted per class, side and word first, so one popular class
    is no bottleneck and what is compared is at most a vocabulary per class.
    """
    archive, landed, classes = (read_table(spark, tables_dir, name) for name in ("archive_images", "landed_images", "class_names"))
    book = H.collect_codebook(read_table(spark, tables_dir, "codebook"))

    def usage(images: DataFrame, keypoints: str, side: str) -> DataFrame:
        words = H.distinct_words(H.assign_words(spread_table(spark, tables_dir, keypoints), *book))
        labels = with_label(images, "class_folder", classes).select("image_id", "label")
        grouped = words.join(labels, "image_id").groupBy("label", "word_id")
        return grouped.agg(F.count("*").alias(f"n_{side}"), F.sum("distance").alias(f"d_{side}"))

    fresh = landed.join(archive.select("image_id"), "image_id", "left_anti")
    both = usage(archive, "keypoints", "old").join(usage(fresh, "landed_keypoints", "new"), ["label", "word_id"], "full")
    both = saved(both.na.fill(0), "usage")
    totals = both.groupBy("label").agg(*[F.sum(c).alias(f"{c}_all") for c in ("n_old", "n_new", "d_old", "d_new")])

    def share(side: str) -> Column:
        return F.try_divide(f"n_{side}", f"n_{side}_all")

    shift = both.join(totals, "label").groupBy("label").agg((F.sum(F.abs(share("old") - share("new"))) / 2).alias("usage_shift"))
    means = [F.try_divide(f"d_{side}_all", f"n_{side}_all").alias(f"mean_distance_{side}") for side in ("old", "new")]
    return totals.join(shift, "label").select("label", F.col("n_old_all").alias("n_old"), F.col("n_new_all").alias("n_new"), *means, "usage_shift")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)



def _of_landed(sql: str) -> str:
    """A statement on the archive's keypoints as one on the landed ones."""
    sql = sql.replace("any_value(class_folder) AS class_folder\n  FROM keypoints", "NULL AS class_folder\n  FROM landed_keypoints")
    return sql.replace("archive_images", "landed_images")


_ARCHIVE = FEATURIZE_ARCHIVE_IMAGES_SQL
_LANDED = _of_landed(_ARCHIVE)

UPDATE_ARCHIVE_HISTOGRAMS_SQL = f"""
SELECT image_id, 'archive' AS origin, label, file_name, features FROM ({_ARCHIVE})
WHERE image_id NOT IN (SELECT image_id FROM landed_images)
UNION ALL
SELECT image_id, CASE WHEN image_id IN (SELECT image_id FROM archive_images) THEN 'replaced' ELSE 'new' END, label, file_name, features
FROM ({_LANDED})
"""

COMPARE_EXTRACTIONS_SQL = """
WITH a AS (SELECT image_id, keypoint_id, any_value(x)::DOUBLE AS x, any_value(y)::DOUBLE AS y, any_value(descriptor)::DOUBLE[] AS d
           FROM keypoints GROUP BY ALL),
b AS (SELECT image_id, keypoint_id, any_value(x)::DOUBLE AS x, any_value(y)::DOUBLE AS y, any_value(descriptor)::DOUBLE[] AS d
      FROM landed_keypoints GROUP BY ALL),
near AS (SELECT a.image_id, a.keypoint_id, min(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2)) AS shift, min(list_distance(a.d, b.d)) AS distance
         FROM a JOIN b USING (image_id) GROUP BY ALL),
means AS (SELECT image_id, avg(shift) AS shift, avg(distance) AS distance FROM near GROUP BY ALL)
SELECT image_id, (SELECT count(*) FROM a WHERE a.image_id = i.image_id) AS n_old,
       (SELECT count(*) FROM b WHERE b.image_id = i.image_id) AS n_new,
       m.shift AS mean_shift, m.distance AS mean_descriptor_distance
FROM archive_images i JOIN landed_images USING (image_id) LEFT JOIN means m USING (image_id)
"""

VOCABULARY_DRIFT_SQL = f"""
WITH a AS ({ASSIGN_VISUAL_WORDS_SQL}), b AS ({_of_landed(ASSIGN_VISUAL_WORDS_SQL)}),
images AS (SELECT image_id, class_folder, true AS old FROM archive_images
           UNION ALL SELECT image_id, class_folder, false FROM landed_images WHERE image_id NOT IN (SELECT image_id FROM archive_images)),
k AS (SELECT coalesce(c.position, -1) AS label, i.old, w.word_id, w.distance
      FROM (SELECT *, true AS old FROM a UNION ALL SELECT *, false FROM b) w
      JOIN images i USING (image_id, old) LEFT JOIN class_names c ON c.class_name = i.class_folder),
t AS (SELECT label, count(*) FILTER (WHERE old) AS n_old, count(*) FILTER (WHERE NOT old) AS n_new,
             avg(distance) FILTER (WHERE old) AS d_old, avg(distance) FILTER (WHERE NOT old) AS d_new FROM k GROUP BY label),
w AS (SELECT label, word_id, count(*) FILTER (WHERE old) AS o, count(*) FILTER (WHERE NOT old) AS n FROM k GROUP BY ALL)
SELECT label, t.n_old, t.n_new, any_value(t.d_old) AS mean_distance_old, any_value(t.d_new) AS mean_distance_new,
       CASE WHEN t.n_old > 0 AND t.n_new > 0 THEN sum(abs(w.o / t.n_old - w.n / t.n_new)) / 2 END AS usage_shift
FROM w JOIN t USING (label) GROUP BY label, t.n_old, t.n_new
"""

CLASSIFY_LANDED_IMAGES_SQL = (
    naive_bayes_sql(
        f"SELECT label::DOUBLE AS label, features FROM ({_ARCHIVE}) WHERE label <> -1",
        f"SELECT image_id AS file, 0 AS line_no, label, features FROM ({_LANDED})",
    )
    + """
SELECT p.file AS image_id, p.label AS folder_label, p.prediction::INTEGER AS prediction, c.class_name AS predicted_class
FROM pred p LEFT JOIN class_names c ON c.position = p.prediction
"""
)
