"""Choosing a classifier and reviewing how its predictions hold up."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.functions.paths import folder_of
from visbag.operators.classify import (
    DEFAULT_SMOOTHING,
    LogisticModel,
    NaiveBayesModel,
    class_statistics,
    contradicted_labels,
    fit_logistic,
    fit_naive_bayes,
    predict_naive_bayes_models,
)
from visbag.operators.labels import with_label
from visbag.operators.metrics import accuracy
from visbag.plans.archive_jobs import archive_features
from visbag.plans.naive_bayes_jobs import HOLDOUT_PREDICTIONS_SQL, holdout_predictions
from visbag.plans.text_jobs import READ_LABELED_VECTORS_SQL, labeled_rows
from visbag.plans.update_jobs import landed_features
from visbag.session import new_work_dir
from visbag.sources.stored import publish, published, saved
from visbag.sources.tables import LABELED_HOLDOUT_PREFIX, LABELED_TRAIN_PREFIX, lines_with_prefix, read_table

KINDS = {"naive_bayes": NaiveBayesModel, "logistic": LogisticModel}


def load_chosen(spark: SparkSession, out_dir: str) -> tuple[str, NaiveBayesModel | LogisticModel]:
    """Name and model of the classifier chosen last below ``out_dir``."""
    folder = published(spark, out_dir)
    name = folder.rsplit("/", 1)[1]
    return name, KINDS[name].load(spark, folder)


def choose_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Naive Bayes and logistic regression, trained on the training files and
    compared on the holdout files; the one with more correct predictions is saved
    below ``out_dir`` and published there, once it predicts as before after
    loading. Without training rows nothing is published."""
    out = out_dir or new_work_dir(spark, "choose_classifier")
    rows = labeled_rows(spark, tables_dir).where("label <> -1")
    train, test = lines_with_prefix(rows, LABELED_TRAIN_PREFIX), lines_with_prefix(rows, LABELED_HOLDOUT_PREFIX)
    n_train, key = train.count(), ["file", "line_no", "label"]
    models = {"naive_bayes": fit_naive_bayes(train), "logistic": fit_logistic(train)} if n_train else {}
    predictions = {name: saved(model.predict(test, key), name) for name, model in models.items()}
    scores = {name: tuple(accuracy(p).first()) for name, p in predictions.items()} or {name: (test.count(), 0, None) for name in KINDS}
    chosen = max(KINDS, key=lambda name: scores[name][1])  # the first of equals
    if models:
        folder = f"{out}/models/{uuid.uuid4().hex}/{chosen}"
        models[chosen].save(folder)
        again = KINDS[chosen].load(spark, folder).predict(test, key)
        if not predictions[chosen].select(*key, "prediction").exceptAll(again.select(*key, "prediction")).isEmpty():
            raise RuntimeError(f"the model saved in {folder} predicts otherwise after loading")
        publish(spark, folder, out)
    result = [(name, n_train, *scores[name], name == chosen) for name in KINDS]
    return spark.createDataFrame(result, "model string, n_train long, n_test long, n_correct long, accuracy double, chosen boolean")


def holdout_confusion_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the holdout predictions by the folder where the image
    landed, with the folder's own label: where that equals the prediction, the
    line's label is the likelier error."""
    sources = lines_with_prefix(read_table(spark, tables_dir, "line_sources"), LABELED_HOLDOUT_PREFIX)
    folders = sources.dropDuplicates(["file", "line_no"]).select("file", "line_no", folder_of(F.col("path")).alias("folder"))
    found = holdout_predictions(spark, tables_dir).join(folders, ["file", "line_no"], "left")
    counts = found.groupBy("folder", "label", "prediction").agg(F.count("*").alias("n"))
    labelled = with_label(counts, "folder", read_table(spark, tables_dir, "class_names"), "folder_label")
    return labelled.select("folder", "folder_label", "label", "prediction", "n")


def find_label_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled lines that naive Bayes, trained without the line and its copies,
    names otherwise. ``folder_label`` is the label of the folder where the image
    landed: a hint for the reviewer that the model doesn't use."""
    rows = labeled_rows(spark, tables_dir).where("label <> -1").select("file", "line_no", "label", "features")
    wrong = rows.join(contradicted_labels(rows), ["features", "label"])
    sources = read_table(spark, tables_dir, "line_sources").dropDuplicates(["file", "line_no"])
    found = wrong.join(sources.select("file", "line_no", folder_of(F.col("path")).alias("folder")), ["file", "line_no"], "left")
    labelled = with_label(found, "folder", read_table(spark, tables_dir, "class_names"), "folder_label")
    return labelled.select("file", "line_no", "label", "prediction", "margin", "folder_label")


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month, how well naive Bayes trained on the images of all earlier
    months names the classes of this month's.

    One aggregation gives each month's feature sums per class. Adding up the
    months before gives every month's model, and one pass scores all images.
    """
    archive, landed = (read_table(spark, tables_dir, name) for name in ("archive_images", "landed_images"))
    fresh = landed.join(archive.select("image_id"), "image_id", "left_anti")
    month = F.date_format(F.to_utc_timestamp("extracted_at", F.current_timezone()), "yyyy-MM").alias("month")
    both = [
        archive.select("image_id", month).join(archive_features(spark, tables_dir), "image_id"),
        fresh.select("image_id", month).join(landed_features(spark, tables_dir), "image_id"),
    ]
    rows = saved(both[0].unionByName(both[1]).where("label <> -1").select("month", F.col("label").cast("double").alias("label"), "features"), "months")
    stats = class_statistics(rows, by="month")
    labels = np.unique(np.concatenate([s[0] for s in stats.values()] or [np.zeros(0)]))
    counts, sums = np.zeros(len(labels), np.int64), np.zeros((len(labels), 200))
    models, known = [], []
    for number, (name, (at, n, s)) in enumerate(stats.items()):
        models.append(NaiveBayesModel.from_statistics(labels, counts, sums, DEFAULT_SMOOTHING))
        known.append((name, number, int(counts.sum()), [float(x) for x in labels[counts > 0]]))
        where = np.searchsorted(labels, at)
        counts, sums = counts.copy(), sums.copy()
        counts[where] += n
        sums[where] += s
    schema = "month string, number int, n_train long, known array<double>"
    months = F.broadcast(spark.createDataFrame(known, schema))
    if not models:
        return spark.createDataFrame([], "month string, n_train long, n_test long, n_new_class long, n_correct long, accuracy double")
    placed = rows.join(months, "month").withColumn("new", ~F.array_contains("known", F.col("label")))
    scored = predict_naive_bayes_models(placed, models, ["month", "n_train", "label", "new"], select="number")
    tested = scored.groupBy("month", "n_train").agg(
        F.count("*").alias("n_test"), F.count_if("new").alias("n_new_class"), F.count_if(F.col("prediction") == F.col("label")).alias("right")
    )
    right = F.when(F.col("n_train") > 0, F.col("right"))
    return tested.select("month", "n_train", "n_test", "n_new_class", right.alias("n_correct"), (right / F.col("n_test")).alias("accuracy"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

HOLDOUT_CONFUSION_BY_FOLDER_SQL = f"""
WITH s AS (SELECT file, line_no, string_split(any_value(path), '/')[-2] AS folder FROM line_sources GROUP BY file, line_no)
SELECT s.folder, coalesce(any_value(c.position), -1) AS folder_label, p.label, p.prediction, count(*) AS n
FROM ({HOLDOUT_PREDICTIONS_SQL}) p LEFT JOIN s USING (file, line_no) LEFT JOIN class_names c ON c.class_name = s.folder
GROUP BY s.folder, p.label, p.prediction
"""

# Every histogram is scored by sums over all rows that differ from it.
FIND_LABEL_ERRORS_SQL = f"""
WITH r AS (SELECT *, dense_rank() OVER (ORDER BY features) AS g FROM ({READ_LABELED_VECTORS_SQL}) WHERE label <> -1),
d AS (SELECT g, any_value(features) AS features FROM r GROUP BY g),
x AS (SELECT g, generate_subscripts(features, 1) AS j, unnest(features) AS x FROM d),
v AS (SELECT g, label, generate_subscripts(features, 1) AS j, unnest(features) AS v FROM r),
n AS (SELECT d.g, r.label AS c, count(*) AS n FROM d JOIN r ON r.g <> d.g GROUP BY ALL),
s AS (SELECT x.g, v.label AS c, x.j, any_value(x.x) AS x, sum(v.v) AS s FROM x JOIN v ON v.j = x.j AND v.g <> x.g GROUP BY ALL),
t AS (SELECT g, c, sum(s) AS t FROM s GROUP BY ALL),
sc AS (SELECT g, c, ln(any_value(n) + 115) + sum(x * (ln(s + 115) - ln(t + 200 * 115))) AS score
       FROM s JOIN t USING (g, c) JOIN n USING (g, c) GROUP BY g, c),
best AS (SELECT g, c AS prediction, score AS top FROM sc QUALIFY row_number() OVER (PARTITION BY g ORDER BY score DESC, c) = 1),
f AS (SELECT file, line_no, string_split(any_value(path), '/')[-2] AS folder FROM line_sources GROUP BY file, line_no)
SELECT r.file, r.line_no, r.label, b.prediction, b.top - sc.score AS margin, coalesce(c.position, -1) AS folder_label
FROM r JOIN best b USING (g) JOIN sc ON sc.g = r.g AND sc.c = r.label
LEFT JOIN f USING (file, line_no) LEFT JOIN class_names c ON c.class_name = f.folder
WHERE b.prediction <> r.label
"""
