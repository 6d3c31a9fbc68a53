"""Multinomial logistic regression jobs over labelled histograms.

Rows with label -1 (unknown folder) are left out; the split uses seed text
'11'. The model is Spark ML's multinomial logistic regression with one
weight vector per class, no intercept, no regularisation and standardised
features.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.operators import metrics as M
from visbag.operators.classify import LogisticModel, fit_logistic as fit_model
from visbag.operators.split import LOGISTIC_SEED, assign_split
from visbag.plans.text_jobs import labeled_rows
from visbag.session import new_work_dir
from visbag.sources.tables import LABELED_TRAIN_PREFIX

KEY = ["file", "line_no", "label"]


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labeled_rows(spark, tables_dir, LABELED_TRAIN_PREFIX).where(F.col("label") != -1)
    return assign_split(rows, LOGISTIC_SEED)


def _fit(spark: SparkSession, tables_dir: str):
    tagged = _split(spark, tables_dir)
    train = tagged.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_model(train)
    train.unpersist()
    return model, tagged.where(F.col("split") == "test")


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the fitted model: one row per class label with its
    coefficient vector over the 200 words."""
    model, _ = _fit(spark, tables_dir)
    matrix = model.model.coefficientMatrix.toArray()
    rows = [(float(l), [float(v) for v in matrix[i]]) for i, l in enumerate(model.labels)]
    return spark.createDataFrame(rows, "label double, coefficients array<double>")


def predict_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label and its probability for every test-side row."""
    model, test = _fit(spark, tables_dir)
    return model.predict(test, KEY)


def logistic_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and false-positive rate on the test
    side. The confusion matrix and weighted metrics are written beside the
    saved model and its label list; the report is computed with the model
    reloaded from there."""
    out = out_dir or new_work_dir(spark, "logistic_report")
    model, test = _fit(spark, tables_dir)
    model.save(f"{out}/model")
    reloaded = LogisticModel.load(spark, f"{out}/model")
    pred = reloaded.predict(test, KEY)
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    M.confusion_counts(pred).write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    M.weighted_metrics(pred).write.mode("overwrite").parquet(f"{out}/weighted_metrics")
    return M.per_class_metrics(pred)


def save_load_logistic_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predictions of the test rows by the model in memory and by the same
    model written with its label list and read back."""
    out = out_dir or new_work_dir(spark, "save_load_logistic_model")
    model, test = _fit(spark, tables_dir)
    model.save(f"{out}/model")
    reloaded = LogisticModel.load(spark, f"{out}/model")
    before = model.predict(test, ["file", "line_no", "features"]).withColumnRenamed("prediction", "prediction_before")
    after = reloaded.predict(before.drop("probability"), ["file", "line_no", "prediction_before"])
    return after.select("file", "line_no", "prediction_before", F.col("prediction").alias("prediction_after"))


def logistic_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows of the logistic model counted by (label, prediction)."""
    return M.confusion_counts(predict_logistic(spark, tables_dir))


def logistic_overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-averaged precision, recall and F1 of the logistic model's test predictions."""
    return M.overall_metrics(predict_logistic(spark, tables_dir))


def logistic_weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision, recall, F1 and false-positive rate of the
    logistic model's test predictions."""
    return M.weighted_metrics(predict_logistic(spark, tables_dir))
