"""Evaluation of ``(label, prediction)`` rows.

Everything derives from one ``groupBy(label, prediction).count()``: a
partial-plus-final hash aggregate with at most classes^2 output rows, however
many predictions there are. The per-class and weighted figures are then
computed on that small table.

Definitions (classes are the distinct *true* labels)::

    precision[c] = tp / (tp + fp), 0 if c is never predicted
    recall[c]    = tp / support
    f1[c]        = 2 P R / (P + R), 0 if P + R = 0
    fpr[c]       = fp / (N - support), null if N = support
    weighted m   = sum_c m[c] support[c] / N
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def correct_predictions(pred: DataFrame) -> DataFrame:
    """Rows whose prediction, truncated to a whole number, equals the label truncated."""
    return pred.where(F.col("prediction").cast("bigint") == F.col("label").cast("bigint"))


def confusion_counts(pred: DataFrame) -> DataFrame:
    """``(label, prediction, n)`` for each pair that occurs."""
    return pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def accuracy(pred: DataFrame) -> DataFrame:
    """``(n_test, n_correct, accuracy)``; accuracy is null for no rows."""
    correct = (F.col("prediction").cast("bigint") == F.col("label").cast("bigint")).cast("int")
    return pred.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.coalesce(F.sum(correct), F.lit(0)).cast("bigint").alias("n_correct"),
    ).select("n_test", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"))


def dense_confusion_matrix(pred: DataFrame) -> DataFrame:
    """Square matrix over the true labels, zeros included; predictions of
    classes that are never true are left out."""
    counts = confusion_counts(pred)
    # The distinct true labels as one small array (bounded by the class count),
    # expanded to every (label, prediction) pair.
    labels = counts.agg(F.array_sort(F.collect_set("label")).alias("_l"))
    grid = labels.select(F.explode("_l").alias("label"), "_l").select(
        "label", F.explode("_l").alias("prediction")
    )
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def per_class_metrics(pred: DataFrame) -> DataFrame:
    """Support, precision, recall, F1 and false-positive rate per true label."""
    counts = confusion_counts(pred)
    by_label = counts.groupBy("label").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    by_pred = counts.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    # N over the per-class table, which has one row per true class.
    joined = by_label.join(by_pred, "label", "left").withColumn("N", F.sum("support").over(Window.partitionBy()))
    tp = F.col("tp").cast("double")
    predicted = F.coalesce(F.col("predicted"), F.lit(0))
    fp = (predicted - F.col("tp")).cast("double")
    precision = F.when(predicted == 0, F.lit(0.0)).otherwise(tp / predicted)
    recall = tp / F.col("support")
    out = joined.select(
        "label",
        F.col("support").cast("bigint").alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
        fp.alias("_fp"),
        (F.col("N") - F.col("support")).alias("_neg"),
    )
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return out.select(
        "label",
        "support",
        "precision",
        "recall",
        f1.alias("f1"),
        F.when(F.col("_neg") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_fp") / F.col("_neg"))
        .alias("false_positive_rate"),
    )


def weighted_metrics(pred: DataFrame) -> DataFrame:
    """Support-weighted means of the per-class metrics (one row)."""
    pc = per_class_metrics(pred)
    n = F.sum("support")

    def wavg(col: str):
        return F.try_divide(F.sum(F.col(col) * F.col("support")), n.cast("double"))

    return pc.agg(
        wavg("precision").alias("weighted_precision"),
        wavg("recall").alias("weighted_recall"),
        wavg("f1").alias("weighted_f1"),
        F.when(F.count(F.lit(1)) == F.count("false_positive_rate"), wavg("false_positive_rate")).alias(
            "weighted_false_positive_rate"
        ),
    )


def overall_metrics(pred: DataFrame) -> DataFrame:
    """Micro-averaged precision, recall and F1; each equals accuracy."""
    acc = accuracy(pred)
    return acc.select(
        "n_test",
        F.col("accuracy").alias("precision"),
        F.col("accuracy").alias("recall"),
        F.col("accuracy").alias("f1"),
    )
