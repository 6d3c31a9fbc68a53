"""Naive Bayes jobs over labelled histograms: split, fit, score, evaluate.

Every job reads the labelled lines, parses them (quarantining bad lines),
splits on a seeded hash of the line identity, fits with one grouped
aggregation and scores map-side. Only per-class tables reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.operators import metrics as M
from visbag.operators.classify import (
    DEFAULT_SMOOTHING,
    NaiveBayesModel,
    class_statistics,
    fit_naive_bayes as fit_model,
    predict_naive_bayes_models,
)
from visbag.operators.split import NAIVE_BAYES_SEED, assign_fold, assign_split
from visbag.operators.split import split_counts as count_sides
from visbag.plans.text_jobs import READ_LABELED_VECTORS_SQL as _ROWS
from visbag.plans.text_jobs import READ_VECTORS_SQL as _VECTORS
from visbag.plans.text_jobs import labeled_rows, vector_rows
from visbag.sources.tables import LABELED_HOLDOUT_PREFIX, LABELED_TRAIN_PREFIX, lines_with_prefix

KEY = ["file", "line_no", "label"]


def _split_rows(spark: SparkSession, tables_dir: str, seed: str = NAIVE_BAYES_SEED) -> DataFrame:
    rows = labeled_rows(spark, tables_dir, LABELED_TRAIN_PREFIX)
    return assign_split(rows, seed)


def _predictions(spark: SparkSession, tables_dir: str, smoothing: float = DEFAULT_SMOOTHING):
    tagged = _split_rows(spark, tables_dir)
    train = tagged.where(F.col("split") == "train")
    test = tagged.where(F.col("split") == "test")
    model = fit_model(train, smoothing)
    return model, model.predict(test, KEY)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side ('train' or 'test') of each valid training-file row under seed '12345'."""
    return _split_rows(spark, tables_dir).select("file", "line_no", "label", "split")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows on each side of the naive Bayes split."""
    return count_sides(_split_rows(spark, tables_dir))


def fit_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log priors and word log probabilities of naive Bayes (smoothing 115)
    fitted on the training side."""
    train = _split_rows(spark, tables_dir).where(F.col("split") == "train")
    return fit_model(train, DEFAULT_SMOOTHING).to_frame(spark)


def predict_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label of every test-side row next to its true label."""
    return _predictions(spark, tables_dir)[1]


def correct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows whose prediction equals the label."""
    return M.correct_predictions(predict_naive_bayes(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of correct test predictions."""
    return M.accuracy(predict_naive_bayes(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows counted by (label, prediction), classes never true included."""
    return M.confusion_counts(predict_naive_bayes(spark, tables_dir))


def dense_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square confusion matrix over the true labels, zeros included."""
    return M.dense_confusion_matrix(predict_naive_bayes(spark, tables_dir))


def overall_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Micro-averaged precision, recall and F1."""
    return M.overall_metrics(predict_naive_bayes(spark, tables_dir))


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and false-positive rate per true class."""
    return M.per_class_metrics(predict_naive_bayes(spark, tables_dir))


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision, recall, F1 and false-positive rate."""
    return M.weighted_metrics(predict_naive_bayes(spark, tables_dir))


def _report(spark: SparkSession, model: NaiveBayesModel, pred: DataFrame) -> DataFrame:
    n_train = int(model.n_rows.sum())
    return M.accuracy(pred).select(
        F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "n_correct", "accuracy"
    )


def naive_bayes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split 60/40, fit naive Bayes (smoothing 115), score the test side and
    report ``(n_train, n_test, n_correct, accuracy)``."""
    model, pred = _predictions(spark, tables_dir)
    return _report(spark, model, pred)


def _train_and_holdout(spark: SparkSession, tables_dir: str):
    """Rows of the training files and of the holdout files, from one parse."""
    rows = labeled_rows(spark, tables_dir)
    return lines_with_prefix(rows, LABELED_TRAIN_PREFIX), lines_with_prefix(rows, LABELED_HOLDOUT_PREFIX)


def holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all training files, score the holdout files, report accuracy."""
    train, test = _train_and_holdout(spark, tables_dir)
    model = fit_model(train, DEFAULT_SMOOTHING)
    return _report(spark, model, model.predict(test, KEY))


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the holdout rows by the model of all training files."""
    train, test = _train_and_holdout(spark, tables_dir)
    return fit_model(train, DEFAULT_SMOOTHING).predict(test, KEY)


SMOOTHING_VALUES = [1.0, 10.0, 115.0, 1000.0]


def naive_bayes_smoothing_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy for smoothing 1, 10, 115 and 1000 on one split.

    The class statistics are aggregated once; the four models differ only in
    smoothing and score the test side together in a single pass.
    """
    tagged = _split_rows(spark, tables_dir)
    stats = class_statistics(tagged.where(F.col("split") == "train"))
    base = stats.get(None, (np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros((0, 200))))
    models = [NaiveBayesModel.from_statistics(*base, lam) for lam in SMOOTHING_VALUES]
    test = tagged.where(F.col("split") == "test")
    if len(models[0].labels) == 0:
        pred = test.select("label", F.array(*[F.lit(None).cast("double")] * len(models)).alias("predictions"))
    else:
        pred = predict_naive_bayes_models(test, models, ["label"])
    per = pred.select(
        "label", F.posexplode("predictions").alias("i", "prediction")
    )
    sweep = per.groupBy("i").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.sum((F.col("prediction") == F.col("label")).cast("int")).cast("bigint").alias("n_correct"),
    )
    grid = spark.createDataFrame([(i, v) for i, v in enumerate(SMOOTHING_VALUES)], "i int, smoothing double")
    return grid.join(sweep, "i", "left").select(
        "smoothing",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"),
    )


def cross_validated_naive_bayes(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Accuracy of 5-fold cross-validation over the training files.

    One aggregation gives rows and feature sums per (fold, label); the model
    of fold f is the total minus fold f's part. Each row is then scored by its
    own fold's model in a single pass.
    """
    rows = assign_fold(labeled_rows(spark, tables_dir, LABELED_TRAIN_PREFIX), folds)
    stats = class_statistics(rows, by="fold")
    all_labels = np.array(sorted({float(l) for v in stats.values() for l in v[0]}), dtype=np.float64)
    dim = 200
    index = {l: i for i, l in enumerate(all_labels)}
    per_fold_n = np.zeros((folds, len(all_labels)), dtype=np.int64)
    per_fold_s = np.zeros((folds, len(all_labels), dim))
    for f, (labels, counts, sums) in stats.items():
        for l, n, s in zip(labels, counts, sums):
            per_fold_n[f, index[float(l)]] = n
            per_fold_s[f, index[float(l)]] = s
    total_n, total_s = per_fold_n.sum(axis=0), per_fold_s.sum(axis=0)
    models = [
        NaiveBayesModel.from_statistics(all_labels, total_n - per_fold_n[f], total_s - per_fold_s[f], DEFAULT_SMOOTHING)
        for f in range(folds)
    ]
    n_train = [int(m.n_rows.sum()) for m in models]
    if len(all_labels):
        pred = predict_naive_bayes_models(rows, models, ["fold", "label"], select="fold")
    else:
        pred = rows.select("fold", "label", F.lit(None).cast("double").alias("prediction"))
    per = pred.groupBy("fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.sum((F.col("prediction") == F.col("label")).cast("int")).cast("bigint").alias("n_correct"),
    )
    grid = spark.createDataFrame([(f, n_train[f]) for f in range(folds)], "fold int, n_train bigint")
    return grid.join(per, "fold", "left").select(
        "fold",
        "n_train",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("bigint").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"),
    )


def classify_unlabeled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a class for every unlabelled histogram with naive Bayes
    fitted on all labelled training files."""
    model = fit_model(labeled_rows(spark, tables_dir, LABELED_TRAIN_PREFIX), DEFAULT_SMOOTHING)
    vectors = vector_rows(spark, tables_dir)
    if len(model.labels) == 0:
        return vectors.select("file", "line_no", F.lit(None).cast("double").alias("prediction"))
    return model.predict(vectors, ["file", "line_no"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the same split, model and metrics written directly
# from their formulas.

def _h(text: str) -> str:
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


_KEY = "file || ':' || CAST(line_no AS VARCHAR)"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT file, line_no, label,
       CASE WHEN {_h("'12345:' || " + _KEY)} % 10000 < 6000 THEN 'train' ELSE 'test' END AS split
FROM ({_ROWS}) WHERE starts_with(file, 'histograms/train-')
"""

SPLIT_COUNTS_SQL = f"""
SELECT s.split, count(t.split) AS n
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN ({TRAIN_TEST_SPLIT_SQL}) t USING (split)
GROUP BY s.split
"""


def naive_bayes_sql(train: str, test: str, smoothing: float = 115.0) -> str:
    """Scores of every test row for every class, from the naive Bayes formulas."""
    lam = repr(float(smoothing))
    return f"""
WITH train AS ({train}), test AS ({test}),
cls AS (SELECT label, count(*) AS n FROM train GROUP BY label),
ex AS (SELECT label, generate_subscripts(features, 1) AS j, unnest(features) AS v FROM train),
sums AS (SELECT label, j, sum(v) AS s FROM ex GROUP BY label, j),
tot AS (SELECT label, sum(s) AS tot FROM sums GROUP BY label),
theta AS (SELECT s.label, s.j, ln(s.s + {lam}) - ln(t.tot + 200 * {lam}) AS lt FROM sums s JOIN tot t USING (label)),
prior AS (SELECT label, n, ln(n + {lam}) - ln((SELECT sum(n) FROM cls) + (SELECT count(*) FROM cls) * {lam}) AS lp FROM cls),
tx AS (SELECT file, line_no, label, generate_subscripts(features, 1) AS j, unnest(features) AS x FROM test),
sc AS (SELECT tx.file, tx.line_no, tx.label, th.label AS c, sum(tx.x * th.lt) AS dot
       FROM tx JOIN theta th USING (j) GROUP BY tx.file, tx.line_no, tx.label, th.label),
ranked AS (SELECT sc.file, sc.line_no, sc.label, sc.c,
                  row_number() OVER (PARTITION BY sc.file, sc.line_no ORDER BY sc.dot + p.lp DESC, sc.c) AS rn
           FROM sc JOIN prior p ON p.label = sc.c),
pred AS (SELECT file, line_no, label, c AS prediction FROM ranked WHERE rn = 1)
"""


_SPLIT_TRAIN = f"SELECT r.* FROM ({_ROWS}) r JOIN ({TRAIN_TEST_SPLIT_SQL}) s USING (file, line_no) WHERE s.split = 'train'"
_SPLIT_TEST = f"SELECT r.* FROM ({_ROWS}) r JOIN ({TRAIN_TEST_SPLIT_SQL}) s USING (file, line_no) WHERE s.split = 'test'"
_PRED = naive_bayes_sql(_SPLIT_TRAIN, _SPLIT_TEST)

FIT_NAIVE_BAYES_SQL = _PRED + """
SELECT p.label, p.n AS n_rows, p.lp AS log_prior, list(t.lt ORDER BY t.j) AS log_theta
FROM prior p JOIN theta t USING (label) GROUP BY p.label, p.n, p.lp
"""

PREDICT_NAIVE_BAYES_SQL = _PRED + "SELECT file, line_no, label, prediction FROM pred"

CORRECT_PREDICTIONS_SQL = _PRED + """
SELECT file, line_no, label, prediction FROM pred
WHERE CAST(trunc(prediction) AS BIGINT) = CAST(trunc(label) AS BIGINT)
"""

ACCURACY_SQL = _PRED + """
SELECT count(*) AS n_test, count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE prediction = label)) / count(*) END AS accuracy
FROM pred
"""

NAIVE_BAYES_REPORT_SQL = _PRED + """
SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE prediction = label)) / count(*) END AS accuracy
FROM pred
"""

CONFUSION_MATRIX_SQL = _PRED + "SELECT label, prediction, count(*) AS n FROM pred GROUP BY label, prediction"

DENSE_CONFUSION_MATRIX_SQL = _PRED + """
, labs AS (SELECT DISTINCT label FROM pred)
SELECT a.label, b.label AS prediction, count(p.label) AS n
FROM labs a CROSS JOIN labs b
LEFT JOIN pred p ON p.label = a.label AND p.prediction = b.label
GROUP BY a.label, b.label
"""

_PER_CLASS = """
, n_all AS (SELECT count(*) AS n FROM pred),
per AS (
  SELECT l.label,
         (SELECT count(*) FROM pred p WHERE p.label = l.label) AS support,
         (SELECT count(*) FROM pred p WHERE p.label = l.label AND p.prediction = l.label) AS tp,
         (SELECT count(*) FROM pred p WHERE p.prediction = l.label AND p.label <> l.label) AS fp
  FROM (SELECT DISTINCT label FROM pred) l
), m AS (
  SELECT label, support,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         tp / support AS recall,
         CASE WHEN (SELECT n FROM n_all) = support THEN NULL ELSE fp / ((SELECT n FROM n_all) - support) END AS false_positive_rate
  FROM per
), mf AS (
  SELECT label, support, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         false_positive_rate
  FROM m
)
"""

PER_CLASS_METRICS_SQL = _PRED + _PER_CLASS + """
SELECT label, support, precision, recall, f1, false_positive_rate FROM mf
"""

WEIGHTED_METRICS_SQL = _PRED + _PER_CLASS + """
SELECT sum(precision * support) / sum(support) AS weighted_precision,
       sum(recall * support) / sum(support) AS weighted_recall,
       sum(f1 * support) / sum(support) AS weighted_f1,
       CASE WHEN count(false_positive_rate) = count(*)
            THEN sum(false_positive_rate * support) / sum(support) END AS weighted_false_positive_rate
FROM mf
"""

OVERALL_METRICS_SQL = _PRED + """
SELECT count(*) AS n_test,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE prediction = label)) / count(*) END AS precision,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE prediction = label)) / count(*) END AS recall,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE prediction = label)) / count(*) END AS f1
FROM pred
"""

_ALL_TRAIN = f"SELECT * FROM ({_ROWS}) WHERE starts_with(file, 'histograms/train-')"
_HOLDOUT = f"SELECT * FROM ({_ROWS}) WHERE starts_with(file, 'histograms/holdout-')"

HOLDOUT_REPORT_SQL = naive_bayes_sql(_ALL_TRAIN, _HOLDOUT) + """
SELECT (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN (SELECT count(*) FROM test) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE prediction = label)) / (SELECT count(*) FROM test) END AS accuracy
FROM pred
"""

HOLDOUT_PREDICTIONS_SQL = naive_bayes_sql(_ALL_TRAIN, _HOLDOUT) + "SELECT file, line_no, label, prediction FROM pred"

CLASSIFY_UNLABELED_VECTORS_SQL = naive_bayes_sql(
    _ALL_TRAIN,
    f"SELECT file, line_no, NULL::DOUBLE AS label, features FROM ({_VECTORS})",
) + "SELECT file, line_no, prediction FROM pred"

CROSS_VALIDATED_NAIVE_BAYES_SQL = "\nUNION ALL\n".join(
    "(" + naive_bayes_sql(
        f"SELECT * FROM ({_ALL_TRAIN}) WHERE {_h(chr(39) + 'fold:' + chr(39) + ' || ' + _KEY)} % 5 <> {f}",
        f"SELECT * FROM ({_ALL_TRAIN}) WHERE {_h(chr(39) + 'fold:' + chr(39) + ' || ' + _KEY)} % 5 = {f}",
    )
    + f"""
SELECT {f} AS fold, (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
       (SELECT count(*) FROM pred WHERE prediction = label) AS n_correct,
       CASE WHEN (SELECT count(*) FROM test) = 0 THEN NULL
            ELSE (SELECT count(*) FROM pred WHERE prediction = label) / (SELECT count(*) FROM test) END AS accuracy
)"""
    for f in range(5)
)

NAIVE_BAYES_SMOOTHING_SWEEP_SQL = "\nUNION ALL\n".join(
    "(" + naive_bayes_sql(_SPLIT_TRAIN, _SPLIT_TEST, lam)
    + f"""
SELECT {lam!r}::DOUBLE AS smoothing, (SELECT count(*) FROM test) AS n_test,
       (SELECT count(*) FROM pred WHERE prediction = label) AS n_correct,
       CASE WHEN (SELECT count(*) FROM test) = 0 THEN NULL
            ELSE (SELECT count(*) FROM pred WHERE prediction = label) / (SELECT count(*) FROM test) END AS accuracy
)"""
    for lam in SMOOTHING_VALUES
)
