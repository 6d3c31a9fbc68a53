"""Classifiers over word-count histograms.

Multinomial naive Bayes
    The fit is one grouped aggregation (rows and feature sums per label, a
    partial-plus-final hash aggregate whose output has one row per class).
    The class table is the only thing collected; the log priors and word log
    probabilities follow the textbook formulas with smoothing ``lambda``::

        log_prior[c]   = ln(n[c] + lambda) - ln(N + C lambda)
        log_theta[c,j] = ln(s[c,j] + lambda) - ln(sum_j s[c,j] + D lambda)

    Scoring is ``argmax_c log_prior[c] + x . log_theta[c]`` computed per Arrow
    batch with one matrix product; ties go to the smallest label and the
    prediction is the label value itself (a model trained on labels {0, 5}
    predicts 5, not an index).

Multinomial logistic regression
    Spark ML's ``LogisticRegression`` (L-BFGS, one weight vector per class,
    no intercept, no regularisation, standardised features). Labels are
    re-indexed densely before the fit and mapped back afterwards, so that the
    model's classes are exactly the labels seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visbag.session import ship_package

from visbag.operators.nearest import check_broadcast_size, list_column_to_matrix

DEFAULT_SMOOTHING = 115.0
# Upper bound on the number of distinct labels a model may hold.
MAX_CLASSES = 100_000


def class_statistics(rows: DataFrame, dim: int = 200, by: str | None = None) -> dict:
    """Rows and per-feature sums for each label (and each value of ``by``).

    One grouped aggregation; only the per-class table is collected, after
    checking its size. Returns ``{by_value: (labels, counts, sums)}`` with
    labels ascending (``by_value`` is None without ``by``).
    """
    keys = ["label"] if by is None else [by, "label"]
    stats = (
        rows.select(*keys, array_to_vector("features").alias("_v"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(F.col("_v")).alias("_s"))
        .select(*keys, "n", vector_to_array("_s").alias("s"))
    )
    table = stats.limit(MAX_CLASSES + 1).collect()
    if len(table) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} label groups")
    out: dict = {}
    for r in sorted(table, key=lambda r: ((r[by] if by else 0), r["label"])):
        out.setdefault(r[by] if by else None, []).append(r)
    result = {}
    for key, table in out.items():
        labels = np.array([r["label"] for r in table], dtype=np.float64)
        counts = np.array([r["n"] for r in table], dtype=np.int64)
        sums = np.array([r["s"] for r in table], dtype=np.float64).reshape(len(table), dim)
        result[key] = (labels, counts, sums)
    return result


@dataclass
class NaiveBayesModel:
    """A fitted multinomial naive Bayes model (labels sorted ascending)."""

    labels: np.ndarray
    n_rows: np.ndarray
    log_prior: np.ndarray
    log_theta: np.ndarray
    smoothing: float

    @staticmethod
    def from_statistics(labels: np.ndarray, counts: np.ndarray, sums: np.ndarray, smoothing: float) -> "NaiveBayesModel":
        """Model of the given per-class rows and feature sums; classes with no
        rows are dropped."""
        keep = counts > 0
        labels, counts, sums = labels[keep], counts[keep], sums[keep]
        lam = float(smoothing)
        dim = sums.shape[1]
        n_classes = len(labels)
        if n_classes == 0:
            return NaiveBayesModel(labels, counts, np.zeros(0), np.zeros((0, dim)), lam)
        log_prior = np.log(counts + lam) - np.log(counts.sum() + n_classes * lam)
        log_theta = np.log(sums + lam) - np.log(sums.sum(axis=1, keepdims=True) + dim * lam)
        return NaiveBayesModel(labels, counts, log_prior, log_theta, lam)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(label, n_rows, log_prior, log_theta)``, one row per class."""
        data = [
            (float(l), int(n), float(p), [float(v) for v in t])
            for l, n, p, t in zip(self.labels, self.n_rows, self.log_prior, self.log_theta)
        ]
        return spark.createDataFrame(
            data, "label double, n_rows bigint, log_prior double, log_theta array<double>"
        )

    def save(self, path: str) -> None:
        """Write the model, one row per class, to ``path``."""
        frame = self.to_frame(SparkSession.getActiveSession()).withColumn("smoothing", F.lit(self.smoothing))
        frame.coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Read a model written by ``save``."""
        rows = spark.read.parquet(path).orderBy("label").collect()
        table = [np.array([r[c] for r in rows]) for c in ("label", "n_rows", "log_prior", "log_theta")]
        return NaiveBayesModel(*table, rows[0]["smoothing"] if rows else DEFAULT_SMOOTHING)

    def predict(self, rows: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
        """Add ``prediction`` (a label value) to each row."""
        return predict_naive_bayes_models(rows, [self], keep, features=features)


def _argmax_labels(x: np.ndarray, model: NaiveBayesModel) -> tuple[np.ndarray, bool]:
    if len(model.labels) == 0:
        return np.zeros(x.shape[0]), False
    scores = x @ model.log_theta.T + model.log_prior[None, :]
    return model.labels[np.argmax(scores, axis=1)], True


def predict_naive_bayes_models(
    rows: DataFrame,
    models: list[NaiveBayesModel],
    keep: list[str],
    select: str | None = None,
    features: str = "features",
) -> DataFrame:
    """Score rows with several naive Bayes models in one pass.

    With ``select``, row r uses ``models[r[select]]`` and gets ``prediction``.
    Otherwise, with one model the row gets ``prediction``; with several it
    gets ``predictions``, one per model in order. Ties go to the smallest
    label.
    """
    for m in models:
        check_broadcast_size(m.log_theta, "naive Bayes model")
    dim = models[0].log_theta.shape[1]
    many = select is None and len(models) > 1
    fields = [rows.schema[c] for c in keep]
    out_field = (
        T.StructField("predictions", T.ArrayType(T.DoubleType()), True)
        if many
        else T.StructField("prediction", T.DoubleType(), True)
    )
    schema = T.StructType(fields + [out_field])
    cols = list(dict.fromkeys(keep + [features] + ([select] if select else [])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, valid = list_column_to_matrix(batch.column(features), dim)
            arrays = [batch.column(c) for c in keep]
            if many:
                preds = []
                for m in models:
                    p, ok = _argmax_labels(x, m)
                    preds.append(p if ok else np.full(x.shape[0], np.nan))
                stacked = np.stack(preds, axis=1)
                values = pa.array(stacked.reshape(-1), type=pa.float64())
                offsets = pa.array(np.arange(0, stacked.size + 1, len(models), dtype=np.int32))
                arrays.append(pa.ListArray.from_arrays(offsets, values, mask=pa.array(~valid)))
            else:
                pred = np.zeros(x.shape[0])
                ok_rows = valid.copy()
                if select is None:
                    pred, ok = _argmax_labels(x, models[0])
                    ok_rows &= ok
                else:
                    which = batch.column(select).to_numpy(zero_copy_only=False)
                    for i, m in enumerate(models):
                        sel = which == i
                        if sel.any():
                            p, ok = _argmax_labels(x[sel], m)
                            pred[sel] = p
                            if not ok:
                                ok_rows[sel] = False
                arrays.append(pa.array(pred, type=pa.float64(), mask=~ok_rows))
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [out_field.name])

    ship_package(rows.sparkSession)
    return rows.select(*cols).mapInArrow(run, schema)


def fit_naive_bayes(train: DataFrame, smoothing: float = DEFAULT_SMOOTHING, dim: int = 200) -> NaiveBayesModel:
    """Fit multinomial naive Bayes on ``(label, features)`` rows; every
    distinct label (negative ones included) is a class."""
    stats = class_statistics(train, dim).get(None)
    if stats is None:
        stats = (np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros((0, dim)))
    return NaiveBayesModel.from_statistics(*stats, smoothing)


def contradicted_labels(rows: DataFrame, smoothing: float = DEFAULT_SMOOTHING, dim: int = 200) -> DataFrame:
    """``(features, label, prediction, margin)`` of the labelled histograms that
    naive Bayes names otherwise when it hasn't seen them.

    Each histogram's model leaves out all rows with the same features. It is
    made from the sums over all rows less what these copies add, so one pass
    scores everything. ``margin`` is by how much the prediction's score exceeds
    the label's; a label that only the copies have can't be judged and gives no
    row, as do models without rows.
    """
    ship_package(rows.sparkSession)
    labels, counts, sums = class_statistics(rows, dim).get(None) or (np.zeros(0), np.zeros(0, np.int64), np.zeros((0, dim)))
    check_broadcast_size(sums, "naive Bayes model")
    lam = float(smoothing)

    def scores(x: np.ndarray, n: np.ndarray, s: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            prior = np.where(n > 0, np.log(n + lam), -np.inf)
        return x @ (np.log(s + lam) - np.log(s.sum(axis=1, keepdims=True) + dim * lam)).T + prior

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, _ = list_column_to_matrix(batch.column(0), dim)
            every, found = scores(x, counts, sums), []
            for i, copies in enumerate(batch.column(1).to_pylist()):
                at = np.searchsorted(labels, [c["label"] for c in copies])
                n = np.array([c["n"] for c in copies])
                every[i, at] = scores(x[i], counts[at] - n, sums[at] - n[:, None] * x[i])
                best = every[i].argmax()
                found += [(i, labels[j], labels[best], every[i, best] - every[i, j]) for j in at if j != best and every[i, j] > -np.inf]
            row, *columns = zip(*found) if found else [()] * 4
            arrays = [batch.column(0).take(pa.array(row, pa.int64())), *[pa.array(c, pa.float64()) for c in columns]]
            yield pa.RecordBatch.from_arrays(arrays, names=["features", "label", "prediction", "margin"])

    copies = rows.groupBy("features", "label").agg(F.count("*").alias("n")).groupBy("features").agg(F.collect_list(F.struct("label", "n")).alias("copies"))
    return copies.mapInArrow(run, "features array<double>, label double, prediction double, margin double")


# ---------------------------------------------------------------------------
# Logistic regression


@dataclass
class LogisticModel:
    """A Spark ML multinomial logistic model plus its ordered label list."""

    model: object
    labels: list[float]

    def predict(self, rows: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
        """Add ``prediction`` (a training label) and ``probability`` (of that label)."""
        mapping = F.array(*[F.lit(float(l)) for l in self.labels])
        scored = self.model.transform(rows.withColumn("_v", array_to_vector(features)))
        return scored.select(
            *keep,
            F.get(mapping, F.col("_pred").cast("int")).alias("prediction"),
            F.array_max(vector_to_array("_prob")).alias("probability"),
        )

    def save(self, path: str) -> None:
        """Write the model and its label list below ``path``."""
        self.model.write().overwrite().save(f"{path}/model")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(i, float(l)) for i, l in enumerate(self.labels)], "index int, label double").coalesce(
            1
        ).write.mode("overwrite").parquet(f"{path}/labels")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LogisticModel":
        """Read a model written by ``save``."""
        from pyspark.ml.classification import LogisticRegressionModel

        model = LogisticRegressionModel.load(f"{path}/model")
        labels = [r["label"] for r in spark.read.parquet(f"{path}/labels").orderBy("index").collect()]
        return LogisticModel(model, labels)


def fit_logistic(
    train: DataFrame,
    max_iter: int = 100,
    reg_param: float = 0.0,
    standardize: bool = True,
    num_classes: int | None = None,
) -> LogisticModel:
    """Fit multinomial logistic regression without intercept.

    ``num_classes`` only validates: the fit fails if training holds more
    distinct labels than that.
    """
    from pyspark.ml.classification import LogisticRegression

    labels = sorted(r["label"] for r in train.select("label").distinct().limit(MAX_CLASSES + 1).collect())
    if len(labels) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels")
    if num_classes is not None and len(labels) > num_classes:
        raise ValueError(f"training holds {len(labels)} labels, more than num_classes={num_classes}")
    index = F.array_position(F.array(*[F.lit(float(l)) for l in labels]), F.col("label").cast("double")) - 1
    data = train.select(index.cast("double").alias("_label"), array_to_vector("features").alias("_v"))
    lr = LogisticRegression(
        featuresCol="_v",
        labelCol="_label",
        predictionCol="_pred",
        probabilityCol="_prob",
        rawPredictionCol="_raw",
        family="multinomial",
        fitIntercept=False,
        regParam=reg_param,
        standardization=standardize,
        maxIter=max_iter,
    )
    return LogisticModel(lr.fit(data), [float(l) for l in labels])
