"""Naive Bayes, logistic regression and evaluation metrics on hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from visbag.operators import metrics as M
from visbag.operators.classify import (
    LogisticModel,
    NaiveBayesModel,
    fit_logistic,
    fit_naive_bayes,
    predict_naive_bayes_models,
)

ROWS = "file string, line_no bigint, label double, features array<double>"


def _rows(spark, data):
    return spark.createDataFrame([("f", i, float(l), [float(v) for v in x]) for i, (l, x) in enumerate(data)], ROWS)


def test_naive_bayes_with_a_gap_in_the_labels(spark):
    train = _rows(spark, [(0, [2, 0, 1]), (0, [1, 1, 0]), (5, [0, 3, 1])])
    model = fit_naive_bayes(train, smoothing=1.0, dim=3)
    assert list(model.labels) == [0.0, 5.0]
    assert np.allclose(np.exp(model.log_prior), [0.6, 0.4])
    assert np.allclose(np.exp(model.log_theta[0]), [1 / 2, 1 / 4, 1 / 4])
    assert np.allclose(np.exp(model.log_theta[1]), [1 / 7, 4 / 7, 2 / 7])
    pred = model.predict(train, ["line_no", "label"]).orderBy("line_no").collect()
    assert [r["prediction"] for r in pred] == [0.0, 0.0, 5.0]


def test_naive_bayes_ties_go_to_the_smallest_label(spark):
    train = _rows(spark, [(3, [1, 1]), (-1, [1, 1])])
    model = fit_naive_bayes(train, smoothing=1.0, dim=2)
    got = model.predict(_rows(spark, [(0, [2, 2])]), ["label"]).first()
    assert got["prediction"] == -1.0


def test_several_models_score_in_one_pass(spark):
    train = _rows(spark, [(0, [5, 0, 1]), (1, [0, 4, 1]), (2, [1, 1, 6]), (1, [0, 3, 0])])
    models = [fit_naive_bayes(train, smoothing=s, dim=3) for s in (0.5, 10.0)]
    many = predict_naive_bayes_models(train, models, ["line_no"]).orderBy("line_no").collect()
    for i, m in enumerate(models):
        one = m.predict(train, ["line_no"]).orderBy("line_no").collect()
        assert [r["predictions"][i] for r in many] == [r["prediction"] for r in one]


def test_model_from_statistics_matches_fit(spark):
    train = _rows(spark, [(0, [2, 0, 1]), (0, [1, 1, 0]), (5, [0, 3, 1])])
    fitted = fit_naive_bayes(train, smoothing=2.0, dim=3)
    built = NaiveBayesModel.from_statistics(
        np.array([0.0, 5.0]), np.array([2, 1]), np.array([[3.0, 1.0, 1.0], [0.0, 3.0, 1.0]]), 2.0
    )
    assert np.allclose(fitted.log_theta, built.log_theta) and np.allclose(fitted.log_prior, built.log_prior)


def test_logistic_probabilities_follow_class_frequencies(spark, scratch):
    data = [(0, [1, 0])] * 2 + [(1, [1, 0]), (2, [1, 0])] + [(0, [0, 1]), (1, [0, 1])] + [(2, [0, 1])] * 3
    train = _rows(spark, data)
    model = fit_logistic(train, max_iter=200, standardize=False)
    probe = _rows(spark, [(0, [1, 0]), (2, [0, 1])])
    got = model.predict(probe, ["line_no"]).orderBy("line_no").collect()
    assert got[0]["prediction"] == 0.0 and got[0]["probability"] == pytest.approx(0.5, abs=1e-3)
    assert got[1]["prediction"] == 2.0 and got[1]["probability"] == pytest.approx(0.6, abs=1e-3)
    model.save(f"{scratch}/lr")
    again = LogisticModel.load(spark, f"{scratch}/lr")
    assert again.labels == model.labels
    assert [r["prediction"] for r in again.predict(probe, ["line_no"]).orderBy("line_no").collect()] == [0.0, 2.0]


def test_logistic_labels_need_not_be_indices(spark):
    train = _rows(spark, [(7, [3, 0]), (7, [2, 0]), (42, [0, 3]), (42, [0, 2])])
    model = fit_logistic(train, max_iter=50, reg_param=0.01)
    assert model.labels == [7.0, 42.0]
    got = model.predict(train, ["label"]).collect()
    assert all(r["prediction"] == r["label"] for r in got)


PRED = "label double, prediction double"
# (label, prediction) pairs; class 2 is never predicted and class 3 is never true.
EIGHT = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (1, 0), (2, 0)]


def _pred(spark):
    return spark.createDataFrame([(float(l), float(p)) for l, p in EIGHT], PRED)


def test_per_class_metrics(spark):
    got = {r["label"]: r for r in M.per_class_metrics(_pred(spark)).collect()}
    assert set(got) == {0.0, 1.0, 2.0}
    assert got[0.0]["support"] == 4
    assert got[0.0]["precision"] == pytest.approx(0.6)
    assert got[0.0]["recall"] == pytest.approx(0.75)
    assert got[0.0]["f1"] == pytest.approx(2 / 3)
    assert got[0.0]["false_positive_rate"] == pytest.approx(0.5)
    assert got[1.0]["precision"] == pytest.approx(0.5)
    assert got[1.0]["recall"] == pytest.approx(1 / 3)
    assert got[1.0]["f1"] == pytest.approx(0.4)
    assert got[1.0]["false_positive_rate"] == pytest.approx(0.2)
    assert (got[2.0]["precision"], got[2.0]["recall"], got[2.0]["f1"]) == (0.0, 0.0, 0.0)


def test_weighted_and_overall_metrics(spark):
    w = M.weighted_metrics(_pred(spark)).first()
    assert w["weighted_precision"] == pytest.approx(0.4875)
    assert w["weighted_recall"] == pytest.approx(0.5)
    assert w["weighted_f1"] == pytest.approx(0.483333, abs=1e-6)
    assert w["weighted_false_positive_rate"] == pytest.approx(0.325)
    o = M.overall_metrics(_pred(spark)).first()
    assert (o["n_test"], o["precision"], o["recall"], o["f1"]) == (8, 0.5, 0.5, 0.5)


def test_confusion_matrices(spark):
    dense = {(r["label"], r["prediction"]): r["n"] for r in M.dense_confusion_matrix(_pred(spark)).collect()}
    assert len(dense) == 9 and sum(dense.values()) == 7
    assert [[dense[(t, p)] for p in (0.0, 1.0, 2.0)] for t in (0.0, 1.0, 2.0)] == [[3, 1, 0], [1, 1, 0], [1, 0, 0]]
    sparse = {(r["label"], r["prediction"]): r["n"] for r in M.confusion_counts(_pred(spark)).collect()}
    assert sum(sparse.values()) == 8 and sparse[(1.0, 3.0)] == 1


def test_empty_and_single_class_predictions(spark):
    empty = spark.createDataFrame([], PRED)
    acc = M.accuracy(empty).first()
    assert (acc["n_test"], acc["n_correct"], acc["accuracy"]) == (0, 0, None)
    assert all(v is None for v in M.weighted_metrics(empty).first())
    one = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], PRED)
    assert M.weighted_metrics(one).first()["weighted_false_positive_rate"] is None
    assert math.isclose(M.accuracy(one).first()["accuracy"], 0.5)


def test_correct_predictions_truncate(spark):
    df = spark.createDataFrame([(1.0, 1.7), (2.0, 1.0), (-1.0, -1.0)], PRED)
    assert sorted(r["label"] for r in M.correct_predictions(df).collect()) == [-1.0, 1.0]
