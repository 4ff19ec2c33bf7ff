"""Training jobs: properties that hold whatever tree MLlib grows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from attrition_lens import schema as S
from attrition_lens.operators import features
from attrition_lens.plans import training
from attrition_lens.plans.staff_reports import cleaned_staff


@pytest.fixture(scope="module")
def base(sf001):
    return sf001


def _majority_share(test):
    counts = [r[1] for r in test.groupBy(S.ATTRITION).count().collect()]
    return max(counts) / sum(counts)


def test_keyed_training_beats_majority(spark, base):
    r = training.train_evaluate_tree_keyed(spark, base).first()
    clean = cleaned_staff(spark, base)
    test = clean.where(~features.keyed_train_flag())
    assert r.train_rows + r.test_rows == clean.count()
    assert r.test_rows == test.count()
    assert r.accuracy >= _majority_share(test)
    assert r.weighted_recall == pytest.approx(r.accuracy)


def test_random_training_split_within_bounds(spark, base):
    r = training.train_evaluate_tree(spark, base).first()
    n = r.train_rows + r.test_rows
    assert n == cleaned_staff(spark, base).count()
    assert abs(r.train_rows - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    assert 0 <= r.weighted_precision <= 1


def test_tree_shape(spark, base):
    rows = training.tree_fit(spark, base).collect()
    assert [r.feature for r in rows] == ["Age", "Experience_Years", "Salary", "Gender",
                                         "Department", "Job_Title", "Location", "Education_Level"]
    total = sum(r.importance for r in rows)
    assert all(r.importance >= 0 for r in rows)
    assert total == pytest.approx(1.0) or total == 0
    assert rows[0].depth <= 5 and rows[0].num_nodes % 2 == 1 and rows[0].num_nodes <= 63


def test_predictions_decode_and_confusion_adds_up(spark, base):
    preds = training.tree_predict(spark, base)
    clean = cleaned_staff(spark, base)
    test = clean.where(~features.keyed_train_flag())
    assert preds.count() == test.count()
    classes = features.labels_of(features.fit_indexer(clean), S.ATTRITION)
    for r in preds.select("prediction", "predicted_class").distinct().collect():
        assert classes[int(r.prediction)] == r.predicted_class
    conf = training.tree_confusion(spark, base)
    per_true = {r[0]: r[1] for r in conf.groupBy("true_class").agg(F.sum("n")).collect()}
    assert per_true == {r[0]: r[1] for r in test.groupBy(S.ATTRITION).count().collect()}
    leavers = training.predicted_leavers_by_department(spark, base)
    totals = leavers.agg(F.sum("test_rows"), F.sum("predicted_leavers")).first()
    assert totals[0] == test.count()
    assert totals[1] == preds.where(F.col("predicted_class") == S.LEAVER).count()


def test_feature_vectors_follow_the_slot_order(spark, base):
    row = training.feature_vectors(spark, base).first()
    assert len(row.features) == 8
    enc = training.encoded_staff(spark, base).where(F.col(S.EMPLOYEE_ID) == row.Employee_ID).first()
    assert row.features[3:] == [enc.GenderIndex, enc.DepartmentIndex, enc.Job_TitleIndex,
                                enc.LocationIndex, enc.Education_LevelIndex]
    assert row.label == enc.label
