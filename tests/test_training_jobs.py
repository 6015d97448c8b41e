"""Training and scoring jobs over the sf0.01 tables: held-out quality and output invariants."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from tempest.plans import training


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("train"))
    return training.train_event_classifier(spark, sf001, out=out).first(), out


def test_training_job_quality_and_artefacts(spark, sf001, trained):
    row, out = trained
    assert row.accuracy >= 0.90 and row.f1 >= 0.90 and row.auc >= 0.95
    complete = training.split_train_test(spark, sf001).count()
    assert row.train_rows + row.test_rows == complete
    assert abs(row.test_rows - 0.2 * complete) <= 0.01 * complete
    for part in ("train", "test", "model/model", "model/manifest", "report", "per_class", "confusion"):
        assert os.path.exists(os.path.join(out, part)), part
    report = spark.read.json(os.path.join(out, "report")).first()
    assert report.training_seconds > 0 and len(report.confusion) == len(report.per_class)


def test_split_is_stratified_and_repeatable(spark, sf001):
    split = training.split_train_test(spark, sf001)
    per = split.groupBy("extreme_event").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()
    for r in per:
        assert abs(r.t - 0.2 * r.n) <= 1
    weights = training.class_weights(spark, sf001).collect()
    assert sum(r.row_count * r.weight for r in weights) == pytest.approx(split.count())


def test_cross_validated_folds_reach_their_quality(spark, sf001):
    folds = training.cross_validate(spark, sf001).collect()
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5] and min(r.weighted_f1 for r in folds) >= 0.85


def test_cross_validation_fits_one_fold_at_a_time(spark, monkeypatch):
    rows = spark.range(50).selectExpr("string(id) AS station_id", "DATE'2020-01-01' AS date", "0D AS latitude", "0D AS longitude",
                                      "int(id % 2) AS extreme_event")
    running, seen = [], []

    def fit(train):
        running.append(train)
        time.sleep(0.5)
        seen.append(len(running))
        running.pop()

    monkeypatch.setattr(training, "_train", lambda *_: rows)
    monkeypatch.setattr(training.models, "fit_random_forest", fit)
    monkeypatch.setattr(training, "_scored_rows", lambda _, test: test.selectExpr("extreme_event AS label", "extreme_event AS prediction"))
    folds = training.cross_validate(spark, "unused").collect()
    assert seen == [1] * 5
    assert [(r["fold"], r["fold_rows"], r["mean_f1"]) for r in folds] == [(f, 10, 1.0) for f in range(1, 6)]
