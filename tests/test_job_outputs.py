"""Jobs without a SQL check: cross-validation, the evaluation report and the profiling reports."""

from __future__ import annotations

import os
import statistics

import pytest
from pyspark.sql import functions as F

from tempest.plans import evaluation, reports, training


def test_cross_validation_folds(spark, sf0001):
    folds = training.cross_validate(spark, sf0001).orderBy("fold").collect()
    assert [r.fold for r in folds] == [1, 2, 3, 4, 5]
    train_rows = training.split_train_test(spark, sf0001).filter(~F.col("is_test")).count()
    assert sum(r.fold_rows for r in folds) == train_rows
    scores = [r.weighted_f1 for r in folds]
    assert folds[0].mean_f1 == pytest.approx(statistics.fmean(scores))
    assert folds[0].std_f1 == pytest.approx(statistics.pstdev(scores))
    assert max(r.fold_rows for r in folds) - min(r.fold_rows for r in folds) <= 5


def test_evaluation_report_agrees_with_metrics(spark, sf001, scratch):
    report = evaluation.write_evaluation_report(spark, sf001, out=os.path.join(scratch, "report")).first()
    m = evaluation.classification_metrics(spark, sf001).first()
    assert (report.accuracy, report.precision, report.recall, report.f1) == pytest.approx(
        (m.accuracy, m.precision, m.recall, m.f1))
    cm = evaluation.confusion_matrix(spark, sf001).collect()
    assert sum(sum(row) for row in report.confusion) == sum(r.row_count for r in cm)
    per_class = {r.class_name: r for r in evaluation.classification_report(spark, sf001).collect()}
    assert [p.class_name for p in report.per_class] == [n for n in per_class if not n.endswith("avg")]
    assert report.cv_scores == [] and report.training_seconds is None
    auc = evaluation.roc_auc(spark, sf001).filter("class_name = 'weighted'").first().auc
    assert report.roc_auc == pytest.approx(auc)


def test_profiling_jobs_write_reports(spark, sf0001, scratch):
    listing = {r.report: r for r in reports.profile_observations(spark, sf0001, out=os.path.join(scratch, "p")).collect()}
    assert {"volume_overview", "null_profile", "station_coverage", "top_states", "value_histogram"} <= set(listing)
    assert all(os.path.exists(r.path) for r in listing.values())
    overview = spark.read.parquet(listing["volume_overview"].path).first()
    ingested = spark.read.parquet(os.path.join(scratch, "p", "ingested", "observations"))
    assert overview.total_records == ingested.count()
    regional = {r.report: r for r in reports.profile_region(spark, sf0001, out=os.path.join(scratch, "r")).collect()}
    assert regional["country_profiles"].row_count <= 5 and regional["stations_per_region"].row_count >= 1
