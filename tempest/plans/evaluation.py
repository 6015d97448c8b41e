"""Evaluation reports over stored predictions (``day_predictions``).

Each function takes ``(spark, tables_dir)``. Copies of a prediction share
its ``prediction_id`` and are counted once; rows without a true label are
left out of the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import evaluation
from tempest.plans import inputs
from tempest.session import work_dir
from tempest.sources import write_json


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.labelled(evaluation.unique_predictions(inputs.day_predictions(spark, root)))


def present_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes that occur as a true label or a prediction, with their names."""
    return evaluation.present_classes(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every (label, prediction) pair over the classes present."""
    return evaluation.confusion_matrix(_scored(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1."""
    return evaluation.classification_metrics(_scored(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    return evaluation.classification_report(_scored(spark, root))


def roc_curves(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest ROC points per class from the stored probabilities."""
    return evaluation.roc_curves(_scored(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Per-class one-vs-rest AUC and its support-weighted mean."""
    return evaluation.roc_auc(_scored(spark, root))


def top_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The three likeliest classes of each stored prediction."""
    return evaluation.top_predictions(evaluation.unique_predictions(inputs.day_predictions(spark, root)))


def write_evaluation_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the nested evaluation report, write it as JSON under ``out`` and return it read back."""
    report = evaluation.evaluation_report(spark, _scored(spark, root))
    out = out or work_dir(spark, "evaluation-report")
    write_json(report, out)
    return spark.read.schema(report.schema).json(out)
