"""How far the feature values of scoring requests lie from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.operators.features import FEATURE_NAMES
from tempest.operators.running import with_running_sums

DECIMALS = 6  # values are compared to this precision


def _value_counts(rows: DataFrame, names: Sequence[str], value_of, count: str) -> DataFrame:
    """Every feature's non-null values with how often they occur, as (feature, value, training, request)."""
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.round(value_of(n), DECIMALS).alias("value")) for n in names])
    one: Column = F.lit(1).cast("long")
    return rows.select(F.inline(pairs)).where("value IS NOT NULL").select(
        "feature", "value", *[(one if c == count else one - 1).alias(c) for c in ("training", "request")])


def feature_drift(training: DataFrame, validated: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per feature: number and mean of training and of request values, and the distance of their distributions.

    ``training`` has a column for every feature, ``validated`` the rows of ``validate_requests``, of which
    the valid ones count. ``distance`` is the largest difference between the shares of both sides' values up
    to any number: 0 for equal distributions, 1 for separate ranges, NULL if a side has no values.

    Both sides are counted by value inside each task, so only distinct values are sorted and summed up.
    """
    sent = validated.where("is_valid")
    values = _value_counts(training, names, lambda n: F.col(n).cast("double"), "training").union(
        _value_counts(sent, names, lambda n: F.try_element_at("feature_map", F.lit(n)), "request"))
    counts = values.groupBy("feature", "value").agg(F.sum("training").alias("training"), F.sum("request").alias("request"))
    summed = with_running_sums(counts, "feature", F.col("value"), {"t": "training", "r": "request"})
    apart = F.abs(F.try_divide("t", "t_total") - F.try_divide("r", "r_total"))
    mean = lambda side: F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side))
    measured = summed.groupBy("feature").agg(
        F.sum("training").alias("training_count"), F.sum("request").alias("request_count"),
        mean("training").alias("training_mean"), mean("request").alias("request_mean"), F.max(apart).alias("distance"))
    every = training.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(measured, "feature", "left").fillna(0, subset=["training_count", "request_count"])
