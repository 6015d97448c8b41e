"""Feature, threshold and label jobs over the observation and station tables.

Each function takes ``(spark, tables_dir)``. Label jobs compute their features at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import events, features, neighbours
from tempest.plans import inputs
from tempest.session import materialize


def pivot_station_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per station-day with tmax, tmin, prcp and the station's coordinates."""
    return features.pivot_station_days(inputs.typed_observations(spark, root), inputs.stations(spark, root))


def neighbour_temperature_check(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings that disagree with nearby stations on the same day, which range limits miss."""
    return neighbours.neighbour_temperature_check(pivot_station_days(spark, root), inputs.stations(spark, root))


def event_features(spark: SparkSession, root: str) -> DataFrame:
    """The 34 model features per station-day in the box, windows over previous rows."""
    return features.event_features(pivot_station_days(spark, root))


def event_features_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """The 34 model features with rolling windows that include the current row."""
    return features.event_features(pivot_station_days(spark, root), inclusive=True)


def event_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Exact dataset-wide drought, flood, heatwave and cold-spell percentiles."""
    return events.event_thresholds(event_features(spark, root))


def event_thresholds_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same thresholds from quantile sketches."""
    return events.event_thresholds_approx(event_features(spark, root))


def label_station_days(spark: SparkSession, root: str) -> DataFrame:
    """Event flags and label of every station-day.

    Labels read the features twice, for the thresholds and for the flags. So
    the few columns they need are written once to the shared checkpoint folder,
    which runs the pivot and the windows only once.
    """
    feats = materialize(event_features(spark, root).select(*events.label_inputs()))
    return events.label_station_days(feats, events.event_thresholds(feats))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Station-days per event label, in label order."""
    return events.class_distribution(label_station_days(spark, root))


def heat_cold_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of three or more consecutive heatwave or cold-spell days per station series."""
    return events.heat_cold_spells(label_station_days(spark, root))


def regional_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Event days per sub-region, year, month and label."""
    return events.regional_event_counts(label_station_days(spark, root))
