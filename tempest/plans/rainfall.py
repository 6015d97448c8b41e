"""Rainfall jobs over the observation, station and grid tables. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempest.operators import drought, rainfall
from tempest.plans import inputs
from tempest.plans.events import pivot_station_days
from tempest.session import work_dir
from tempest.sources import write_table


def station_grid_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Gauge rainfall of every station-day beside the rainfall of the nearest grid cell."""
    return rainfall.station_grid_rainfall(pivot_station_days(spark, root), inputs.stations(spark, root), inputs.precip_grid(spark, root))


def gauge_grid_bias(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean difference between each gauge and its nearest grid cell, to find gauges that need a check."""
    return rainfall.gauge_grid_bias(station_grid_rainfall(spark, root))


def complete_rain_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily rain series with gaps filled from the grid, written under ``out`` and read back."""
    out = out or work_dir(spark, "complete-rain-series")
    write_table(rainfall.complete_rain_series(pivot_station_days(spark, root), inputs.stations(spark, root),
                                              inputs.precip_grid(spark, root)), out)
    return spark.read.parquet(out)


def grid_drought_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rain and standardized precipitation index of every grid cell, for places without stations."""
    return drought.grid_drought_index(inputs.precip_grid(spark, root))
