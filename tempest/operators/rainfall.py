"""Gauge rainfall of stations beside, and completed by, the rainfall grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions import AFRICA_BOX, BoundingBox, in_box
from tempest.operators.features import SERIES
from tempest.operators.nearest import nearest_cells
from tempest.session import materialize

CELL = ("cell_latitude", "cell_longitude")
# Grid values that one task fills into series, at most on average.
FILLED_ROWS_PER_PART = 500_000


def cell_rain(grid: DataFrame, cells: DataFrame) -> DataFrame:
    """Daily rainfall of the given cells: (cell_latitude, cell_longitude, date, grid_mm).

    Of several values for a cell and date the lowest non-missing one counts; days
    without any are left out. Only the cells asked for are aggregated.
    """
    rain = grid.select(F.col("latitude").alias(CELL[0]), F.col("longitude").alias(CELL[1]), "date", "precipitation_mm")
    return (rain.where("precipitation_mm IS NOT NULL").join(cells.select(*CELL).distinct(), list(CELL), "left_semi")
            .groupBy(*CELL, "date").agg(F.min("precipitation_mm").alias("grid_mm")))


def station_grid_rainfall(days: DataFrame, stations: DataFrame, grid: DataFrame) -> DataFrame:
    """Each station-day's gauge rainfall beside that of the nearest grid cell, on any distance.

    ``days`` are station-days, ``stations`` the list their coordinates come from, ``grid`` the
    rainfall grid with missing values as NULL. A series keeps one cell on all dates, even where
    the cell has no value. A station-day without coordinates stays, without a cell.
    """
    nearest = nearest_cells(stations, grid)
    rain = cell_rain(grid, nearest)
    located = days.join(nearest, ["latitude", "longitude"], "left")
    return located.join(rain, [*CELL, "date"], "left").select(
        "station_id", "date", "latitude", "longitude", F.col("prcp").alias("gauge_mm"), *CELL, "distance_km", "grid_mm")


def gauge_grid_bias(rainfall: DataFrame) -> DataFrame:
    """Mean difference between gauge and grid per series and month, over the days that both report.

    Takes the rows of :func:`station_grid_rainfall`; a positive ``bias_mm`` means that the gauge reports more.
    """
    both = rainfall.where("gauge_mm IS NOT NULL AND grid_mm IS NOT NULL")
    return (both.groupBy(*SERIES, F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days_compared"), F.round(F.avg(F.col("gauge_mm") - F.col("grid_mm")), 6).alias("bias_mm"),
                 F.min("distance_km").alias("distance_km")))


def complete_rain_series(days: DataFrame, stations: DataFrame, grid: DataFrame, box: BoundingBox = AFRICA_BOX) -> DataFrame:
    """Daily rainfall of every series in the box, with gaps filled from its nearest grid cell.

    A series runs from its first to its last station-day. Each date with gauge or grid rain has one
    row: the gauge's value unchanged where it has one (not null, not negative), else the grid's.
    ``source`` tells which. Dates with neither have no row.

    A cell may serve any number of series, so a few grid values can fill very many gaps. The work is dealt
    by cell and year, in parts sized by the rows that come out.
    """
    days = days.where(in_box("latitude", "longitude", box))
    gauge = days.where("prcp >= 0").select(*SERIES, "date", F.col("prcp").alias("gauge"), F.lit(None).cast("double").alias("grid"))
    nearest = nearest_cells(stations.where(in_box("latitude", "longitude", box)), grid)
    spans = days.groupBy(*SERIES).agg(F.min("date").alias("first"), F.max("date").alias("last")).join(nearest, ["latitude", "longitude"])
    spans = materialize(spans)
    fillable = spans.agg(F.coalesce(F.sum(F.datediff("last", "first") + 1), F.lit(0))).first()[0]
    parts, place = max(1, math.ceil(fillable / FILLED_ROWS_PER_PART)), [*CELL, "year"]
    years = spans.withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last")))).repartition(parts, *place)
    rain = cell_rain(grid, nearest).withColumn("year", F.year("date")).repartition(parts, *place)
    filled = years.join(rain, place).where("date BETWEEN first AND last").select(
        *SERIES, "date", F.lit(None).cast("double"), "grid_mm")
    # Gauge and grid have one row at most for a date, so this picks values instead of combining them.
    both = gauge.union(filled).groupBy(*SERIES, "date").agg(F.max("gauge").alias("gauge"), F.max("grid").alias("grid"))
    return both.select(*SERIES, "date", F.coalesce("gauge", "grid").alias("rainfall_mm"),
                       F.when(F.col("gauge").isNotNull(), "gauge").otherwise("grid").alias("source"))
