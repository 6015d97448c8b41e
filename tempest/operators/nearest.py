"""Nearest neighbours on a sphere, found tile by tile instead of by comparing all points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.session import materialize

EARTH_RADIUS_KM = 6371.0
TIE_KM = 0.001  # cells whose distances differ by less count as equally near


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance of two points in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(b) - F.col(a)) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _tile(degrees: str, size: float, start: float) -> Column:
    return F.floor((F.col(degrees) - start) / size)


def nearest_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    """The nearest cell of every distinct point: (latitude, longitude, cell_latitude, cell_longitude, distance_km).

    Both inputs have latitude and longitude in degrees; rows with a null are left out. Cells
    within TIE_KM of the smallest distance tie: the lowest latitude, then the lowest longitude wins.

    The globe is cut into square tiles about as wide as the cells lie apart. A point is compared
    with the cells of its own tile and of the eight around it. It is done if its nearest one is closer
    than anything outside them can be. The others go on with tiles of twice the width, so every
    search ends at the nearest cell, at the poles and across the date line too.
    """
    place = lambda rows: rows.select(F.col("latitude").cast("double").alias("latitude"),
                                     F.col("longitude").cast("double").alias("longitude")).dropna().distinct()
    cells = materialize(place(cells).withColumnsRenamed({"latitude": "cell_latitude", "longitude": "cell_longitude"}))
    left = materialize(place(points))
    n, south, north, west, east = cells.agg(
        F.count(F.lit(1)), F.min("cell_latitude"), F.max("cell_latitude"), F.min("cell_longitude"), F.max("cell_longitude")).first()
    schema = "latitude double, longitude double, cell_latitude double, cell_longitude double, distance_km double"
    found = left.sparkSession.createDataFrame([], schema)
    if not n:
        return found
    apart = math.sqrt(max(north - south, 0.01) * max(east - west, 0.01) / n)
    across = 1 << max(1, int(math.log2(360 / apart)))  # tiles around the globe
    while not left.isEmpty():
        size = 360 / across
        around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
        near = left.withColumn("row", F.explode(F.transform(around, lambda d: _tile("latitude", size, -90.0) + d))).withColumn(
            "column", F.explode(F.array_distinct(F.transform(around, lambda d: F.pmod(_tile("longitude", size, -180.0) + d, F.lit(across))))))
        tiles = cells.withColumns({"row": _tile("cell_latitude", size, -90.0),
                                   "column": F.pmod(_tile("cell_longitude", size, -180.0), F.lit(across))})
        # A point outside the nine tiles is a tile's height away, or beyond a meridian a tile's width away.
        width = math.radians(size)
        beyond = EARTH_RADIUS_KM * F.least(F.lit(width), F.asin(F.cos(F.radians("latitude")) * math.sin(min(width, math.pi / 2))))
        reach = F.lit(math.inf) if across <= 2 else beyond - 2 * TIE_KM
        point = ["latitude", "longitude"]
        best = (near.join(tiles, ["row", "column"])
                .withColumn("distance_km", distance_km("latitude", "longitude", "cell_latitude", "cell_longitude"))
                .withColumn("least", F.min("distance_km").over(Window.partitionBy(*point)))
                .where((F.col("distance_km") <= F.col("least") + TIE_KM) & (F.col("least") <= reach))
                .groupBy(*point).agg(F.min(F.struct("cell_latitude", "cell_longitude", "distance_km")).alias("cell")))
        done = materialize(best.select(*point, "cell.*"))
        found = found.union(done)
        left = materialize(left.join(done, point, "left_anti"))
        across //= 2
    return found
