"""Temperature readings that disagree with those of nearby stations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.operators.features import SERIES
from tempest.operators.nearest import EARTH_RADIUS_KM
from tempest.session import materialize

AXES = ("x", "y", "z")
TILE = ("tile_x", "tile_y", "tile_z")
CUBES_PER_TILE = 4  # along each axis
FINEST = 8  # the narrowest cubes are the greatest distance halved this often
CHAPTER = (*SERIES, "element", "month")


def search_levels(stations: DataFrame, crowd: int, within_km: float) -> DataFrame:
    """Where the search for a series' neighbours starts: its place in km from the earth's centre, and ``level``.

    Level n has cubes of ``within_km`` halved n times. The level is the finest whose cube around the
    series holds at least ``crowd`` series, 0 if none does.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = stations.select(*SERIES).dropna().distinct().withColumns({
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), "z": EARTH_RADIUS_KM * F.sin(lat)})
    cubes = place.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    cubes = cubes.select(*SERIES, "n", F.struct(*[F.floor(F.col(a) * F.pow(2, "n") / within_km) for a in AXES]).alias("cube"))
    crowded = cubes.groupBy("n", "cube").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= crowd)
    finest = cubes.join(crowded, ["n", "cube"]).groupBy(*SERIES).agg(F.max("n").alias("finest"))
    return place.join(finest, list(SERIES), "left").select(*SERIES, *AXES, F.coalesce("finest", F.lit(0)).alias("level"))


def monthly_chapters(days: DataFrame) -> DataFrame:
    """The readings of tmax and tmin, one row per series, element and calendar month: ``days``, ``readings``, their median ``usual``."""
    elements = F.array(*[F.struct(F.lit(e).alias("element"), F.col(e.lower()).alias("value")) for e in ("TMAX", "TMIN")])
    readings = days.select(*SERIES, F.month("date").alias("month"), F.unix_date("date").alias("day"), F.inline(elements))
    chapters = readings.where("value IS NOT NULL").dropna(subset=list(SERIES)).groupBy(*CHAPTER).agg(
        F.median("value").alias("usual"), F.collect_list(F.struct("day", "value")).alias("all"))
    return chapters.select(*CHAPTER, "usual", F.col("all.day").alias("days"), F.col("all.value").alias("readings"))


def sent_to_tiles(chapters: DataFrame, width_km: float) -> DataFrame:
    """Each chapter once for every tile that has a place within ``width_km`` of it, eight at most; ``asked`` stays in its own tile."""
    sent, home = chapters, F.lit(True)
    for axis, tile in zip(AXES, TILE):
        cube = F.floor(F.col(axis) / width_km)
        tiles = F.array_distinct(F.array(*[F.floor((cube + d) / CUBES_PER_TILE) for d in (-1, 1)]))
        sent = sent.withColumn(tile, F.explode(tiles))
        home = home & (F.col(tile) == F.floor(cube / CUBES_PER_TILE))
    return sent.withColumn("asked", F.when(home, F.col("asked"))).drop(*AXES)


def _metres(lat: float, lon: float, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    half = lambda a, b: np.sin(np.radians(b - a) / 2) ** 2
    h = half(lat, lats) + np.cos(np.radians(lat)) * np.cos(np.radians(lats)) * half(lon, lons)
    return np.floor(2000 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1.0, np.sqrt(h))) + 0.5)


def _compare(tile: pd.DataFrame, metres: float, most: int, final: bool) -> pd.DataFrame:
    """Compare the asked readings of a tile with their nearest ones; those with too few within ``metres`` wait unless it is ``final``."""
    tile = tile.sort_values(list(SERIES), ignore_index=True)
    station, lats, lons = (tile[c].to_numpy() for c in SERIES)
    sizes = tile["days"].map(len)
    calendar, column = np.unique(np.concatenate(tile["days"].to_list()), return_inverse=True)
    readings = np.full((len(tile), len(calendar)), np.nan)
    readings[np.repeat(tile.index, sizes), column] = np.concatenate(tile["readings"].to_list())
    anomalies = readings - tile["usual"].to_numpy()[:, None]
    found = []
    for i in np.flatnonzero(tile["asked"].notna()):
        far = _metres(lats[i], lons[i], lats, lons)
        near = np.flatnonzero((far <= metres) & (station != station[i]))
        near = near[np.argsort(far[near], kind="stable")]
        asked = np.searchsorted(calendar, tile["asked"][i])
        for reach in (4 * most, len(near)):
            heard = anomalies[np.ix_(near[:reach], asked)]
            place = np.cumsum(~np.isnan(heard), axis=0)
            count = np.minimum(place[-1], most) if len(place) else np.zeros(len(asked), int)
            if reach >= len(near) or count.min() == most:
                break
        ordered = np.sort(np.vstack([np.where(place <= most, heard, np.nan), np.full(len(asked), np.nan)]), axis=0)
        at = np.arange(len(asked))
        middle = (ordered[np.maximum(count - 1, 0) // 2, at] + ordered[count // 2, at]) / 2
        done = (count == most) | final
        found.append((station[i], lats[i], lons[i], tile["element"][i], tile["month"][i], calendar[asked[~done]], calendar[asked[done]],
                      readings[i, asked[done]], count[done], (anomalies[i, asked] - middle)[done]))
    return pd.DataFrame(found, columns=[*CHAPTER, "waiting", "day", "value", "neighbour_count", "difference"])


def _comparison(metres: float, most: int, final: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda tile: _compare(tile, metres, most, final)


def neighbour_temperature_check(days: DataFrame, stations: DataFrame, limit: float = 10.0, most: int = 7, least: int = 3,
                                within_km: float = 300.0, first_reach: int = 16) -> DataFrame:
    """Readings whose anomaly differs by more than ``limit`` degrees from the median of their neighbours' anomalies.

    ``days`` are station-days, ``stations`` the list that their coordinates come from. An anomaly is a reading less the
    median of its series for that element and calendar month. Neighbours are the same day's readings from the ``most``
    nearest other stations that have one within ``within_km``, in whole metres; ties go to the lowest station_id,
    latitude, longitude. Readings with fewer than ``least`` are not judged.

    Space is cut into cubes, and these are gathered in tiles. A series travels to the few tiles near it, not to each of its
    neighbours. The cubes are so narrow that one holds about ``first_reach`` stations. Readings that find too few
    neighbours within a cube's width, as nearby stations were silent that day, go on with cubes of twice the width.
    """
    levels = search_levels(stations, first_reach, within_km)
    chapters = materialize(monthly_chapters(days).join(levels, list(SERIES)))
    schema = ("station_id string, latitude double, longitude double, element string, month int, waiting array<int>, day array<int>, "
              "value array<double>, neighbour_count array<int>, difference array<double>")
    judged, waiting = None, None
    for level in range(chapters.agg(F.max("level")).first()[0] or 0, -1, -1):
        width, final = within_km / 2**level, level == 0
        asked = F.when(F.col("level") == level, F.col("days"))
        rows = chapters.withColumn("asked", asked)
        if waiting is not None:
            rows = chapters.join(waiting, list(CHAPTER), "left").withColumn("asked", F.coalesce(asked, "waiting")).drop("waiting")
        sent = sent_to_tiles(rows, width)
        group = [*TILE, "element", "month"]
        sent = sent.join(sent.where("asked IS NOT NULL").select(*group).distinct(), group, "left_semi")
        # Distances are rounded to metres, so the last one of a cube's width may lie beyond it.
        metres = 1000 * width - (0 if final else 1)
        compared = sent.groupBy(*group).applyInPandas(_comparison(metres, most, final), schema)
        suspect = F.filter(F.arrays_zip("day", "value", "neighbour_count", "difference"),
                           lambda r: (r["neighbour_count"] >= least) & (F.abs(F.round(r["difference"], 6)) > limit))
        compared = materialize(compared.select(*CHAPTER, "waiting", suspect.alias("suspect")).where("size(waiting) + size(suspect) > 0"))
        waiting = compared.where("size(waiting) > 0").select(*CHAPTER, "waiting")
        judged = compared if judged is None else judged.union(compared)
    return judged.select(*CHAPTER, F.inline("suspect")).select(
        *SERIES, F.date_from_unix_date("day").alias("date"), "element", "value", "neighbour_count", F.round("difference", 6).alias("difference"))
