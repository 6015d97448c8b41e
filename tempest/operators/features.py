"""Station-day features: the long-to-wide pivot and the 34 model features.

A station-day series holds at most one row per calendar day, so a window
partitioned by series is bounded by the length of the calendar span, not by
the size of the table, however many readings a station sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions import AFRICA_BOX, BoundingBox, converted_value, in_box, season_of
from tempest.operators.joins import bounded_broadcast

# The pivoted measures: output column and the element it comes from.
MEASURES = (("tmax", "TMAX"), ("tmin", "TMIN"), ("prcp", "PRCP"))

# Rolling window sizes, in rows.
WINDOW_SIZES = (7, 14, 30)

# Lags, in rows.
LAGS = (1, 3, 7)

# A station-day series: one station row's coordinates, ordered by date.
SERIES = ("station_id", "latitude", "longitude")

# Rolling statistics per measure: (column, statistic) in feature order.
ROLLING_STATS = (("tmax", "mean"), ("tmax", "max"), ("tmin", "mean"), ("tmin", "min"),
                 ("prcp", "sum"), ("prcp", "mean"))


def feature_names(sizes: tuple[int, ...] = WINDOW_SIZES, lags: tuple[int, ...] = LAGS) -> list[str]:
    """The model's feature columns in order (34 with the default sizes and lags)."""
    names = ["latitude", "longitude", "tmax", "tmin", "prcp"]
    for n in sizes:
        names += [f"{c}_rolling_{n}d_{s}" for c, s in ROLLING_STATS]
    for k in lags:
        names += [f"tmax_lag_{k}d", f"prcp_lag_{k}d"]
    names += ["tmax_anomaly", "tmin_anomaly", "month", "day_of_year", "season"]
    return names


FEATURE_NAMES = tuple(feature_names())


def _preference_code(element: str) -> Column:
    """A long that orders readings of ``element`` by preference and still holds the value.

    Bit 33 is set for failed quality, bit 32 for a NULL value, and the low 32
    bits carry the value offset by 2^31, so ``min`` of the code picks the
    passed reading with the lowest value, NULLs last. A fixed-width ``min``
    keeps the per-day pivot a hash aggregate.
    """
    failed = F.when(F.col("quality_passed"), F.lit(0)).otherwise(F.lit(1)).cast("long")
    missing = F.col("value").isNull().cast("long")
    offset = F.coalesce(F.col("value").cast("long"), F.lit(0)) + F.lit(2**31)
    code = failed * F.lit(2**33) + missing * F.lit(2**32) + offset
    return F.when(F.col("element") == element, code)


def _preferred_value(element: str) -> Column:
    """Converted value of the preferred reading of ``element`` (NULL if none, or if its value is NULL)."""
    code = F.min(_preference_code(element))
    value = (F.pmod(code, F.lit(2**32)) - F.lit(2**31)).cast("int")
    has_value = F.pmod(F.shiftright(code, 32), F.lit(2)) == 0
    return F.when(has_value, converted_value(F.lit(element), value))


def pivot_located_days(obs: DataFrame) -> DataFrame:
    """:func:`pivot_station_days` of readings that carry their station's coordinates, as ingested ones do.

    A reading stands once for every listing of its station, so one aggregate gives all its series.
    """
    return (
        obs.filter(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("station_id", "date", "latitude", "longitude")
        .agg(*[_preferred_value(el).alias(name) for name, el in MEASURES])
    )


def pivot_station_days(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per (station_id, date, latitude, longitude) with tmax, tmin and prcp.

    Readings are first reduced to one row per (station_id, date) -- a
    map-side-combined aggregate -- and only then given each matching station
    row's coordinates, so the join sees station-days, not readings.
    """
    days = (
        obs.filter(F.col("station_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("station_id", "date")
        .agg(*[_preferred_value(el).alias(name) for name, el in MEASURES])
    )
    coords = bounded_broadcast(stations.select(*SERIES).distinct())
    return days.join(coords, "station_id", "left").select(
        "station_id", "date", "latitude", "longitude", *[name for name, _ in MEASURES])


def standardize_columns(df: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Bring a station-day input to the ``station_id, date, latitude, longitude, tmax, tmin, prcp`` shape.

    Long typed readings (with ``element`` and ``value_converted``) are
    pivoted with :func:`pivot_station_days` (coordinates from ``stations``);
    a wide input has ``TMAX``/``TMIN``/``PRCP`` lower-cased; a ``station``
    column stands in for a missing ``station_id``.
    """
    if "station_id" not in df.columns and "station" in df.columns:
        df = df.withColumnRenamed("station", "station_id")
    if {"element", "value_converted"} <= set(df.columns):
        if stations is None:
            raise ValueError("long readings need the station table for their coordinates")
        return pivot_station_days(df, stations)
    upper = {c: c.lower() for c in df.columns if c in ("TMAX", "TMIN", "PRCP")}
    return df.withColumnsRenamed(upper) if upper else df


def _stat(col: str, stat: str, frame: Window) -> Column:
    c = F.col(col)
    fn = {"mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum}[stat]
    return fn(c).over(frame)


def series_window() -> Window:
    """A station-day series ordered by date: one station row's coordinates."""
    return Window.partitionBy(*SERIES).orderBy("date")


def rolling_features(sizes: tuple[int, ...] = WINDOW_SIZES, inclusive: bool = False) -> list[Column]:
    """Rolling tmax mean/max, tmin mean/min and prcp sum/mean over N rows of each series.

    By default the frame is the N previous rows, current row excluded (NULL
    on a series' first row); ``inclusive=True`` takes the N rows ending at
    the current one. Rows, not days: gaps in a series stretch the window.
    """
    w = series_window()
    cols = []
    for n in sizes:
        frame = w.rowsBetween(-(n - 1), 0) if inclusive else w.rowsBetween(-n, -1)
        cols += [_stat(c, s, frame).alias(f"{c}_rolling_{n}d_{s}") for c, s in ROLLING_STATS]
    return cols


def lag_features(lags: tuple[int, ...] = LAGS) -> list[Column]:
    """``tmax_lag_{k}d`` and ``prcp_lag_{k}d``: the value k rows earlier in the series."""
    w = series_window()
    cols = []
    for k in lags:
        cols += [F.lag("tmax", k).over(w).alias(f"tmax_lag_{k}d"), F.lag("prcp", k).over(w).alias(f"prcp_lag_{k}d")]
    return cols


def temperature_anomalies() -> list[Column]:
    """``tmax_anomaly`` and ``tmin_anomaly``: the value minus its 30-row rolling mean."""
    return [(F.col("tmax") - F.col("tmax_rolling_30d_mean")).alias("tmax_anomaly"),
            (F.col("tmin") - F.col("tmin_rolling_30d_mean")).alias("tmin_anomaly")]


def calendar_features(date: str = "date") -> list[Column]:
    """``month``, ``day_of_year`` and ``season`` (Dec-Feb 1 ... Sep-Nov 4, whatever the hemisphere)."""
    month = F.month(date)
    return [month.alias("month"), F.dayofyear(date).alias("day_of_year"), season_of(month).alias("season")]


def event_features(days: DataFrame, inclusive: bool = False, box: BoundingBox = AFRICA_BOX,
                   sizes: tuple[int, ...] = WINDOW_SIZES, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """The model features per station-day inside the box, in model order.

    Base values, :func:`rolling_features`, :func:`lag_features`,
    :func:`temperature_anomalies` and :func:`calendar_features`. All windows
    share one partitioning and ordering, so Spark plans a single shuffle and
    sort for all of them.
    """
    rows = days.filter(in_box("latitude", "longitude", box))
    base = [F.col(c) for c in ("station_id", "date", "latitude", "longitude", "tmax", "tmin", "prcp")]
    windowed = rows.select(*base, *rolling_features(sizes, inclusive), *lag_features(lags))
    return windowed.select("*", *temperature_anomalies(), *calendar_features())
