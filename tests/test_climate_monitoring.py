"""Drought index, neighbour check and event alerts against plain computations on rows that the tests build."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempest.operators.drought import gamma_share, grid_drought_index
from tempest.operators.neighbours import neighbour_temperature_check, search_levels, sent_to_tiles
from tempest.sources.observations import OBSERVATION_SCHEMA
from tempest.streaming.alerts import alert_stream

NORMAL = statistics.NormalDist()


def area_below(shape: float, x: float) -> float:
    """Share of a gamma distribution of scale 1 below x, summed up under its density in small steps.

    Steps are even in the logarithm, where the density has no peak at 0.
    """
    logs = np.linspace(math.log(x) - 60 / min(shape, 1.0) if shape < 50 else math.log(x) - 20 / math.sqrt(shape), math.log(x), 400_001)
    density = np.exp(shape * logs - np.exp(logs) - math.lgamma(shape))
    return float(np.trapezoid(density, logs))


@pytest.mark.parametrize("shape", [0.05, 0.7, 3.0, 60.0, 999.0, 1001.0, 5e6])
def test_gamma_share_equals_the_area_under_the_density(shape):
    for z in (-2.5, -0.5, 0.0, 1.0, 2.5):
        x = max(shape * 0.01, shape + z * math.sqrt(shape))
        got = gamma_share(np.array([shape]), np.array([x]))[0]
        want = min(max(area_below(shape, x), 0.00135), 0.99865)
        assert NORMAL.inv_cdf(min(max(got, 0.00135), 0.99865)) == pytest.approx(NORMAL.inv_cdf(want), abs=5e-4)


def test_drought_index_of_a_cell(spark):
    rng = random.Random(5)
    rain = {2001: 0.0, 2002: 0.0, **{y: rng.uniform(0.1, 9) for y in range(2003, 2012)}}
    rows = [(dt.date(y, 6, d), 1.5, 2.5, mm) for y, mm in rain.items() for d in range(1, 31)]
    rows += [(dt.date(2003, 6, 1), 1.5, 2.5, 99.0), (dt.date(2003, 6, 1), 1.5, 2.5, None)]  # the lowest value of a date counts
    rows += [(dt.date(2012, 6, d), 1.5, 2.5, 5.0 if d < 25 else None) for d in range(1, 31)]  # 24 dates are too few
    rows += [(dt.date(y, 2, d), 1.5, 2.5, 2.0) for y in (2003, 2004) for d in range(1, 29)]  # no variation but the leap day
    rows += [(dt.date(y, 7, d), 1.5, 2.5, 2.0) for y in (2003, 2004) for d in range(1, 32)]  # no variation
    got = {(r.year, r.month): r for r in grid_drought_index(spark.createDataFrame(
        rows, "date date, latitude double, longitude double, precipitation_mm double")).collect()}
    assert set(got) == {(y, 6) for y in rain} | {(y, m) for y in (2003, 2004) for m in (2, 7)}
    wet = [30 * mm for mm in rain.values() if mm]
    a = math.log(statistics.mean(wet)) - statistics.mean(map(math.log, wet))
    shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
    for year, mm in rain.items():
        below = area_below(shape, 30 * mm * shape / statistics.mean(wet)) if mm else 0.0
        row = got[year, 6]
        assert row.rain_mm == pytest.approx(30 * mm, abs=1e-5) and row.years == 11
        assert row.drought_index == pytest.approx(NORMAL.inv_cdf(2 / 11 + 9 / 11 * below), abs=1e-3)
    assert got[2004, 2].rain_mm == 2.0 * calendar.monthrange(2004, 2)[1] and got[2004, 2].drought_index is not None
    assert got[2003, 7].drought_index is None
    assert grid_drought_index(spark.createDataFrame([], "date date, latitude double, longitude double, precipitation_mm double")).isEmpty()


def metres(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, c[1:])) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return round(1000 * 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h))))


@pytest.mark.parametrize("first_reach", [2, 16])
def test_neighbour_check_equals_comparing_all_stations(spark, first_reach):
    rng = random.Random(11)
    # Stations around the North Pole, across the date line and in a crowd; one has two listings.
    series = [(f"P{i}", round(rng.uniform(88, 90), 2), round(rng.uniform(-180, 180), 2)) for i in range(9)]
    series += [(f"D{i}", round(rng.uniform(-1, 1), 2), round(rng.choice([-179.5, 179.5]) + rng.uniform(-0.4, 0.4), 2)) for i in range(9)]
    series += [(f"C{i:02}", round(rng.uniform(10, 11), 1), round(rng.uniform(20, 21), 1)) for i in range(25)] + [("C00", 10.5, 20.5), ("FAR", -60.0, 0.0)]
    dates = [dt.date(2020, 5, d) for d in range(1, 13)]
    # Many stations are silent on a date, so that the nearest that reports may be far down the list.
    days = [(*s, d, round(rng.gauss(20, 6), 1) if rng.random() < 0.5 else None, 5.0) for s in series for d in dates if rng.random() < 0.6]
    got = {(*r[:4], r.element): (r.value, r.neighbour_count, r.difference) for r in neighbour_temperature_check(
        spark.createDataFrame(days, "station_id string, latitude double, longitude double, date date, tmax double, tmin double"),
        spark.createDataFrame([*series, ("NUL", None, 1.0)], "station_id string, latitude double, longitude double"),
        first_reach=first_reach).collect()}
    values = {(r[:3], r[3]): r[4] for r in days if r[4] is not None}
    usual = {s: statistics.median([v for (t, _), v in values.items() if t == s] or [0]) for s in series}
    want = {}
    for (s, day), value in values.items():
        near = sorted((metres(s, t), t) for t in series if t[0] != s[0] and (t, day) in values and metres(s, t) <= 300_000)[:7]
        if len(near) >= 3:
            difference = round(value - usual[s] - statistics.median(values[t, day] - usual[t] for _, t in near), 6)
            if abs(difference) > 10:
                want[*s, day, "TMAX"] = (value, len(near), pytest.approx(difference, abs=2e-6))
    assert len(want) > 10 and got == want


def test_alerts_are_raised_once_across_stops(spark, scratch):
    thresholds = {"flood_threshold": 50.0, "heatwave_threshold": 40.0, "cold_threshold": None}
    stations = spark.createDataFrame([("IN", 0.0, 0.0), ("IN", 80.0, 0.0), ("OUT", 80.0, 0.0)], "station_id string, latitude double, longitude double")
    landing, table, checkpoint = (os.path.join(scratch, n) for n in ("landing", "alerts", "checkpoint"))

    def land(*readings):
        rows = [(s, day, element, value, None, flag, None, None) for s, day, element, value, flag in readings]
        spark.createDataFrame(rows, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        alert_stream(spark, landing, thresholds, stations, table, checkpoint)
        return sorted((r.station_id, str(r.date), r.hazard, r.value) for r in spark.read.parquet(table).collect())

    first = land(("IN", "20200101", "PRCP", 501, None), ("IN", "20200101", "PRCP", 501, None), ("IN", "20200102", "PRCP", 500, None),
                 ("OUT", "20200101", "PRCP", 900, None), ("IN", "20200103", "TMAX", 610, None), ("IN", "20200103", "TMIN", -500, None),
                 ("IN", "20200104", "TMAX", 450, "X"), (None, "20200104", "TMAX", 450, None), ("IN", "bad", "TMAX", 450, None))
    assert first == [("IN", "2020-01-01", "flood", 50.1)]
    # After a stop: a copy, a revision and a late reading of another hazard.
    second = land(("IN", "20200101", "PRCP", 501, None), ("IN", "20200101", "PRCP", 10, None), ("IN", "20191231", "TMAX", 401, ""))
    assert second == [("IN", "2019-12-31", "heatwave", 40.1), *first]


def test_series_travel_to_few_tiles_however_many_neighbours_they_have(spark):
    crowd = spark.range(300).selectExpr("string(id) AS station_id", "10 + id / 100 AS latitude", "20D AS longitude")
    chapters = search_levels(crowd, 16, 300.0).withColumn("asked", F.array(F.lit(1)))
    for width in (300.0, 37.5):
        sent = sent_to_tiles(chapters, width)
        assert sent.count() <= 8 * 300 and sent.where("asked IS NOT NULL").count() == 300
