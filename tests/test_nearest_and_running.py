"""Nearest cells, running sums, feature drift and climate extremes against brute force on small random rows."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tempest.operators.climate import annual_climate_extremes
from tempest.operators.drift import feature_drift
from tempest.operators.nearest import nearest_cells
from tempest.operators.running import with_running_sums

POINT = "latitude double, longitude double"


def kilometres(a, b):
    (p, x), (q, y) = (tuple(map(math.radians, c)) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("spread", [(90, 180), (20, 30), (0.2, 0.2)])
def test_nearest_cells_equal_comparing_all_pairs(spark, spread):
    rng = random.Random(str(spread))
    place = lambda n, digits: [(round(rng.uniform(-spread[0], spread[0]), digits), round(rng.uniform(-spread[1], spread[1]), digits)) for _ in range(n)]
    # Poles, both sides of the date line, and points halfway between cells, which tie.
    points = place(60, 3) + [(90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (89.9, -179.9), (10.0, 5.0)]
    cells = place(40, 1) + [(0.0, 1.0), (0.0, -1.0), (1.0, 0.0), (-1.0, 0.0), (1.0, 179.5), (10.0, 4.0), (10.0, 6.0)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in nearest_cells(
        spark.createDataFrame(points * 2 + [(None, 1.0)], POINT), spark.createDataFrame(cells + [(3.0, None), *cells[:5]], POINT)).collect()}
    assert set(got) == set(points)
    for point in points:
        least = min(kilometres(point, c) for c in cells)
        want = min(c for c in cells if kilometres(point, c) <= least + 0.001)
        assert got[point][:2] == want and got[point][2] == pytest.approx(kilometres(point, want), abs=1e-6)


def test_nearest_cells_without_cells(spark):
    points = spark.createDataFrame([(1.0, 2.0)], POINT)
    assert nearest_cells(points, points.limit(0)).isEmpty() and nearest_cells(points.limit(0), points).isEmpty()


def test_running_sums_are_spread_and_exact(spark):
    rng = random.Random(2)
    # Nearly all values of group a lie close together.
    rows = [("a", rng.random() ** 40, rng.randrange(5)) for _ in range(5000)] + [("b", float(i), 1) for i in range(7)]
    joins_small_parts = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joins_small_parts, "false")
    try:
        got = with_running_sums(spark.createDataFrame(rows, "g string, v double, n long").repartition(5), "g", F.desc("v"), {"upto": "n"})
        parts = collections.Counter(r[0] for r in got.select(F.spark_partition_id()).collect())
    finally:
        spark.conf.unset(joins_small_parts)
    assert max(parts.values()) < len(rows) / 2
    for group, own in itertools.groupby(sorted(got.collect(), key=lambda r: (r["g"], -r["v"])), key=lambda r: r["g"]):
        own = list(own)
        assert [r["upto"] for r in own] == list(itertools.accumulate(r["n"] for r in own))
        assert {r["upto_total"] for r in own} == {own[-1]["upto"]}


def test_feature_drift_equals_comparing_at_every_value(spark):
    rng = random.Random(3)
    names = ["same", "apart", "some", "none"]
    trained = [(rng.gauss(0, 1), rng.random(), rng.choice([None, 1.0, 2.0000004]), 1.0) for _ in range(300)]
    sent = [(rng.random() < 0.9, {"same": rng.gauss(0, 1), "apart": 5.0, "some": rng.choice([None, 1.0, 2.0, 3.0]), "SOME": 9.0})
            for _ in range(200)]
    got = {r["feature"]: r for r in feature_drift(
        spark.createDataFrame(trained, ", ".join(f"{n} double" for n in names)),
        spark.createDataFrame(sent, "is_valid boolean, feature_map map<string,double>"), names).collect()}
    rounded = lambda values: [float(Decimal(repr(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP)) for v in values if v is not None]
    for k, name in enumerate(names):
        a, b = rounded(t[k] for t in trained), rounded(m.get(name) for valid, m in sent if valid)
        share = lambda own, x: sum(v <= x for v in own) / len(own)
        want = max(abs(share(a, x) - share(b, x)) for x in a + b) if a and b else None
        assert (got[name]["training_count"], got[name]["request_count"]) == (len(a), len(b))
        assert got[name]["distance"] == (pytest.approx(want) if want is not None else None)
        assert got[name]["request_mean"] == (pytest.approx(sum(b) / len(b)) if b else None)


def test_spells_end_with_gaps_and_years(spark):
    day = lambda text: dt.date.fromisoformat(text)
    rain = {"2021-12-29": 2.0, "2021-12-30": 0.0, "2021-12-31": 0.9, "2022-01-01": 0.0, "2022-01-02": 1.0, "2022-01-03": 1.0,
            "2022-01-04": 5.0, "2022-01-05": 0.0, "2022-01-07": 0.0}
    rows = [("S", day(d), "PRCP", v, True) for d, v in rain.items()]
    rows += [("S", day("2022-01-06"), "TMAX", 20.0, True), ("S", day("2022-01-05"), "PRCP", 300.0, False),
             ("T", day("2022-05-01"), "TMIN", -3.0, True), ("T", day("2022-05-01"), "TMAX", 99.0, True), (None, None, "TMAX", 1.0, True)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in annual_climate_extremes(spark.createDataFrame(
        rows, "station_id string, date date, element string, value_converted double, quality_passed boolean")).collect()}
    assert got == {("S", 2021): (None, None, 2.0, None, 2.0, 2, 1), ("S", 2022): (20.0, None, 5.0, 7.0, 7.0, 1, 3),
                   ("T", 2022): (None, -3.0, None, None, None, None, None)}
