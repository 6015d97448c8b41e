"""Hand-made rows for the decisions each operator makes on odd input."""

from __future__ import annotations

import datetime as dt

import pytest

from tempest.functions import region_of
from tempest.operators import cleaning, events, features, geography
from tempest.sources.observations import OBSERVATION_SCHEMA
from tempest.sources.stations import parse_station_lines

D = dt.date


def raw(spark, rows):
    return spark.createDataFrame(rows, OBSERVATION_SCHEMA)


def test_station_lines(spark):
    lines = [
        ("XX000000001  -1.8916   31.9976  495.9 04 SOME SCHOOL                    GSN HCN 12345",),
        ("XX000000002  12.3x5    31.9976        04 CUT AFTER NAME",),
        ("XX000000003  10.0000   30.0000 -999.9    CAFÉ ÔUEST                     GSN     00741",),
        ("",),
    ]
    got = parse_station_lines(spark.createDataFrame(lines, "line string")).collect()
    a, b, c, d = got
    assert (a.station_id, a.latitude, a.longitude, a.elevation, a.state, a.name, a.gsn_flag, a.hcn_flag, a.wmo_id) == (
        "XX000000001", -1.8916, 31.9976, 495.9, "04", "SOME SCHOOL", "GSN", "HCN", "12345")
    assert b.latitude is None and b.elevation is None and b.name == "CUT AFTER NAME" and b.wmo_id == ""
    assert c.elevation == -999.9 and c.name == "CAFÉ ÔUEST" and c.wmo_id == "00741"
    assert d.station_id == "" and d.latitude is None and d.name == ""


def test_clean_types_dates_units_quality(spark):
    rows = [
        ("S1", "20230230", "TMAX", 325, None, None, None, None),
        ("S1", "19990101", "AWND", 325, None, "", None, "0700"),
        ("S1", "2023-01-05", "prcp", None, None, "X", None, None),
        (None, "", "PRCP", 10, "T", None, None, None),
    ]
    got = cleaning.clean_observations(raw(spark, rows)).collect()
    assert got[0].date is None and got[0].year is None and got[0].value_converted == 32.5 and got[0].quality_passed
    assert got[1].date == D(1999, 1, 1) and got[1].month == 1 and got[1].value_converted == 325.0 and got[1].quality_passed
    assert got[2].date is None and got[2].value_converted is None and got[2].quality_passed is False
    assert got[3].value_converted == 1.0 and got[3].obs_time is None
    assert len({(r.ingestion_timestamp, r.ingestion_date) for r in got}) == 1


def test_deduplicate_prefers_passed_then_lowest(spark):
    rows = [
        ("S1", "20230101", "TMAX", 100, None, "X", None, None),
        ("S1", "20230101", "TMAX", 300, None, None, None, None),
        ("S1", "20230101", "TMAX", 200, None, "", None, None),
        ("S1", "20230101", "TMAX", None, None, None, None, None),
    ]
    got = cleaning.deduplicate_observations(cleaning.clean_observations(raw(spark, rows))).collect()
    assert len(got) == 1 and got[0].value == 200 and got[0].qflag == ""


def test_outliers_box_and_region(spark):
    rows = [("S1", "20230101", "TMAX", 600, None, None, None, None), ("S1", "20230102", "TMAX", 601, None, None, None, None),
            ("S2", "20230102", "TMAX", 601, None, None, None, None), ("S3", "20230102", "TMAX", 1, None, None, None, None)]
    obs = cleaning.clean_observations(raw(spark, rows))
    assert [r.value for r in cleaning.temperature_outliers(obs).collect()] == [601, 601]
    stations = spark.createDataFrame(
        [("S1", 37.0, 52.0), ("S2", 37.1, 0.0), ("S2", 0.0, 0.0), ("S3", None, 0.0)],
        "station_id string, latitude double, longitude double")
    kept = cleaning.box_observations(obs, stations).collect()
    assert sorted(r.station_id for r in kept) == ["S1", "S1", "S2"]
    pts = spark.createDataFrame([(23.0, 10.0), (-10.0, 30.0), (23.1, 0.0), (None, 0.0)], "lat double, lon double")
    assert [r[0] for r in pts.select(region_of("lat", "lon")).collect()] == [
        "Central_Africa", "Central_Africa", "North_Africa", None]


def test_enrich_and_country_name(spark):
    obs = cleaning.clean_observations(raw(spark, [("ZZ1", "20230101", "TMAX", 1, None, None, None, None),
                                                  ("AA1", "20230101", "TMAX", 1, None, None, None, None)]))
    stations = spark.createDataFrame([("AA1", 1.0, 2.0, 3.0, "", "N1", "", "", ""), ("AA1", 1.0, 2.0, 3.0, "", "N2", "", "", "")],
                                     "station_id string, latitude double, longitude double, elevation double, state string,"
                                     " name string, gsn_flag string, hcn_flag string, wmo_id string")
    got = cleaning.enrich_with_stations(obs, stations).collect()
    assert len(got) == 3 and [r.name for r in got if r.station_id == "ZZ1"] == [None]
    names = spark.createDataFrame([("AA", "Aland")], "code string, name string")
    top = geography.top_countries(obs, names).collect()
    assert {(r.country_code, r.country_name) for r in top} == {("AA", "Aland"), ("ZZ", "ZZ")}


def _days(spark, rows):
    return spark.createDataFrame(rows, "station_id string, date date, latitude double, longitude double, "
                                       "tmax double, tmin double, prcp double")


def test_rolling_windows_exclusive_and_inclusive(spark):
    days = _days(spark, [("S1", D(2023, 1, i), 0.0, 0.0, 30.0, 20.0, float(i)) for i in (1, 2, 3)])
    ex = [r.prcp_rolling_7d_sum for r in features.event_features(days).orderBy("date").collect()]
    inc = [r.prcp_rolling_7d_sum for r in features.event_features(days, inclusive=True).orderBy("date").collect()]
    assert ex == [None, 1.0, 3.0] and inc == [1.0, 3.0, 6.0]
    cols = features.event_features(days).columns
    assert cols[7:] == list(features.FEATURE_NAMES[5:]) and len(features.FEATURE_NAMES) == 34


def test_spells_break_on_missing_day(spark):
    rows = [("S1", D(2023, 1, d), 0.0, 0.0, 1, 0) for d in (1, 2, 4, 5, 6)]
    labels = spark.createDataFrame(rows, "station_id string, date date, latitude double, longitude double, "
                                         "is_heatwave int, is_cold_spell int")
    got = events.heat_cold_spells(labels).collect()
    assert [(r.spell_type, r.start_date, r.end_date, r.length_days) for r in got] == [
        ("heatwave", D(2023, 1, 4), D(2023, 1, 6), 3)]


def test_labels_strict_null_and_precedence(spark):
    feats = spark.createDataFrame(
        [("S1", D(2023, 1, 1), 0.0, 0.0, 40.0, 5.0, 0.0, 1.0),
         ("S1", D(2023, 1, 2), 0.0, 0.0, 40.1, 4.0, 0.0, 0.0),
         ("S1", D(2023, 1, 3), 0.0, 0.0, None, 9.0, 0.0, 9.0)],
        "station_id string, date date, latitude double, longitude double, tmax double, tmin double, prcp double,"
        " prcp_rolling_30d_sum double")
    th = spark.createDataFrame([(1.0, 10.0, 40.0, 5.0)], "drought_threshold double, flood_threshold double, "
                                                          "heatwave_threshold double, cold_threshold double")
    got = events.label_station_days(feats, th).orderBy("date").collect()
    assert (got[0].is_heatwave, got[0].is_cold_spell, got[0].is_drought, got[0].extreme_event) == (0, 0, 0, 0)
    assert (got[1].is_drought, got[1].is_heatwave, got[1].is_cold_spell, got[1].extreme_event) == (1, 1, 1, 1)
    assert got[2].is_heatwave is None and got[2].extreme_event == 0
    rev = events.label_station_days(feats, th, precedence=(4, 3, 2, 1)).orderBy("date").collect()
    assert rev[1].extreme_event == 4


def test_threshold_basis_and_unit_list(spark):
    days = _days(spark, [("S1", D(2023, 1, 1) + dt.timedelta(days=i), 0.0, 0.0, 30.0, 20.0, float(i % 4)) for i in range(40)])
    feats = features.event_features(days)
    summed = events.event_thresholds(feats).first().drought_threshold
    daily = events.event_thresholds(feats, drought_basis="daily").first().drought_threshold
    assert daily == 0.0 and summed > daily
    with pytest.raises(ValueError):
        events.event_thresholds(feats, drought_basis="weekly")
    rows = [("S1", "20230101", "SNOW", 25, None, None, None, None)]
    assert cleaning.clean_observations(raw(spark, rows)).first().value_converted == 2.5
    assert cleaning.clean_observations(raw(spark, rows), tenths=("TMAX",)).first().value_converted == 25.0


def test_standardize_columns(spark):
    wide = spark.createDataFrame([("S1", D(2023, 1, 1), 1.0, 2.0, 30.0, 20.0, 0.5)],
                                 "station string, date date, latitude double, longitude double, TMAX double, TMIN double, PRCP double")
    out = features.standardize_columns(wide)
    assert out.columns == ["station_id", "date", "latitude", "longitude", "tmax", "tmin", "prcp"]
    obs = cleaning.clean_observations(raw(spark, [("S1", "20230101", "TMAX", 300, None, None, None, None)]))
    stations = spark.createDataFrame([("S1", 1.0, 2.0)], "station_id string, latitude double, longitude double")
    assert features.standardize_columns(obs, stations).first().tmax == 30.0
    with pytest.raises(ValueError):
        features.standardize_columns(obs)


def test_kept_reading_travels_in_two_columns_and_keeps_any_text(spark):
    texts = [None, "", "a", "a\0", "a\0b", "a\1", "a\1\2", "a\2", "ab", "b", "\0", "\1\1"]  # control characters made up for the test
    rows = [("S", dt.date(2024, 1, 1 + i), "TMAX", v, m, None, s, "0700", True) for i in range(12) for v in (None, 5)
            for m, s in ((texts[i], texts[-i]), (texts[i - 5], texts[i]), (texts[i], texts[i - 3]))]
    rows += [("S", dt.date(2024, 2, 1), "TMAX", v, None, q, None, None, not q) for v, q in ((-2**31, "X"), (2**31 - 1, ""), (None, None))]
    names = ["station_id", "date", "element", "value", "mflag", "qflag", "sflag", "obs_time", "quality_passed"]
    obs = spark.createDataFrame(rows, "station_id string, date date, element string, value int, mflag string, qflag string, "
                                      "sflag string, obs_time string, quality_passed boolean")
    kept = cleaning.deduplicate_observations(obs)
    last = lambda x: (x is None, x if x is not None else "")
    best = {}
    for r in sorted(rows, key=lambda r: (not r[8], r[3] is None, r[3] or 0, *map(last, r[4:8]))):
        best.setdefault(r[:3], r)
    assert sorted(map(tuple, kept.select(*names).collect())) == sorted(best.values())
    assert len(cleaning.preference_key()) == 2
