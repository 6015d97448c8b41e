"""Physical plans: no Python row functions, one shuffle for all feature windows, checked broadcasts."""

from __future__ import annotations

import re

import pytest

from tempest.functions import ymd_date
from tempest.operators import rainfall
from tempest.plans import events, evaluation, inputs, profiling, reports


def plan_text(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    profiling.monthly_summary, profiling.deduplicate_observations, profiling.regional_distribution,
    profiling.top_states, events.event_features, events.label_station_days, evaluation.roc_auc,
    
])
def test_no_python_evaluation(spark, sf0001, capsys, job):
    text = plan_text(job(spark, sf0001), capsys)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_feature_windows_share_one_shuffle(spark, sf0001, capsys):
    text = plan_text(events.event_features(spark, sf0001), capsys)
    window_shuffles = re.findall(r"Exchange hashpartitioning\(station_id#\d+, knownfloatingpointnormalized", text)
    assert len(window_shuffles) == 1
    assert text.count("Window [") >= 1 and "BroadcastHashJoin" in text


def test_station_join_sees_aggregated_readings(spark, sf0001, capsys):
    text = plan_text(profiling.regional_distribution(spark, sf0001), capsys)
    join_at = text.index("BroadcastHashJoin")
    assert "HashAggregate" in text[join_at:], "readings are aggregated per station before the join"


def test_scan_prunes_columns(spark, sf0001, capsys):
    text = plan_text(profiling.element_distribution(spark, sf0001), capsys)
    assert "ReadSchema: struct<element:string>" in text


@pytest.mark.parametrize("job", [profiling.country_profiles, profiling.top_elements_per_country])
def test_country_rankings_scan_the_readings_once(spark, sf0001, capsys, job):
    text = plan_text(job(spark, sf0001), capsys)
    assert len(re.findall(r"FileScan parquet [^\n]*observations", text)) == 1


def test_quality_report_moves_station_months_not_readings(spark, sf0001, capsys):
    shuffles = re.findall(r"Exchange hashpartitioning\(([^\n]*)", plan_text(profiling.quality_metrics(spark, sf0001), capsys))
    assert shuffles and not any("date#" in keys for keys in shuffles)


def test_gaps_are_filled_by_cell_and_year_in_parts_sized_by_the_result(spark, sf0001, capsys, monkeypatch):
    monkeypatch.setattr(rainfall, "FILLED_ROWS_PER_PART", 1000, raising=False)
    series = rainfall.complete_rain_series(events.pivot_station_days(spark, sf0001), inputs.stations(spark, sf0001), inputs.precip_grid(spark, sf0001))
    parts = re.findall(r"cell_longitude#\d+[^\n]*, year#\d+, (\d+)\), REPARTITION_BY_NUM", plan_text(series, capsys))
    assert len(parts) == 2 and int(parts[0]) > 1


def test_warming_trends_move_months_not_days(spark, sf0001, capsys):
    shuffles = re.findall(r"Exchange hashpartitioning\(([^\n]*)", plan_text(profiling.station_warming_trends(spark, sf0001), capsys))
    assert shuffles and not any("date#" in keys for keys in shuffles)


def test_dates_are_read_without_a_format_pattern(spark, sf0001, capsys):
    assert "yyyyMMdd" not in plan_text(profiling.quality_metrics(spark, sf0001), capsys)


def test_only_eight_digits_of_a_real_day_are_a_date(spark):
    texts = ["20240229", "00000101", "99991231", "20230229", "20241301", "20240100", "2024011", "202401011", "2024011 ", "20240101\n", "2024-1-1", "", None]
    days = spark.createDataFrame([(t,) for t in texts], "text string").select(ymd_date("text").cast("string")).collect()
    assert [d[0] for d in days] == ["2024-02-29", "0000-01-01", "9999-12-31", *[None] * 10]


def test_regional_reports_read_the_raw_readings_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(reports, "_write_reports", lambda _, builders, out: builders)
    for name, build in reports.profile_region(spark, sf0001).items():
        assert not any("/observations.parquet" in file for file in build().inputFiles()), name
