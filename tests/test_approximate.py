"""Approximate operators stay inside their stated error bounds."""

from __future__ import annotations

import bisect

from tempest.operators.events import THRESHOLD_SPECS
from tempest.plans import events, profiling


def test_thresholds_approx_rank_error(spark, sf001):
    feats = events.event_features(spark, sf001).cache()
    approx = events.event_thresholds_approx(spark, sf001).first().asDict()
    for name, col, p in THRESHOLD_SPECS:
        values = sorted(r[0] for r in feats.select(col).dropna().collect())
        n = len(values)
        v = approx[name]
        lo = bisect.bisect_left(values, v) + 1
        hi = bisect.bisect_right(values, v)
        assert lo <= hi, f"{name}: {v} is not a value of {col}"
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (name, lo, hi, target)
    feats.unpersist()


def test_monthly_summary_approx_bounds(spark, sf001):
    exact = {(r.element, r.year, r.month): r for r in profiling.monthly_summary(spark, sf001).collect()}
    approx = {(r.element, r.year, r.month): r for r in profiling.monthly_summary_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.observation_count, a.min_value, a.max_value, a.quality_passed_count) == (
            e.observation_count, e.min_value, e.max_value, e.quality_passed_count)
        if e.unique_stations < 10:
            assert abs(a.unique_stations - e.unique_stations) <= 2
        else:
            assert abs(a.unique_stations - e.unique_stations) <= 0.15 * e.unique_stations
