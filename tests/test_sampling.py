"""Splits, folds, weights, SMOTE and sampling: invariants on rows built here."""

from __future__ import annotations

import math

import numpy as np


def _rows(spark, sizes):
    rows = []
    for label, n in sizes.items():
        rows += [(f"s{label}-{i}", i, label, [float(i % 17), float(label), float(i % 5)]) for i in range(n)]
    return spark.createDataFrame(rows, "station_id string, day int, extreme_event int, features array<double>")


def _on_segment(p, a, b):
    d = [y - x for x, y in zip(a, b)]
    ts = [(pi - x) / di for pi, x, di in zip(p, a, d) if abs(di) > 1e-12]
    if any(abs(pi - x) > 1e-9 for pi, x, di in zip(p, a, d) if abs(di) <= 1e-12):
        return False
    return all(-1e-9 <= t <= 1 + 1e-9 for t in ts) and (not ts or max(ts) - min(ts) < 1e-9)


def test_sample_bounds(spark, sf001):
    from tempest.plans import profiling

    full = profiling.clean_observations(spark, sf001)
    n = full.count()
    s = profiling.sample_observations(spark, sf001)
    k = s.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert s.exceptAll(full.drop("ingestion_timestamp", "ingestion_date")).count() == 0
    assert profiling.sample_observations(spark, sf001).exceptAll(s).count() == 0


def test_sample_per_element_and_partition_independent(spark, sf001):
    from tempest.plans import profiling

    full = profiling.clean_observations(spark, sf001).groupBy("element").count().collect()
    s = profiling.sample_observations(spark, sf001).cache()
    got = {r.element: r["count"] for r in s.groupBy("element").count().collect()}
    for r in full:
        n = r["count"]
        assert abs(got.get(r.element, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        again = profiling.sample_observations(spark, sf001)
        assert again.exceptAll(s).count() == 0 and s.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
