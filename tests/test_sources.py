"""Sources and sinks: CSV (plain and gzipped) and fixed-width text in, partitioned Parquet out."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from tempest.sources import read_observations, read_precip_grid, read_stations

# Observation lines and station lines made up for the test, in the delivered layouts.
CSV_LINES = [
    "KE000000001,20230115,TMAX,325,,,S,0700",
    "KE000000001,20230115,PRCP,abc,T,,S,",
    "KE000000001,20230230,TMIN,101,,X,S,",
    ",20230116,TMAX,200,,,,",
]
STATION_LINES = [
    "KE000000001  -1.2921   36.8219 1795.0    NAIROBI                        GSN     63740",
    "KE000000002   1.0000   37.0000",
]


def test_csv_plain_and_gzip(spark, scratch):
    plain = os.path.join(scratch, "2023.csv")
    with open(plain, "w") as f:
        f.write("\n".join(CSV_LINES[:2]) + "\n")
    packed = os.path.join(scratch, "2024.csv.gz")
    with gzip.open(packed, "wt") as f:
        f.write("\n".join(CSV_LINES[2:]) + "\n")
    df = read_observations(spark, [plain, packed])
    rows = sorted(df.collect(), key=lambda r: (r.date, r.element))
    assert len(rows) == 4
    by = {(r.date, r.element): r for r in rows}
    assert by[("20230115", "TMAX")].value == 325 and by[("20230115", "TMAX")].obs_time == "0700"
    assert by[("20230115", "PRCP")].value is None and by[("20230115", "PRCP")].mflag == "T"
    assert by[("20230116", "TMAX")].station_id is None


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from tempest.__main__ import find_job, main

    assert find_job("monthly_summary").__name__ == "monthly_summary"
    out = os.path.join(scratch, "cli")
    main(["element_distribution", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
