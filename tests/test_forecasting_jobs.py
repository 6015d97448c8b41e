"""Jobs on landed files, ingested tables and saved models."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import pathlib

import pytest
from tempest.plans import  training

# Made up for the test: a repeated key, an implausible value, a failed flag, an unlisted station, blanks and bad dates.
FILES = {
    "2021.csv": "AB000000001,20210105,TMAX,251,,,S,0700\nAB000000001,20210105,TMAX,250,,,S,\nAB000000001,20210106,TMAX,9999,,X,S,\n",
    "2022.csv.gz": "ZZ000000009,20220101,PRCP,15,T,,S,0600\nAB000000001,2022-01-01,PRCP,x,,,S,\n,20220102,PRCP,3,,,S,\n AB,20220102,PRCP,3,,,S,\n",
}
STATIONS = "".join(f"AB000000001 {lat:8.4f} {10.5:9.4f} {100.0:6.1f}    PLACE {lat}\n" for lat in (1.5, 2.5))


def test_changed_tables_are_noticed(spark, scratch):
    def write(name: str, rows: int) -> None:
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")

    write("observations", 5)
    write("station_lines", 5)
    before = training._tables_now(spark, scratch)
    assert training._tables_now(spark, scratch) == before
    write("station_lines", 6)
    assert training._tables_now(spark, scratch) != before
