"""The fixed-width station list.

Each line carries, by 1-based (start, length) character position: station id
(1, 11), latitude (13, 8), longitude (22, 9), elevation (32, 6), state (39, 2),
name (42, 30), GSN flag (73, 3), HCN flag (77, 3) and WMO id (81, 5).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field layout of a station line: name, 1-based start, length, numeric?
STATION_LAYOUT = (
    ("station_id", 1, 11, False),
    ("latitude", 13, 8, True),
    ("longitude", 22, 9, True),
    ("elevation", 32, 6, True),
    ("state", 39, 2, False),
    ("name", 42, 30, False),
    ("gsn_flag", 73, 3, False),
    ("hcn_flag", 77, 3, False),
    ("wmo_id", 81, 5, False),
)

# Plain decimal text, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_station_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Cut each fixed-width line into typed station columns.

    Positions count characters, so non-ASCII names keep their place. Every
    field is trimmed of spaces; a field past the end of a short line is ''.
    Coordinates and elevation are NULL when empty or not a number (-999.9
    stays). One row per input line: repeated lines and ids stay.
    """
    line = F.coalesce(F.col(column), F.lit(""))
    cols = []
    for name, start, length, numeric in STATION_LAYOUT:
        text = F.trim(F.substring(line, start, length))
        cols.append((_number(text) if numeric else text).alias(name))
    return lines.select(*cols)


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet", column: str = "line") -> DataFrame:
    """Read the station list from a text file (``fmt='text'``) or a one-column Parquet table."""
    if fmt == "text":
        lines = spark.read.text(path).withColumnRenamed("value", column)
    else:
        lines = spark.read.parquet(path).select(column)
    return parse_station_lines(lines, column)
