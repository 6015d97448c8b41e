"""Raw daily observations: headerless 8-column CSV lines, or the same columns in Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The delivered observation layout, in file order.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])


def read_observations(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headerless observation CSV files (plain or gzipped) as one table.

    The schema is declared, so nothing is inferred; an unreadable ``value``
    becomes NULL instead of failing the job. Gzipped files are read natively
    (one task per ``.gz`` file, since gzip does not split).
    """
    if isinstance(paths, str):
        paths = [paths]
    return (
        spark.read.schema(OBSERVATION_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("emptyValue", "")
        .csv(list(paths))
    )


def read_observation_table(spark: SparkSession, path: str) -> DataFrame:
    """Read raw observations already landed as Parquet, in the declared column order."""
    return spark.read.parquet(path).select(*[f.name for f in OBSERVATION_SCHEMA.fields])
