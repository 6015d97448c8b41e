"""Gridded daily rainfall (0.05-degree cells)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRECIP_GRID_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
])


def mark_missing_precip(grid: DataFrame) -> DataFrame:
    """Turn negative rainfall (the -9999 missing marker) into NULL; keep every row."""
    mm = F.col("precipitation_mm")
    return grid.select(
        F.col("date").cast("date").alias("date"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.when(mm >= 0, mm).otherwise(F.lit(None).cast("double")).alias("precipitation_mm"),
    )


def read_precip_grid(spark: SparkSession, path: str) -> DataFrame:
    """Read the rainfall grid with its schema, marking missing values as NULL."""
    return mark_missing_precip(spark.read.parquet(path))
