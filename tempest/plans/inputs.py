"""Typed inputs shared by the jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators.cleaning import clean_observations
from tempest.sources import load_table, read_observation_table, read_precip_grid, read_stations, table_path


def raw_observations(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """Raw observations; ``with_position`` adds ``__file`` and ``__row``, each stored row's file and index."""
    df = read_observation_table(spark, table_path(root, "observations"))
    if not with_position:
        return df
    return spark.read.parquet(table_path(root, "observations")).select(
        *df.columns, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))


def typed_observations(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations typed by :func:`clean_observations`."""
    return clean_observations(raw_observations(spark, root))


def stations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed station rows from the fixed-width lines."""
    return read_stations(spark, table_path(root, "station_lines"))


def country_names(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "country_names").select("code", "name")


def precip_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_precip_grid(spark, table_path(root, "precip_grid"))


def day_predictions(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "day_predictions")


def api_requests(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "api_requests").select("request_id", "received_at", "body")
