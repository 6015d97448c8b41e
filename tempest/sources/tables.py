"""Named Parquet tables in a folder: ``{root}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, path: str, **partition_values) -> DataFrame:
    """Read a written table back, recovering its partition columns.

    Keyword arguments filter partition columns (``year=2023``,
    ``month=[1, 2]``); the filters prune whole partition folders before any
    file is opened.
    """
    df = spark.read.parquet(path)
    for column, wanted in partition_values.items():
        values = wanted if isinstance(wanted, (list, tuple, set)) else [wanted]
        df = df.filter(F.col(column).isin(*values))
    return df
