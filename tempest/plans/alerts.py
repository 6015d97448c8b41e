"""Early-warning jobs over the observation and station tables. Each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.plans import inputs
from tempest.plans.events import event_thresholds
from tempest.session import work_dir
from tempest.sources import table_path, write_table
from tempest.streaming.alerts import alert_stream


def kept_thresholds(spark: SparkSession, root: str, path: str) -> dict[str, float | None]:
    """The event thresholds stored at ``path``; the first time, those of this folder's tables, stored there."""
    try:
        return spark.read.parquet(path).first().asDict()
    except AnalysisException:  # nothing is stored yet
        found = event_thresholds(spark, root)
        write_table(found.select(*[F.round(c, 6).alias(c) for c in found.columns]), path)
        return spark.read.parquet(path).first().asDict()


def stream_event_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Streaming job: an alert per station, day and hazard (flood, heatwave, cold_spell) as soon as a reading crosses its threshold.

    Thresholds are stored under ``out`` before the stream first starts. Later starts with the same ``out`` keep them.
    """
    out = out or work_dir(spark, "event-alerts")
    thresholds = kept_thresholds(spark, root, f"{out}/thresholds")
    alert_stream(spark, table_path(root, "observations"), thresholds, inputs.stations(spark, root), f"{out}/alerts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/alerts")
