"""Early warnings: one alert per station, day and hazard as readings land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.functions import AFRICA_BOX, TEMPERATURE_RANGE, BoundingBox, in_box
from tempest.operators.cleaning import clean_observations
from tempest.sources.observations import OBSERVATION_SCHEMA
from tempest.streaming.sources import read_stream

ALERT = ("station_id", "date", "hazard")


def crossings(obs: DataFrame, thresholds: dict[str, float | None], stations: DataFrame, box: BoundingBox = AFRICA_BOX) -> DataFrame:
    """Typed readings of stations in the box that cross a threshold: (station_id, date, hazard, value).

    Readings that failed a quality check and implausible temperatures never do, nor does any with a threshold of None.
    """
    value, element = F.col("value_converted"), F.col("element")
    plausible = value.between(*TEMPERATURE_RANGE)
    limit = lambda name: F.lit(thresholds[name]).cast("double")
    hazard = (F.when((element == "PRCP") & (value > limit("flood_threshold")), "flood")
              .when((element == "TMAX") & plausible & (value > limit("heatwave_threshold")), "heatwave")
              .when((element == "TMIN") & plausible & (value < limit("cold_threshold")), "cold_spell"))
    inside = stations.where(in_box("latitude", "longitude", box)).select("station_id").distinct()
    found = obs.where("quality_passed AND station_id IS NOT NULL AND date IS NOT NULL").select(
        "station_id", "date", hazard.alias("hazard"), value.alias("value")).where("hazard IS NOT NULL")
    return found.join(inside, "station_id", "left_semi")


def alert_stream(spark: SparkSession, source: str, thresholds: dict[str, float | None], stations: DataFrame, table: str,
                 checkpoint: str, fmt: str = "parquet", max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Append an alert to ``table`` for the first reading of a station and day that crosses a threshold.

    Readings may arrive late by any time, so the stream remembers every alert it raised (not every reading). On
    large inputs, let the session keep that state on disk: set ``spark.sql.streaming.stateStore.providerClass`` to
    the RocksDB provider. State and sink resume from the checkpoint, so a stop loses and repeats nothing.
    """
    readings = clean_observations(read_stream(spark, source, OBSERVATION_SCHEMA, fmt, max_files_per_trigger))
    alerts = crossings(readings, thresholds, stations).dropDuplicates(list(ALERT))
    query = (alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(table))
    if wait:
        query.awaitTermination()
    return query
