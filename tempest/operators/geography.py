"""Station geography: regions, countries and per-region or per-country profiles.

Readings are first reduced per station_id (map-side), and only that small
per-station table is joined to the station rows, so the joins never move
the fact table and a station holding a third of all readings costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions import AFRICA_BOX, BoundingBox, country_code, in_box, region_of
from tempest.operators.joins import bounded_broadcast


def station_regions(stations: DataFrame, box: BoundingBox = AFRICA_BOX) -> DataFrame:
    """Station rows with country code, sub-region and box membership."""
    return stations.select(
        "station_id", "latitude", "longitude",
        country_code("station_id").alias("country_code"),
        region_of("latitude", "longitude").alias("region"),
        in_box("latitude", "longitude", box).alias("in_box"),
    )


def stations_per_region(regions: DataFrame) -> DataFrame:
    """Station rows per region (NULL is a group), largest first."""
    return (
        regions.groupBy("region").agg(F.count(F.lit(1)).alias("station_count"))
        .orderBy(F.col("station_count").desc(), F.col("region").asc_nulls_last())
    )


def _readings_by_region(per_station: DataFrame, regions: DataFrame) -> DataFrame:
    dim = bounded_broadcast(regions.select("station_id", "region"))
    return per_station.join(dim, "station_id", "left")


def regional_distribution(obs: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: joined readings and distinct reporting stations, largest first."""
    per_station = obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    joined = _readings_by_region(per_station, regions)
    return (
        joined.groupBy("region")
        .agg(F.sum("n_rows").cast("bigint").alias("observation_count"),
             F.count_distinct("station_id").cast("bigint").alias("station_count"))
        .orderBy(F.col("observation_count").desc(), F.col("region").asc_nulls_last())
    )


def regional_temperature(obs: DataFrame, regions: DataFrame) -> DataFrame:
    """TMAX mean, min and max per region over joined readings."""
    tmax = obs.filter((F.col("element") == "TMAX") & F.col("value").isNotNull())
    per_station = tmax.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("value").cast("long")).alias("value_sum"),
        F.min("value_converted").alias("min_tmax"),
        F.max("value_converted").alias("max_tmax"),
    )
    joined = _readings_by_region(per_station, regions)
    return (
        joined.groupBy("region")
        .agg((F.sum("value_sum") / (F.sum("n_rows") * 10.0)).alias("avg_tmax"),
             F.min("min_tmax").alias("min_tmax"), F.max("max_tmax").alias("max_tmax"),
             F.sum("n_rows").cast("bigint").alias("reading_count"))
        .orderBy(F.col("reading_count").desc(), F.col("region").asc_nulls_last())
    )


def with_country_name(df: DataFrame, names: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Add ``country_name``: the listed name of the code, else the code itself."""
    lookup = bounded_broadcast(names.select(F.col("code").alias(code_col), F.col("name").alias("__name")))
    return df.join(lookup, code_col, "left").withColumn(
        "country_name", F.coalesce(F.col("__name"), F.col(code_col))
    ).drop("__name")


def country_activity(obs: DataFrame) -> DataFrame:
    """Per country code (NULL included): readings, distinct stations, first and last valid date."""
    per_station = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return per_station.groupBy(country_code("station_id").alias("country_code")).agg(
        F.sum("n_rows").cast("bigint").alias("observation_count"),
        F.count("station_id").cast("bigint").alias("station_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def top_countries(obs: DataFrame, names: DataFrame, k: int = 15) -> DataFrame:
    """The k country codes with most readings, with distinct stations and name."""
    top = (
        country_activity(obs)
        .orderBy(F.col("observation_count").desc(), F.col("country_code").asc_nulls_last())
        .limit(k)
    )
    return (
        with_country_name(top, names)
        .select("country_code", "country_name", "observation_count", "station_count")
        .orderBy(F.col("observation_count").desc(), F.col("country_code").asc_nulls_last())
    )


def top_countries_by_stations(stations: DataFrame, names: DataFrame, k: int = 15) -> DataFrame:
    """The k country codes with most distinct listed stations, with name."""
    top = (
        stations.groupBy(country_code("station_id").alias("country_code"))
        .agg(F.count_distinct("station_id").cast("bigint").alias("station_count"))
        .orderBy(F.col("station_count").desc(), F.col("country_code").asc())
        .limit(k)
    )
    return (
        with_country_name(top, names)
        .select("country_code", "country_name", "station_count")
        .orderBy(F.col("station_count").desc(), F.col("country_code").asc())
    )


def _ranked_top_codes(activity: DataFrame, n: int) -> DataFrame:
    top = (
        activity.filter(F.col("country_code").isNotNull())
        .orderBy(F.col("observation_count").desc(), F.col("country_code").asc())
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.col("observation_count").desc(), F.col("country_code").asc()))
    return top.withColumn("rank", rank.cast("int"))


def country_profiles(obs: DataFrame, stations: DataFrame, names: DataFrame, n: int = 5) -> DataFrame:
    """Profiles of the n countries with most readings: name, listed stations, readings, date range."""
    top = _ranked_top_codes(country_activity(obs), n)
    listed = stations.groupBy(country_code("station_id").alias("country_code")).agg(
        F.count_distinct("station_id").cast("bigint").alias("listed_stations"))
    prof = with_country_name(top, names).join(listed, "country_code", "left")
    return prof.select(
        "rank", "country_code", "country_name",
        F.coalesce(F.col("listed_stations"), F.lit(0)).cast("bigint").alias("station_count"),
        "observation_count", "first_date", "last_date",
    ).orderBy("rank")


def top_elements_per_country(obs: DataFrame, n: int = 5, k: int = 5) -> DataFrame:
    """The k most reported elements in each of the n countries with most readings.

    The readings are scanned once. Both rankings are windows over one row per country and element.
    """
    per_station_element = obs.groupBy("station_id", "element").agg(F.count(F.lit(1)).alias("n_rows"))
    counts = per_station_element.groupBy(country_code("station_id").alias("country_code"), "element").agg(
        F.sum("n_rows").cast("bigint").alias("observation_count")).filter(F.col("country_code").isNotNull())
    country = Window.partitionBy("country_code")
    elements = country.orderBy(F.col("observation_count").desc(), F.col("element").asc())
    return (
        counts.withColumns({"readings": F.sum("observation_count").over(country), "element_rank": F.row_number().over(elements)})
        .filter(F.col("element_rank") <= k)
        .withColumn("country_rank", F.dense_rank().over(Window.orderBy(F.col("readings").desc(), F.col("country_code").asc())))
        .filter(F.col("country_rank") <= n)
        .select("country_code", "country_rank", "element", "element_rank", "observation_count")
        .orderBy("country_rank", "element_rank")
    )
