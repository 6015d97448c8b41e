"""Profiling jobs that write a set of reports: global and regional.

The global job profiles the ingested observation table: volume, elements,
months, nulls, quality, temperature and rain statistics, coverage, top
states and quality issues. The regional job restricts readings to stations
inside the African box, assigns sub-regions and countries and profiles
readings per region and country. Each report is written as Parquet under
``out/{report}``; the job returns one row per report with its row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators import cleaning, geography, profiling
from tempest.plans import inputs
from tempest.plans.ingest import run_ingestion
from tempest.session import materialize, work_dir
from tempest.sources import write_table

# Plausible temperature range used for the African region, in deg C.
REGIONAL_TEMPERATURE_RANGE = (-20.0, 55.0)


def _write_reports(spark: SparkSession, reports: dict[str, Callable[[], DataFrame]], out: str) -> DataFrame:
    rows = []
    for name, build in reports.items():
        path = f"{out}/{name}"
        write_table(build(), path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, row_count bigint, path string")


def profile_observation_table(spark: SparkSession, observations: str, out: str) -> DataFrame:
    """Global profile of an ingested (enriched) observation table."""
    obs = spark.read.parquet(observations)
    raw_cols = obs.select("station_id", "date", "element", "value", "mflag", "qflag", "sflag", "obs_time")
    reports = {
        "volume_overview": lambda: profiling.volume_overview(obs),
        "element_distribution": lambda: profiling.element_distribution(obs),
        "monthly_volume": lambda: profiling.monthly_volume(obs),
        "monthly_volume_stats": lambda: profiling.monthly_volume_stats(profiling.monthly_volume(obs)),
        "null_profile": lambda: profiling.null_profile(raw_cols),
        "quality_breakdown": lambda: profiling.quality_breakdown(obs),
        "temperature_stats": lambda: profiling.temperature_stats(obs),
        "temperature_outliers": lambda: cleaning.temperature_outliers(obs).groupBy("element").count(),
        "precipitation_stats": lambda: profiling.precipitation_stats(obs),
        "station_coverage": lambda: profiling.station_coverage(obs),
        "coverage_summary": lambda: profiling.coverage_summary(profiling.station_coverage(obs)),
        "top_states": lambda: profiling.top_states(
            obs.groupBy("station_id", "state").agg(F.count(F.lit(1)).alias("n_rows")), k=20),
        "top_quality_issues": lambda: profiling.top_quality_issues(obs),
        "monthly_climatology": lambda: profiling.monthly_climatology(obs),
        "value_histogram": lambda: profiling.value_histogram(obs, ("TMAX", "TMIN", "PRCP")),
    }
    return _write_reports(spark, reports, out)


def profile_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the folder's observations, then profile the written table."""
    out = out or work_dir(spark, "profile")
    run_ingestion(spark, inputs.raw_observations(spark, root), inputs.stations(spark, root), f"{out}/ingested")
    return profile_observation_table(spark, f"{out}/ingested/observations", f"{out}/reports")


def profile_region(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Regional profile: readings of stations in the box, by sub-region and country.

    These readings are typed and stored once, and all reports read them from there.
    """
    out = out or work_dir(spark, "profile-region")
    stations = inputs.stations(spark, root)
    names = inputs.country_names(spark, root)
    regions = geography.station_regions(stations).filter(F.col("in_box"))
    obs = materialize(cleaning.restrict_to_stations(cleaning.typed(inputs.typed_observations(spark, root)), regions.select("station_id")))
    boxed = stations.join(regions.select("station_id").distinct(), "station_id", "left_semi")
    low, high = REGIONAL_TEMPERATURE_RANGE
    reports = {
        "stations_per_region": lambda: geography.stations_per_region(regions),
        "regional_distribution": lambda: geography.regional_distribution(obs, regions),
        "regional_temperature": lambda: geography.regional_temperature(obs, regions),
        "top_countries": lambda: geography.top_countries(obs, names, k=15),
        "top_countries_by_stations": lambda: geography.top_countries_by_stations(boxed, names, k=15),
        "country_profiles": lambda: geography.country_profiles(obs, boxed, names, n=5),
        "top_elements_per_country": lambda: geography.top_elements_per_country(obs, n=5, k=5),
        "volume_overview": lambda: profiling.volume_overview(obs),
        "monthly_volume": lambda: profiling.monthly_volume(obs),
        "quality_breakdown": lambda: profiling.quality_breakdown(obs),
        "temperature_stats": lambda: profiling.temperature_stats(obs),
        "temperature_outliers": lambda: cleaning.temperature_outliers(obs, low, high).groupBy("element").count(),
        "precipitation_stats": lambda: profiling.precipitation_stats(obs),
        "temperature_trend": lambda: profiling.temperature_trend(obs),
        "value_histogram": lambda: profiling.value_histogram(obs, ("TMAX", "TMIN", "PRCP")),
    }
    return _write_reports(spark, reports, out)
