"""Profiling reports over the observation and station tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators import cleaning, climate, geography, profiling
from tempest.operators.joins import bounded_broadcast
from tempest.plans import inputs


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    """Typed station rows parsed from the fixed-width station lines."""
    return inputs.stations(spark, root)


def clean_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading, typed: date, year, month, converted value, quality flag, ingestion clock."""
    return inputs.typed_observations(spark, root)


def read_precip_grid(spark: SparkSession, root: str) -> DataFrame:
    """The rainfall grid with missing markers turned into NULL."""
    return inputs.precip_grid(spark, root)


def quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality report: totals, NULL keys, out-of-range temperatures, failed flags, surplus duplicates."""
    return profiling.quality_metrics(inputs.typed_observations(spark, root))


def deduplicate_observations(spark: SparkSession, root: str) -> DataFrame:
    """One typed reading per (station_id, date, element), preferring passed quality, then the lowest value."""
    return cleaning.deduplicate_observations(inputs.typed_observations(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys held by two or more rows, with their row counts."""
    return cleaning.duplicate_keys(inputs.typed_observations(spark, root))


def temperature_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings strictly outside (-90, 60) deg C, for review or quarantine."""
    return cleaning.temperature_outliers(inputs.typed_observations(spark, root))


def sample_observations(spark: SparkSession, root: str) -> DataFrame:
    """A 1% seeded sample; each stored row is drawn by a hash of its file and row position."""
    raw = inputs.raw_observations(spark, root, with_position=True)
    obs = cleaning.clean_observations(raw, keep=("__file", "__row"))
    return cleaning.sample_observations(obs, fraction=0.01, seed=42, row_id=["__file", "__row"])


def box_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings of stations with a station row inside the African box."""
    return cleaning.box_observations(inputs.typed_observations(spark, root), inputs.stations(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts and percentages per raw observation column, for columns with any NULL."""
    return profiling.null_profile(inputs.raw_observations(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per element and month: counts, distinct stations and value statistics of typed readings."""
    return profiling.monthly_summary(inputs.typed_observations(spark, root))


def monthly_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """The monthly summary with HyperLogLog distinct station counts."""
    return profiling.monthly_summary_approx(inputs.typed_observations(spark, root))


def volume_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row: readings, stations, countries and the covered date span."""
    return profiling.volume_overview(inputs.typed_observations(spark, root))


def element_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per element code as stored, most frequent first."""
    return profiling.element_distribution(inputs.raw_observations(spark, root))


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows per calendar month with a valid date, as a dated series."""
    return profiling.monthly_volume(inputs.typed_observations(spark, root))


def monthly_volume_stats(spark: SparkSession, root: str) -> DataFrame:
    """Months covered, mean and median rows per month, and the busiest month."""
    return profiling.monthly_volume_stats(profiling.monthly_volume(inputs.typed_observations(spark, root)))


def quality_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares of readings that passed and failed quality checks."""
    return profiling.quality_breakdown(inputs.typed_observations(spark, root))


def temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per temperature element: min, max, mean, sample deviation and count of converted values."""
    return profiling.temperature_stats(inputs.typed_observations(spark, root))


def precipitation_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row PRCP summary in millimetres."""
    return profiling.precipitation_stats(inputs.typed_observations(spark, root))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station: first and last date, distinct reporting days and coverage of the span."""
    return profiling.station_coverage(inputs.typed_observations(spark, root))


def element_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reporting span and coverage of every element at every station."""
    return profiling.element_coverage(inputs.typed_observations(spark, root))


def annual_climate_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Hottest, coldest, wettest and driest of every station and year."""
    return climate.annual_climate_extremes(inputs.typed_observations(spark, root))


def station_warming_trends(spark: SparkSession, root: str) -> DataFrame:
    """How fast each station warms or cools per decade, and whether that is more than chance."""
    return climate.station_warming_trends(inputs.typed_observations(spark, root))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, minimum and maximum station coverage, each station weighing the same."""
    return profiling.coverage_summary(profiling.station_coverage(inputs.typed_observations(spark, root)))


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """TMAX mean, min and max per calendar month across all years."""
    return profiling.monthly_climatology(inputs.typed_observations(spark, root))


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean TMAX per year and month as a dated series."""
    return profiling.temperature_trend(inputs.typed_observations(spark, root))


def value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of TMAX and TMIN values with counts and the element mean."""
    return profiling.value_histogram(inputs.typed_observations(spark, root))


def top_quality_issues(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most frequent (element, qflag) pairs among failed readings."""
    return profiling.top_quality_issues(inputs.typed_observations(spark, root))


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 states by enriched reading rows (readings left-joined to every matching station row)."""
    obs = inputs.typed_observations(spark, root)
    per_station = obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_rows"))
    st = inputs.stations(spark, root).select("station_id", "state")
    enriched_counts = per_station.join(bounded_broadcast(st), "station_id", "left")
    return profiling.top_states(enriched_counts, k=10)


def regional_volume_overview(spark: SparkSession, root: str) -> DataFrame:
    """Volume of readings from stations inside the African box; stations and countries counted from the station list."""
    regions = geography.station_regions(inputs.stations(spark, root)).filter(F.col("in_box"))
    obs = cleaning.restrict_to_stations(inputs.typed_observations(spark, root), regions.select("station_id"))
    return profiling.volume_overview(obs, regions)


def station_regions(spark: SparkSession, root: str) -> DataFrame:
    """Station rows with country code, African sub-region and box membership."""
    return geography.station_regions(inputs.stations(spark, root))


def stations_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Station rows per sub-region, largest first."""
    return geography.stations_per_region(geography.station_regions(inputs.stations(spark, root)))


def regional_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Readings and distinct reporting stations per sub-region."""
    return geography.regional_distribution(
        inputs.typed_observations(spark, root), geography.station_regions(inputs.stations(spark, root)))


def regional_temperature(spark: SparkSession, root: str) -> DataFrame:
    """TMAX mean, min and max per sub-region."""
    return geography.regional_temperature(
        inputs.typed_observations(spark, root), geography.station_regions(inputs.stations(spark, root)))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The 15 countries with most readings, with distinct stations and name."""
    return geography.top_countries(inputs.typed_observations(spark, root), inputs.country_names(spark, root), k=15)


def top_countries_by_stations(spark: SparkSession, root: str) -> DataFrame:
    """The 15 countries with most listed stations, with name."""
    return geography.top_countries_by_stations(inputs.stations(spark, root), inputs.country_names(spark, root), k=15)


def country_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the 5 countries with most readings: name, listed stations, readings, date range."""
    return geography.country_profiles(inputs.typed_observations(spark, root), inputs.stations(spark, root),
                                      inputs.country_names(spark, root), n=5)


def top_elements_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The 5 most reported elements in each of the 5 countries with most readings."""
    return geography.top_elements_per_country(inputs.typed_observations(spark, root), n=5, k=5)
