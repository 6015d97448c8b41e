"""Typing, de-duplication and row-level filters of raw observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions import (
    AFRICA_BOX,
    TEMPERATURE_ELEMENTS,
    TEMPERATURE_RANGE,
    TENTHS_ELEMENTS,
    BoundingBox,
    converted_value,
    in_box,
    quality_passed,
    ymd_date,
)
from tempest.operators.joins import bounded_broadcast

# Columns of a typed reading, without the ingestion clock.
TYPED_COLUMNS = (
    "station_id", "date", "element", "value", "mflag", "qflag", "sflag", "obs_time",
    "year", "month", "value_converted", "quality_passed",
)

# Key of one reading.
READING_KEY = ("station_id", "date", "element")

STATION_COLUMNS = ("latitude", "longitude", "elevation", "state", "name", "gsn_flag", "hcn_flag", "wmo_id")


def clean_observations(raw: DataFrame, at: dt.datetime | None = None, keep: tuple[str, ...] = (),
                       tenths: tuple[str, ...] = TENTHS_ELEMENTS) -> DataFrame:
    """Type raw readings, keeping every row.

    ``date`` becomes a DATE (NULL unless eight digits forming a real date),
    ``year``/``month`` follow it, ``value_converted`` applies the tenths
    conversion, and ``quality_passed`` is true for a NULL or empty ``qflag``.
    ``ingestion_timestamp``/``ingestion_date`` hold the run's clock, or ``at``.
    Columns named in ``keep`` are carried through unchanged; ``tenths`` lists
    the elements whose raw values are tenths of a unit.
    """
    return with_derived_columns(dated_observations(raw, keep), at, keep, tenths)


def dated_observations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw readings with ``date`` parsed, ``year`` and ``month``: all that the derived columns follow from."""
    # Parse the date once; year and month are then read from the validated text.
    parsed = raw.select("*", ymd_date("date").alias("__date"))
    valid = F.col("__date").isNotNull()
    return parsed.select(
        "station_id",
        F.col("__date").alias("date"),
        "element",
        "value",
        "mflag",
        "qflag",
        "sflag",
        "obs_time",
        F.when(valid, F.substring("date", 1, 4).try_cast("int")).alias("year"),
        F.when(valid, F.substring("date", 5, 2).try_cast("int")).alias("month"),
        *keep,
    )


def with_derived_columns(dated: DataFrame, at: dt.datetime | None = None, keep: tuple[str, ...] = (),
                         tenths: tuple[str, ...] = TENTHS_ELEMENTS) -> DataFrame:
    """Add the converted value, the quality verdict and the ingestion clock to :func:`dated_observations`."""
    if at is None:
        ts, day = F.current_timestamp(), F.current_date()
    else:
        ts, day = F.lit(at).cast("timestamp"), F.lit(at).cast("timestamp").cast("date")
    return dated.select(
        *TYPED_COLUMNS[:10],
        converted_value("element", "value", tenths).alias("value_converted"),
        quality_passed("qflag").alias("quality_passed"),
        ts.alias("ingestion_timestamp"),
        day.alias("ingestion_date"),
        *keep,
    )


def typed(obs: DataFrame) -> DataFrame:
    """Project typed readings to their columns without the ingestion clock."""
    return obs.select(*TYPED_COLUMNS)


FLAGS = ("mflag", "qflag", "sflag", "obs_time")


def joined_in_order(columns: tuple[str, ...]) -> Column:
    """The text columns as one text that sorts as they do one after the other, NULLs last.

    Each ends with a zero character. Zeros and ones inside a text are written as pairs that keep the order.
    """
    def part(c: str) -> Column:
        text = F.replace(F.replace(F.col(c), F.lit("\1"), F.lit("\1\2")), F.lit("\0"), F.lit("\1\1"))
        return F.coalesce(F.concat(F.lit("a"), text), F.lit("b"))
    return F.concat(*[x for c in columns for x in (part(c), F.lit("\0"))])


def split_again(joined: Column, columns: tuple[str, ...]) -> list[Column]:
    """The columns that :func:`joined_in_order` joined."""
    def text(part: Column) -> Column:
        return F.replace(F.replace(F.substring(part, 2, 2**31 - 1), F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1"))
    parts = F.split(joined, "\0")
    return [F.when(parts[i].startswith("a"), text(parts[i])).alias(c) for i, c in enumerate(columns)]


def preference_key() -> list[Column]:
    """Ordering of readings that share a key: passed quality, lowest value, then flags, NULLs last.

    The first column holds the value, offset to be positive, below a bit for a NULL and one for failed quality.
    """
    failed = F.when(F.col("quality_passed"), F.lit(0)).otherwise(F.lit(2**33)).cast("long")
    value = F.coalesce(F.col("value").cast("long") + F.lit(2**31), F.lit(2**32))
    return [(failed + value).alias("rank"), joined_in_order(FLAGS).alias("flags")]


def deduplicate_observations(obs: DataFrame) -> DataFrame:
    """One reading per (station_id, date, element), NULLs comparing equal.

    The kept row is the smallest by :func:`preference_key`. This is a single
    ``min`` over a struct, which Spark combines map-side (a sort-based
    partial aggregate, since the struct holds text), so a key re-sent
    thousands of times is reduced before the shuffle. The struct has two
    narrow columns, since every reading is sorted and most are shuffled.
    """
    kept = obs.groupBy(*READING_KEY).agg(F.min(F.struct(*preference_key())).alias("best"))
    # The preference key holds every other column, so the kept row is rebuilt from it.
    below = F.pmod("best.rank", F.lit(2**33))
    rows = kept.select(*READING_KEY, F.when(below < 2**32, below - F.lit(2**31)).cast("int").alias("value"),
                       *split_again(F.col("best.flags"), FLAGS), (F.col("best.rank") < 2**33).alias("quality_passed"))
    return rows.select(
        *READING_KEY, "value", *FLAGS, F.year("date").alias("year"), F.month("date").alias("month"),
        converted_value("element", "value").alias("value_converted"), "quality_passed")


def duplicate_keys(obs: DataFrame) -> DataFrame:
    """Keys (station_id, date, element) held by two or more rows, with their counts."""
    return (
        obs.groupBy(*READING_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def filter_elements(obs: DataFrame, elements: tuple[str, ...] | str = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Keep readings of the given element codes (exact, case-sensitive)."""
    if isinstance(elements, str):
        elements = (elements,)
    return obs.filter(F.col("element").isin(*elements))


def temperature_outliers(obs: DataFrame, low: float = TEMPERATURE_RANGE[0],
                         high: float = TEMPERATURE_RANGE[1]) -> DataFrame:
    """Temperature readings strictly outside (low, high); NULL values are not outliers."""
    v = F.col("value_converted")
    return typed(obs).filter(F.col("element").isin(*TEMPERATURE_ELEMENTS) & ((v < low) | (v > high)))


def sample_observations(obs: DataFrame, fraction: float = 0.01, seed: int = 42,
                        row_id: list[str] | None = None) -> DataFrame:
    """Seeded Bernoulli sample: each row kept independently with probability ``fraction``.

    With ``row_id`` (columns that tell every stored row apart, such as a
    file path and row index), the draw is a hash of the seed and that id, so
    the same rows are kept whatever the partitioning or retries. Without it,
    Spark's per-partition sampler is used.
    """
    if not row_id:
        return typed(obs).sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = 1 << 40
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id]), F.lit(scale))
    return obs.filter(draw < F.lit(int(fraction * scale))).select(*TYPED_COLUMNS)


def filter_bbox(df: DataFrame, box: BoundingBox = AFRICA_BOX) -> DataFrame:
    """Rows whose latitude and longitude lie inside the box (inclusive); NULL coordinates drop out."""
    return df.filter(in_box("latitude", "longitude", box))


def stations_in_box(stations: DataFrame, box: BoundingBox = AFRICA_BOX) -> DataFrame:
    """Distinct station ids with at least one station row inside the box."""
    return filter_bbox(stations, box).select("station_id").distinct()


def restrict_to_stations(obs: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Keep readings whose station_id appears in ``station_ids`` (a semi join, each reading once)."""
    ids = bounded_broadcast(station_ids.select("station_id").distinct())
    return obs.join(ids, "station_id", "left_semi")


def box_observations(obs: DataFrame, stations: DataFrame, box: BoundingBox = AFRICA_BOX) -> DataFrame:
    """Typed readings of stations with a station row inside the box."""
    return restrict_to_stations(typed(obs), stations_in_box(stations, box))


def enrich_with_stations(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join every station row with the same station_id to each reading.

    Unknown stations keep one row with NULL station columns; a station listed
    twice doubles its readings.
    """
    dim = bounded_broadcast(stations.select("station_id", *STATION_COLUMNS))
    return obs.join(dim, "station_id", "left").select(*obs.columns, *STATION_COLUMNS)
