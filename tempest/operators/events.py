"""Extreme-event thresholds, day labels, spells and event counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions import class_name, region_of
from tempest.operators.features import SERIES
from tempest.operators.running import with_running_sums

# Dataset-wide percentile that defines each event: (threshold, feature column, percentile).
THRESHOLD_SPECS = (
    ("drought_threshold", "prcp_rolling_30d_sum", 0.10),
    ("flood_threshold", "prcp", 0.95),
    ("heatwave_threshold", "tmax", 0.95),
    ("cold_threshold", "tmin", 0.05),
)

# Event flags in label precedence order: (flag, threshold, feature, comparison, class id).
EVENT_RULES = (
    ("is_drought", "drought_threshold", "prcp_rolling_30d_sum", "<", 1),
    ("is_flood", "flood_threshold", "prcp", ">", 2),
    ("is_heatwave", "heatwave_threshold", "tmax", ">", 3),
    ("is_cold_spell", "cold_threshold", "tmin", "<", 4),
)


def _specs(drought_basis: str):
    if drought_basis not in ("sum", "daily"):
        raise ValueError("drought_basis is 'sum' (30-row rain sum) or 'daily' (daily rain)")
    if drought_basis == "sum":
        return THRESHOLD_SPECS
    return (("drought_threshold", "prcp", 0.10),) + THRESHOLD_SPECS[1:]


def event_thresholds(features: DataFrame, drought_basis: str = "sum") -> DataFrame:
    """One row of exact continuous percentiles (linear interpolation).

    The drought threshold is the 10th percentile of the 30-row rain sum by
    default; ``drought_basis='daily'`` takes it from daily rain instead.

    Values are counted inside each task, sorted into even ranges and summed up. A percentile is then
    read from the one or two values at its position, so no task holds all distinct values, of which
    rolling sums have many. A column without values gives NULL.
    """
    specs = _specs(drought_basis)
    columns = list(dict.fromkeys(col for _, col, _ in specs))
    values = features.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])))
    counts = values.where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    summed = with_running_sums(counts, "column", F.col("value"), {"upto": "n"})

    def percentile(column: str, p: float) -> Column:
        place = (F.col("upto_total") - 1) * F.lit(p)

        def at(position: Column) -> Column:
            return F.max(F.when((F.col("column") == column) & (F.col("upto") > position) & (F.col("upto") - F.col("n") <= position), F.col("value")))

        low, high = at(F.floor(place)), at(F.ceil(place))
        share = F.max(F.when(F.col("column") == column, place - F.floor(place)))
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return summed.agg(*[percentile(col, p).alias(name) for name, col, p in specs])


def event_thresholds_approx(features: DataFrame, accuracy: int = 10_000, drought_basis: str = "sum") -> DataFrame:
    """The same thresholds from Greenwald-Khanna sketches: rank error at most n / accuracy."""
    return features.agg(*[F.percentile_approx(F.col(col), p, accuracy).cast("double").alias(name)
                          for name, col, p in _specs(drought_basis)])


LABEL_COLUMNS = ("station_id", "date", "latitude", "longitude", "tmax", "tmin", "prcp",
                 "is_drought", "is_flood", "is_heatwave", "is_cold_spell", "extreme_event")


def measured_columns() -> list[str]:
    """The feature columns that tell whether a day is complete, and of which class."""
    return list(dict.fromkeys(["tmax", "tmin", "prcp", *(r[2] for r in EVENT_RULES)]))


def label_inputs(drought_basis: str = "sum") -> list[str]:
    """The feature columns that thresholds and labels need."""
    return list(dict.fromkeys([*LABEL_COLUMNS[:7], *(r[2] for r in EVENT_RULES), *(s[1] for s in _specs(drought_basis))]))


def label_station_days(features: DataFrame, thresholds: DataFrame, precedence: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Station-day event flags and label (see :func:`flag_events`), without the other features."""
    return flag_events(features, thresholds, precedence).select(*LABEL_COLUMNS)


def threshold_values(thresholds: DataFrame) -> dict[str, float | None]:
    """The one row of thresholds as numbers; without a row all are None."""
    names = [n for n, _, _ in THRESHOLD_SPECS]
    row = thresholds.select(*names).first()
    return row.asDict() if row is not None else dict.fromkeys(names)


def event_flags(values: dict[str, float | None], day: str = "") -> dict[str, Column]:
    """Each flag of a station-day against the thresholds; ``day`` comes before the column names, like ``next_day.``."""
    flags = {}
    for flag, threshold, col, op, _ in EVENT_RULES:
        limit = F.lit(values[threshold]).cast("double")
        flags[flag] = (F.col(day + col) < limit if op == "<" else F.col(day + col) > limit).cast("int")
    return flags


def event_class(flags: dict[str, Column], precedence: tuple[int, ...] = (1, 2, 3, 4)) -> Column:
    """The class of the first flag set in ``precedence``, 0 if none is."""
    by_class = {cid: flag for flag, _, _, _, cid in EVENT_RULES}
    label = F.lit(0)
    for cid in reversed(precedence):
        label = F.when(flags[by_class[cid]] == 1, F.lit(cid)).otherwise(label)
    return label.cast("int")


def flag_events(features: DataFrame, thresholds: DataFrame, precedence: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Flag each station-day against the thresholds and collapse the flags into ``extreme_event``.

    The threshold table has one row of four numbers; it is computed once
    (a distributed aggregate) and its values enter the flag expressions as
    literals, so no join is needed and the percentiles are not recomputed
    per use. Comparisons are strict; a NULL input gives a NULL flag, and
    NULL flags count as unset. ``precedence`` orders the class ids when
    several flags are set (drought first by default).
    """
    flags = event_flags(threshold_values(thresholds))
    flagged = features.select("*", *[c.alias(name) for name, c in flags.items()])
    return flagged.withColumn("extreme_event", event_class({name: F.col(name) for name in flags}, precedence))


def class_distribution(labels: DataFrame) -> DataFrame:
    """Station-days per event label, in label order."""
    return (
        labels.groupBy("extreme_event").agg(F.count(F.lit(1)).alias("day_count"))
        .select("extreme_event", class_name("extreme_event").alias("event_name"), "day_count")
        .orderBy("extreme_event")
    )


def heat_cold_spells(labels: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot or cold calendar days per series.

    Gaps and islands: within a series and spell type, ``date - row_number``
    is constant exactly along a run of consecutive dates, so one window and
    one aggregate find every run; a missing date or an unset flag ends it.
    """
    typed = labels.select(
        *SERIES, "date",
        F.explode(F.array(
            F.when(F.col("is_heatwave") == 1, F.lit("heatwave")),
            F.when(F.col("is_cold_spell") == 1, F.lit("cold_spell")),
        )).alias("spell_type"),
    ).filter(F.col("spell_type").isNotNull())
    w = Window.partitionBy(*SERIES, "spell_type").orderBy("date")
    runs = typed.withColumn("run", F.date_sub("date", F.row_number().over(w)))
    return (
        runs.groupBy(*SERIES, "spell_type", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
        .withColumn("length_days", F.datediff("end_date", "start_date") + 1)
        .filter(F.col("length_days") >= min_days)
        .select(*SERIES, "spell_type", "start_date", "end_date", "length_days")
    )


def regional_event_counts(labels: DataFrame) -> DataFrame:
    """Label rows per (region, year, month, extreme_event)."""
    return (
        labels.groupBy(region_of("latitude", "longitude").alias("region"),
                       F.year("date").alias("year"), F.month("date").alias("month"), "extreme_event")
        .agg(F.count(F.lit(1)).alias("day_count"))
    )
