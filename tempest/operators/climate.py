"""Yearly climate extremes of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions import TEMPERATURE_RANGE

WET_DAY_MM = 1.0


def annual_climate_extremes(obs: DataFrame) -> DataFrame:
    """Hottest and coldest value, heaviest rain of one and of five days, wet-day rain and longest spells per station and year.

    Takes typed readings. Those that failed a quality check, implausible temperatures and negative rain
    are left out; then the lowest value counts where a station, date and element repeat. Five days count
    only if they follow each other within the year and all have rain readings. A date without one ends
    dry and wet spells. Without rain readings all rain columns are NULL; with them, only the five-day sum can be.

    Readings are first reduced to one row per station and date, inside each task. All windows and both
    aggregates that follow share one shuffle by station and year, with 366 rows at most in a group.
    """
    low, high = TEMPERATURE_RANGE
    value = F.col("value_converted")
    of = lambda element, plausible: F.min(F.when((F.col("element") == element) & plausible, value))
    days = (
        obs.where(F.col("quality_passed") & F.col("station_id").isNotNull() & F.col("date").isNotNull()
                  & F.col("element").isin("TMAX", "TMIN", "PRCP"))
        .groupBy("station_id", F.col("date").alias("date"))
        .agg(of("TMAX", value.between(low, high)).alias("tmax"), of("TMIN", value.between(low, high)).alias("tmin"),
             of("PRCP", value >= 0).alias("rain"))
        .where("tmax IS NOT NULL OR tmin IS NOT NULL OR rain IS NOT NULL")
        .withColumns({"year": F.year("date"), "wet": F.col("rain") >= WET_DAY_MM})
    )
    year = Window.partitionBy("station_id", "year").orderBy("date")
    five = year.rowsBetween(-4, 0)
    whole = (F.count("rain").over(five) == 5) & (F.lag("date", 4).over(year) == F.date_sub("date", 4))
    goes_on = (F.lag("date").over(year) == F.date_sub("date", 1)) & F.lag("wet").over(year).eqNullSafe(F.col("wet"))
    marked = days.withColumns({"rain_5": F.when(whole, F.sum("rain").over(five)),
                               "begins": F.when(goes_on, 0).otherwise(1)})
    runs = marked.withColumn("run", F.sum("begins").over(year)).groupBy("station_id", "year", "run", "wet").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin"),
        F.max("rain").alias("rain"), F.max("rain_5").alias("rain_5"), F.sum("rain").alias("total"))
    if_rain = lambda best, nothing: F.when(F.count("rain") > 0, F.coalesce(best, F.lit(nothing)))
    return runs.groupBy("station_id", "year").agg(
        F.max("tmax").alias("max_tmax"), F.min("tmin").alias("min_tmin"), F.max("rain").alias("max_1day_rain"),
        F.max("rain_5").alias("max_5day_rain"), if_rain(F.sum(F.when(F.col("wet"), F.col("total"))), 0.0).alias("wet_day_rain"),
        if_rain(F.max(F.when(~F.col("wet"), F.col("days"))), 0).alias("longest_dry_spell"),
        if_rain(F.max(F.when(F.col("wet"), F.col("days"))), 0).alias("longest_wet_spell"))


def station_warming_trends(obs: DataFrame, least_days: int = 20) -> DataFrame:
    """How fast each station's TMAX and TMIN rise or fall, and how sure that is.

    Takes typed readings, without those that failed a quality check and implausible temperatures; the lowest
    value counts where a station, date and element repeat. Monthly means of at least ``least_days`` dates are
    compared with those of the same calendar month in other years. ``trend_per_decade`` is the median change
    over all such pairs (the seasonal Theil-Sen slope), ``z_score`` the seasonal Kendall test of it.

    Readings shrink to months inside each task, with the lowest value of each day side by side, so a task
    remembers months instead of days. A group then holds one mean per year and calendar month.
    """
    key = ("station_id", "element")
    day = F.dayofmonth("date")
    months = (obs.where(F.col("quality_passed") & F.col("station_id").isNotNull() & F.col("date").isNotNull()
                        & F.col("element").isin("TMAX", "TMIN") & F.col("value_converted").between(*TEMPERATURE_RANGE))
              .groupBy(*key, F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(*[F.min(F.when(day == d, F.col("value_converted"))).alias(f"day_{d}") for d in range(1, 32)]))
    values = months.select(*key, "year", "month", F.array_compact(F.array(*[f"day_{d}" for d in range(1, 32)])).alias("values"))
    # Means are kept as whole millionths, so that equal ones are equal and halves round alike everywhere.
    mean = F.aggregate("values", F.lit(0.0), lambda total, value: total + value) / F.size("values")
    means = values.where(F.size("values") >= least_days).select(*key, "year", "month", F.round(mean * 1e6).cast("long").alias("mean"))
    years = means.groupBy(*key, "month").agg(F.collect_list(F.struct("year", "mean")).alias("years"))
    change = lambda a, b: 10.0 * (b["mean"] - a["mean"]) / (b["year"] - a["year"])
    changes = F.flatten(F.transform("years", lambda a: F.transform(
        F.filter("years", lambda b: b["year"] > a["year"]), lambda b: change(a, b))))
    n = F.size("years")
    # The month's count and variance stand on its first pair only, months with a single mean on a row without one.
    pairs = years.select(*key, n.alias("n"), (n * (n - 1) * (2 * n + 5) / 18).alias("variance"), F.posexplode_outer(changes).alias("at", "change"))
    once = lambda c: F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col(c)))
    rises = F.sum(F.signum("change"))
    return pairs.groupBy(*key).agg(
        once("n").alias("months"), (F.round(F.median("change")) / 1e6).alias("trend_per_decade"),
        rises.alias("rises"), once("variance").alias("variance")).where("trend_per_decade IS NOT NULL").select(
        *key, "months", "trend_per_decade", ((F.col("rises") - F.signum("rises")) / F.sqrt("variance")).alias("z_score"))
