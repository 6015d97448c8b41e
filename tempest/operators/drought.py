"""Standardized precipitation index of the rainfall grid."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL = ("latitude", "longitude")
NORMAL = NormalDist()
LARGE_SHAPE = 1000.0  # gamma distributions of larger shapes are close to normal after a cube root


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution of scale 1 below ``x``, to about 0.0001 standard deviations or better."""
    shares = np.empty(len(x))
    large = shape > LARGE_SHAPE
    a, t = shape[large], x[large]
    shares[large] = [NORMAL.cdf(z) for z in 3 * np.sqrt(a) * (np.cbrt(t / a) - 1 + 1 / (9 * a))]
    a, t = shape[~large], x[~large]
    term = 1 / a
    total, n = term.copy(), 0
    while np.any(term > 1e-12 * total):  # the terms shrink once a + n exceeds x
        n += 1
        term = term * t / (a + n)
        total += term
    with np.errstate(divide="ignore"):
        log_density = a * np.log(t) - t - np.array([math.lgamma(s) for s in a])
    shares[~large] = total * np.exp(log_density)
    return shares


@F.pandas_udf(T.DoubleType())
def _normal_score(shape: pd.Series, ratio: pd.Series, dry: pd.Series, limit: pd.Series) -> pd.Series:
    """Normal quantile of rain that is ``ratio`` times its mean, in months of which the share ``dry`` has none."""
    a = shape.to_numpy(float)
    share = dry + (1 - dry) * gamma_share(a, a * ratio.to_numpy(float))
    ends = limit.map(NORMAL.cdf)
    return share.clip(1 - ends, ends).map(NORMAL.inv_cdf)


def grid_drought_index(grid: DataFrame, least_days: int = 25, limit: float = 3.0) -> DataFrame:
    """Monthly rain of every grid cell and how unusual it is for the cell and calendar month.

    ``grid`` is the rainfall grid with missing values as NULL; of several values for a cell and date the lowest
    counts. ``rain_mm`` scales the mean of the days on record to the whole month; months with fewer than
    ``least_days`` have no row. ``drought_index`` is the standardized precipitation index: a gamma distribution is
    fitted to the cell's rainy months of the same name, and the month's place in it is given as a normal quantile,
    from ``-limit`` (driest) to ``limit``. It is NULL where rain hardly varies between the ``years``.

    Days are reduced to months before the windows, which then hold one row per year.
    """
    days = grid.where("precipitation_mm IS NOT NULL").groupBy(*CELL, "date").agg(F.min("precipitation_mm").alias("mm"))
    month_days = F.day(F.last_day(F.make_date("year", "month", F.lit(1))))
    months = (days.groupBy(*CELL, F.year("date").alias("year"), F.month("date").alias("month"))
              .agg(F.avg("mm").alias("mm"), F.count(F.lit(1)).alias("days")).where(F.col("days") >= least_days)
              .select(*CELL, "year", "month", F.round(F.col("mm") * month_days, 6).alias("rain_mm")))
    alike = Window.partitionBy(*CELL, "month")
    rainy = F.when(F.col("rain_mm") > 0, F.col("rain_mm"))
    fitted = months.select(
        "*", F.count(F.lit(1)).over(alike).alias("years"), F.avg(F.when(rainy.isNull(), 1.0).otherwise(0.0)).over(alike).alias("dry"),
        F.avg(rainy).over(alike).alias("mean"), F.avg(F.ln(rainy)).over(alike).alias("mean_log"),
        (F.max(rainy).over(alike) > 1.001 * F.min(rainy).over(alike)).alias("varies"))
    spread = F.when(F.col("varies"), F.ln("mean") - F.col("mean_log"))
    shape = (1 + F.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    score = _normal_score(F.coalesce(shape, F.lit(1.0)), F.coalesce(F.col("rain_mm") / F.col("mean"), F.lit(1.0)), "dry", F.lit(limit))
    return fitted.select(*CELL, "year", "month", "rain_mm", "years", F.when(F.col("varies"), score).alias("drought_index"))
