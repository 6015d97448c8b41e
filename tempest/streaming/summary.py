"""Monthly summary kept current while observation files stream in.

The stream keeps one mergeable partial per (element, year, month,
station_id) in Spark's state store. Each micro-batch

1. writes the partials it changed under ``state/batch_id={id}``, and
2. recomputes the summary rows of the months it touched from the latest
   partial of every station in those months (only those months'
   folders of the state table are read), writing them under
   ``summary/batch_id={id}``.

Both writes replace their folder if the batch is replayed after a failure,
so the output is exactly-once. The current summary is the latest row of
each (element, year, month) in the summary table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.operators.cleaning import clean_observations
from tempest.operators.profiling import station_month_partials, summarize_station_months
from tempest.sources.observations import OBSERVATION_SCHEMA
from tempest.streaming.sources import read_stream

PARTIAL_KEY = ("element", "year", "month", "station_id")
MONTH_KEY = ("element", "year", "month")
MEASURES = ("n_rows", "n_values", "value_sum", "min_value", "max_value", "n_passed")


def _latest(df: DataFrame, key: tuple[str, ...], cols: tuple[str, ...]) -> DataFrame:
    """The row of each key from its highest batch id."""
    best = F.max_by(F.struct(*cols), F.col("batch_id")).alias("latest")
    return df.groupBy(*key).agg(best).select(*key, "latest.*")


def monthly_summary_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           fmt: str = "parquet", max_files_per_trigger: int | None = None,
                           wait: bool = True) -> StreamingQuery:
    """Maintain station-month partials and the monthly summary table under ``out`` from observation files."""
    raw = read_stream(spark, source, OBSERVATION_SCHEMA, fmt, max_files_per_trigger)
    partials = station_month_partials(clean_observations(raw))
    state, summary = f"{out}/state", f"{out}/summary"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").partitionBy("year", "month").parquet(f"{state}/batch_id={batch_id}")
        touched = batch.select(*MONTH_KEY).distinct()
        # The calendar months this batch changed, as literals: other folders aren't read.
        months = [F.col("year").eqNullSafe(F.lit(r.year)) & F.col("month").eqNullSafe(F.lit(r.month))
                  for r in touched.select("year", "month").distinct().collect()]
        every = batch.sparkSession.read.parquet(state).where(reduce(or_, months, F.lit(False)))
        same_month = [every[c].eqNullSafe(touched[c]) for c in MONTH_KEY]
        in_months = every.join(touched, same_month[0] & same_month[1] & same_month[2], "left_semi")
        rows = summarize_station_months(_latest(in_months, PARTIAL_KEY, MEASURES))
        rows.write.mode("overwrite").parquet(f"{summary}/batch_id={batch_id}")
        batch.unpersist()

    query = (
        partials.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def current_monthly_summary(spark: SparkSession, out: str) -> DataFrame:
    """The current monthly summary: each month's row from the latest batch that touched it."""
    table = spark.read.parquet(f"{out}/summary")
    cols = ("observation_count", "unique_stations", "avg_value", "min_value", "max_value", "quality_passed_count")
    return _latest(table, MONTH_KEY, cols)
