"""Running sums over sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.session import materialize


def with_running_sums(rows: DataFrame, group: str, order: Column, sums: dict[str, str]) -> DataFrame:
    """Add, for every entry ``name: column``, the sum of ``column`` up to each row of its group, and ``{name}_total``.

    ``order`` must tell the rows of a group apart. A window over a whole group would gather it in
    one task. Instead the rows are sorted into ranges of about equal size, whatever their values;
    each range is summed up on its own and gets the totals of the ranges before it, of which there
    are no more than partitions and groups. The sorted rows are stored, since a range must not change
    between the two steps.
    """
    ranged = materialize(rows.repartitionByRange(group, order).withColumn("__range", F.spark_partition_id()))
    totals = ranged.groupBy(group, "__range").agg(*[F.sum(c).alias(f"__{name}") for name, c in sums.items()])
    before = Window.partitionBy(group).orderBy("__range")
    whole = Window.partitionBy(group)
    offsets = totals.select(group, "__range", *[
        column for name in sums for column in ((F.sum(f"__{name}").over(before) - F.col(f"__{name}")).alias(f"__{name}_before"),
                                               F.sum(f"__{name}").over(whole).alias(f"{name}_total"))])
    inside = Window.partitionBy(group, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(offsets), [group, "__range"]).select(*rows.columns, *[
        column for name, c in sums.items() for column in ((F.sum(c).over(inside) + F.col(f"__{name}_before")).alias(name),
                                                          F.col(f"{name}_total"))])
