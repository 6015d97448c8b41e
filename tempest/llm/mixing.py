"""Mixing sources to target weights by weighted random sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SMALL = 50_000  # sources that are sent to every task, about 5 MB; more are joined by shuffle
RANGES = 1024  # key ranges per factor of e; a task then orders one range, not a whole source


def text_quality(text: Column) -> Column:
    """Sampling weight of a text, 0.1 to 1: its share of letters, digits and blanks."""
    marks = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'-]"))
    return F.greatest(F.lit(0.1), 1 - 4 * F.coalesce(marks / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))


def key_range(key: Column) -> Column:
    """The range of a sampling key, by its logarithm.

    Keys are exponential with a rate per document. Whatever the rates, at most 1 / (e * RANGES)
    of them, 0.04 %, are to be expected in one range.
    """
    return F.floor(F.ln(key) * RANGES)


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: int) -> DataFrame:
    """The words to take from each source: (source, source_size, target).

    ``sizes`` has one row per source. Sources in code-point order, null last,
    take ``weights`` in turn and share ``share`` times all words. No target
    exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    table = stored(sizes.withColumn("weight", F.get(F.array(*[F.lit(w) for w in weights]), turn).cast("double"))
                   .withColumn("cap", most * F.col("source_size")), "source-weights")
    total = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    # Raise the common rate until the capped sources stay the same; each pass caps one more at least.
    rate, capped = 0.0, -1
    while True:
        full = F.col("cap") <= rate * F.col("weight")
        row = table.agg(F.count_if(full), F.sum(F.when(full, F.col("cap")).otherwise(0)),
                        F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        if row[0] == capped or not row[2]:
            break
        capped, rate = row[0], (total - row[1]) / row[2]
    return table.select("source", "source_size", F.least("cap", rate * F.col("weight")).cast("double").alias("target"))


def mix_sources(documents: DataFrame, weights: list[int], share: float = 1.5, most: int = 2,
                quality: Column | None = None, seed: int = 42) -> DataFrame:
    """How much of every document a training mix takes: (doc_id, size, source_size, target, taken).

    Reads doc_id, source and text. ``size`` counts words; a null or empty text
    has none and is never taken. A source first gives as many complete epochs as
    its target holds. For the rest, documents are ordered by Efraimidis-Spirakis
    keys, -ln(u) / quality with u a hash of doc_id, text and seed, and taken until their
    sizes reach the target. So ``taken`` is a whole multiple of ``size``, and
    reruns agree. Rows repeated in full share a key and are taken together.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    quality = text_quality(text) if quality is None else quality
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    rows = stored(documents.select(
        "doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / quality).alias("key")), "mix-keys")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = stored(targets.withColumn("epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
                     .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    # Ranges of keys are summed first, then only the range in which a source's rest ends is ordered row by row.
    rows = rows.withColumn("range", key_range(F.col("key")))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0))))
    same_source = F.col("r.source").eqNullSafe(F.col("t.source"))
    last = (ranges.alias("r").join(targets.alias("t"), same_source)
            .where("before < rest AND before + range_size >= rest")
            .select("r.source", "range", "before", "rest"))
    ordered = Window.partitionBy("r.source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    cut = (rows.alias("r").join(last.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source"))
                                & (F.col("r.range") == F.col("l.range")))
           .select("r.source", "key", "rest", (F.col("before") + F.sum("size").over(ordered)).alias("reached"))
           .groupBy("source").agg(F.min_by("key", F.struct(F.abs(F.col("reached") - F.col("rest")), "key")).alias("last_key")))
    plan = (targets.alias("t").join(cut.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select("t.source", "source_size", "target", "epochs", "last_key"))
    if targets.count() <= SMALL:  # then no task gets all rows of a large source
        plan = F.broadcast(plan)
    taken = F.col("size") * (F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0))
    return (rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))
