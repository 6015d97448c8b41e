"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(labelled: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of doc_id; fewer rows stay whole.

    ``label`` must have few values, as classes do.
    """
    counts = labelled.groupBy(label).count().collect()
    share = F.lit(1.0)
    for value, n in counts:
        if n > most:
            share = F.when(F.col(label) == value, F.lit(most / n)).otherwise(share)
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
