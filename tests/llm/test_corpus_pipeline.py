"""The corpus pipeline over a small table folder."""

from __future__ import annotations

import corpus_pipeline
from tempest.llm.neardup import near_duplicates


def test_every_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == [*columns, "taken"]
    assert 0 < mixed.count() < before
    assert mixed.where("taken <= 0").count() == 0
    assert mixed.where(r"text rlike '[a-z0-9]@[a-z0-9]+[.][a-z]'").count() == 0
    assert near_duplicates(mixed).where("NOT kept").count() == 0
