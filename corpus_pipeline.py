"""From raw documents to a training mix: quality rules, near-duplicates, benchmark leaks, personal data, source weights.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last adds how many words of each the
mix takes. A stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.decontamination import find_benchmark_items, question_and_answer
from tempest.llm.mixing import mix_sources
from tempest.llm.neardup import near_duplicates
from tempest.llm.personal_data import redact_personal_data
from tempest.llm.quality import quality_verdicts
from tempest.llm.queries import SOURCE_WEIGHTS
from tempest.llm.storage import stored
from tempest.sources.tables import load_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose doc_id isn't rejected."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that the base limits or the learned rules reject."""
    return _without(docs, quality_verdicts(docs, load_table(spark, tables_dir, "labels")).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_benchmark_items(docs, question_and_answer(load_table(spark, tables_dir, "benchmark"))))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix, with ``taken``: their words in it, repeats counted."""
    taken = mix_sources(docs, SOURCE_WEIGHTS).where("taken > 0").select("doc_id", "taken").distinct()
    return docs.join(taken, "doc_id").select(*docs.columns, "taken")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
