"""The operators applied to whole tables: each job takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.decontamination import find_benchmark_items, question_and_answer
from tempest.llm.html_text import extract_text
from tempest.llm.jaccard_join import jaccard_groups
from tempest.llm.language import fold, identify_language, learn_profiles
from tempest.llm.lexical_search import search
from tempest.llm.mixing import mix_sources
from tempest.llm.neardup import near_duplicates
from tempest.llm.personal_data import KINDS, find_personal_data, span_list
from tempest.llm.quality import quality_verdicts
from tempest.llm.repeats import remove_repeats
from tempest.llm.token_alignment import align_tokenizers
from tempest.llm.toxicity import fit_toxicity, score_toxicity
from tempest.llm.urls import filter_urls
from tempest.sources.tables import load_table

#: Host, path prefix and verdict of each url rule.
URL_RULES = """
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)
"""
SOURCE_WEIGHTS = [5, 2, 1]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    return filter_urls(load_table(spark, tables_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by two-word shingles."""
    return near_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, load_table(spark, tables_dir, "labels").where(fold(5) != 0))
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = load_table(spark, tables_dir, "documents")
    found = identify_language(documents, learn_profiles(documents.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in every document, with counts by kind."""
    found = find_personal_data(load_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(load_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once strings of 50 bytes from earlier documents are removed."""
    return remove_repeats(load_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_benchmark_items(load_table(spark, tables_dir, "documents"),
                                question_and_answer(load_table(spark, tables_dir, "benchmark")))


def text_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document."""
    found = quality_verdicts(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix of one and a half corpora takes from every document."""
    return mix_sources(load_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def shared_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(load_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokenizers(load_table(spark, tables_dir, "documents"))
