"""Toxicity scores: boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.sampling import bounded_sample
from tempest.llm.storage import stored

WORD = re.compile(r"[^\W_]+(?:[@$!*0-9'.-]+[^\W_]+)*")
CAPITAL = re.compile(r"[A-Z\u00C0-\u00D6\u00D8-\u00DE]")
#: Word beginnings of these lengths count as terms too: insults are inflected and compounded.
STEMS = (4, 5)
#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": None, ".": None, "-": None, "'": None})
NEAR = 5  # words between an insult and the person it is aimed at
FEATURES = "array<double>"


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class Lexicon(dict):
    """What each word of a text stands for: None, or (weight, term, second person, disguised)."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, raw: str) -> tuple | None:
        word = raw.lower()
        disguised = not word.isalpha() and not word.isdigit()
        if disguised:
            word = word.translate(DISGUISES)
        weight, term = max(((self.weights[t], t) for t in terms(word) if t in self.weights), default=(0.0, ""))
        found = (weight, term, word in SECOND_PERSON, disguised)
        self[raw] = found if any(found) else None
        return self[raw]


def text_features(text: str, lexicon: Lexicon) -> list[float]:
    """Dense features of a text; an empty one has zeros throughout."""
    words = WORD.findall(text)
    total, most, hits, people, disguises, found = 0.0, 0.0, [], [], 0, set()
    for at, entry in enumerate(map(lexicon.__getitem__, words)):
        if entry is None:
            continue
        weight, term, person, disguised = entry
        disguises += disguised
        if person:
            people.append(at)
        if weight:
            total, most = total + weight, max(most, weight)
            hits.append(at)
            found.add(term)
    nearest = [min(people[max(0, k - 1):k + 1], key=lambda p: abs(p - h), default=None)
               for h, k in zip(hits, (bisect(people, h) for h in hits))]
    aimed = sum(p is not None and abs(h - p) <= NEAR for h, p in zip(hits, nearest))
    n, chars = max(len(words), 1), max(len(text), 1)
    return [total / n, most, float(len(found)), len(hits) / n, aimed / n, disguises / n,
            len(CAPITAL.findall(text)) / chars, (text.count("!") + text.count("?")) / chars, math.log1p(len(words))]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple[int, int], Counter] = {}
        for text, toxic, half in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half"))):
            seen = {t for word in set(WORD.findall(text.lower())) for t in terms(word)}
            counts.setdefault((toxic, half), Counter()).update(seen)
        for (toxic, half), own in counts.items():
            yield pa.RecordBatch.from_pydict({"term": list(own), "toxic": pa.array([toxic] * len(own), pa.int32()),
                                              "half": pa.array([half] * len(own), pa.int32()), "n": list(own.values())})


def learn_lexicons(sample: DataFrame, size: int = 3000, least: int = 3) -> list[dict[str, float]]:
    """Terms that mark toxic texts, with their log-odds: from half 0, from half 1 and from all of the sample."""
    texts = {(r["toxic"], r["half"]): r["count"] for r in sample.groupBy("toxic", "half").count().collect()}
    counts = sample.select("text", "toxic", "half").mapInArrow(_count_terms, "term string, toxic int, half int, n long")
    of = lambda toxic, half: F.coalesce(F.sum(F.when((F.col("toxic") == toxic) & F.col("half").isin(half), F.col("n"))), F.lit(0))
    lexicons = []
    halves = [[0], [1], [0, 1]]
    table = stored(counts.groupBy("term").agg(*[of(x, h).alias(f"n{x}{k}") for k, h in enumerate(halves) for x in (0, 1)])
                   .where(f"n12 >= {least}"), "toxic-terms")
    for k, half in enumerate(halves):
        toxic, clean = (sum(texts.get((x, h), 0) for h in half) for x in (1, 0))
        odds = F.log((F.col(f"n1{k}") + 0.5) / (toxic + 1)) - F.log((F.col(f"n0{k}") + 0.5) / (clean + 1))
        rows = (table.where(F.col(f"n1{k}") >= (least if len(half) == 2 else 2)).select("term", odds.alias("odds"), F.col(f"n1{k}").alias("n"))
                .where("odds > 2").orderBy(F.desc(F.col("odds") * F.sqrt("n")), "term").limit(size).collect())
        lexicons.append({r["term"]: r["odds"] for r in rows})
    return lexicons


def _features(lexicons: list[dict[str, float]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which = batch.column("lexicon").to_pylist()
            known = [Lexicon(weights) for weights in lexicons]
            rows = [text_features(text.as_py() or "", known[k]) for text, k in zip(batch.column("text"), which)]
            columns = [c for c in batch.schema.names if c not in ("text", "lexicon")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(rows, pa.list_(pa.float64()))],
                                             [*columns, "features"])
    return run


@dataclass
class ToxicityModel:
    """A lexicon, boosted trees over the features and the calibration of their margin."""

    lexicon: dict[str, float]
    trees: object
    calibration: object

    def margin(self, rows: DataFrame) -> DataFrame:
        return (self.trees.transform(rows.withColumn("vector", array_to_vector("features")))
                .withColumn("margin", vector_to_array("rawPrediction")[1]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_texts: int = 8000) -> ToxicityModel | None:
    """Learn from the texts of ``documents`` (doc_id, text) that ``labels`` marks (doc_id, toxic: 0 or 1).

    Rows with a null are ignored. At most about ``most_texts`` texts of each label are
    used. They are chosen by the labels alone, so only their ids meet the documents and
    no other text leaves its task. Features of one half are taken with the lexicon of the
    other, so that trees see a lexicon as it does on new texts. A quarter of the texts
    calibrates the trees' margin. None if either label is missing.
    """
    chosen = bounded_sample(labels.select("doc_id", F.col("toxic").cast("int")).dropna(), "toxic", most_texts)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
    sample = stored(sample.withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return None
    lexicons = learn_lexicons(sample)
    rows = stored(sample.select("text", (1 - F.col("half")).alias("lexicon"), F.col("toxic").cast("double").alias("label"),
                                (F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0).alias("calibrate"))
                  .mapInArrow(_features(lexicons), f"label double, calibrate boolean, features {FEATURES}").coalesce(4), "toxicity-features")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(
        rows.where("NOT calibrate").withColumn("vector", array_to_vector("features")))
    model = ToxicityModel(lexicons[2], trees, None)
    model.calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(
        model.margin(rows.where("calibrate")).select("margin", "label"))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Toxicity of every text: (doc_id, score from 0 to 1, predicted 0 or 1).

    A null text counts as empty and is scored like any other. Without a model
    every score is 0. Repeated rows stay.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    rows = documents.withColumn("lexicon", F.lit(0)).mapInArrow(
        _features([model.lexicon]), f"doc_id long, features {FEATURES}")
    score: Column = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return model.calibration.transform(model.margin(rows).select("doc_id", "margin")).select(
        "doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
