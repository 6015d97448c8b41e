"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.sampling import bounded_sample

LONGEST = 3  # characters of an n-gram
PROFILE = 400  # n-grams of a profile
CODE_BITS = 21  # of a code point
UNKNOWN = "und"


@functools.cache
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 for what is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(len(table)):
        if (letter := chr(code)).isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ranked_ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and their counts, most frequent first; blanks and marks between words count as one gap."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letters[codes]
    codes = np.concatenate([codes[:0], [0], codes, [0]]).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    grams, gram = [codes[codes != 0]], codes
    for _ in range(LONGEST - 1):
        gram = (gram[:-1] << np.uint64(CODE_BITS)) | codes[len(codes) - len(gram) + 1:]
        grams.append(gram)
    grams = np.sort(np.concatenate(grams))
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(grams)))
    order = np.argsort(-counts, kind="stable")
    return grams[first][order], counts[order]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = letter_table()
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            grams, counts = ranked_ngrams("\n".join(own), letters)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, most_texts: int = 5000) -> dict[str, list[int]]:
    """The PROFILE most frequent n-grams of each language, most frequent first.

    ``labelled`` has doc_id, text and lang; rows with a null text or lang are
    ignored. At most about ``most_texts`` texts of a language are counted.
    """
    sample = bounded_sample(labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"]), "lang", most_texts)
    counts = sample.select("text", "lang").mapInArrow(_count_ngrams, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank)
           .where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _predict(profiles: dict[str, list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = sorted(profiles)
    known = np.array(sorted({g for p in profiles.values() for g in p}), np.int64)
    ranks = np.full((len(known) + 1, len(names)), np.inf, np.float64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def distances(text: str, letters: np.ndarray) -> np.ndarray | None:
        grams, counts = ranked_ngrams(text, letters)
        if not len(grams) or grams.max() == 0:
            return None
        # N-grams with equal counts share the middle of their ranks, so that short texts don't depend on their order.
        _, first, same = np.unique(-counts, return_index=True, return_counts=True)
        places = np.repeat(first + (same - 1) / 2, same)[:PROFILE]
        grams = grams[:PROFILE].view(np.int64)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at = np.where(known[at] == grams, at, len(known))
        return np.minimum(np.abs(ranks[at] - places[:, None]), PROFILE).mean(0) / PROFILE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                found = distances(text.as_py() or "", letters) if names else None
                langs.append(UNKNOWN if found is None else names[int(found.argmin())])
                scores.append(0.0 if found is None else float(1 - found.min()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])
    return run


def identify_language(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The nearest language profile of every text: (doc_id, lang_pred, score).

    A text's PROFILE most frequent n-grams are compared with each profile by how
    far their ranks are out of place. ``score`` is 1 for equal profiles and 0 for
    nothing in common. A text that is null or has no letter, or any text without
    profiles, gets ``und`` and 0. Equal distances go to the first language by
    name. Repeated rows stay.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _predict(profiles), "doc_id long, lang_pred string, score double")


def fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
