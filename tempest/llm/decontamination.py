"""Benchmark decontamination: BM25 retrieval of test items for every passage, then overlap checks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.wordhash import shingle_hashes, text_batches, word_hashes

UNIT = 32  # words of an item that are indexed together
PASSAGE = 2 * UNIT  # words of a query; passages start every UNIT words, so one holds any whole unit
RETRIEVE = 0.7  # share of a unit's own score that a passage must reach
REST = 0.45  # most that a unit's words may weigh that aren't essential
SHINGLE = 2  # pairs of words: most of them survive when one word in ten is changed
QUESTION, ANSWER = 0.6, 0.5  # shares of their shingles that a document must hold where the item was retrieved
NEAR = 5  # most words between a part too short for a shingle and the rest of its item
SHARD_CHARS = 32_000_000  # text of the items indexed at a time: bounds what each task receives
K1, B = 1.2, 0.75
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass
class Index:
    """BM25 weights of units, divided by each unit's own score, so that one threshold fits all.

    Each unit's rarest words are essential: the others together weigh ``rest``,
    less than RETRIEVE. So only passages with enough essential words are scored.
    """

    words: np.ndarray  # sorted hashes of essential words
    at: np.ndarray  # where each one's units begin
    units: np.ndarray
    weights: np.ndarray
    rest: np.ndarray  # by unit
    unit_at: np.ndarray  # where each unit's words begin
    unit_words: np.ndarray
    unit_weights: np.ndarray
    items: np.ndarray  # the item of each unit
    item_ids: list
    item_at: np.ndarray  # where each item's words begin
    item_words: np.ndarray  # in their order
    questions: np.ndarray  # how many words of each item are its question

    def score(self, unit: int, passage: np.ndarray) -> float:
        own = slice(self.unit_at[unit], self.unit_at[unit + 1])
        return self.unit_weights[own][np.isin(self.unit_words[own], passage)].sum()

    def overlaps(self, item: int, document: dict[int, np.ndarray]) -> list[float | None]:
        """Shares of an item's question and answer that a passage holds, given its runs of 1 to SHINGLE words.

        A part too short for a shingle counts as one run, which must stand near
        the other part: a word or two alone are in many texts. One changed word can
        spoil all shingles of a short part, so those it shares with the other part
        may count instead.
        """
        words, cut = self.item_words[self.item_at[item]:self.item_at[item + 1]], self.questions[item]
        parts = words[:cut], words[cut:]
        runs = [_runs(part, SHINGLE) for part in parts]
        sizes = [min(len(part), SHINGLE) for part in parts]
        shares = [float(np.isin(np.unique(r), document[n]).mean()) if n else None for r, n in zip(runs, sizes)]
        if not all(sizes):
            return shares
        whole, size = _runs(words, SHINGLE), min(len(words), SHINGLE)
        for k, shared in enumerate((whole[:cut], whole[max(cut - SHINGLE + 1, 0):])):
            if sizes[k] < SHINGLE and shares[k]:
                own, other = (np.flatnonzero(np.isin(document[sizes[j]], runs[j])) for j in (k, 1 - k))
                low, high = own - sizes[1 - k] - NEAR, own + sizes[k] + NEAR
                shares[k] = float((np.searchsorted(other, high, "right") > np.searchsorted(other, low)).any())
            if len(parts[k]) < 2 * SHINGLE:
                shares[k] = max(shares[k], float(np.isin(np.unique(shared), document[size]).mean()))
        return shares


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words of a text, in order; a shorter text is one run."""
    return shingle_hashes(words, np.zeros(len(words), np.int64), length)[0]


def _hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [word_hashes(data, offsets) + (first,) for first, _, data, offsets in text_batches(pa.array(texts, pa.string()))]
    return np.concatenate([w for w, _, _ in parts]), np.concatenate([t + first for _, t, first in parts])


def build_index(items: list[tuple[int, str, str]]) -> Index | None:
    """Index (item_id, question, answer) rows; None if no item has a word."""
    if not items:
        return None
    words, owner = _hashes([f"{q or ''} {a or ''}" for _, q, a in items])
    if not len(words):
        return None
    place, size = np.arange(len(words)) - np.searchsorted(owner, owner), np.bincount(owner)[owner]
    part = place * -(-size // UNIT) // size  # equal parts of UNIT words at most
    _, unit = np.unique(owner * (part.max() + 1) + part, return_inverse=True)
    unit_items = np.zeros(unit.max() + 1, np.int64)
    unit_items[unit] = owner
    vocabulary, in_text = np.unique(words, return_inverse=True)
    pairs, counts = np.unique(in_text * len(unit_items) + unit, return_counts=True)
    word, unit_of = pairs // len(unit_items), pairs % len(unit_items)
    lengths = np.bincount(unit)
    df = np.bincount(word)
    idf = np.log(1 + (len(lengths) - df + 0.5) / (df + 0.5))
    weights = idf[word] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[unit_of] / lengths.mean()))
    weights /= np.bincount(unit_of, weights)[unit_of]
    # Words in few units come first, long ones before short ones: those are rare in other texts too.
    letters = np.zeros(len(vocabulary), np.int64)
    letters[in_text] = [len(w) for q, a in ((q or "", a or "") for _, q, a in items) for w in WORD.findall(f"{q} {a}")]
    order = np.lexsort((-letters[word], df[word], unit_of))
    word, unit_of, weights = word[order], unit_of[order], weights[order]
    unit_at = np.searchsorted(unit_of, np.arange(len(lengths) + 1))
    reached = np.cumsum(weights)
    essential = reached - weights - np.append(0, reached)[unit_at[unit_of]] < 1 - REST
    rest = 1 - np.bincount(unit_of[essential], weights[essential])
    own = np.flatnonzero(essential)
    own = own[np.argsort(word[own], kind="stable")]
    used, first = np.unique(word[own], return_index=True)
    questions = np.array([len(WORD.findall(q or "")) for _, q, _ in items])
    return Index(vocabulary[used], np.append(first, len(own)), unit_of[own], weights[own], rest, unit_at,
                 vocabulary[word], weights, unit_items, [i for i, _, _ in items],
                 np.searchsorted(owner, np.arange(len(items) + 1)), words, questions)


def _search(index: Index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    common = np.zeros(1 << 16, bool)  # quickly rules out most words
    common[index.words >> np.uint64(48)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_batches(batch.column("text")):
                words, texts = word_hashes(data, offsets)
                if not len(words):
                    continue
                at = np.flatnonzero(common[words >> np.uint64(48)])
                number = np.minimum(np.searchsorted(index.words, words[at]), len(index.words) - 1)
                known = index.words[number] == words[at]
                at, number = at[known], number[known]
                # What essential words add to each unit in each passage.
                counts = index.at[number + 1] - index.at[number]
                posting = np.repeat(index.at[number] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                begin = np.searchsorted(texts, np.arange(end - first))
                at = np.repeat(at, counts)
                stride = (at - begin[texts[at]]) // UNIT
                keys = (texts[at] * (len(words) // UNIT + 2) + stride) * len(index.rest) + index.units[posting]
                keys = np.concatenate([keys, keys[stride > 0] - len(index.rest)])  # passages overlap by half
                weights = np.concatenate([index.weights[posting], index.weights[posting][stride > 0]])
                keys, inverse = np.unique(keys, return_inverse=True)
                unit = keys % len(index.rest)
                likely = np.bincount(inverse, weights, len(keys)) >= RETRIEVE - index.rest[unit] - 1e-9
                found: dict[tuple[int, int], list[int]] = {}  # where each item was retrieved in each text
                for key, own in zip(keys[likely] // len(index.rest), unit[likely]):
                    text, place = divmod(int(key), len(words) // UNIT + 2)
                    low = begin[text] + place * UNIT
                    passage = words[low:min(low + PASSAGE, np.searchsorted(texts, text, "right"))]
                    if index.score(own, passage) >= RETRIEVE:
                        found.setdefault((text, int(index.items[own])), []).append(int(low))
                rows = []
                for (text, item), places in sorted(found.items()):
                    begin, stop = np.searchsorted(texts, [text, text + 1])
                    reach = PASSAGE + int(index.item_at[item + 1] - index.item_at[item])
                    for low in places:
                        around = words[max(begin, low - reach):min(stop, low + PASSAGE + reach)]
                        question, answer = index.overlaps(item, {n: _runs(around, n) for n in range(1, SHINGLE + 1)})
                        if (question is None or question >= QUESTION) and (answer is None or answer >= ANSWER):
                            rows.append((batch.column("doc_id")[first + int(text)].as_py(), index.item_ids[item], question, answer))
                            break
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                        ["doc_id", "item_id", "question_overlap", "answer_overlap"])
    return run


def find_benchmark_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, question_overlap, answer_overlap).

    ``items`` has item_id, question and answer. Every passage of every text
    queries a BM25 index of the items. As in WAND, upper bounds rule out nearly
    every passage: one that lacks a unit's rarest words can't reach RETRIEVE. The
    rest is scored in full. A retrieved item counts if the text around that passage holds at
    least QUESTION of the question's pairs of neighbouring words and ANSWER of the answer's;
    :meth:`Index.overlaps` says how parts of few words are held.
    An overlap is null where the item lacks that part. Items are indexed in shards
    of bounded text, with one pass over the documents for each. Null and empty
    texts match nothing; without items the result is empty.
    """
    items = items.select(F.col("item_id").cast("long"), "question", "answer")
    chars = items.agg(F.sum(F.length(F.concat_ws(" ", "question", "answer")))).first()[0] or 0
    shards = chars // SHARD_CHARS + 1
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    result = documents.sparkSession.createDataFrame([], schema)
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == shard).collect()
        index = build_index([tuple(r) for r in own])
        if index is not None:
            found = documents.mapInArrow(_search(index), schema)
            result = found if shard == 0 else result.union(found)
    return result


def question_and_answer(items: DataFrame) -> DataFrame:
    """Items whose text ends with the answer: its last sentence; a single sentence is all question."""
    last = F.regexp_extract("text", r"(?s)^(.*[.?!])\s+(\S.*?)\s*$", 2)
    question = F.when(last != "", F.regexp_extract("text", r"(?s)^(.*[.?!])\s+(\S.*?)\s*$", 1)).otherwise(F.col("text"))
    return items.select("item_id", question.alias("question"), F.nullif(last, F.lit("")).alias("answer"))
