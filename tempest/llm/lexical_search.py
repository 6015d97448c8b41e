"""Ranked search in whole texts: bit-sliced signatures rule out most documents, the rest is scored exactly."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.wordhash import mix, text_batches, word_hashes

SHARD_CHARS = 8_000_000  # text of the items searched at a time: bounds what each task receives
LEVELS = 4  # a document's signature tells whether a term occurs 1, 2, 4 or 8 times
SLOTS = 32  # signature bits for each of a document's terms, at least
TEXT_BYTES = 1 << 22  # texts whose signatures stand side by side
SPREAD = 64  # parts in which an item's candidates of all tasks are ranked first

#: Every byte that can't be in a term becomes a space. Terms are runs of 0-9, A-Z, a-z and all from U+0080 on.
_TERM_BYTES = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def _term_batches(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, the hash of every term and the text it stands in."""
    for first, end, data, offsets in text_batches(texts, TEXT_BYTES):
        yield first, end, *word_hashes(_TERM_BYTES[data], offsets)


@dataclass
class Queries:
    """Items as terms: ``terms`` numbers the words of all items one after the other, repeats included."""

    ids: list
    vocabulary: np.ndarray  # sorted hashes
    terms: np.ndarray
    starts: np.ndarray  # where each item's terms begin

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are in the vocabulary, and their numbers there."""
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[number] == hashes)
        return at, number[at]


def read_queries(items: list[tuple[int | None, str | None]]) -> Queries | None:
    """The items that have a term; None if none has."""
    words, owners = [], []
    for first, _, own, texts in _term_batches(pa.array([text for _, text in items], pa.string())):
        words.append(own)
        owners.append(texts + first)
    if not words or not sum(map(len, words)):
        return None
    vocabulary, terms = np.unique(np.concatenate(words), return_inverse=True)
    used, starts = np.unique(np.concatenate(owners), return_index=True)
    return Queries([items[k][0] for k in used], vocabulary, terms, starts)


def _count(queries: Queries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that hold each term; and, with a null term, documents with any term and their terms with repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = np.zeros(len(queries.vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, _, words, texts in _term_batches(batch.column("text")):
                at, number = queries.places(words)
                found += np.bincount(np.unique(texts[at] * len(found) + number) % len(found), minlength=len(found))
                documents, length = documents + len(np.unique(texts)), length + len(words)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *used.tolist()], pa.int64()), pa.array([documents, *found[used].tolist()], pa.int64()),
             pa.array([length] + [0] * len(used), pa.int64())], ["term", "documents", "length"])
    return run


def _present(hashes: np.ndarray, levels: np.ndarray, texts: np.ndarray, n_texts: int, slots: int,
             vocabulary: np.ndarray) -> np.ndarray:
    """For each level, term of the vocabulary and text: whether the text's signature has both bits of the term.

    A signature slice holds one bit of all texts, so a term costs two slices. A
    text that has the term always shows it; others may by chance.
    """
    def bits(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (h & np.uint64(slots - 1)).astype(np.int64), (h >> np.uint64(32) & np.uint64(slots - 1)).astype(np.int64)

    signature = np.zeros((slots, n_texts), np.uint8)
    present = np.zeros((LEVELS, len(vocabulary), n_texts), np.uint8)
    for own in bits(mix(hashes + levels.astype(np.uint64))):
        signature[own, texts] = 1
    slices = np.packbits(signature, axis=1)
    for level in range(LEVELS):
        one, two = bits(mix(vocabulary + np.uint64(level)))
        present[level] = np.unpackbits(slices[one] & slices[two], axis=1, count=n_texts)
    return present


def _search(queries: Queries, weights: np.ndarray, documents: int, length: int, most: int
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    ends = np.append(queries.starts[1:], len(queries.terms))
    own_weights = weights[queries.terms]

    def worth(times: np.ndarray | int, size: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * times // (1000 * times + 8 * size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64)] * len(ends)  # score and doc_id
        for batch in batches:
            for first, end, words, texts in _term_batches(batch.column("text")):
                if not len(words):
                    continue
                ids = batch.column("doc_id").slice(first, end - first)
                named = ids.is_valid().to_numpy(zero_copy_only=False)
                ids = ids.fill_null(0).to_numpy()
                lengths = np.bincount(texts, minlength=end - first)
                sizes = 25 + 75 * lengths * documents // length
                # How often each text's terms of the items occur.
                at, number = queries.places(words)
                postings, times = np.unique(texts[at] * len(weights) + number, return_counts=True)
                # Every occurrence that raises its term's level is entered in the signature.
                order = np.lexsort((words, texts))
                words, texts = words[order], texts[order]
                new = np.append(True, (words[1:] != words[:-1]) | (texts[1:] != texts[:-1]))
                starts = np.flatnonzero(new)
                rank = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words)))) + 1
                raises = np.flatnonzero((rank & (rank - 1) == 0) & (rank < 2**LEVELS))
                level = np.log2(rank[raises]).astype(np.int64)
                classes = np.where(lengths > 0, np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64), -1)
                for power in np.unique(classes[(classes >= 0) & named]):
                    members = np.flatnonzero((classes == power) & named)
                    place = np.full(end - first, -1)
                    place[members] = np.arange(len(members))
                    inside = place[texts[raises]] >= 0
                    present = _present(words[raises][inside], level[inside], place[texts[raises][inside]], len(members),
                                       SLOTS << int(power), queries.vocabulary)
                    bound, reached = 0, 0
                    for k in range(LEVELS):
                        most_worth = worth(2**(k + 1) - 1, sizes[members]) if k + 1 < LEVELS else 1_000_000
                        sums = np.add.reduceat(present[k][queries.terms] * own_weights[:, None], queries.starts)
                        bound, reached = bound + sums * (most_worth - reached), most_worth
                    for i in range(len(ends)):
                        terms = queries.terms[queries.starts[i]:ends[i]]
                        least = best[i][-1, 0] if len(best[i]) == most else 1
                        likely = np.flatnonzero(bound[i] >= least)
                        likely = likely[np.argsort(-bound[i][likely], kind="stable")]
                        while len(likely):
                            # The likeliest come first: their scores soon rule out the others.
                            now, likely = members[likely[:4 * most]], likely[4 * most:]
                            keys = now[:, None] * len(weights) + terms
                            posting = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
                            often = np.where(postings[posting] == keys, times[posting], 0) if len(postings) else np.zeros_like(keys)
                            scores = (weights[terms] * worth(often, sizes[now][:, None])).sum(1)
                            ranked = np.concatenate([best[i], np.stack([scores, ids[now]], 1)[scores > 0]])
                            best[i] = ranked[np.lexsort((ranked[:, 1], -ranked[:, 0]))][:most]
                            if len(best[i]) == most:
                                likely = likely[bound[i][likely] >= best[i][-1, 0]]
        found = np.concatenate([np.column_stack([np.full(len(b), i), b]) for i, b in enumerate(best)])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T.copy()], ["item", "score", "doc_id"])
    return run


def search(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for every item: (item_id, rank, doc_id, score).

    ``documents`` has doc_id and text, ``items`` has item_id and text. Terms are runs of
    ASCII letters, digits and all characters from U+0080 on, with A-Z lower-cased. Scores are
    a BM25 in whole numbers: a term weighs the logarithm of how few documents hold it, and
    counts less the longer the document and the more often it was there already. Equal scores
    are ranked by doc_id; documents without any of an item's terms aren't returned.

    In each task, texts of similar length have Bloom signatures that stand side by side as
    slices, one bit of all texts each. The slices of an item's terms, weighted and summed,
    give every text an upper bound. Texts are scored in full from the highest bound on until
    no other can reach the best ones found. So nothing is missed, and a task returns only
    ``most`` rows for each item.

    A null text has no terms. A document without doc_id counts in the statistics but isn't
    returned. Repeated rows are ranked one by one, repeated items too. Without items, or for
    items without terms, there are no rows. Texts may be of any length. Items come to the
    driver in shards of bounded size, with two passes over the documents for each.
    """
    items = items.select(F.col("item_id").cast("long"), "text")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    shards = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS + 1
    result = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text").collect()
        queries = read_queries([tuple(r) for r in own])
        if queries is None:
            continue
        counts = documents.select("text").mapInArrow(_count(queries), "term long, documents long, length long").groupBy("term").agg(
            F.sum("documents"), F.sum("length")).collect()
        holding = np.zeros(len(queries.vocabulary), np.int64)
        total, length = 0, 0
        for term, n, m in counts:
            if term is None:
                total, length = n, m
            else:
                holding[term] = n
        if not total:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        found = documents.mapInArrow(_search(queries, weights, total, length, most), "item long, score long, doc_id long")
        for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = documents.sparkSession.createDataFrame(list(enumerate(queries.ids)), "item long, item_id long")
        found = found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        result = found if shard == 0 else result.union(found)
    return result
