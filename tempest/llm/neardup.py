"""Near-duplicate texts: an inverted join of MinHash coordinates, then exact set comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.components import connected_components
from tempest.llm.idfilter import perhaps_among
from tempest.llm.packing import pack_texts, unpack_texts
from tempest.llm.storage import stored
from tempest.llm.wordhash import distinct, mix, shingle_hashes, text_batches, word_hashes

POSTED = 24  # MinHash coordinates of a text that are posted
# Texts that share 80 % of their shingles agree in fewer of these than MATCHES
# about once in a million pairs.
MATCHES = 9
COUNTED = 128  # coordinates in which candidates are compared; four bits of each are kept
# Such texts agree in 104 of them on average, and in fewer than this even more rarely.
AGREE = 79
_FACTORS = np.random.default_rng(5).integers(1, 2**32, POSTED + COUNTED, dtype=np.uint32) | np.uint32(1)
SHORT_LIST = 8  # posting lists up to this length are compared all at once
BLOCK = 64  # texts compared at a time, at least
BLOCK_LIMIT = 4096  # and at most, whatever a group's size


def _sketches(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_batches(batch.column("text")):
                hashes, texts = distinct(*shingle_hashes(
                    *word_hashes(data, offsets), shingle_words))
                sizes = np.bincount(texts, minlength=end - first)
                filled = np.flatnonzero(sizes)
                starts = (np.cumsum(sizes) - sizes)[filled]
                print_a, print_b = np.zeros((2, end - first), np.int64)
                posted = np.zeros((end - first, POSTED), np.int32)
                counted = np.zeros((end - first, COUNTED), np.uint8)
                if len(filled):
                    print_a[filled] = np.add.reduceat(mix(hashes, 101), starts).view(np.int64)
                    print_b[filled] = np.add.reduceat(mix(hashes, 102), starts).view(np.int64)
                    short = (mix(hashes, 103) >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(_FACTORS):
                        least = np.minimum.reduceat(short * factor, starts)
                        if k < POSTED:
                            posted[filled, k] = least.view(np.int32)
                        else:
                            counted[filled, k - POSTED] = mix(least.astype(np.uint64)) >> np.uint64(60)
                counted = counted[:, ::2] << 4 | counted[:, 1::2]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(sizes), pa.array(print_a), pa.array(print_b),
                     pa.ListArray.from_arrays(np.arange(0, posted.size + 1, POSTED, dtype=np.int32), posted.ravel()),
                     pa.array([row.tobytes() for row in counted], pa.binary())],
                    ["doc_id", "n_shingles", "print_a", "print_b", "posted", "counted"])
    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``; small groups come together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if waiting and (last or waiting[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _group_starts(table: pa.Table, key: str) -> np.ndarray:
    """Where each group of a table begins, and the table's end."""
    keys = table.column(key).to_numpy()
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _forest(n: int, linked: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect ``n`` items just as all their links would.

    ``linked(i)`` marks the items linked with i. A link can only join two
    components if one of its ends lies outside the largest. So only items
    outside it are looked up, which are few in a group of close copies.
    """
    label, seen, links = np.arange(n), np.zeros(n, bool), []
    while True:
        rest = np.flatnonzero(~seen & (label != np.bincount(label).argmax()))
        if not len(rest):
            return links
        i = rest[0]
        seen[i] = True
        near = linked(i)
        for other in np.unique(label[near]):
            if other != label[i]:
                links.append((i, np.flatnonzero(near & (label == other))[0]))
                label[label == other] = label[i]


def _links(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _match_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the texts of a posting list that agree in AGREE coordinates."""
    for table in _groups(batches, "part"):
        starts = _group_starts(table, "part")
        ids = table.column("doc_id").to_numpy()
        counted = np.frombuffer(b"".join(table.column("counted").to_pylist()), np.uint8).reshape(-1, COUNTED // 2)
        values = np.hstack([counted >> 4, counted & 15])
        sizes = np.diff(starts)
        ends = np.repeat(starts[1:], sizes)
        short = np.repeat(sizes <= SHORT_LIST, sizes)
        for step in range(1, SHORT_LIST):
            rows = np.arange(max(0, len(ids) - step))
            rows = rows[short[rows] & (rows + step < ends[rows])]
            agree = (values[rows] == values[rows + step]).sum(1) >= AGREE
            if agree.any():
                yield _links(ids, rows[agree], rows[agree] + step)
        for k in np.flatnonzero(sizes > SHORT_LIST):
            own = values[starts[k]:starts[k + 1]]
            found = _forest(sizes[k], lambda i: (own == own[i]).sum(1) >= AGREE)
            if found:
                yield _links(ids, *(np.array(found).T + starts[k]))


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one text after the other, and where each text's begin, with their end."""
    shingles, sizes = [], []
    for first, end, data, offsets in text_batches(texts):
        hashes, owners = distinct(*shingle_hashes(*word_hashes(data, offsets), shingle_words))
        shingles.append(hashes)
        sizes.append(np.bincount(owners, minlength=end - first))
    return np.concatenate(shingles), np.append(0, np.cumsum(np.concatenate(sizes)))


def _match_sets(shingle_words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the texts of a group whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "part"):
            starts = _group_starts(table, "part")
            ids = table.column("doc_id").to_numpy()
            shingles, ends = _shingle_sets(pa.array(unpack_texts(table), pa.large_binary()), shingle_words)
            for low, high in zip(starts[:-1], starts[1:]):
                values, number = np.unique(shingles[ends[low]:ends[high]], return_inverse=True)
                at = ends[low:high + 1] - ends[low]
                sizes = np.diff(at)

                def linked(i: int) -> np.ndarray:
                    own = np.zeros(len(values), bool)
                    own[number[at[i]:at[i + 1]]] = True
                    both = np.add.reduceat(own[number], at[:-1], dtype=np.int64)
                    return 100 * both >= percent * (sizes + sizes[i] - both)

                found = _forest(high - low, linked)
                if found:
                    yield _links(ids, *(np.array(found).T + low))
    return run


def _in_blocks(rows: DataFrame, group: str, block: Column, *columns: str) -> DataFrame:
    """Rows dealt by group; of a group with several blocks, every two blocks meet in one part.

    ``members`` is the group's size. So no task holds a whole large group.
    """
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    rows = rows.withColumn("own", own).select(
        group, "own", *columns, F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    part = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    return rows.select(part.alias("part"), *columns).repartition("part").sortWithinPartitions("part")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document: (doc_id, n_shingles, component_id, kept).

    Two texts are linked when their sets of distinct ``shingle_words``-word
    shingles share at least ``percent`` (80 or more) of their union.
    ``component_id`` is the smallest doc_id that links lead to, its own included;
    ``kept`` marks that document. A text with fewer words is one shingle; a text
    that is null or has no word has none and is linked with nothing. Rows with a
    null doc_id stay, without a component, and are kept. doc_id names one text:
    rows that repeat one share its component. An empty table gives no rows.

    Texts with equal sets are one candidate. Each posts its MinHash coordinates;
    a pair with MATCHES common ones must share one of the rarest
    POSTED - MATCHES + 1, so the longest posting lists are skipped. Within a
    list, pairs that agree in AGREE further coordinates form loose groups, and full sets
    are then compared inside those groups.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(documents.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long, posted array<int>, counted binary"), "sketches")
    same_set = ["n_shingles", "print_a", "print_b"]
    sets = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(
        F.min("doc_id").alias("doc_id"), F.first("posted").alias("posted"), F.first("counted").alias("counted")), "shingle-sets")

    postings = sets.select("doc_id", F.posexplode("posted").alias("coordinate", "value")).select(
        "doc_id", F.xxhash64("coordinate", "value").alias("posting"))
    lists = postings.groupBy("posting").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = postings.join(lists, "posting").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("members", "posting"))).alias("shared"))  # POSTED at most
    # Postings of one text only come first in the order; they take places but need no join.
    places = F.greatest(F.lit(0), F.size("shared") - (MATCHES - 1))
    rarest = shared.select("doc_id", F.explode(F.slice("shared", F.lit(1), places)).alias("p")).select("doc_id", "p.*")
    block = F.least(F.lit(BLOCK_LIMIT), F.greatest(F.lit(1024), F.col("members") / 16))
    candidates = _in_blocks(rarest.join(sets.select("doc_id", "counted"), "doc_id"), "posting", block,
                            "doc_id", "counted").mapInArrow(_match_signatures, "a long, b long")
    groups = connected_components(candidates)

    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = pack_texts(perhaps_among(documents, groups)).join(groups.join(sizes, "component").withColumnRenamed("node", "doc_id"), "doc_id")
    block = F.least(F.lit(BLOCK_LIMIT), F.greatest(F.lit(BLOCK), F.col("members") / 32))
    links = _in_blocks(members, "component", block, "doc_id", "n_bytes", "packed").mapInArrow(
        _match_sets(shingle_words, percent), "a long, b long")
    found = connected_components(links)

    labels = sets.join(found, sets["doc_id"] == found["node"], "left").select(
        *same_set, F.coalesce("component", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (sketches.join(labels, same_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
