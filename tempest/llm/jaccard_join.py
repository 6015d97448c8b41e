"""Exact Jaccard join of word shingles: the order of all shingles is cut into fragments that are compared one by one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.components import connected_components
from tempest.llm.idfilter import perhaps_among
from tempest.llm.packing import pack_texts, unpack_texts
from tempest.llm.storage import stored
from tempest.llm.wordhash import distinct, mix, shingle_hashes, text_batches, word_hashes

SPARE = 2  # fragments beyond those that the differences of a linked pair can spoil, so that some common one isn't empty
COUNTED = 8  # fragments in which overlaps are counted
BLOCK_SHINGLES = 4_000_000  # shingles of one group that a task compares
PART_GUESTS = 64  # texts from other blocks that meet a block at a time, at least
_U = np.uint64


def _size_limits(largest: int = 1 << 40) -> np.ndarray:
    """Where classes of set sizes begin: 1, 2, 4, 7, ..., each about half as large again as the one before."""
    limits = [1]
    while limits[-1] < largest:
        limits.append(limits[-1] * 3 // 2 + 1)
    return np.array(limits)


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, end row, sorted distinct shingles with the text each belongs to, and each text's number of them."""
    for first, end, data, offsets in text_batches(texts):
        shingles, owners = distinct(*shingle_hashes(*word_hashes(data, offsets), words))
        yield first, end, shingles, owners, np.bincount(owners, minlength=end - first)


def _prints(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The size of each text's set and two hashes of it. Those of an empty one only spread it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, shingles, _, sizes in _sets(batch.column("text"), words):
                ids = batch.column("doc_id").slice(first, end - first)
                prints = np.tile(ids.fill_null(0).to_numpy(), (2, 1))
                filled = np.flatnonzero(sizes)
                if len(filled):
                    starts = (np.cumsum(sizes) - sizes)[filled]
                    prints[:, filled] = [np.add.reduceat(mix(shingles, salt), starts).view(np.int64) for salt in (201, 202)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (sizes, *prints))], ["doc_id", "n_shingles", "print_a", "print_b"])
    return run


def _fragment_keys(shingles: np.ndarray, owners: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's fragments, and the texts. Two texts that are similar enough have a key in common.

    Two sets of sizes m and n that share ``percent`` of their union differ in at most
    (m + n) * (100 - percent) / (100 + percent) shingles. With more fragments than that,
    some are equal in both. How many there are depends on the larger set's size class, so a
    text is cut anew for each class that a partner can have.
    """
    limits = _size_limits()
    own = np.searchsorted(limits, sizes, "right") - 1
    last = np.searchsorted(limits, sizes * 100 // percent, "right") - 1
    keys, texts = [], []
    for step in range(int((last - own).max(initial=0)) + 1):
        size_class = own + step
        differ = 2 * (limits[size_class + 1] - 1) * (100 - percent) // (100 + percent)
        parts = np.where(differ > 0, differ + 1 + SPARE, 1)
        used = (size_class <= last)[owners]
        text, values = owners[used], shingles[used]
        if not len(text):
            continue
        fragment = (values >> _U(32)) * parts[text].astype(_U) >> _U(32)
        starts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (fragment[1:] != fragment[:-1])))
        text, fragment = text[starts], fragment[starts]
        place = mix(size_class[text].astype(_U) << _U(40) | fragment)
        keys.append(mix(np.add.reduceat(mix(values, 203), starts) + place))
        texts.append(text)
        # A text with many empty fragments may have only such ones in common with a partner.
        empty = parts - np.bincount(text, minlength=len(sizes))
        for k in np.flatnonzero((size_class <= last) & (sizes > 0) & (differ > 0) & (empty >= parts - differ)):
            free = np.setdiff1d(np.arange(parts[k]), fragment[text == k].astype(np.int64)).astype(_U)
            keys.append(mix(mix(_U(size_class[k]) << _U(40) | free)))
            texts.append(np.full(len(free), k))
    return (np.concatenate(keys), np.concatenate(texts)) if keys else (np.zeros(0, _U), np.zeros(0, np.int64))


def _post(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fragment keys with their documents. Of those that meet here already, only the first is posted.

    The others come as pairs with it, under keys of their own. So a key that very
    many documents share has few rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, *sets in _sets(batch.column("text"), words):
                keys, texts = _fragment_keys(*sets, percent)
                ids = batch.column("doc_id").slice(first, end - first).to_numpy()[texts]
                order = np.lexsort((ids, keys))
                keys, ids = keys[order], ids[order]
                new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
                head = ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(ids) else ids
                pairs = np.unique(np.stack([ids, head])[:, ids != head], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([keys[new], mix(pairs[0].astype(_U), 204)]).view(np.int64)),
                     pa.array(np.concatenate([ids[new], pairs[0]])),
                     pa.array([None] * int(new.sum()) + pairs[1].tolist(), pa.int64())], ["key", "a", "b"])
    return run


class _Group:
    """The shingle sets of a group of texts, cut into fragments."""

    def __init__(self, texts: pa.Array, words: int, percent: int) -> None:
        found = [(shingles, owners + first, sizes) for first, _, shingles, owners, sizes in _sets(texts, words)]
        shingles, owners, self.sizes = (np.concatenate(column) for column in zip(*found))
        values, number = np.unique(shingles, return_inverse=True)
        self.percent = percent
        self.own = np.zeros(len(values), bool)
        fragment = (shingles >> _U(32)) * _U(COUNTED) >> _U(32)
        self.fragments = []
        for f in range(COUNTED):
            inside = fragment == f
            self.fragments.append((number[inside], np.searchsorted(owners[inside], np.arange(len(self.sizes) + 1))))
        # Texts made of what many others have are likely to be linked with many.
        common = np.bincount(owners, np.bincount(number)[number], minlength=len(self.sizes))
        self.order = np.argsort(-common / np.maximum(self.sizes, 1), kind="stable")

    def linked(self, i: int) -> np.ndarray:
        """Which texts are linked with text i: partial overlaps, summed over the fragments."""
        allowed = (self.sizes + self.sizes[i]) * (100 - self.percent) // (100 + self.percent)
        differ = np.zeros(len(self.sizes), np.int64)
        for number, at in self.fragments:
            mine = number[at[i]:at[i + 1]]
            self.own[mine] = True
            overlap = np.diff(np.append(0, np.cumsum(self.own[number]))[at])
            self.own[mine] = False
            differ += np.diff(at) + len(mine) - 2 * overlap
            if (differ > allowed).sum() == len(differ) - 1:  # none is left but text i itself
                break
        return (differ <= allowed) & (self.sizes > 0)


def _link(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that connect the texts of a group just as all links would.

    Only a text outside the largest component can add something. So texts are compared with
    all others one after the other, likely centres first, until none but that component is
    left. Where guests from other parts of the group are among them, only they are compared.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        guest = table.column("guest").to_numpy()
        group = _Group(pa.array(unpack_texts(table), pa.large_binary()), words, percent)
        label = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        open_ = guest.copy() if guest.any() else np.ones(len(ids), bool)
        largest = -1 if guest.any() else np.bincount(label).argmax()
        links = []
        for i in group.order:
            if not open_[i] or label[i] == largest:
                continue
            near = group.linked(i)
            for other in np.unique(label[near]):
                if other != label[i]:
                    links.append((ids[i], ids[np.flatnonzero(near & (label == other))[0]]))
                    label[label == other] = label[i]
            if largest >= 0:
                largest = np.bincount(label).argmax()
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _meetings(texts: DataFrame, guests: DataFrame, block_shingles: int) -> DataFrame:
    """Each block of a group with the guests from its other blocks: the rows to compare by group, block and part.

    Many guests are dealt to parts, and the block's own texts are repeated for each. A part and
    a block have half of ``block_shingles`` each, so a task's share doesn't grow with the number of guests.
    """
    rows = ["group", "block", "part", "doc_id", "n_shingles", "n_bytes", "packed", "guest", "component"]
    parts = F.broadcast(guests.groupBy("group").agg(F.least(
        F.ceil(F.count(F.lit(1)) / PART_GUESTS), F.ceil(2 * F.sum("n_shingles") / block_shingles)).alias("parts")))
    visits = guests.join(parts, "group").withColumns({
        "part": F.pmod(F.xxhash64(F.lit(1), "doc_id"), "parts"), "guest": F.lit(True),
        "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))}).where("other != block").withColumn("block", F.col("other"))
    hosts = texts.join(parts, "group").withColumns({
        "part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "guest": F.lit(False)})
    return visits.select(rows).union(hosts.select(rows))


def jaccard_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups of documents that links connect: (doc_id, n_shingles, component_id).

    Two texts are linked when their sets of distinct ``shingle_words``-word shingles share
    at least ``percent`` of their union, exactly. ``n_shingles`` is the set's size and
    ``component_id`` the smallest doc_id that links lead to, its own included. A text with
    fewer words is one shingle; one that is null or has no word has none and is linked with
    nothing. Rows with a null doc_id stay, without a component. doc_id names one text: rows
    that repeat one share its component. An empty table gives no rows; other columns are ignored.

    Shingles are ordered by their hashes, and this order is cut into fragments. Documents
    that agree in a whole fragment come into one group, which misses no link. Inside a group
    overlaps are counted fragment by fragment and summed for each pair; of equal sets only one
    takes part. A group with more than ``block_shingles`` shingles is cut into blocks: each is
    connected first, then a centre of every block meets all others, and last the texts still
    outside the largest component do, a part of them at a time. So no task holds a whole large group.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    named = documents.where("doc_id IS NOT NULL")
    same = ["n_shingles", "print_a", "print_b"]
    prints = stored(documents.mapInArrow(_prints(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long"), "set-prints")
    first = F.first("a").over(Window.partitionBy("key").orderBy("a").rowsBetween(Window.unboundedPreceding, 0))
    posted = named.mapInArrow(_post(shingle_words, percent), "key long, a long, b long")
    groups = connected_components(posted.select("a", F.coalesce("b", first).alias("b")))

    sets = stored(prints.join(groups, prints["doc_id"] == groups["node"]).groupBy(F.col("component").alias("group"), *same).agg(
        F.min("doc_id").alias("doc_id")), "joined-sets")
    sizes = sets.groupBy("group").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("all")).withColumn(
        "blocks", F.when(F.col("all") <= block_shingles, 1).otherwise(F.least("members", F.ceil(2 * F.col("all") / block_shingles))).cast("long"))
    members = sets.join(sizes.where("members > 1"), "group").select(
        "group", "doc_id", "n_shingles", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    texts = pack_texts(perhaps_among(named, members.select(F.col("doc_id").alias("node"))))
    members = stored(texts.join(members, "doc_id"), "group-members")

    def connect(rows: DataFrame) -> DataFrame:
        return stored(rows.groupBy("group", "block", "part").applyInArrow(_link(shingle_words, percent), "a long, b long"), "set-links")

    links = connect(members.select("group", "block", F.lit(0).alias("part"), "doc_id", "n_bytes", "packed", F.lit(False).alias("guest"), F.col("doc_id").alias("component")))
    large = members.where("blocks > 1")
    if not large.isEmpty():
        for everyone in (False, True):
            found = connected_components(links)
            known = large.join(found, large["doc_id"] == found["node"], "left").withColumn("component", F.coalesce("component", "doc_id"))
            if everyone:
                count = known.groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
                most = count.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
                guests = known.join(F.broadcast(most), "group").where("component != largest").select(known.columns)
            else:
                ends = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("end")).count()
                centre = known.join(ends, known["doc_id"] == ends["end"], "left").groupBy("group", "block").agg(
                    F.max_by("doc_id", F.struct(F.coalesce("count", F.lit(0)), "doc_id")).alias("doc_id"))
                guests = known.join(centre, ["group", "block", "doc_id"], "left_semi").select(known.columns)
            links = links.union(connect(_meetings(known, guests, block_shingles)))

    found = connected_components(links)
    labels = sets.join(found, sets["doc_id"] == found["node"], "left").select(*same, F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return prints.join(labels, same, "left").select("doc_id", "n_shingles", component.alias("component_id"))
