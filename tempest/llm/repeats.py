"""Removal of passages that repeat across documents, by exchanging sorted suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.packing import pack_texts, unpack_texts
from tempest.llm.wordhash import mix, text_batches

GRAM = 12  # bytes at which suffixes are chosen and compared first
RUN = 1 << 21  # bytes of text whose suffixes are sorted together
SLICE = 50_000  # suffixes compared at a time
SAMPLE = 1024  # one text in so many tells which grams are common
COMMON = 1 << 20  # most grams that are treated as common
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=_U)
LEVEL = 6  # of zstd


class _Windows:
    """Hashes of any stretch of a byte string."""

    def __init__(self, data: np.ndarray) -> None:
        steps = np.full(len(data) + 1, _BASE, _U)
        steps[0] = 1
        self.sums = np.append(_U(0), np.cumsum(_BYTES[data] * np.cumprod(steps, dtype=_U)[:-1], dtype=_U))
        steps[1:] = pow(_BASE, -1, 2**64)
        self.inverse = np.cumprod(steps, dtype=_U)

    def __call__(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.inverse[begins])


class _Common:
    """Tells which GRAM hashes are common; made from a sorted array of them."""

    def __init__(self, grams: np.ndarray) -> None:
        self.grams = grams
        self.rough = np.zeros(1 << 16, bool)  # quickly rules out most hashes
        self.rough[grams >> _U(48)] = True

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        if len(self.grams):
            at = np.flatnonzero(self.rough[hashes >> _U(48)])
            found[at] = self.grams[np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)] == hashes[at]
        return found


def _anchors(windows: _Windows, offsets: np.ndarray, length: int, common: _Common) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of starts that share an anchor: first start, last start, anchor.

    The anchor of a start is the place of the least GRAM hash among the
    ``length`` bytes from there; common grams come after all others. Equal
    strings have it at the same place, so comparing suffixes at anchors finds
    every repeat.
    """
    n = offsets[-1]
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    places = np.arange(n - GRAM + 1)
    keys = windows(places, places + GRAM)
    keys = (keys >> _U(1) | common(keys).astype(_U) << _U(63)) & ~_U(0xFFFFFFFF) | places.astype(_U)
    width, reach = length - GRAM + 1, 1
    while reach < width:  # least key of a window that doubles until it fits
        step = min(reach, width - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    anchors = (keys & _U(0xFFFFFFFF)).astype(np.int64)
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(anchors)]  # where each start's text ends
    valid = np.arange(len(anchors)) + length <= room
    new = np.append(True, (anchors[1:] != anchors[:-1]) | ~valid[:-1]) & valid
    first = np.flatnonzero(new)
    stops = np.append(np.flatnonzero(~valid), len(anchors))
    last = np.minimum(np.append(first[1:], len(anchors)), stops[np.searchsorted(stops, first)]) - 1
    return first, last, anchors[first]


def _planes(values: np.ndarray) -> np.ndarray:
    """Bytes of numbers, all first bytes first: they compress better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).ravel()


def _from_planes(data: np.ndarray, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(data.reshape(width, -1).T).ravel().view(dtype)


def _ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions begin, begin + 1, ... of every stretch, one after the other."""
    return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _encode(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchor: np.ndarray, docs: np.ndarray,
            starts: np.ndarray, length: int) -> tuple[bytes, int]:
    """A sorted run of suffixes, front-coded: each has only what it doesn't share with the one before."""
    right, left = last + length - anchor, anchor - first
    rows = data[np.minimum(anchor[:, None] + np.arange(length), len(data) - 1)]
    rows[np.arange(length) >= right[:, None]] = 0
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{length}").ravel(), kind="stable")
    rows, right, left, first = rows[order], right[order], left[order], first[order]
    shared = np.zeros(len(rows), np.int64)
    differs = rows[1:] != rows[:-1]
    shared[1:] = np.where(differs.any(1), differs.argmax(1), length)
    shared[1:] = np.minimum(shared[1:], np.minimum(right[1:], right[:-1]))
    tails = rows.ravel()[_ragged(np.arange(len(rows)) * length + shared, right - shared)]
    heads = data[_ragged(first, left)]
    body = np.concatenate([shared.astype(np.uint8), right.astype(np.uint8), left.astype(np.uint8),
                           _planes(docs[order]), _planes(starts[order].astype(np.int64)), tails, heads])
    return pa.Codec("zstd", LEVEL).compress(body, asbytes=True), len(body)


def _decode(blob: bytes, size: int, n: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Contexts of a run: bytes before and from each anchor on, their lengths, and the documents and starts."""
    body = np.frombuffer(pa.Codec("zstd").decompress(blob, size, asbytes=True), np.uint8)
    shared, right, left = (body[k * n:(k + 1) * n].astype(np.int64) for k in range(3))
    docs, starts = _from_planes(body[3 * n:11 * n], np.int64), _from_planes(body[11 * n:19 * n], np.int64)
    own = right - shared
    tails = body[19 * n:19 * n + own.sum()]
    heads = body[19 * n + own.sum():]
    rows = np.zeros((n, length), np.uint8)
    rows.ravel()[_ragged(np.arange(n) * length + shared, own)] = tails
    for column in range(int(shared.max(initial=0))):
        source = np.maximum.accumulate(np.where(shared <= column, np.arange(n), 0))
        rows[:, column] = rows[source, column]
    total = left + right
    ends = np.cumsum(total)
    text = np.empty(ends[-1], np.uint8)
    text[_ragged(ends - total, left)] = heads
    text[_ragged(ends - right, right)] = rows.ravel()[_ragged(np.arange(n) * length, right)]
    return text, left, right, docs, starts


SPANS = ["doc_id", "begins", "ends"]


def _span_rows(docs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    """One row for each document with its spans."""
    order = np.argsort(docs, kind="stable")
    ids, at = np.unique(docs[order], return_index=True)
    at = np.append(at, len(docs)).astype(np.int32)
    return [pa.array(ids), *(pa.ListArray.from_arrays(at, v[order].astype(np.int64)) for v in (begins, ends))]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, _ in text_batches(batch.column("text"), RUN):
            places = np.arange(max(len(data) - GRAM + 1, 0))
            grams, counts = np.unique(_Windows(data)(places, places + GRAM), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])


def _common_grams(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the strings of GRAM bytes that stand in about SLICE places or more.

    A sample will do: which grams are common decides where strings are compared, not the result.
    """
    counts = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text").mapInArrow(_count_grams, "gram long, n long")
    often = counts.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= SLICE // SAMPLE)
    rows = often.orderBy(F.desc("n"), "gram").limit(COMMON).select("gram").toArrow()
    return np.sort(rows.column("gram").to_numpy().view(_U))


def _sorted_runs(length: int, parts: int, grams: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    common = _Common(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "n", "size", "run", *SPANS]
        for batch in batches:
            for row, end, data, offsets in text_batches(batch.column("text"), RUN):
                ids = batch.column("doc_id")[row:end].to_numpy()
                windows = _Windows(data)
                first, last, anchor = _anchors(windows, offsets, length, common)
                if not len(first):
                    continue
                text = np.searchsorted(offsets, first, "right") - 1
                docs = ids[text]
                # Of equal stretches in this run only those of the first document go on; the others are repeats.
                same, least = windows(first, last + length), np.zeros(len(first), np.int64)
                order = np.lexsort((docs, same))
                new = np.append(True, same[order][1:] != same[order][:-1])
                least[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                known = docs > least
                starts = first - offsets[text]
                if known.any():
                    spans = _span_rows(docs[known], starts[known], (starts + last - first + length)[known])
                    n = len(spans[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(n, dtype=np.int32) % parts), *(pa.nulls(n, t) for t in (pa.int64(), pa.int64(), pa.binary())), *spans], names)
                first, last, anchor, docs, starts = (v[~known] for v in (first, last, anchor, docs, starts))
                key = windows(anchor, anchor + GRAM)
                spread = common(key)
                if spread.any():  # string by string, each to the part of its own hash: a common anchor would fill one part
                    counts = np.where(spread, last - first + 1, 1)
                    single = _ragged(first, counts)
                    first, last, anchor, docs, starts, key, spread = (
                        np.repeat(v, counts) for v in (first, last, anchor, docs, starts, key, spread))
                    starts = starts + single - first
                    first, last, anchor = single, np.where(spread, single, last), np.where(spread, single, anchor)
                    key = np.where(spread, windows(first, first + length), key)
                part = (key % _U(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                for k in np.flatnonzero(np.diff(bounds)):
                    own = order[bounds[k]:bounds[k + 1]]
                    blob, size = _encode(data, first[own], last[own], anchor[own], docs[own], starts[own], length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k], pa.int32()), pa.array([len(own)], pa.int64()), pa.array([size], pa.int64()), pa.array([blob], pa.binary()),
                         pa.nulls(1, pa.int64()), *(pa.nulls(1, pa.list_(pa.int64())) for _ in "be")], names)
    return run


def _repeats(runs: list[tuple], length: int) -> Iterator[list[pa.Array]]:
    """Spans of the strings in sorted runs that start in an earlier document too."""
    decoded = [_decode(*run, length) for run in runs]
    text = np.concatenate([d[0] for d in decoded])
    left, right, docs, starts = (np.concatenate([d[k] for d in decoded]) for k in range(1, 5))
    del decoded
    sizes = left + right
    begins = np.cumsum(sizes) - sizes
    # Merge by the first GRAM bytes from the anchor: eight, then among equal ones the rest.
    heads = np.empty((len(docs), GRAM), np.uint8)
    for column in range(GRAM):
        heads[:, column] = text[begins + left + column]
    eight, rest = (np.ascontiguousarray(heads[:, a:b]).view(t).ravel() for a, b, t in ((0, 8, _U), (8, 12, np.uint32)))
    order = np.lexsort((rest, eight))
    same = np.append(False, (eight[order][1:] == eight[order][:-1]) & (rest[order][1:] == rest[order][:-1]))
    shared = same | np.append(same[1:], False)
    order, groups = order[shared], np.flatnonzero(~same[shared])
    del heads, eight, rest
    low = 0
    while low < len(order):  # whole groups, about SLICE suffixes of them
        at = np.searchsorted(groups, low + SLICE)
        high = groups[at] if at < len(groups) else len(order)
        own = order[low:high]
        found = _repeats_of(text[_ragged(begins[own], sizes[own])], sizes[own], docs[own], starts[own], length)
        if found is not None:
            yield found
        low = high


def _repeats_of(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, starts: np.ndarray, length: int) -> list[pa.Array] | None:
    counts = sizes - length + 1
    begins = np.cumsum(sizes) - sizes
    at = _ragged(begins, counts)
    hashes = _Windows(text)(at, at + length)
    record = np.repeat(np.arange(len(docs)), counts)
    doc = docs[record]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    least = np.empty(len(doc), np.int64)
    least[order] = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = np.flatnonzero(doc > least)
    if not len(hit):
        return None
    record = record[hit]
    place = starts[record] + at[hit] - begins[record]
    first = np.append(True, (np.diff(hit) != 1) | (np.diff(record) != 0))
    return _span_rows(docs[record[first]], place[first], place[np.append(first[1:], True)] + length)


def _merge_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, part = [], None
        for batch in batches:
            local = batch.filter(pa.compute.is_null(batch.column("run")))
            if local.num_rows:
                yield local.select(SPANS)
            for own, n, size, blob in zip(*(batch.column(c).to_pylist() for c in ("part", "n", "size", "run"))):
                if blob is None:
                    continue
                if own != part and runs:
                    yield from (pa.RecordBatch.from_arrays(found, SPANS) for found in _repeats(runs, length))
                    runs = []
                part = own
                runs.append((blob, size, n))
        if runs:
            yield from (pa.RecordBatch.from_arrays(found, SPANS) for found in _repeats(runs, length))
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, begins, ends in zip(unpack_texts(batch), batch.column("begins"), batch.column("ends")):
            data = memoryview(text)
            digest, at, removed, spans = hashlib.sha256(), 0, 0, 0
            for begin, end in sorted(zip(begins.as_py() or (), ends.as_py() or ())):
                if begin > at or not spans:
                    digest.update(data[at:begin])
                    spans, at = spans + 1, begin
                if end > at:
                    removed, at = removed + end - at, end
            digest.update(data[at:])
            rows.append((len(data), removed, spans, digest.hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Where each document repeats an earlier one: (doc_id, begins, ends), in UTF-8 bytes.

    Covers every ``length``-byte string (GRAM + 1 to 255) that also starts in a
    document with a smaller doc_id. Spans may touch or overlap. Documents without
    repeats, and rows with a null text or doc_id, are left out.

    Each task sorts the suffixes of its texts at anchors, about one in twenty
    bytes, and sends them front-coded and compressed; only the first of equal
    ones in a run travels. The receiving task merges the runs of its part. Strings
    of common grams only, such as a line that many texts start with, are spread by
    their own hashes, so that no part grows with the number of those texts.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    spark = documents.sparkSession
    # As many parts as the input has splits, so that a part stays of one size whatever the table's.
    parts = max(documents.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    spans = "doc_id long, begins array<long>, ends array<long>"
    runs = documents.mapInArrow(_sorted_runs(length, parts, _common_grams(documents)), f"part int, n long, size long, run binary, {spans}")
    found = runs.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(_merge_runs(length), spans)
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("begins")).alias("begins"),
                                       F.flatten(F.collect_list("ends")).alias("ends"))


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """What stays of every document without its repeats: (doc_id, n_bytes, n_removed, n_spans, kept_sha256).

    See :func:`repeated_spans`. Null texts count as empty. Repeated rows stay;
    doc_id names one text.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    return pack_texts(documents).join(repeated_spans(documents, length), "doc_id", "left").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
