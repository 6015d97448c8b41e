"""How the tokens of two tokenizers lie over the same text, and which token pairs usually meet.

A byte-level BPE and a SentencePiece model cut a text at different places. Both
always cut before a space that stands between another character and a letter. So
texts are split there, and each distinct part is encoded and aligned only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tempest.llm.storage import stored

SPACE = "▁"  # stands for a space in SentencePiece's pieces
CUT = re.compile(r"(?<=[^ ]) (?=\w)")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
KEPT = 16_000_000  # characters of aligned parts, and 32 for each part, that a Python worker remembers before it starts anew
BLOCK_CHARS = 4_000_000  # text whose token pairs are looked up together
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "block long, pairs binary, repeats binary")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(0x100 + k): b for k, b in enumerate(others)}


def token_ends(spans: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, given the tokenizer's own spans and the length of each token's bytes.

    A span that fits its token is taken as it is. Tokens that share one character
    all have that character's span; they are cut by the length of their decoded bytes.
    """
    return np.where(spans[:, 1] - spans[:, 0] == sizes, spans[:, 1], np.cumsum(sizes))


class PartAligner(dict):
    """Numbers the parts of texts and knows how the tokens of each one align."""

    def __init__(self, byte_bpe: bytes, piece_model: bytes) -> None:
        super().__init__()
        self.a = Tokenizer.from_buffer(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        self.bytes_a = {i: bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
                        for piece, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = {i: bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)}
        self.lengths_a, self.lengths_b = (np.array([len(known.get(i, b"")) for i in range(max(known) + 1)])
                                          for known in (self.bytes_a, self.bytes_b))
        # Every id of A and B as it is written before each kind of separator.
        self.written = [f"{i}{mark}" for i in range(max(len(self.lengths_a), len(self.lengths_b))) for mark in "|;,"]
        self.written_lengths = np.array(list(map(len, self.written)))
        # A piece with a space after another character could lie across a cut.
        self.cut = CUT if not any(SPACE in p.lstrip(SPACE) for p in pieces) else None
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []  # numbered, but not aligned yet
        self.kept = 0
        self.sizes = np.zeros((0, 5), np.int64)  # tokens A, tokens B, groups, links, and 1 if it can't be encoded
        self.groups: list[str] = []
        self.links = np.zeros(0, np.int64)
        self.link_at = np.zeros(0, np.int64)  # where each part's links begin

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number

    def split(self, text: str) -> list[str]:
        return self.cut.split(text) if self.cut else [text]

    def learn_new(self) -> None:
        """Align the parts that were asked for since the last time.

        Those of ASCII characters do without the tokenizers' spans: there each character is one byte.
        """
        first, new = len(self.groups), self.new
        self.new = []
        self.kept += sum(map(len, new)) + 32 * len(new)
        self.groups += [""] * len(new)
        self.sizes = np.concatenate([self.sizes, np.zeros((len(new), 5), np.int64)])
        self.link_at = np.concatenate([self.link_at, np.zeros(len(new), np.int64)])
        ascii_ = np.fromiter(map(str.isascii, new), bool, len(new))
        for spans in (False, True):
            own = np.flatnonzero(ascii_ != spans)
            if len(own):
                self._learn([new[k] for k in own.tolist()], own + first, spans)

    def _given_back(self, ids: list, known: dict[int, bytes], lengths: np.ndarray, data: list[bytes]) -> np.ndarray:
        """Which parts their tokens' bytes give back. All are compared at once; only if one differs, one by one."""
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        tokens = list(chain.from_iterable(ids))
        if b"".join(map(known.__getitem__, tokens)) == b"".join(data):
            if np.array_equal(np.append(0, np.cumsum(lengths[tokens]))[ends], np.cumsum(sizes)):
                return np.ones(len(data), bool)
        return np.array([b"".join(map(known.__getitem__, own)) == part for own, part in zip(ids, data)])

    def _learn(self, parts: list[str], numbers: np.ndarray, spans: bool) -> None:
        """Encode parts with both tokenizers, with a space before each, and align their tokens."""
        texts = [f" {part}" for part in parts]
        data = list(map(str.encode, texts))
        found_a = (self.a.encode_batch if spans else self.a.encode_batch_fast)(texts, add_special_tokens=False)
        found_b = self.b.encode(parts, return_type="offset_mapping" if spans else int, num_threads=1)
        ids_a, ids_b = [e.ids for e in found_a], [e["ids"] for e in found_b] if spans else found_b
        right = self._given_back(ids_a, self.bytes_a, self.lengths_a, data) & self._given_back(ids_b, self.bytes_b, self.lengths_b, data)
        self.sizes[numbers, 4] = ~right
        rows = np.flatnonzero(right).tolist()
        if not rows:
            return
        line = np.frombuffer(b"".join([data[k] for k in rows]), np.uint8)
        places = np.append(np.flatnonzero(line & 0xC0 != 0x80), len(line))  # where each character begins
        begins = np.cumsum([0, *[len(texts[k]) for k in rows]])

        def flat(ids: list, offsets: list | None, first: int, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids = [ids[k] for k in rows]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            tokens = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
            if offsets is None:
                return counts, tokens, np.cumsum(lengths[tokens])
            own = np.fromiter(chain.from_iterable(chain.from_iterable(offsets[k] for k in rows)), np.int64, 2 * len(tokens)).reshape(-1, 2)
            own = own + np.repeat(begins[:-1], counts)[:, None] + first
            if first:  # the model puts the first space there itself
                own[np.cumsum(counts) - counts, 0] -= first
            return counts, tokens, token_ends(places[own], lengths[tokens])

        n_a, a, ends_a = flat(ids_a, [e.offsets for e in found_a] if spans else None, 0, self.lengths_a)
        n_b, b, ends_b = flat(ids_b, [e["offsets"] for e in found_b] if spans else None, 1, self.lengths_b)
        part_ends = places[begins[1:]]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Between two neighbouring ends, of either kind, lies one token of each: a link.
        every = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, every)] << 16 | b[np.searchsorted(ends_b, every)]
        count = lambda ends: np.diff(np.searchsorted(ends, part_ends, "right"), prepend=0)
        n_links = count(every)
        self.sizes[numbers[rows], :4] = np.stack([n_a, n_b, count(common), n_links], 1)
        self.link_at[numbers[rows]] = len(self.links) + np.cumsum(n_links) - n_links
        self.links = np.concatenate([self.links, links])
        # Tokens in the order of the groups' text, each followed by its separator.
        group = np.concatenate([np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group << 1 | side, kind="stable")
        group, side = group[order], side[order]
        last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)
        codes = 3 * np.concatenate([a, b])[order] + np.where(last, side, 2)
        text = "".join(map(self.written.__getitem__, codes.tolist()))
        ends = np.cumsum(self.written_lengths[codes])[np.cumsum(n_a + n_b) - 1].tolist()
        for number, start, end in zip(numbers[rows].tolist(), [0, *ends], ends):
            self.groups[number] = text[start:end]


@lru_cache(maxsize=1)
def _aligner(byte_bpe: bytes, piece_model: bytes) -> PartAligner:
    """One for all tasks of a Python worker, which so share what they learn."""
    return PartAligner(byte_bpe, piece_model)


def _align_texts(parts: PartAligner, texts: list[str]) -> Iterator[tuple]:
    """For every text: tokens A and B, groups, links, hash, distinct pairs and how often each occurs."""
    cut = [parts.split(text) for text in texts]
    if parts.kept > KEPT:
        parts.forget()
    lengths = np.array([len(own) for own in cut])
    numbers = np.fromiter(map(parts.__getitem__, chain.from_iterable(cut)), np.int64, lengths.sum())
    if parts.new:
        parts.learn_new()
    starts = np.cumsum(lengths) - lengths
    sizes = np.add.reduceat(parts.sizes[numbers], starts)
    counts = parts.sizes[numbers, 3]
    links = np.repeat(parts.link_at[numbers] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    owner = np.repeat(np.repeat(np.arange(len(texts)), lengths), counts)
    pairs, repeats = np.unique(owner << 32 | parts.links[links], return_counts=True)
    at = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    pairs &= 0xFFFFFFFF
    for k, (*row, wrong) in enumerate(sizes.tolist()):
        if wrong:
            yield 0, 0, 0, 0, "", None, None
        else:
            groups = "".join([parts.groups[i] for i in numbers[starts[k]:starts[k] + lengths[k]].tolist()])[:-1]
            own = slice(at[k], at[k + 1])
            yield *row, hashlib.sha256(groups.encode()).hexdigest(), pairs[own].tobytes(), repeats[own].tobytes()


def _align(byte_bpe, piece_model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = _aligner(byte_bpe.value, piece_model.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy())
            first = 0
            while first < batch.num_rows:
                done = sizes[first - 1] if first else 0
                end = max(first + 1, int(np.searchsorted(sizes, done + BLOCK_CHARS, "right")))
                texts = batch.column("text").slice(first, end - first).to_pylist()
                found = _align_texts(parts, [t for t in texts if t]) if any(texts) else iter(())
                rows = [next(found) if t else (0, 0, 0, 0, "", None, None) for t in texts]
                *columns, pairs, repeats = zip(*rows)
                types = [pa.int64()] * 4 + [pa.string()]
                blocks = pa.array([block if p is not None else None for p in pairs], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), *map(pa.array, columns, types), blocks,
                     pa.array(pairs, pa.binary()), pa.array(repeats, pa.binary())],
                    [field.split()[0] for field in ALIGNED.split(", ")])
                first, block = end, block + 1
    return run


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each block hold each pair."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks):
            pairs, counts = np.unique(np.frombuffer(b"".join(
                batch.column("pairs").filter(pa.array(blocks == block)).to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(counts)],
                                             ["block", "pair", "n"])


def _sum_counts(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Looks up each document's pairs among those of its block."""
    order = np.argsort(counts.column("pair").to_numpy())
    known, total, best = (counts.column(c).to_numpy()[order] for c in ("pair", "count", "best"))
    sums = []
    for pairs, repeats in zip(documents.column("pairs").to_pylist(), documents.column("repeats").to_pylist()):
        at, times = np.searchsorted(known, np.frombuffer(pairs, np.int64)), np.frombuffer(repeats, np.int64)
        sums.append((int(times @ best[at]), int(times @ total[at])))
    n_best, count_sum = zip(*sums) if sums else ((), ())
    own = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (own.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
            .append_column("groups_sha256", documents.column("groups_sha256")))


def align_tokenizers(documents: DataFrame, folder: str | None = None, byte_bpe: str = "byte_bpe_50k.json",
                     piece_model: str = "piece_bpe_32k.model") -> DataFrame:
    """How two tokenizers' tokens A and B correspond in every text.

    Returns doc_id, n_a and n_b (tokens), n_groups (runs of tokens between places
    where both tokenizers cut), n_links (pairs of an A and a B token that share a
    byte), n_best (links whose B token is the one that most documents link with that
    A token, ties included), count_sum (sum over the links of the number of documents
    that hold their pair) and groups_sha256 (hash of the ids of all groups). The
    texts are encoded with a space before them and without special tokens.

    A text that is null or empty, or that a tokenizer can't give back byte by byte,
    has zeros and an empty hash. Each row counts as a document, repeated ones and
    those without a doc_id too; an empty table gives no rows. Other columns are
    ignored. A text without spaces, however long, is one part.

    ``folder`` holds both files (``TOKENIZER_DIR`` if not given). ``byte_bpe`` must cut
    words as GPT-2's pattern does. The tasks get the files' bytes from here. Pairs are
    counted in blocks of texts first. Each block then gets the counts of its own pairs,
    so no task needs those of the whole corpus.
    """
    spark = documents.sparkSession
    folder = Path(folder or os.environ["TOKENIZER_DIR"])
    files = [spark.sparkContext.broadcast((folder / name).read_bytes()) for name in (byte_bpe, piece_model)]
    aligned = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_align(*files), ALIGNED), "token-alignments")
    with_tokens = aligned.where("block IS NOT NULL")
    per_block = stored(with_tokens.select("block", "pairs").mapInArrow(_block_pairs, "block long, pair long, n long"), "token-pairs")
    counts = per_block.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("a", F.shiftright("pair", 16))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    lookup = per_block.select("block", "pair").distinct().join(counts, "pair")
    summed = with_tokens.groupBy("block").cogroup(lookup.groupBy("block")).applyInArrow(_sum_counts, RESULT)
    zero = F.lit(0).cast("long")
    return summed.union(aligned.where("block IS NULL").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero, zero, "groups_sha256"))
