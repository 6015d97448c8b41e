"""Hashes of words and shingles, computed for many texts at once with NumPy.

Texts arrive as Arrow string columns; their UTF-8 bytes are used in place.
Words are runs without blanks (space, tab to carriage return), A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 18  # bytes hashed at a time, so that work arrays stay in the CPU's cache
BATCH = 1 << 22  # bytes of whole texts handed on together
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=_U)  # one random number for each byte value
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes; each salt gives an independent result."""
    h = (h ^ _U(salt * 0xD6E8FEB86659FD93 % 2**64)) * _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(32)
    h *= _U(0xC4CEB9FE1A85EC53)
    h ^= h >> _U(29)
    return h


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, n + 1 of each."""
    size = max(PIECE, n)
    if size not in _tables:
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size + 1, base, _U)
            table[0] = 1
            made.append(np.cumprod(table, dtype=_U))
        if size > PIECE:
            return made[0], made[1]
        _tables[size] = (made[0], made[1])
    return _tables[size]


def text_batches(column: pa.Array, size: int = BATCH) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in batches of about ``size`` bytes: first row, end row, bytes, offsets in them. Null is empty."""
    if len(column) and not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string()).fill_null("")
    first = 0
    while first < len(column):
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and the number of the text it stands in."""
    solid = ~_BLANK[data]
    if not solid.any():
        return np.zeros(0, _U), np.zeros(0, np.int64)
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] |= solid[inner]  # a word ends with its text
    ends[inner - 1] |= solid[inner - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(begins), _U)
    at = 0
    while at < len(begins):
        low = begins[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE, "right")))
        high = ends[to - 1]
        power, inverse = _powers(int(high - low))
        sums = np.zeros(high - low + 1, _U)
        np.cumsum(_BYTES[data[low:high]] * power[:high - low], out=sums[1:])
        b, e = begins[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[b]) * inverse[b]
        at = to
    return mix(hashes), np.searchsorted(offsets, begins, "right") - 1


def shingle_hashes(words: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``length`` words; a shorter text counts as one run."""
    found, owner = [], []
    sizes = np.bincount(texts) if len(texts) else np.zeros(0, np.int64)
    for n in range(1, length + 1):
        if len(words) < n:
            break
        starts = np.arange(len(words) - n + 1)
        starts = starts[texts[starts] == texts[starts + n - 1]]
        if n < length:
            starts = starts[sizes[texts[starts]] == n]
        h = np.full(len(starts), n, _U)
        for k in range(n):
            h = mix(h + words[starts + k])
        found.append(h)
        owner.append(texts[starts])
    if not found:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    found, owner = np.concatenate(found), np.concatenate(owner)
    return found, owner


def distinct(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (text, hash) pairs."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], texts[new]
