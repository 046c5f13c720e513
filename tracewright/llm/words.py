"""Words, lines and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Spark hands each task batches of texts as Arrow arrays. These helpers view such
a batch as one byte array with document offsets and find words and their 64-bit
hashes without a Python loop over words or documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about this many bytes, small enough for a core's cache; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

#: White space that separates words: the space and the control characters from tab to carriage return.
_SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)


def _table(true_for) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[true_for] = True
    return table


#: Bytes of words between white space; every byte of a non-ASCII character belongs to a word.
NON_SPACE = ~_table(_SPACES)
#: Bytes of words made of letters, digits and non-ASCII characters; capital letters count as their small forms.
ALPHANUMERIC = _table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


@dataclass
class Texts:
    """A block of documents: their bytes in one array and ``offsets``, one more than there are documents."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a block: byte range and hash of each, and ``offsets`` of each document's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of whole texts; a null text counts as empty."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        own = offsets[low : high + 1]
        yield Texts(data[own[0] : own[-1]], own - own[0], low)
        low = high


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool, seed: int) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE + np.uint64(seed))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
        for i, base in enumerate((STEP, inverse)):
            powers = np.full(n, base, np.uint64)
            powers[0] = 1
            _POWERS[i] = np.multiply.accumulate(powers)
    return _POWERS[0], _POWERS[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold_case, seed)[data] * up[: len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * down[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; runs end where documents do."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.empty(len(inside) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    kept = inside[cuts[:-1]]
    return cuts[:-1][kept], cuts[1:][kept]


def find_words(texts: Texts, kind: np.ndarray = NON_SPACE, seed: int = 0, fold_case: bool = True) -> Words:
    """Words of a block: runs of the bytes in ``kind``, hashed with A-Z as a-z unless ``fold_case`` is off."""
    starts, ends = runs(kind[texts.data], texts.offsets)
    return Words(starts, ends, span_hashes(texts.data, starts, ends, fold_case, seed), np.searchsorted(starts, texts.offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; those that would cross the end of the array are left out."""
    count = max(0, len(hashes) - n + 1)
    h = np.zeros(count, np.uint64)
    for i in range(n):
        h *= STEP
        h += hashes[i : i + count]
    return mix(h + np.uint64(n))


def within(offsets: np.ndarray, n: int, total: int) -> np.ndarray:
    """Whether the ``n`` words from each position on lie in one document; ``total`` words, as long as :func:`ngram_hashes`."""
    good = np.ones(max(0, total - n + 1), dtype=bool)
    ends = offsets[1:-1]
    for i in range(1, n):
        cut = ends - i
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    return good


def owners(offsets: np.ndarray) -> np.ndarray:
    """Document index of each item, from the documents' item offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
