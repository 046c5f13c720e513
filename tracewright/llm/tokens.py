"""Token ids of many texts at once, encoding each distinct piece of text once per worker.

A text's tokens are those of its pieces, one after the other, where pieces are
cut at spaces that no token crosses. Corpora repeat most of their words, so a
worker keeps the ids of the pieces it has met and calls the tokenizer for new
ones only. The result equals encoding the whole text.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np

from tracewright.llm.words import NON_SPACE, Texts, runs, span_hashes

#: First bytes of characters that cannot be white space or open a special token.
_PLAIN = np.zeros(257, dtype=bool)
_PLAIN[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True
_PLAIN[ord("<")] = False


#: A cache that holds more token ids than this is emptied, so that a worker keeps some 50 MB at most.
MOST_IDS = 1 << 23


def load_definition(path: str) -> str:
    """The text of a tokenizer's JSON file, to be sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def find_pieces(texts: Texts, drops_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges that can be encoded one by one.

    Tokenizers that drop white space take words; the others take whole texts
    cut before every space that a visible character follows.
    """
    if drops_space:
        return runs(NON_SPACE[texts.data], texts.offsets)
    cut = np.zeros(len(texts.data) + 1, dtype=bool)
    if len(texts.data) > 1:
        cut[:-2] = (texts.data[:-1] == 0x20) & _PLAIN[texts.data[1:]]
    cut[texts.offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


@dataclass
class Encoder:
    """Encodes blocks of texts with a direct-mapped cache of ``2**bits`` pieces."""

    definition: str
    bits: int = 20
    keys: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.drops_space = (json.loads(self.definition).get("normalizer") or {}).get("type") == "Sequence"
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.first = np.zeros(1 << self.bits, np.int32)
        self.count = np.zeros(1 << self.bits, np.int32)
        self.pool = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces and add their ids to the pool; where each one's ids begin and how many there are."""
        raw = data.tobytes()
        pieces = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist())]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        count = np.fromiter(map(len, ids), np.int32, len(ids))
        first = self.used + np.concatenate([[0], np.cumsum(count[:-1])]).astype(np.int64)
        end = self.used + int(count.sum())
        if end > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(end, 2 * len(self.pool)) - len(self.pool), np.uint32)])
        self.pool[self.used : end] = np.fromiter((i for x in ids for i in x), np.uint32, end - self.used)
        self.used = end
        return first, count

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, where its ids begin in the pool and how many there are."""
        if self.used > MOST_IDS:
            self._clear()
        slots = (hashes & np.uint64(len(self.keys) - 1)).astype(np.int64)
        first, count = self.first[slots], self.count[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            _, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[at]
            new_first, new_count = self._encode_new(data, starts[new], ends[new])
            self.keys[slots[new]] = hashes[new]
            self.first[slots[new]], self.count[slots[new]] = new_first, new_count
            first[missing], count[missing] = new_first[back], new_count[back]
        return first, count

    def counts(self, texts: Texts) -> np.ndarray:
        """Number of tokens of each text."""
        starts, ends = find_pieces(texts, self.drops_space)
        _, count = self.lookup(texts.data, starts, ends, span_hashes(texts.data, starts, ends, fold_case=False))
        sums = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        edges = np.searchsorted(starts, texts.offsets)
        return sums[edges[1:]] - sums[edges[:-1]]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of each text's ids."""
        starts, ends = find_pieces(texts, self.drops_space)
        first, count = self.lookup(texts.data, starts, ends, span_hashes(texts.data, starts, ends, fold_case=False))
        sums = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        ids = self.pool[np.arange(sums[-1]) + np.repeat(first - sums[:-1], count)]
        return ids, sums[np.searchsorted(starts, texts.offsets)]


_ENCODERS: dict[int, Encoder] = {}


def worker_encoder(definition: str) -> Encoder:
    """The encoder that this Python worker keeps between tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]
