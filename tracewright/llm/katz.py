"""Score texts with a Katz backoff model of word n-grams, trained on the corpus itself.

The model has the counts of all runs of words up to its order in the training
documents. Counts up to five are lowered by Good-Turing discounts; what that frees
in a context goes to the words never seen there, in proportion to their probability
after the context without its first word. The backoff weight of each context is
computed from all its continuations, so that its probabilities sum to one.
Words that training lacks share one entry for the unknown word.

All runs that end in the same two words, and all contexts that end in the same
word, meet where tokens are dealt out by the word before them. So one shuffle is
enough to count runs of every size and to score each token there. It carries
compressed columns instead of rows, with short codes for frequent words. It is
read more than once: the discounts need the counts of the whole corpus before the
first token can be scored. Two things are counted across those parts beforehand: single
words, and the pairs of words so frequent that their tokens are divided further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial, wraps
from heapq import heapreplace
from itertools import chain, count, groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.frames import documents, give_back_memory, id_value, keyed_texts, stored
from tracewright.llm.token_counts import LengthTable
from tracewright.llm.words import STEP, blocks, find_words, mix

#: Words of the longest runs that are counted.
ORDER = 3
#: Larger counts are taken as they are.
LARGEST_DISCOUNTED = 5
#: Stand for a text's end, which is a token, for its beginning, which is only a context, and for what lies before that.
END, BEGIN, NOTHING = np.uint64(0), np.uint64(1), np.uint64(2)
#: Words with a short code; others go by their hash, with the highest bit set. It changes no result.
CODED_WORDS = 1 << 17
_HASHED = np.uint64(1 << 63)
#: Tokens that a task compresses at once, that it scores at once, and how many such slices a part has.
BUFFER_TOKENS, SLICE_TOKENS, SLICES = 1 << 20, 1 << 19, 8

_COUNTED = "bucket int, kind string, data binary"
_TOTALS = "part int, kind string, block long, starts array<int>, data binary, low array<long>, tokens long, distinct long"
_PARTS = "part int, kind string, block long, starts array<int>, data binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def discounts(count_of_counts: dict[int, int], largest: int = LARGEST_DISCOUNTED) -> dict[int, float]:
    """Good-Turing factors for counts up to ``largest``, from how many n-grams have each count.

    The numbers are smoothed by a straight line between their logarithms, since
    copied documents make some counts more frequent than they would be. Where
    they fall too slowly for the formula, half a count is taken off each.
    """
    known = sorted(r for r, n in count_of_counts.items() if 0 < r <= largest + 1 and n)
    slope = np.polyfit(np.log(known), np.log([count_of_counts[r] for r in known]), 1)[0] if len(known) > 1 else 0.0
    tail = (largest + 1.0) ** (slope + 1)
    factors = {r: ((1 + 1 / r) ** (slope + 1) - tail) / (1 - tail) for r in range(1, largest + 1)} if slope < -1 else {}
    return {r: float(f) for r, f in factors.items()} if factors and min(factors.values()) > 0 else {r: 1 - 0.5 / r for r in range(1, largest + 1)}


def _gives_back_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Let a task return its memory to the system at its end, when none of its arrays is in use any more."""

    @wraps(task)
    def run(*args) -> Iterator:
        yield from task(*args)
        give_back_memory()

    return run


def _packed(*columns: np.ndarray) -> bytes:
    """Equally long columns, of one row at least, compressed byte by byte: first bytes of all values, second bytes, and so on."""
    found = [np.int64(len(columns[0])).tobytes()]
    for column in columns:
        for plane in np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T:
            frame = pa.compress(plane.tobytes(), codec="zstd", asbytes=True)
            found += [np.int64(len(frame)).tobytes(), frame]
    return b"".join(found)


def _unpacked(data: bytes, types: str, low: int = 0, high: int | None = None) -> list[np.ndarray]:
    """Rows ``low`` to ``high`` of :func:`_packed` columns of these ``types``."""
    length, at, found = int.from_bytes(data[:8], "little"), 8, []
    for kind in types.split():
        values = np.empty((len(range(length)[low:high]), np.dtype(kind).itemsize), np.uint8)
        for i in range(values.shape[1]):
            size = int.from_bytes(data[at : at + 8], "little")
            values[:, i] = np.frombuffer(pa.decompress(data[at + 8 : at + 8 + size], length, codec="zstd"), np.uint8)[low:high]
            at += 8 + size
        found.append(values.view(kind).ravel())
    return found


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each key, equal keys in one, and one member of each group; groups ascend by key."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    both = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))  # much faster than sorting places by keys
    order = (both & low).astype(np.int64)
    new = keys[order[1:]] != keys[order[:-1]]
    if np.any(new & ((both[1:] ^ both[:-1]) <= low)):  # different keys that share their upper bits
        order = np.argsort(keys)
        new = keys[order[1:]] != keys[order[:-1]]
    group = np.empty(len(keys), np.int64)
    group[order] = np.append(0, np.cumsum(new))
    return group, order[np.append(0, np.flatnonzero(new) + 1)]


def _cuts(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]])


@_gives_back_memory
def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that a task meets most often, all its tokens under ``BEGIN``, and its texts under ``END``."""
    words, counts, waiting, tokens, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0, 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        keys, n = np.append(words, new), np.append(counts, n)
        group, one = _groups(keys)
        total = np.bincount(group, n).astype(np.int64)
        best = np.argsort(-total, kind="stable")[:CODED_WORDS]
        return keys[one][best], total[best]

    for batch in batches:
        for texts in blocks(batch.column("text")):
            waiting.append(find_words(texts).hashes)
            tokens += len(waiting[-1]) + len(texts)
            ends += len(texts)
            if sum(map(len, waiting)) >= BUFFER_TOKENS:
                (words, counts), waiting = merged(), []
    if waiting:
        words, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(np.append(words, [BEGIN, END]).view(np.int64)), pa.array(np.append(counts, [tokens, ends]))], names=["word", "n"])


@dataclass
class Layout:
    """How tokens are written and dealt out: word codes, into how many shares a word's followers are divided, and the number of parts.

    A place is one slice of one part. Shares of words with a code are given places
    by their size, so that all slices are about equally large; followers of other
    words go by hash.
    """

    codes: LengthTable
    shares: np.ndarray
    parts: int
    order: int
    followers: np.ndarray

    def __post_init__(self) -> None:
        self.first = np.cumsum(self.shares) - self.shares
        self.places = np.zeros(self.shares.sum(), np.int32)
        sizes = np.repeat(self.followers / self.shares, self.shares)
        filled = [(0.0, place) for place in range(self.parts * SLICES)]
        for share in np.argsort(-sizes, kind="stable").tolist():  # the largest first, each to the emptiest place
            size, place = filled[0]
            self.places[share] = place
            heapreplace(filled, (size + float(sizes[share]) + 1e-3, place))

    @classmethod
    def of(cls, texts: DataFrame, order: int, slice_tokens: int) -> Layout:
        found = texts.select("text").mapInArrow(_frequent_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        top = found.orderBy(F.desc("n"), "word").limit(CODED_WORDS).toArrow()
        words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        tokens, texts = (int(n[words == kind].sum()) for kind in (BEGIN, END))
        n, words = n[words > BEGIN], words[words > BEGIN]
        followers = np.concatenate([[0, texts, 0], n])
        shares = np.where(followers > slice_tokens, 4 * followers // slice_tokens, 1)  # small ones, as they differ in size
        return cls(LengthTable(words, np.arange(len(words)) + 3), shares, tokens // (slice_tokens * SLICES) + 1, order, followers)

    def spread(self, word: np.ndarray) -> np.ndarray:
        """Into how many shares the tokens after each ``word`` are divided."""
        return self.shares[np.where(word < len(self.shares), word, NOTHING).astype(np.int64)]

    def buffers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Many texts at once: ids, training flags, numbers of tokens; then text, word, place and preceding words of each token."""
        waiting, held = [], 0
        for batch in batches:
            for texts in blocks(batch.column("text")):
                words, rows = find_words(texts), slice(texts.first, texts.first + len(texts))
                code = self.codes.find(words.hashes)
                length = np.diff(words.offsets) + 2
                ends = np.cumsum(length)
                ids = np.full(length.sum(), END)
                inner = np.ones(len(ids), dtype=bool)
                inner[ends - length] = inner[ends - 1] = False
                ids[inner] = np.where(code < 0, words.hashes | _HASHED, code.astype(np.uint64))
                ids[ends - length] = BEGIN
                waiting.append((batch.column("doc_id").to_numpy()[rows], batch.column("training").to_numpy(zero_copy_only=False)[rows], length, ids))
                held += len(ids)
                if held >= BUFFER_TOKENS:
                    yield self._tokens(waiting)
                    held = 0
        if waiting:
            yield self._tokens(waiting)

    def _tokens(self, waiting: list[tuple]) -> tuple:
        doc_id, training, length, ids = map(np.concatenate, zip(*waiting))
        waiting.clear()
        first = np.repeat(np.cumsum(length) - length, length)
        at = np.flatnonzero(np.arange(len(ids)) != first)
        first = first[at]
        before = [np.where(at - k >= first, ids[np.maximum(at - k, 0)], NOTHING) for k in range(1, max(self.order, 3))]
        doc = np.repeat(np.arange(len(length)), length - 1)
        place = (mix(before[0] + STEP) % np.uint64(self.parts * SLICES)).astype(np.int64)
        coded = np.flatnonzero(before[0] < len(self.shares))
        word = before[0][coded].astype(np.int64)
        share, many = self.first[word], np.flatnonzero(self.shares[word] > 1)
        earlier = np.where(word[many] == BEGIN, doc[coded[many]].astype(np.uint64), before[1][coded[many]])  # first words have no longer context to share
        share[many] += (mix(earlier + STEP) % self.shares[word[many]].astype(np.uint64)).astype(np.int64)
        place[coded] = self.places[share]
        return doc_id, training, length - 1, doc, ids[at], place, before[: self.order - 1]

    @_gives_back_memory
    def counted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each part has each word in training, and each pair whose first word is spread over several."""
        coded = np.zeros(len(self.shares), np.int64)
        yield from chain.from_iterable(starmap(partial(self._counts, coded), self.buffers(batches)))  # keeps no buffer while the next is made
        yield from self._by_bucket("coded", np.full(len(coded), -1), np.arange(len(coded), dtype=np.uint64), coded)

    def _counts(self, coded: np.ndarray, _: np.ndarray, training: np.ndarray, __: np.ndarray, doc: np.ndarray, word: np.ndarray, place: np.ndarray, before: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        training, part = training[doc], place // SLICES
        short = word < _HASHED
        coded += np.bincount(word[short & training].astype(np.int64), minlength=len(coded))
        many = self.spread(before[0]) > 1
        yield from self._by_bucket("words", part[~short], word[~short], training[~short])
        yield from self._by_bucket("pairs", part[many], next(_run_keys(before, word))[1][many], training[many])

    def _by_bucket(self, kind: str, part: np.ndarray, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(keys):
            return
        group, one = _groups(mix(keys + part.astype(np.uint64) * STEP))
        n, keys, part = np.bincount(group, n).astype(np.uint32), keys[one], part[one].astype(np.int32)
        bucket = (mix(keys) % np.uint64(self.parts)).astype(np.int32)
        order = np.lexsort((keys, part, bucket))
        bucket, part, keys, n = bucket[order], part[order], keys[order], n[order]
        cuts = _cuts(bucket)
        data = [_packed(part[a:b], keys[a:b], n[a:b]) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), pa.array([kind] * len(data)), pa.array(data, pa.binary())], names=["bucket", "kind", "data"])

    @_gives_back_memory
    def dealt(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All tokens by part, with the slices of each one after another, and the documents that they belong to."""
        yield from map(self._block, count(TaskContext.get().partitionId() << 32), self.buffers(batches))  # keeps no buffer while the next is made

    def _block(self, block: int, tokens: tuple) -> pa.RecordBatch:
        doc_id, training, length, doc, word, place, before = tokens
        order = _ordered(place, before[0])
        place, columns = place[order], [(2 * doc + training[doc]).astype(np.uint32)[order], word[order], *(b[order] for b in before)]
        cuts = _cuts(place // SLICES)
        rows = [(int(mix(np.array([block], np.uint64))[0] % np.uint64(self.parts)), "documents", block, [], _packed(doc_id, length, training))]
        for a, b in zip(cuts, cuts[1:]):
            part = int(place[a]) // SLICES
            starts = np.searchsorted(place[a:b], part * SLICES + np.arange(SLICES + 1))
            rows.append((part, "tokens", block, starts.tolist(), _packed(*(c[a:b] for c in columns))))
        return _batch(rows)


def _ordered(place: np.ndarray, word: np.ndarray) -> np.ndarray:
    """An order by ``place`` in which equal words mostly stand together, which compresses well."""
    bits = len(place).bit_length()
    keys = (place.astype(np.uint64) << np.uint64(40)) | ((mix(word + STEP) >> np.uint64(24 + bits)) << np.uint64(bits))
    return (np.sort(keys | np.arange(len(place), dtype=np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"part": pa.int32(), "kind": pa.string(), "block": pa.int64(), "starts": pa.list_(pa.int32()), "data": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), types.values())], names=list(types))


def _run_keys(before: list[np.ndarray], word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each token's context and of its run, for one preceding word, two, and so on."""
    context = np.zeros(len(word), np.uint64)
    for previous in before:
        context = mix(context * STEP + previous + np.uint64(1))
        yield context, mix(context * STEP + word + np.uint64(1))


def _low_counts(counts: np.ndarray) -> np.ndarray:
    """How many of ``counts`` are 0, 1 and so on, up to the last that the discounts need."""
    return np.bincount(counts[counts <= LARGEST_DISCOUNTED + 1].astype(np.int64), minlength=LARGEST_DISCOUNTED + 2)


def _total_counts(table: pa.Table) -> pa.Table:
    """Add up the counts of one bucket, and tell each part those of its words or pairs."""
    part, keys, n = (np.concatenate(c) for c in zip(*(_unpacked(data, "i4 u8 u4") for data in table["data"].to_pylist())))
    kind = table["kind"][0].as_py()
    group, one = _groups(mix(keys + STEP))
    total = np.bincount(group, n).astype(np.int64)
    _, wanted = _groups(mix(keys + part.astype(np.uint64) * STEP))
    wanted = wanted[np.lexsort((keys[wanted], part[wanted]))]
    part, keys, n = part[wanted], keys[wanted], total[group[wanted]]
    cuts = _cuts(part)
    rows = [(int(part[a]), kind, 0, [], _packed(keys[a:b], n[a:b])) for a, b in zip(cuts, cuts[1:])]
    found = pa.Table.from_batches([_batch(rows)])
    once = lambda value, empty: [value] + [empty] * (len(rows) - 1)
    found = found.append_column("low", pa.array(once(_low_counts(total).tolist(), [0] * (LARGEST_DISCOUNTED + 2)), pa.list_(pa.int64())))
    return found.append_column("tokens", pa.array(once(int(total.sum()), 0), pa.int64())).append_column("distinct", pa.array(once(int((total > 0).sum()), 0), pa.int64()))


class Part:
    """The tokens of one part, read slice by slice, and the counts it was told."""

    def __init__(self, rows: list, order: int) -> None:
        self.types = " ".join(["u4"] + ["u8"] * order)
        self.tokens = [r for r in rows if r.kind == "tokens"]
        self.documents = [r for r in rows if r.kind == "documents"]
        self.told = {}
        for kind in ("words", "pairs"):
            found = [_unpacked(bytes(r.data), "u8 i8") for r in rows if r.kind == kind]
            keys, n = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            by_key = np.argsort(keys)
            self.told[kind] = keys[by_key], n[by_key]

    def slices(self) -> Iterator[tuple]:
        """Blocks with the number of tokens of each; then text, training flag, word and preceding words of each token."""
        yield from filter(None, map(self._slice, range(SLICES)))  # keeps no slice while the next is read

    def _slice(self, i: int) -> tuple | None:
        own = [r for r in self.tokens if r.starts[i] < r.starts[i + 1]]
        if not own:
            return None
        doc, word, *before = (np.concatenate(c) for c in zip(*(_unpacked(bytes(r.data), self.types, r.starts[i], r.starts[i + 1]) for r in own)))
        return [(r.block, r.starts[i + 1] - r.starts[i]) for r in own], doc >> 1, (doc & 1).astype(bool), word, before

    def count(self, kind: str, keys: np.ndarray) -> np.ndarray:
        known, n = self.told[kind]
        return n[np.searchsorted(known, keys)]


def _parts(rows: Iterator, order: int) -> Iterator[Part]:
    for _, own in groupby(sorted(rows, key=lambda r: r.part), key=lambda r: r.part):
        yield Part(list(own), order)


@dataclass
class KatzModel:
    """What all parts share: counts of coded words, discounts by size of run, and sums over the followers of the most frequent words."""

    layout: Layout
    coded: np.ndarray
    tokens: int
    distinct: int
    factors: list[np.ndarray]
    unknown: float = 1.0
    sums: dict[int, np.ndarray] = field(default_factory=dict)

    def discounted(self, size: int, n: np.ndarray) -> np.ndarray:
        return n * self.factors[size][np.minimum(n, LARGEST_DISCOUNTED + 1).astype(np.int64)]

    def single(self, part: Part, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and probability of each word by itself."""
        n, short = np.zeros(len(word), np.int64), word < _HASHED
        n[short] = self.coded[word[short].astype(np.int64)]
        n[~short] = part.count("words", word[~short])
        return n, np.where(n > 0, self.discounted(0, n) / (self.tokens + 1), self.unknown)  # the extra token leaves the unknown word a share in any case

    def divided_sums(self, part: Part) -> Iterator[tuple[int, np.ndarray]]:
        """This part's share in the sums of each context whose followers are spread over several."""
        for _, _, training, word, before in part.slices():
            chosen = training & (self.layout.spread(before[0]) > 1)
            word, context = word[chosen], before[0][chosen]
            keys = next(_run_keys([context], word))[1]
            group, one = _groups(keys)
            own, total = np.bincount(group), part.count("pairs", keys[one])
            sums = np.stack([own, own / total * self.discounted(1, total), own / total * self.single(part, word[one])[1]])
            for c in np.unique(context[one]):
                yield int(c), sums[:, context[one] == c].sum(axis=1)

    def probabilities(self, part: Part, training: np.ndarray, word: np.ndarray, before: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word, and its probability after the words before it."""
        count, p = self.single(part, word)
        least = np.full(len(word), self.unknown)
        many = self.layout.spread(before[0]) > 1

        def after(size: int, context: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Probabilities after one more word, and what each context leaves for unseen words."""
            (group, one), (owner, member) = _groups(run), _groups(context)
            n = np.bincount(group, training).astype(np.int64)
            divided = many[one] & (size == 1)
            n[divided] = part.count("pairs", run[one[divided]])
            kept, of = self.discounted(size, n), owner[one]
            seen, taken, covered = (np.bincount(of, values, minlength=len(member)) for values in (n, kept, p[one] * (n > 0)))
            if size == 1:
                for c in np.flatnonzero(many[member]):
                    seen[c], taken[c], covered[c] = self.sums.get(int(before[0][member[c]]), (0, 0, 0))
            known = seen > 0
            seen += seen - taken < 1e-6  # without a discount, one more count stands for unseen words
            free = 1 - taken / seen
            weight = np.where(known, free / np.maximum(1 - covered, least[member]), 1.0)
            longer = before[size - 1] != NOTHING
            return np.where(longer, np.where(n > 0, kept / seen[of], 0)[group] + (n == 0)[group] * weight[owner] * p, p), free[owner]

        for size, keys in enumerate(_run_keys(before, word), 1):
            p, least = after(size, *keys)
        return count, p

    def scores(self, part: Part) -> Iterator[tuple[int, str, bytes]]:
        """Sums of this part's tokens for each text of each block."""
        texts = {r.block: np.flatnonzero(np.bincount(_unpacked(bytes(r.data), "u4")[0] >> 1)) for r in part.tokens}
        sums = {block: np.zeros((3, len(own))) for block, own in texts.items()}  # only of texts with tokens here: a part has few of a large corpus
        for pieces, doc, values in starmap(partial(self._token_scores, part), part.slices()):
            ends = np.cumsum([length for _, length in pieces])
            for (block, length), end in zip(pieces, ends):
                own = slice(end - length, end)
                at = np.searchsorted(texts[block], doc[own])
                for total, value in zip(sums[block], values):
                    total += np.bincount(at, value[own], len(total))
            del doc, values  # the next slice needs the room
        for block, (score, base, known) in sums.items():
            yield block, "sums", _packed(texts[block].astype(np.uint32), score, base, known.astype(np.uint32))
        for r in part.documents:
            yield r.block, "documents", bytes(r.data)

    def _token_scores(self, part: Part, pieces: list, doc: np.ndarray, training: np.ndarray, word: np.ndarray, before: list[np.ndarray]) -> tuple:
        count, p = self.probabilities(part, training, word, before)
        return pieces, doc, (np.log10(p), np.log10((count + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))), count > 0)


def _scored_documents(table: pa.Table) -> pa.Table:
    """Add up what the parts found for the texts of one block."""
    kinds, data = table["kind"].to_pylist(), table["data"].to_pylist()
    doc_id, length, training = _unpacked(data[kinds.index("documents")], "i8 i8 ?")
    score, base, known = np.zeros((3, len(doc_id)))
    for kind, packed in zip(kinds, data):
        if kind == "sums":
            rows, *values = _unpacked(packed, "u4 f8 f8 u4")
            for total, value in zip((score, base, known), values):
                total[rows] += value
    return pa.table({"doc_id": doc_id, "held_out": ~training, "n_tokens": length, "n_known": known.astype(np.int64), "base_score": base, "score": score})


def score_documents(docs: DataFrame, held_out: Column, order: int = ORDER, slice_tokens: int = SLICE_TOKENS) -> DataFrame:
    """Train on the rows of ``docs`` where ``held_out`` is false and score all rows.

    ``order`` is the size of the longest runs of words in the model, two at least.
    ``slice_tokens`` bounds how many tokens a task scores at once, about; it
    changes no result.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (add-half word frequencies) and ``score``. A null or empty text
    is its end alone. Repeated rows train as often as they stand there and get
    equal scores.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs.select("doc_id", "text")).withColumn("training", ~held_out).select("doc_id", "training", "text")
    layout = Layout.of(texts, order, slice_tokens)
    shared = spark.sparkContext.broadcast(layout)
    counted = texts.mapInArrow(lambda batches: shared.value.counted(batches), _COUNTED)
    totals = stored(counted.groupBy("kind", "bucket").applyInArrow(_total_counts, _TOTALS), "shared-counts")
    coded = np.zeros(len(layout.shares), np.int64)
    for row in totals.where("part < 0").select("data").collect():  # one number for each coded word
        keys, n = _unpacked(bytes(row.data), "u8 i8")
        coded[keys.astype(np.int64)] = n
    low = np.zeros((order, LARGEST_DISCOUNTED + 2), np.int64)
    places = [F.sum(F.col("low")[i]) for i in range(low.shape[1])]
    tokens = distinct = 0
    for pairs, n, different, *counts in totals.groupBy(F.col("kind") == "pairs").agg(F.sum("tokens"), F.sum("distinct"), *places).collect():
        low[int(pairs)] += counts
        tokens, distinct = (tokens, distinct) if pairs else (n, different)

    dealt = texts.mapInArrow(lambda batches: shared.value.dealt(batches), _PARTS).unionByName(totals.where("part >= 0").select("part", "kind", "block", "starts", "data"))
    parts = dealt.repartitionById(layout.parts, "part").rdd  # all passes below read this one shuffle

    @_gives_back_memory
    def low_counts(rows: Iterator) -> Iterator[np.ndarray]:
        found = np.zeros((order, LARGEST_DISCOUNTED + 2), np.int64)
        for part in _parts(rows, order):
            for _, _, training, word, before in part.slices():
                many = shared.value.spread(before[0]) > 1
                for size, (_, run) in enumerate(_run_keys(before, word), 1):
                    run = np.sort(run[training & (before[size - 1] != NOTHING) & ~(many & (size == 1))])
                    if len(run):
                        found[size] += _low_counts(np.diff(_cuts(run)))
        yield found

    low += parts.mapPartitions(low_counts).treeAggregate(np.zeros_like(low), np.add, np.add)
    factors = []
    for counts in low:
        by_count = discounts({r: int(n) for r, n in enumerate(counts) if r})
        factors.append(np.array([1.0, *(by_count[r] for r in range(1, LARGEST_DISCOUNTED + 1)), 1.0]))
    model = KatzModel(layout, coded, tokens, distinct, factors)
    changed = sum(int(n) * r * (1 - factors[0][r]) for r, n in enumerate(low[0]) if r)
    model.unknown = (1 + changed) / (tokens + 1)  # what the discounts and the extra token leave
    if layout.shares.max() > 1:
        first = spark.sparkContext.broadcast(model)
        model.sums = parts.mapPartitions(_gives_back_memory(lambda rows: (s for part in _parts(rows, order) for s in first.value.divided_sums(part)))).reduceByKey(np.add).collectAsMap()  # a few of the most frequent words
    final = spark.sparkContext.broadcast(model)
    scored = parts.mapPartitions(_gives_back_memory(lambda rows: (s for part in _parts(rows, order) for s in final.value.scores(part))))
    scores = spark.createDataFrame(scored, "block long, kind string, data binary", verifySchema=False).groupBy("block").applyInArrow(_scored_documents, _SCORES)
    return scores.select(id_value().alias("doc_id"), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def katz_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by a model of the four fifths of documents that aren't held out."""
    number = F.when(id_value().isNull(), "").otherwise(F.col("doc_id").cast("string"))
    return score_documents(documents(spark, root), F.crc32(number) % 5 == 1)
