"""A small convolutional network over the bytes of texts, in numpy.

Learned filters slide over every byte of a text. Their strongest responses within
each chunk of 512 bytes, neighbours overlapping by half, go through a small dense
layer that tells how poor the chunk looks, and the poorest chunk decides for the
text. Only the windows that won a maximum take part in a training step, so
learning costs little more than scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from tracewright.llm.words import Texts, owners

#: Half a chunk, in bytes.
SEGMENT = 256
WIDTH, FILTERS, HIDDEN, DEPTH = 5, 16, 16, 8
#: Segments handled at once, so that their windows stay in a core's cache.
BATCH_SEGMENTS = 128

#: Shape of each group of parameters and the spread of its first values.
_PARTS = {
    "bytes": ((256, DEPTH), 0.5),
    "filters": ((WIDTH * DEPTH, FILTERS), (WIDTH * DEPTH) ** -0.5),
    "bias": ((FILTERS,), 0),
    "dense": ((FILTERS + 1, HIDDEN), FILTERS**-0.5),
    "dense_bias": ((HIDDEN,), 0),
    "last": ((HIDDEN,), HIDDEN**-0.5),
    "last_bias": ((1,), 0),
}


def _initial(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {name: rng.normal(0, spread, shape).astype(np.float32) for name, (shape, spread) in _PARTS.items()}


@dataclass
class Chunks:
    """What the network saw: for each chunk its text, pooled responses, layers and verdict, and for each filter the winning window."""

    text: np.ndarray
    window: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    poor: np.ndarray


@dataclass
class ConvNet:
    """The parameters of the network and how to apply them to a block of texts."""

    weights: dict[str, np.ndarray] = field(default_factory=lambda: _initial(0))

    def to_bytes(self) -> bytes:
        return b"".join(self.weights[name].tobytes() for name in _PARTS)

    @classmethod
    def from_bytes(cls, raw: bytes) -> ConvNet:
        sizes = [int(np.prod(shape)) for shape, _ in _PARTS.values()]
        values = np.split(np.frombuffer(raw, np.float32), np.cumsum(sizes)[:-1])
        return cls({name: part.reshape(shape) for (name, (shape, _)), part in zip(_PARTS.items(), values)})

    def _responses(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each segment, and the byte where that window starts."""
        best = np.empty((len(starts), FILTERS), np.float32)
        where = np.empty((len(starts), FILTERS), np.int64)
        steps = np.arange(SEGMENT + WIDTH - 1)
        for low in range(0, len(starts), BATCH_SEGMENTS):
            part = slice(low, low + BATCH_SEGMENTS)
            at = starts[part, None] + steps
            inside = at < ends[part, None]
            codes = np.where(inside, data[np.minimum(at, len(data) - 1)], 0)
            rows = self.weights["bytes"][codes].reshape(len(codes), -1)
            windows = np.lib.stride_tricks.sliding_window_view(rows, WIDTH * DEPTH, axis=1)[:, ::DEPTH]
            found = (windows.reshape(-1, WIDTH * DEPTH) @ self.weights["filters"]).reshape(len(codes), SEGMENT, FILTERS)
            found[~inside[:, :SEGMENT]] = -np.inf
            first = found.argmax(axis=1)
            best[part] = np.take_along_axis(found, first[:, None], axis=1)[:, 0]
            where[part] = starts[part, None] + first
        return best, where

    def look(self, texts: Texts) -> Chunks:
        """Apply all layers to every chunk of every text that has a byte."""
        sizes = np.diff(texts.offsets)
        counts = -(-sizes // SEGMENT)
        edges = np.concatenate([[0], np.cumsum(counts)])
        text = owners(edges)
        starts = texts.offsets[text] + (np.arange(len(text)) - edges[text]) * SEGMENT
        ends = texts.offsets[text + 1]
        best, where = self._responses(texts.data, starts, ends)

        follows = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
        first = np.flatnonzero(follows | (counts[text] == 1))  # a chunk is a segment and the next one of its text, if any
        second = first + follows[first]
        later = best[second] > best[first]
        filled = (np.minimum(ends[first], starts[first] + 2 * SEGMENT) - starts[first]) / (2 * SEGMENT)
        pooled = np.maximum(np.where(later, best[second], best[first]) + self.weights["bias"], 0)
        pooled = np.column_stack([pooled, filled]).astype(np.float32)
        hidden = np.maximum(pooled @ self.weights["dense"] + self.weights["dense_bias"], 0)
        return Chunks(text[first], np.where(later, where[second], where[first]), pooled, hidden, hidden @ self.weights["last"] + self.weights["last_bias"])

    def poorest(self, texts: Texts, chunks: Chunks) -> np.ndarray:
        """The poorest chunk of each text, or -1 for a text without bytes."""
        order = np.lexsort((chunks.poor, chunks.text))
        last = np.searchsorted(chunks.text[order], np.arange(len(texts)), side="right") - 1
        return np.where(np.diff(texts.offsets) > 0, order[last] if len(order) else -1, -1)

    def scores(self, texts: Texts) -> np.ndarray:
        """The probability that each text is good; one half for a text without bytes."""
        chunks = self.look(texts)
        poorest = self.poorest(texts, chunks)
        poor = np.append(chunks.poor, np.float32(0))[poorest].astype(np.float64)
        return 1 / (1 + np.exp(np.clip(poor, -500, 500)))

    def gradients(self, texts: Texts, good: np.ndarray, poor_weight: float) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss over a block of texts that all have bytes."""
        chunks = self.look(texts)
        chosen = self.poorest(texts, chunks)
        hidden, pooled, window = chunks.hidden[chosen], chunks.pooled[chosen], chunks.window[chosen]
        probability = 1 / (1 + np.exp(-np.clip(chunks.poor[chosen], -50, 50)))
        error = ((probability - (1 - good)) * np.where(good > 0, 1, poor_weight) / len(good)).astype(np.float32)
        to_hidden = error[:, None] * self.weights["last"] * (hidden > 0)
        to_pooled = (to_hidden @ self.weights["dense"].T)[:, :FILTERS] * (pooled[:, :FILTERS] > 0)

        at = window[..., None] + np.arange(WIDTH)
        codes = np.where(at < texts.offsets[1:, None, None], texts.data[np.minimum(at, len(texts.data) - 1)], 0)
        seen = self.weights["bytes"][codes].reshape(len(good), FILTERS, WIDTH * DEPTH)
        to_bytes = np.zeros_like(self.weights["bytes"])
        np.add.at(to_bytes, codes.reshape(-1), (to_pooled[..., None] * self.weights["filters"].T).reshape(-1, DEPTH))
        return {
            "bytes": to_bytes,
            "filters": np.einsum("tf,tfk->kf", to_pooled, seen),
            "bias": to_pooled.sum(axis=0),
            "dense": pooled.T @ to_hidden,
            "dense_bias": to_hidden.sum(axis=0),
            "last": hidden.T @ error,
            "last_bias": error.sum(keepdims=True),
        }


def as_block(texts: list[bytes]) -> Texts:
    return Texts(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64), 0)


def train(texts: list[bytes], good: list[int], steps: int = 400, batch: int = 64, rate: float = 0.01, poor_weight: float = 2.0, seed: int = 0) -> ConvNet:
    """Fit a network with Adam steps on random batches; without texts of both kinds it scores every text one half."""
    kept = [i for i, text in enumerate(texts) if text]
    net = ConvNet(_initial(seed))
    if len({good[i] for i in kept}) < 2:
        net.weights["last"][:] = 0
        return net
    rng, labels = np.random.default_rng(seed), np.array(good, np.float32)
    mean = {name: np.zeros_like(w) for name, w in net.weights.items()}
    square = {name: np.zeros_like(w) for name, w in net.weights.items()}
    order: list[int] = []
    for step in range(1, steps + 1):
        if len(order) < min(batch, len(kept)):
            order += rng.permutation(kept).tolist()
        chosen, order = order[:batch], order[batch:]
        pace = rate * min(1, step / 20) * (1 - 0.95 * step / steps)
        for name, gradient in net.gradients(as_block([texts[i] for i in chosen]), labels[chosen], poor_weight).items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient**2 - square[name])
            net.weights[name] -= (pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net
