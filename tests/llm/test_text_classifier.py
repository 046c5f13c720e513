"""The convolutional text classifier: against plain loops, numeric gradients and held-out texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tracewright.llm import convnet, text_classifier
from tracewright.llm.convnet import ConvNet, as_block, train


def plain_score(net: ConvNet, text: bytes) -> float:
    """The network's verdict on one text, window by window."""
    w, filled = net.weights, text + bytes(convnet.WIDTH)
    responses = [np.concatenate([w["bytes"][b] for b in filled[i : i + convnet.WIDTH]]) @ w["filters"] for i in range(len(text))]
    segments = [responses[i : i + convnet.SEGMENT] for i in range(0, len(text), convnet.SEGMENT)]
    chunks = [a + b for a, b in zip(segments, segments[1:])] or segments
    poor = []
    for chunk in chunks:
        pooled = np.append(np.maximum(np.max(chunk, axis=0) + w["bias"], 0), len(chunk) / (2 * convnet.SEGMENT))
        poor.append(np.maximum(pooled @ w["dense"] + w["dense_bias"], 0) @ w["last"] + w["last_bias"][0])
    return float(1 / (1 + np.exp(max(poor)))) if poor else 0.5


def made_up_text(rng: random.Random, good: bool, words: int) -> str:
    prose = ["".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    if not good:
        low = rng.randrange(max(1, words - 30))
        prose[low : low + 30] = [f"{word}$$" for word in prose[low : low + 30]]
    return " ".join(prose)


def test_scores_equal_plain_loops():
    rng = random.Random(1)
    texts = [bytes(rng.randrange(256) for _ in range(n)) for n in (1, 4, 0, 255, 256, 257, 700, 0, 1500)]
    net = ConvNet()
    assert net.scores(as_block(texts)) == pytest.approx([plain_score(net, t) for t in texts], rel=1e-4)
    assert len(net.scores(as_block([]))) == 0


def test_gradients_equal_differences():
    rng = random.Random(2)
    block = as_block([bytes(rng.randrange(97, 110) for _ in range(n)) for n in (3, 300, 900, 40)])
    good, net = np.array([1, 0, 0, 1], np.float32), ConvNet()
    loss = lambda: float(-(np.where(good > 0, np.log(s := net.scores(block)), 2 * np.log(1 - s))).mean())
    for name, gradient in net.gradients(block, good, 2.0).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = net.weights[name][at], 1e-3
        net.weights[name][at] = kept + step
        above = loss()
        net.weights[name][at] = kept - step
        slope = (above - loss()) / (2 * step)
        net.weights[name][at] = kept
        assert gradient[at] == pytest.approx(slope, rel=0.05, abs=1e-4)


def test_held_out_texts(spark, no_docs):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, i % 4 > 0, rng.randint(40, 700)), "k") for i in range(700)]
    docs = spark.createDataFrame([*rows, (None, None, "k"), (9000, "", "k"), (9000, "", "k"), (9001, None, "k")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*[(i, int(i % 4 > 0)) for i in range(500)], (3, 1), (9001, 0), (None, 1), (7, None)], "doc_id long, quality int")
    net = text_classifier.fit_classifier(docs, labels)
    found = text_classifier.score_texts(docs, net).collect()
    assert len(found) == 704 and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id is not None and 500 <= r.doc_id < 700]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 > 0) for r in held_out]) > 0.97
    assert [r.score for r in found if r.doc_id in (None, 9000, 9001)] == [0.5] * 4
    assert text_classifier.score_texts(no_docs, net).count() == 0


def test_sample_is_bounded_and_needs_both_kinds(spark, no_docs):
    docs = spark.createDataFrame([(i % 900, "x" * (i % 9000)) for i in range(1800)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(900)], "doc_id long, quality int")
    sample = text_classifier.labelled_sample(docs, labels, 200).collect()
    assert 100 < len(sample) < 300 and max(len(r.text) for r in sample) <= text_classifier.SAMPLE_CHARS
    assert {r.score for r in text_classifier.score_texts(docs, text_classifier.fit_classifier(docs, labels)).collect()} == {0.5}
    untaught = text_classifier.fit_classifier(no_docs, labels.limit(0))
    assert untaught.scores(as_block([b"any", b""])).tolist() == [0.5, 0.5]


def test_training_repeats_itself():
    texts = [b"plain words here", b"%% && ##"] * 20
    assert train(texts, [1, 0] * 20, steps=20).to_bytes() == train(texts, [1, 0] * 20, steps=20).to_bytes()
