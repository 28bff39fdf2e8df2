"""Held-out accuracy of the quality model on invented texts, and its parts."""

from __future__ import annotations

import random
import zlib

import numpy as np

from ledgerlens.llm import quality_model
from ledgerlens.llm.quality_model import context_sums, learn_quality, score_quality


def text(rng: random.Random, good: bool) -> str:
    """Invented prose; bad texts repeat a passage or have symbols stuck to their words."""
    words = ["".join(rng.choices(["the", "ing", "er", "and", "on"], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 80))]
    if good:
        return " ".join(words)
    return " ".join(words[:8] * 6) if rng.random() < 0.5 else "*** ".join(words)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(11)
    rows = [(i, text(rng, i % 5 > 0), int(i % 5 > 0)) for i in range(1500)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(-1, None), (-2, ""), (-3, "word " * 60_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 1000] + [(0, 0), (5, None), (6, 7), (9999, 1)], "doc_id long, quality int")
    model = learn_quality(docs, labels)
    scores = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert len(scores) == 1503 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows if i >= 1000]) > 0.95
    again = learn_quality(docs.repartition(5), labels)
    assert np.array_equal(model.vectors, again.vectors)


def test_context_sums_do_not_cross_texts(monkeypatch):
    texts = ["a b c d", "", "b a", "x", "c c c"]
    assert np.array_equal(context_sums(texts), sum(context_sums([t]) for t in texts))
    assert not context_sums(["alone"]).any()


def random_vector(word: str) -> np.ndarray:
    """A word's sparse vector, with numbers of Python."""
    vector = np.zeros(quality_model.DIMENSIONS)
    for entry in range(quality_model.ENTRIES):
        mixed = (zlib.crc32(word.encode()) * (0x9E3779B1 + 2 * entry) % 2**32) >> 16
        vector[mixed % quality_model.DIMENSIONS] += 1 if mixed & 0x8000 else -1
    return vector


def test_pooled_vectors_equal_sums_word_by_word():
    rng = random.Random(12)
    texts = ["".join(rng.choices(["red ", "blue ", "green ", "*** ", "é"], k=rng.randrange(0, 30))) for _ in range(20)]
    words = [quality_model.TOKEN.findall(text) for text in texts]
    row = lambda word: zlib.crc32(word.encode()) % quality_model.ROWS
    sums = np.zeros((quality_model.ROWS, quality_model.DIMENSIONS))
    for own in words:
        for i, word in enumerate(own):
            for j in range(max(0, i - quality_model.REACH), min(len(own), i + quality_model.REACH + 1)):
                if i != j:
                    sums[row(word)] += random_vector(own[j])
    assert np.array_equal(context_sums(texts), sums)
    found = quality_model.document_features(texts, sums)
    for own, features in zip(words, found, strict=True):
        for start, pool in ((0, own), (quality_model.DIMENSIONS, set(own))):
            mean = np.mean([sums[row(word)] for word in pool], axis=0) if pool else np.zeros(quality_model.DIMENSIONS)
            assert np.allclose(features[start : start + quality_model.DIMENSIONS], mean)
        triples = list(zip(own, own[1:], own[2:], strict=False))
        shares = [np.log1p(len(own)), len(set(own)) / max(len(own), 1), len(set(triples)) / max(len(triples), 1)]
        assert np.allclose(features[-3:], shares)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, learn_quality(docs, labels)).first().score == 0.5
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels)).count() == 0
    assert quality_model.learn_word_vectors(docs.limit(0)).shape == (quality_model.ROWS, quality_model.DIMENSIONS)
