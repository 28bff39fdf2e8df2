"""Learned document quality: random-indexing word vectors, pooled and judged by a small network.

Every word has a fixed sparse random vector, and its learned vector is the sum
of those of its neighbours over the whole corpus, so words used alike look
alike.  Words and runs of symbols are hashed into a fixed number of rows, which
bounds the table that goes to every executor.  A document is the mean vector of
its words, the mean vector of its different words, and three figures on length
and repetition.  A network with one hidden layer turns that into a probability,
whose temperature is set on labelled rows that the training did not see.

Labels are read from a bounded sample of rows; word vectors, from all texts.

Defined cases: a NULL or empty text has no words and gets a score like any
other; without labelled rows every score is 0.5; labels other than 0 and 1 are
left out; repeated rows are scored alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_groups

TOKEN = re.compile(r"\w+|[^\w\s]+")
ROWS, DIMENSIONS = 1 << 14, 32
# Neighbours on each side, and entries other than zero in a word's random vector.
REACH, ENTRIES = 2, 2
BATCH_CHARACTERS = 1_000_000
REMEMBERED = 500_000
SAMPLE_ROWS = 20_000


class TokenHashes(dict):
    """32-bit hashes of the tokens met lately."""

    def __missing__(self, token: str) -> int:
        self[token] = value = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


@cache
def _token_hashes() -> TokenHashes:
    return TokenHashes()


def hash_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, and for each token the number of its text."""
    known = _token_hashes()
    if len(known) > REMEMBERED:
        known.clear()
    hashes = [np.fromiter(map(known.__getitem__, TOKEN.findall(text)), np.uint32) for text in texts]
    return np.concatenate(hashes), np.repeat(np.arange(len(texts)), list(map(len, hashes)))


def context_sums(texts: list[str]) -> np.ndarray:
    """For every row of the word table the sum of its neighbours' random vectors."""
    hashes, owners = hash_tokens(texts)
    rows = (hashes % ROWS).astype(np.int64) * DIMENSIONS
    total = np.zeros(ROWS * DIMENSIONS)
    for entry in range(ENTRIES):
        mixed = (hashes * np.uint32(0x9E3779B1 + 2 * entry)) >> np.uint32(16)
        places, signs = mixed % DIMENSIONS, np.where(mixed & 0x8000, 1.0, -1.0)
        for distance in range(1, REACH + 1):
            near = owners[distance:] == owners[:-distance]
            for word, neighbour in ((slice(distance, None), slice(None, -distance)), (slice(None, -distance), slice(distance, None))):
                total += np.bincount(rows[word] + places[neighbour], signs[neighbour] * near, ROWS * DIMENSIONS)
    return total.reshape(ROWS, DIMENSIONS)


def learn_word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all rows of the word table, from every text of the table."""
    columns = [f"d{i}" for i in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, DIMENSIONS))
        for batch in batches:
            for group in text_groups(batch["text"], BATCH_CHARACTERS):
                total += context_sums(group)
        used = np.flatnonzero(total.any(axis=1))
        # Whole numbers, so that the sum is the same in any order.
        values = total[used].astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, values.T)], ["word", *columns])

    partial = texts.select("text").mapInArrow(count, ", ".join(f"{name} long" for name in ["word", *columns]))
    sums = partial.groupBy("word").agg(*(F.sum(name).alias(name) for name in columns)).toArrow()
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    vectors[sums["word"].to_numpy()] = np.stack([sums[name].to_numpy() for name in columns], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _distinct(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Places of the first occurrence of each value within its text."""
    return np.unique(owners.astype(np.uint64) << np.uint64(32) | values, return_index=True)[1]


def document_features(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """One row of pooled word vectors and figures per text."""
    hashes, owners = hash_tokens(texts)
    count = lambda of: np.bincount(of, minlength=len(texts))

    def pooled(rows: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.stack([np.bincount(of, vectors[rows, i], len(texts)) for i in range(DIMENSIONS)], axis=1)
        return sums / np.maximum(count(of), 1)[:, None]

    rows = hashes % ROWS
    first = _distinct(hashes, owners)
    # Three words in a row, hashed; repeated passages leave few different ones.
    triples = hashes[2:] * np.uint32(3) ^ hashes[1:-1] * np.uint32(0x85EBCA77) ^ hashes[:-2] * np.uint32(0xC2B2AE3D)
    own = owners[2:] == owners[:-2]
    triples, triple_owners = triples[own], owners[2:][own]
    new_triples = triple_owners[_distinct(triples, triple_owners)]
    words = count(owners)
    shares = [np.log1p(words), count(owners[first]) / np.maximum(words, 1), count(new_triples) / np.maximum(count(triple_owners), 1)]
    return np.column_stack([pooled(rows, owners), pooled(rows[first], owners[first]), *shares])


@dataclass
class Network:
    """One hidden layer over standardised features, with a temperature for its output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, rate: float = 0.003) -> Network:
    """Fit the weights on four fifths of the rows with Adam, and the temperature on the rest."""
    rng = np.random.default_rng(0)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    mean, scale = features[used].mean(axis=0), features[used].std(axis=0) + 1e-6
    sizes = [(features.shape[1], hidden), (hidden,), (hidden,), ()]
    net = Network(mean, scale, [rng.normal(0, (2 / size[0]) ** 0.5, size) if i in (0, 2) else np.zeros(size) for i, size in enumerate(sizes)])
    moments = [[np.zeros(size), np.zeros(size)] for size in sizes]
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        for start in range(0, len(used), 128):
            rows = used[start : start + 128]
            x = (features[rows] - mean) / scale
            w1, b1, w2, _ = net.weights
            active = np.maximum(x @ w1 + b1, 0)
            error = (net.probability(features[rows]) - labels[rows]) / len(rows)
            back = np.outer(error, w2) * (active > 0)
            step += 1
            for i, slope in enumerate([x.T @ back + 1e-4 * w1, back.sum(axis=0), active.T @ error + 1e-4 * w2, error.sum()]):
                first, second = moments[i]
                moments[i] = first, second = [0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2]
                net.weights[i] = net.weights[i] - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(features[held]), labels[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -1, 1) * logits / t).mean()
        # From 1 up: rows that happen to be told apart perfectly are no reason for more certainty.
        net.temperature = float(min(np.geomspace(1, 8, 61), key=loss))
    return net


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network | None

    def score(self, texts: list[str]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), 0.5)
        return self.network.probability(document_features(texts, self.vectors))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Word vectors from all of ``docs``, the network from up to ``sample_rows`` rows of ``labels``.

    ``labels`` has ``doc_id`` and ``quality``; the sample is the rows whose ids
    come first by hash, so it does not depend on the order of the table.
    """
    vectors = learn_word_vectors(docs)
    usable = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    names = [f"f{i}" for i in range(2 * DIMENSIONS + 3)]
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for group in text_groups(batch["text"], BATCH_CHARACTERS):
                rows = document_features(group, shared.value)
                keys = batch.slice(start, len(group)).select(["doc_id", "quality"]).columns
                start += len(group)
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, rows.T)], ["doc_id", "quality", *names])

    # At most ``sample_rows`` ids, so they fit on every executor.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, " + ", ".join(f"{name} double" for name in names)
    rows = labelled.mapInArrow(features, schema).toArrow().sort_by([(name, "ascending") for name in ["doc_id", *names]])
    if not len(rows):
        return QualityModel(vectors, None)
    table = np.stack([rows[name].to_numpy() for name in names], axis=1)
    return QualityModel(vectors, train_network(table, rows["quality"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        groups = text_groups(texts, BATCH_CHARACTERS)
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(group) for group in groups)]))

    return docs.withColumn("score", score("text"))
