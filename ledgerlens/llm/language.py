"""Language identification by naive Bayes over hashed character n-grams.

Texts are read in lower case with everything but letters as a space.  Runs of
one to three characters are hashed into a fixed number of buckets and counted
per language over all labelled documents.  The matrix of log probabilities,
languages times buckets, goes to every executor; a text's score for a language
is the sum over its n-grams.  The matrix takes half a megabyte per language, so
only the most frequent languages are learned, up to a number that can be set.

Defined cases: a text without a letter (NULL and empty ones too) is ``und``
with score 0, as is every text if nothing was learned; equal scores go to the
first language by name; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_groups

UNKNOWN = "und"
LONGEST = 3
BUCKET_BITS = 16
SMOOTHING = 0.5
BATCH_CHARACTERS = 500_000
MOST_LANGUAGES = 200
# Odd 32-bit multipliers that spread the characters of an n-gram over the buckets.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, one row per length, and the place where each text's begin.

    Every text has spaces in front and the last one also behind it, as many as
    keep n-grams from reaching into the next text.
    """
    margin = " " * (LONGEST - 1)
    padded = [margin + text.lower() for text in texts]
    points = np.frombuffer("".join([*padded, margin]).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, np.uint32(32))
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    size = len(points) - len(margin)
    grams = np.zeros((LONGEST, size), np.uint32)
    rolling = np.zeros(size, np.uint32)
    for length in range(LONGEST):
        rolling += points[length : length + size] * MULTIPLIERS[length]
        grams[length] = ((rolling ^ (rolling >> np.uint32(15))) * MULTIPLIERS[0]) >> np.uint32(32 - BUCKET_BITS)
    return grams, starts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # Row per language: log probability of each bucket; and of the language itself.
    log_grams: np.ndarray
    log_priors: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        grams, starts = gram_buckets(texts)
        scores = np.stack([np.add.reduceat(row[grams].sum(axis=0), starts) for row in self.log_grams]) + self.log_priors[:, None]
        scores -= scores.max(axis=0)
        best, probability = scores.argmax(axis=0), 1 / np.exp(scores).sum(axis=0)
        known = np.array([any(map(str.isalpha, text)) for text in texts])
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], np.where(known, probability, 0)


def learn_languages(labelled: DataFrame, most_languages: int = MOST_LANGUAGES) -> LanguageModel:
    """Count the n-grams of all rows of ``labelled`` (``text``, ``lang``) whose language is known.

    If there are more than ``most_languages``, those with the fewest rows are not learned.
    What reaches the driver is one count per language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for language in table["lang"].unique().to_pylist():
                own = totals.setdefault(language, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                texts = table.filter(pa.compute.equal(table["lang"], language))["text"]
                own[-1] += len(texts)
                for group in text_groups(texts, BATCH_CHARACTERS):
                    own[:-1] += np.bincount(gram_buckets(group)[0].ravel(), minlength=1 << BUCKET_BITS)
        for language, own in totals.items():
            buckets = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(buckets), "bucket": buckets, "n": own[buckets]})

    known = labelled.filter(F.col("lang").isNotNull()).select("lang", "text")
    learned = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    rows = known.join(F.broadcast(learned), "lang", "left_semi")
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    grams = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    rows_of_counts = pa.compute.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    grams[rows_of_counts, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    documents, grams = grams[:, -1], grams[:, :-1] + SMOOTHING
    return LanguageModel(languages, np.log(grams / grams.sum(axis=1, keepdims=True)), np.log(documents / max(documents.sum(), 1)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, from ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        languages: list[str] = []
        scores = [np.zeros(0)]
        for group in text_groups(texts, BATCH_CHARACTERS):
            names, probabilities = shared.value.predict(group)
            languages += names
            scores.append(probabilities)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    found = docs.withColumn("__found", identify("text"))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")
