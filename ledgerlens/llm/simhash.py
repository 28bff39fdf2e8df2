"""Near-duplicate documents by SimHash fingerprints of 64 bits that differ in two bits at most.

A fingerprint is cut into three segments.  Two differing bits leave at least
one segment equal, and the segment after some equal one differs in one bit at
most: whichever way two errors fall, one of the three (equal, next) pairs holds.
So a bucket is named by one whole segment and a Golay codeword of the next.
Each fingerprint stands in three buckets and looks into those of all codewords
near it; candidates are joined by bucket and verified bit by bit.

Equal fingerprints are merged before the join.  Buckets that hold very many
different fingerprints are not joined, since that would make all their pairs:
their members are linked through the 65 strings within one bit of each, which
two fingerprints share exactly if they differ in two bits at most.

Defined cases: a NULL or empty text has fingerprint zero and is linked like any
other; a text of one or two words is one shingle; repeated rows are copies;
documents without ``doc_id``, or that share one, are told apart by their texts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.golay import near_codewords, nearest_codeword
from ledgerlens.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
# Lowest bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
CROWDED = 64
ROW_KEY = "_row_key"
BUCKETS = T.ArrayType(T.LongType())
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text, as a signed 64-bit number."""
    # Both methods of bytes know ASCII only: A-Z, and the white space characters 9 to 13 and 32.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, shingles, _BLOCK):
        block = words[start : start + _BLOCK + shingle_words - 1]
        joined = [b" ".join(block)]
        if len(block) > shingle_words:
            joined = map(b" ".join, zip(*(block[k:] for k in range(shingle_words)), strict=False))
        hashes = b"".join(map(xxhash.xxh64_digest, joined, repeat(HASH_SEED)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *keys: str) -> DataFrame:
    """``(doc_id, *keys, fingerprint)`` of every document, the fingerprint as a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", *keys, fingerprint("text").alias("fingerprint"))


def _segments(values: pd.Series) -> list[np.ndarray]:
    bits = values.to_numpy(np.int64)
    return [(bits >> low) & ((1 << length) - 1) for low, length in SEGMENTS]


def _bucket(table: int, whole: np.ndarray, codeword: np.ndarray) -> np.ndarray:
    return (whole * len(SEGMENTS) + table) << 12 | codeword


@F.pandas_udf(BUCKETS)
def own_buckets(values: pd.Series) -> pd.Series:
    parts = _segments(values)
    keys = [_bucket(t, parts[t], nearest_codeword(parts[(t + 1) % 3])) for t in range(3)]
    return pd.Series(list(np.stack(keys, axis=1)))


@F.pandas_udf(BUCKETS)
def near_buckets(values: pd.Series) -> pd.Series:
    parts = _segments(values)
    keys = [_bucket(t, parts[t][:, None], near_codewords(parts[(t + 1) % 3])) for t in range(3)]
    return pd.Series([np.unique(row) for row in np.concatenate(keys, axis=1)])


def _links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Links between fingerprints two bits apart or less, one per member of each shared neighbour."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    one_bit_off = F.transform(bits, lambda bit: F.col("fingerprint").bitwiseXOR(bit))
    around = F.explode(F.concat(F.array("fingerprint"), one_bit_off)).alias("neighbour")
    # At most 65 different fingerprints lie within one bit of a neighbour.
    members = prints.select("fingerprint", around).groupBy("neighbour").agg(F.collect_list("fingerprint").alias("members"))
    return members.filter(F.size("members") > 1).select(F.array_min("members").alias("a"), F.explode("members").alias("b"))


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints at most two bits apart.

    ``crowded`` is the number of fingerprints from which a bucket is linked
    through neighbours; it changes the amount of work, not what is connected.
    """
    own = materialize(prints.select("fingerprint", F.explode(own_buckets("fingerprint")).alias("bucket")), "simhash-own")
    near = materialize(prints.select("fingerprint", F.explode(near_buckets("fingerprint")).alias("bucket")), "simhash-near")
    full = materialize(own.groupBy("bucket").count().filter(F.col("count") > crowded).select("bucket"), "simhash-crowded")
    # Every bucket of a fingerprint is also one that it looks into.
    in_crowd = near.join(full, "bucket", "left_semi").select("fingerprint").distinct()
    candidates = near.join(full, "bucket", "left_anti").join(own.withColumnRenamed("fingerprint", "other"), "bucket")
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = candidates.filter((F.col("fingerprint") < F.col("other")) & (differing <= 2))
    return pairs.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).union(_links_by_neighbours(in_crowd))


def _grouped(prints: DataFrame, crowded: int) -> DataFrame:
    """Fingerprinted documents with the ``component_id`` and the ``root`` of their group.

    The root is a fingerprint, so no two groups share it, whatever ids their documents have.
    """
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), crowded))
    rooted = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id", "root"), "simhash-labels")
    return prints.join(labels, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, crowded: int = CROWDED) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints, the document's own included.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-fingerprints")
    return _grouped(prints, crowded).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``."""
    keyed = docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))
    prints = materialize(fingerprints(keyed, shingle_words, ROW_KEY), "simhash-fingerprints")
    # Rows without id come last; equal ids are ordered by fingerprint, then by text.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", ROW_KEY)
    first = _grouped(prints, CROWDED).groupBy("root").agg(F.min(order).alias("first")).select(f"first.{ROW_KEY}")
    return keyed.join(first, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY, "doc_id"]).select(*docs.columns)
