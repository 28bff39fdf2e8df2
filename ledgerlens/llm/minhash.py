"""Near-duplicate documents by the similarity of their sets of word shingles.

Every set gets a fast similarity sketch: in round after round its members are
thrown into bins by new hashes, and a bin keeps the first and smallest value
that it gets.  Rounds that name their bin follow, so that none stays empty.
Two sketches agree in a place with the probability of the sets' similarity, and
the share of agreeing places is as concentrated as for independent hashes.
Bands of places name buckets, and sets that share a bucket are candidates.

Links are confirmed on the full sets.  Comparing all members of a bucket would
make all pairs of a large group, so it is done in two steps.  First each set is
compared with one other only, the one of its buckets that shares most.  Where a
bucket still holds several groups, its sets are described by how they differ
from the shingles usual among them.  They are compared if they have one of their
rarest differences in common and enough differences follow it in both; similar
sets always do, or both are similar to the set nearest to the usual shingles.

Defined cases: a text with fewer words than a shingle is one shingle; a NULL
text or one without words has the empty set, which is linked with nothing;
repeated rows are copies; a row without ``doc_id`` is grouped like any other,
and a group without any id has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import text_groups
from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BINS = 128
# Chance that two sets just similar enough share no bucket.
MISSED = 1e-6
# Up to so many document ids go to every executor when the sets are read; beyond it both sides are shuffled.
BROADCAST_IDS = 2_000_000
# 64 bits each, a power of two.
PARITY_WORDS = 4
_BLOCK = 1 << 16
# Length of the texts whose sets a task holds at once.
_CHARACTERS = 4_000_000
_ROUND_BITS, _BIN_BITS = 8, 7
_EMPTY = np.uint64(2**64 - 1)
_SEEDS = np.random.default_rng(13).integers(0, 2**63, 2 * BINS, dtype=np.uint64)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted hashes of the different shingles of a text."""
    # Both methods of bytes know ASCII only: A-Z, and the white space characters 9 to 13 and 32.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    found = [np.empty(0, np.uint64)]
    for start in range(0, max(len(words) - shingle_words + 1, min(len(words), 1)), _BLOCK):
        block = words[start : start + _BLOCK + shingle_words - 1]
        joined = [b" ".join(block)]
        if len(block) > shingle_words:
            joined = map(b" ".join, zip(*(block[k:] for k in range(shingle_words)), strict=False))
        found.append(np.unique(np.frombuffer(b"".join(map(xxhash.xxh64_digest, joined)), np.uint64)))
    return np.unique(np.concatenate(found))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def similarity_sketch(members: np.ndarray) -> np.ndarray:
    """The ``BINS`` values of a set that is not empty."""
    lowest = np.full(BINS, _EMPTY)
    # Small sets need many rounds, so several are done at once; more than needed change nothing.
    at_once = max(1, 6 * BINS // len(members))
    for first in range(0, 2 * BINS, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * BINS), dtype=np.uint64)[:, None]
        for start in range(0, len(members), _BLOCK):
            hashes = _mixed(members[None, start : start + _BLOCK] ^ _SEEDS[rounds])
            places = np.where(rounds < BINS, hashes >> np.uint64(64 - _BIN_BITS), rounds - np.uint64(BINS))
            values = (rounds << np.uint64(64 - _ROUND_BITS)) | (hashes & np.uint64(2 ** (64 - _ROUND_BITS) - 1))
            np.minimum.at(lowest, places.ravel().astype(np.int64), values.ravel())
        if lowest.max() < _EMPTY:
            break
    return lowest


def band_rows(percent: int) -> int:
    """Most places a band can have so that similar sets share one of the bands but for a chance of ``MISSED``."""
    fits = [rows for rows in range(1, BINS + 1) if (1 - (percent / 100) ** rows) ** (BINS // rows) <= MISSED]
    return max(fits, default=1)


def bucket_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    bands = sketch[: BINS // rows * rows].reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        keys = _mixed(keys ^ bands[:, k])
    return keys.view(np.int64)


def _set_id(members: np.ndarray) -> int | None:
    return int.from_bytes(xxhash.xxh64_digest(members), "big", signed=True) if len(members) else None


def _sketched(text: Column, shingle_words: int, percent: int) -> Column:
    rows = band_rows(percent)

    @F.pandas_udf("n_shingles long, set_id long, buckets array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sizes, ids, buckets = [], [], []
        for text in texts:
            members = shingle_set(text, shingle_words)
            sizes.append(len(members))
            ids.append(_set_id(members))
            buckets.append(bucket_keys(similarity_sketch(members), rows) if len(members) else None)
        # Int64 keeps large ids exact beside missing ones.
        return pd.DataFrame({"n_shingles": sizes, "set_id": pd.Series(ids, dtype="Int64"), "buckets": pd.Series(buckets, dtype=object)})

    return sketch(text)


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``(set_id, shingles)`` of the wanted sets, whose ``first_id`` names a document that has them."""

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch["text"], _CHARACTERS):
                sets = [own for text in texts if len(own := shingle_set(text, shingle_words))]
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                shingles = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.int64()), shingles], ["set_id", "shingles"])

    ids = wanted.select("first_id").distinct()
    if wanted.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = texts.select("text").mapInArrow(members, "set_id long, shingles array<long>")
    return sets.groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    of_a = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    of_b = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    return both.filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Every set with that set of its buckets which shares most with others."""
    reach = shared.groupBy("set_id").agg(F.sum("members").alias("reach"))
    ranked = shared.join(reach, "set_id").select("bucket", F.struct("reach", "set_id").alias("rank"))
    centres = ranked.groupBy("bucket").agg(F.max("rank").alias("centre"))
    nearest = shared.join(centres, "bucket").groupBy("set_id").agg(F.max("centre").alias("centre"))
    return nearest.select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).filter("a != b")


def _differences(sets: DataFrame, unsettled: DataFrame, percent: int) -> DataFrame:
    """Every set of ``unsettled`` as the shingles by which it differs from its cluster's usual ones.

    Usual are those that more than half of the cluster's sets have.  Two sets are similar enough if
    twice the differences they share, times ``100 + percent``, reach the sum of their ``distance``.
    """
    owned = sets.join(unsettled, "set_id")
    members = unsettled.groupBy("cluster").agg(F.count("*").alias("members"))
    owners = owned.select("cluster", F.explode("shingles").alias("shingle")).groupBy("cluster", "shingle").agg(F.count("*").alias("owners"))
    usual = owners.join(members, "cluster").filter("2 * owners > members").groupBy("cluster").agg(F.collect_list("shingle").alias("usual"))
    known = F.coalesce("usual", F.array().cast("array<long>"))
    differing = F.concat(F.array_except("shingles", known), F.array_except(known, "shingles")).alias("differing")
    found = owned.join(usual, "cluster", "left").select("cluster", "set_id", "group", F.size("shingles").alias("n"), differing)
    return found.withColumn("distance", (100 + percent) * F.size("differing") - (100 - percent) * F.col("n"))


def _nearest_pairs(differences: DataFrame) -> DataFrame:
    """Every set that is similar to its cluster's nearest to the usual shingles whatever they share, with that one.

    Any two sets that are similar without sharing a difference are both similar to the nearest.
    """
    nearest = differences.groupBy("cluster").agg(F.min(F.struct("distance", "set_id")).alias("nearest"))
    sure = differences.join(nearest, "cluster").filter("distance + nearest.distance <= 0 AND set_id != nearest.set_id")
    return sure.select(F.col("set_id").alias("a"), F.col("nearest.set_id").alias("b"))


def _rare_difference_pairs(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that can be similar, by the rarest differences they share.

    In an order common to all, a difference that two sets share and before which they share none
    leaves only the differences from there on to agree.
    """
    # Whether each of some bits is set by an odd number of differences; bits that are not alike in
    # two sets stand for at least as many differences between them.
    odd = "aggregate(differing, 0L, (bits, s) -> bits ^ if((shiftright(s, 6) & {last}) = {k}, shiftleft(1L, int(s & 63)), 0L))"
    parity = [f"parity_{k}" for k in range(PARITY_WORDS)]
    differences = differences.withColumns({name: F.expr(odd.format(last=PARITY_WORDS - 1, k=k)) for k, name in enumerate(parity)})
    columns = ["cluster", "set_id", "group", "n", "distance", *parity]
    # Differences that a similar set need not share.
    spare = F.floor((100 - percent) * F.col("n") / percent) if percent else F.size("differing")
    listed = differences.select(*columns, F.size("differing").alias("d"), spare.alias("spare"), F.explode("differing").alias("shingle"))
    known = listed.groupBy("cluster", "shingle").agg(F.count("*").alias("owners")).filter("owners > 1")
    order = F.sort_array(F.collect_list(F.struct("owners", "shingle"))).alias("common")
    ordered = listed.join(known, ["cluster", "shingle"]).groupBy(*columns, "d", "spare").agg(order)
    # Differences that no other set has come first and need not be listed.
    placed = ordered.select(*columns, "d", "spare", (F.col("d") - F.size("common")).alias("alone"), F.posexplode("common").alias("at", "entry"))
    before = F.col("alone") + F.col("at")
    first = placed.filter(before <= F.col("spare")).select(*columns, (F.col("d") - before).alias("left"), F.col("entry.shingle").alias("shingle"))
    first = materialize(first, "minhash-rare")
    other = first.select(*[F.col(name).alias(f"other_{name}") for name in first.columns])
    can_be_similar = 2 * (100 + percent) * F.least("left", "other_left") >= F.col("distance") + F.col("other_distance")
    unlike = reduce(add, (F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in parity))
    can_be_similar &= (100 + percent) * unlike <= (100 - percent) * (F.col("n") + F.col("other_n"))
    different = (F.col("set_id") < F.col("other_set_id")) & (F.col("group") != F.col("other_group"))
    same = (F.col("cluster") == F.col("other_cluster")) & (F.col("shingle") == F.col("other_shingle"))
    pairs = first.join(other, same & different & can_be_similar)
    return pairs.select(F.col("set_id").alias("a"), F.col("other_set_id").alias("b")).distinct()


def _set_links(docs: DataFrame, classes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all different sets which similar sets connect."""
    banded = classes.select("set_id", F.explode("buckets").alias("bucket"))
    full = banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = materialize(banded.join(full, "bucket"), "minhash-buckets")
    candidates = classes.select("set_id", "first_id").join(shared.select("set_id").distinct(), "set_id", "left_semi")
    sets = materialize(_full_sets(docs, candidates, shingle_words), "minhash-sets")
    links = materialize(_confirmed(_central_pairs(shared), sets, percent), "minhash-links")
    groups = connected_components(links)
    grouped = shared.join(groups, shared["set_id"] == groups["node"], "left").select("bucket", "set_id", F.coalesce("root", "set_id").alias("group"))
    of_bucket = [F.min("group").alias("low"), F.max("group").alias("high"), F.min("set_id").alias("lowest")]
    mixed = grouped.groupBy("bucket").agg(*of_bucket).filter("low != high")
    unsettled = materialize(grouped.join(mixed, "bucket").select("set_id", "group", "lowest"), "minhash-unsettled")
    clusters = connected_components(unsettled.select(F.col("set_id").alias("a"), F.col("lowest").alias("b")))
    clustered = unsettled.select("set_id", "group").distinct().join(clusters.toDF("set_id", "cluster"), "set_id")
    differences = materialize(_differences(sets, clustered, percent), "minhash-differences")
    compared = _confirmed(_rare_difference_pairs(differences, percent), sets, percent)
    return links.union(_nearest_pairs(differences)).union(materialize(compared, "minhash-links"))


def near_duplicate_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents are linked if their sets have at least ``percent`` of all their
    shingles in common; ``component_id`` is the smallest ``doc_id`` that can be
    reached over links, the document's own included.
    """
    sketches = docs.select("doc_id", _sketched(F.col("text"), shingle_words, percent).alias("own")).select("doc_id", "own.*")
    sketches = materialize(sketches, "minhash-sketches")
    of_set = [F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")]
    classes = materialize(sketches.filter(F.col("set_id").isNotNull()).groupBy("set_id").agg(*of_set), "minhash-classes")
    roots = connected_components(_set_links(docs, classes, shingle_words, percent))
    rooted = classes.join(roots, classes["set_id"] == roots["node"], "left").select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = materialize(rooted.join(smallest, "root").select("set_id", "component_id"), "minhash-labels")
    own = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.join(labels, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))
