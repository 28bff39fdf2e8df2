"""Phrases of two and three words whose words stand together more often than by chance.

Tasks count stripes: each prefix keys an associative counter of the words that
follow it.  The empty prefix counts single words and a prefix of two words
counts what comes third, the end of a piece included.  Stripes of the same
prefix meet in one bucket and are merged entry by entry.  The merged stripes
give all that the scores need: an entry is the count of a phrase of three words,
the total of a stripe that of its prefix, and the largest entries tell which
phrases are parts of a longer one.

A very common prefix has a stripe as long as the vocabulary.  Where a task finds
a wide stripe, it deals the entries to all buckets and leaves a note in the
prefix's own.  Each bucket then passes on what it has of such a prefix, and
Spark sums it up.

Defined cases: a NULL text is empty; documents without ``lang`` count under
``und``; repeated rows each count; no rows give an empty table.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

UNKNOWN_LANGUAGE = "und"
MIN_COUNT = 10
# A phrase is left out if a longer one makes up this share of its occurrences.
SUBSUMED_PERCENT = 50
SCORE_SCALE = 1_000_000
# Punctuation and line ends between pieces; none of these bytes is ever in a word.
BREAKS = b".,;:!?\n\x0b\x0c\r"
END = b"."
_TO_END = bytes.maketrans(BREAKS, END * len(BREAKS))
# Words a task counts before it passes its stripes on, and entries from which a stripe is wide.
HELD_WORDS = 300_000
WIDE = 500
# Stripes of one bucket are merged in memory; a task gets several buckets.
FEWEST_BUCKETS = 1024
_BUCKETS_PER_PARTITION = 4
_RANKED_TOGETHER = 64
BROADCAST_LANGUAGES = 100_000

Stripes = dict[bytes, dict[bytes, int]]


def _stripes(triples: Counter) -> Stripes:
    """Stripes of all counted runs of three words, with ``b""`` in the empty prefix for all words."""
    stripes: Stripes = defaultdict(dict)
    single: Counter = Counter()
    for (first, second, third), count in triples.items():
        if first != END:
            single[first] += count
            if second != END:
                stripes[first + b" " + second][third] = count
    single[b""] = single.total()
    stripes[b""] = single
    return stripes


def _entry(word: bytes, count: int) -> bytes:
    return word if count == 1 else b"%b,%d" % (word, count)


def _packed(stripes: Stripes, buckets: int, wide: int) -> dict[int, bytes]:
    """Per bucket its stripes as lines: the prefix, its total (! if wide), and the words that follow with their counts."""
    lines = defaultdict(list)
    for prefix, stripe in stripes.items():
        place = crc32(prefix)
        if prefix and len(stripe) <= wide:
            entries = b";".join([_entry(*item) for item in stripe.items()])
            lines[place % buckets].append(b"%b:%d:%b" % (prefix, sum(stripe.values()), entries))
            continue
        dealt = defaultdict(list, {place % buckets: []})
        for word, count in stripe.items():
            dealt[crc32(word, place) % buckets].append(_entry(word, count))
        for bucket, own in dealt.items():
            lines[bucket].append(prefix + (b":!:" if own else b":!") + b";".join(own))
    return {bucket: b"\n".join(own) for bucket, own in lines.items()}


def _count(batches: Iterable[pa.RecordBatch], buckets: int, most_held: int, wide: int) -> Iterator[pa.RecordBatch]:
    held: dict[bytes, Counter] = defaultdict(Counter)
    taken = 0

    def packed() -> pa.RecordBatch:
        rows = [(bucket, language, lines) for language, triples in held.items() for bucket, lines in _packed(_stripes(triples), buckets, wide).items()]
        held.clear()
        kinds = {"bucket": pa.int32(), "lang": pa.binary(), "stripes": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    for batch in batches:
        for language, text in zip(batch["lang"].cast(pa.binary()), batch["text"].cast(pa.binary()), strict=True):
            words = text.as_py().lower().translate(_TO_END).replace(END, b" . . ").split()
            words += [END, END]
            for start in range(0, len(words) - 2, most_held):
                part = words[start : start + most_held + 2]
                held[language.as_py()].update(zip(part, part[1:], part[2:], strict=False))
                taken += len(part)
                if taken >= most_held:
                    yield packed()
                    taken = 0
    if taken:
        yield packed()


def _merge(batches: Iterable[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """``(lang, prefix, word, n, longer)`` from rows in order of bucket and language.

    A row has a prefix's total and the frequent words that follow, or one entry of a wide stripe.
    """
    kind = pa.struct({"word": pa.binary(), "n": pa.int64()})
    kinds = {"lang": pa.binary(), "prefix": pa.binary(), "word": pa.binary(), "n": pa.int64(), "longer": pa.list_(kind)}

    def counted(stripes: list[bytes]) -> Counter:
        total: Counter = Counter()
        for entries in stripes:
            for entry in entries.split(b";"):
                word, _, count = entry.partition(b",")
                total[word] += int(count or 1)
        return total

    def merged(language: bytes, lines: Iterable[bytes]) -> Iterator[tuple]:
        stripes, totals, wide = defaultdict(list), defaultdict(int), set()
        for line in lines:
            prefix, total, *entries = line.split(b":")
            stripes[prefix] += entries
            if total == b"!":
                wide.add(prefix)
            else:
                totals[prefix] += int(total)
        for prefix in wide:
            totals.pop(prefix, None)
            yield from ((language, prefix, word, count, None) for word, count in counted(stripes[prefix]).items())
        for prefix, total in totals.items():
            if total >= min_count:
                longer = [{"word": word, "n": n} for word, n in counted(stripes[prefix]).items() if n >= min_count and word != END]
                yield language, prefix, None, total, longer

    rows = ((row, stripes.as_py()) for batch in batches for row, stripes in zip(zip(batch["bucket"].to_pylist(), batch["lang"].to_pylist(), strict=True), batch["stripes"], strict=True))
    for (_, language), own in groupby(rows, key=lambda row: row[0]):
        found = list(merged(language, (line for _, stripes in own for line in stripes.split(b"\n"))))
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, phrase, n, longer)`` of all words and phrases of two words with ``min_count`` occurrences.

    ``longer`` lists the words that follow a phrase as often, with their counts.
    The empty phrase counts all words of the language.
    """
    buckets = max(FEWEST_BUCKETS, _BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    limits = (buckets, HELD_WORDS, WIDE)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(lambda batches: _count(batches, *limits), "bucket int, lang binary, stripes binary")
    dealt = counted.repartition("bucket").sortWithinPartitions("bucket", "lang")
    merged = dealt.mapInArrow(
        lambda batches: _merge(batches, min_count), "lang binary, prefix binary, word binary, n long, longer array<struct<word: binary, n: long>>"
    )
    as_text = F.transform("longer", lambda entry: F.struct(entry["word"].cast("string").alias("word"), entry["n"].alias("n"))).alias("longer")
    text = [F.col(name).cast("string").alias(name) for name in ("lang", "prefix", "word")]
    merged = materialize(merged.select(*text, "n", as_text), "phrase-stripes")
    entries = merged.filter(F.col("word").isNotNull()).groupBy("lang", "prefix", "word").agg(F.sum("n").alias("n"))
    # Single words all have the empty prefix, and each is a phrase of its own.
    phrase = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.col("prefix")).alias("phrase")
    follows = (F.col("prefix") != "") & (F.col("word") != END.decode()) & (F.col("n") >= min_count)
    longer = F.collect_list(F.when(follows, F.struct("word", "n"))).alias("longer")
    summed = entries.groupBy("lang", phrase).agg(F.sum("n").alias("n"), longer).filter(F.col("n") >= min_count)
    return summed.union(merged.filter(F.col("word").isNull()).select("lang", F.col("prefix").alias("phrase"), "n", "longer"))


def _cuts(counts: DataFrame) -> DataFrame:
    """``(lang, phrase, a, k, left, right)`` of all phrases that no longer one subsumes, cut after each word but the last."""
    several = counts.filter(F.instr("phrase", " ") > 0).withColumn("first", F.substring_index("phrase", " ", 1))
    threes = several.select("lang", "first", F.col("phrase").alias("start"), F.explode("longer").alias("next"))
    threes = threes.select("lang", "first", "start", "next.word", F.col("next.n").alias("a"))
    end = F.concat_ws(" ", F.substring_index("start", " ", -1), "word")
    before = threes.groupBy("lang", end.alias("phrase")).agg(F.max("a").alias("before"))
    longest = F.greatest(F.array_max(F.transform("longer", lambda entry: entry["n"])), "before")
    alone = F.coalesce(100 * longest < SUBSUMED_PERCENT * F.col("n"), F.lit(True))
    twos = several.join(before, ["lang", "phrase"], "left").filter(alone)
    second = F.substring_index("phrase", " ", -1)
    of_two = twos.select("lang", "phrase", F.col("n").alias("a"), F.lit(1).alias("k"), F.col("first").alias("left"), second.alias("right"))
    cuts = F.array(
        F.struct(F.lit(1).alias("k"), F.col("first").alias("left"), end.alias("right")),
        F.struct(F.lit(2).alias("k"), F.col("start").alias("left"), F.col("word").alias("right")),
    )
    of_three = threes.select("lang", F.concat_ws(" ", "start", "word").alias("phrase"), "a", F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    return of_two.union(of_three)


def mine_phrases(docs: DataFrame, most: int, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``most`` best phrases of every language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase and ``n`` all words of the language.  Of the ways to
    cut a phrase in two, the one with the lowest score holds; ``l`` and ``r``
    count its parts.  Equal scores are ranked by count, then by phrase.
    """
    counts = materialize(phrase_counts(docs, min_count), "phrase-counts")
    count_of = lambda part, name: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    cut = _cuts(counts).join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    # Products of counts pass 64 bits, so they are decimals; div cuts off without rounding.
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(SCORE_SCALE).cast("decimal(7,0)"), exact("l") * exact("r"))
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest")
    scored = cut.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.crc32(F.col("phrase").cast("binary")) % _RANKED_TOGETHER
    # A phrase among the best of its language is among the best of any part of it.
    ahead = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).filter(F.col("place") <= most)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= most)
    words = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(words) if words.count() <= BROADCAST_LANGUAGES else words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
