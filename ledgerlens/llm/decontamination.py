"""Finds benchmark passages in training documents, also with some words replaced.

Both sides are hashed through two fixed masks, each of which looks at five
words and ignores those between them.  Together they hit every passage of 15
words with up to three replaced, and of 12 with up to two; a third mask is added
where the benchmark has items of 10 or 11 words.  A hit gives the
place where a benchmark item would lie in the document; there the two are
compared word by word, and the document counts as contaminated if some 13
words in a row (or the whole item, if shorter) agree in four of five places.
In an item of fewer than nine words another word makes another sentence, so it
is looked up whole and counts where all of its words agree.

Words are runs of letters, marks and digits in lower case, so that punctuation
and layout make no difference.  In scripts written without spaces, such as Han
or Thai, every letter is a word.  All of it is built-in Spark functions.

Defined cases: NULL and empty texts have no words and match nothing; benchmark
items of fewer than ``SHORTEST_ITEM`` words stand in many texts by chance and are
searched for only on request;
items with the same words are reported once, under the smallest ``item_id``; an
item without ``item_id`` is searched for like any other and reported without; a
document without ``doc_id`` is not reported and stays.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import let, whole_text
from ledgerlens.session import materialize

MASKS = ("10001111", "110110001")
# With two words replaced, some items of 10 or 11 words are hit by this one only.
THIRD_MASK = "111101"
SHORTEST_ITEM = 5
WHOLE_BELOW = 9
# All items of so many words or more have the same masks.
LONG_ITEM = 12
COMPARED_WORDS = 13
AGREEMENT = 0.8
# Up to this size the hashes of the benchmark go to every executor; beyond it both sides are shuffled.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_HASH = 64
# Hits within so many words of a text are compared together.
_WORDS_TOGETHER = 1 << 16
# Letters of Thai, Lao, Myanmar, Khmer, kana, Bopomofo and Han.
_UNSPACED = (
    r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{312F}\x{31A0}-\x{31FF}\x{3400}-\x{9FFF}"
    r"\x{A9E0}-\x{A9FF}\x{AA60}-\x{AA7F}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}&&[\p{L}]]\p{M}*"
)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in order."""
    text = whole_text(text)
    # Most texts have no character from Thai upwards, which is quickly seen.
    text = F.when(text.rlike(r"[\x{E00}-\x{3FFFF}]"), F.regexp_replace(text, _UNSPACED, " $0 ")).otherwise(text)
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def masks_for(item_words: int) -> tuple[str, ...]:
    """The masks that together hit an item of so many words wherever it counts as found."""
    if item_words < WHOLE_BELOW:
        return ("1" * item_words,)
    return MASKS if item_words >= LONG_ITEM else (*MASKS, THIRD_MASK)


def _masked(ones: Column, pairs: Column, mask: str) -> Column:
    """One hash per place where the mask fits, of the words under its ones."""
    result, place = None, 0
    while place < len(mask):
        used = 2 if mask.startswith("11", place) else int(mask[place])
        if used:
            part = pairs if used == 2 else ones
            shifted = F.slice(part, place + 1, F.size(part))
            result = shifted if result is None else F.zip_with(result, shifted, lambda a, b: F.xxhash64(a, b))
        place += max(used, 1)
    return F.slice(result, 1, F.greatest(F.size(ones) - len(mask) + 1, F.lit(0)))


def _masked_windows(words: Column, masks: Collection[str]) -> Column:
    """All ``(place, hash)`` of a text's word hashes under the masks."""

    def windows(ones: Column) -> Column:
        next_to = F.zip_with(ones, F.slice(ones, 2, F.size(ones)), lambda a, b: F.xxhash64(a, b))
        return let(next_to, lambda pairs: F.array(*[_masked(ones, pairs, mask) for mask in masks]))

    return F.when(F.size(words) >= min(map(len, masks)), let(words, windows))


def _hashed_windows(table: DataFrame, key: str, masks: Collection[str]) -> DataFrame:
    """``(key, place, hash)`` of every masked window of the ``words`` of a table."""
    by_mask = table.select(key, F.explode(_masked_windows(F.col("words"), masks)).alias("hashes"))
    return by_mask.select(key, F.posexplode("hashes").alias("place", "hash"))


def _best_agreement(words: Column, item: Column, start: Column) -> Column:
    """Most words that agree in any run of ``COMPARED_WORDS`` of an item laid over a text from ``start``."""
    length = F.least(F.lit(COMPARED_WORDS), F.size(item))

    def agrees(own: Column) -> Column:
        there = lambda i: F.when(start + i >= 0, F.get(own, start + i))
        return F.transform(item, lambda word, i: F.coalesce(there(i) == word, F.lit(False)).cast("int"))

    def best(flags: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(item) - length + 1)
        return F.array_max(F.transform(first, lambda i: F.aggregate(F.slice(flags, i, length), F.lit(0), lambda n, x: n + x)))

    return let(let(words, agrees), best)


def _stretches(texts: DataFrame, hits: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_key, start, words)``: the words of each text where an item would lie.

    A text is hashed once for all of its hits, however often it repeats a passage.
    """
    sized = hits.join(items.select("item_key", F.size("words").alias("n")), "item_key")
    together = sized.groupBy("doc_id", F.floor(F.col("start") / _WORDS_TOGETHER).alias("part")).agg(F.collect_list(F.struct("item_key", "start", "n")).alias("hits"))
    # Written first, so that Spark sees how few they are and need not shuffle the texts.
    together = materialize(together, "benchmark-hits")

    def around(words: Column) -> Column:
        stretch = lambda hit: F.slice(words, F.greatest(hit["start"], F.lit(0)) + 1, hit["n"])
        return F.transform("hits", lambda hit: F.struct(hit["item_key"].alias("item_key"), F.least(hit["start"], F.lit(0)).alias("start"), stretch(hit).alias("words")))

    return texts.join(together, "doc_id").select("doc_id", F.inline(let(word_hashes(F.col("text")), around)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest_item: int = SHORTEST_ITEM) -> DataFrame:
    """``(doc_id, item_id, agreeing_words, compared_words)`` for every document and benchmark item in it.

    Items of fewer than ``shortest_item`` words are not searched for.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    # Names an item also where it has no id.
    items = materialize(items.withColumn("item_key", F.xxhash64("words")), "benchmark-items")
    n_words = F.least(F.size("words"), F.lit(LONG_ITEM))
    lengths = [row.n for row in items.select(n_words.alias("n")).distinct().filter(F.col("n") >= shortest_item).collect()] or [LONG_ITEM]
    hashed = [_hashed_windows(items.filter(n_words == n), "item_key", masks_for(n)) for n in sorted(lengths)]
    wanted = materialize(reduce(DataFrame.union, hashed).withColumnRenamed("place", "item_place"), "benchmark-hashes")
    if wanted.count() * _BYTES_PER_HASH <= BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    masks = sorted({mask for n in lengths for mask in masks_for(n)})
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    windows = _hashed_windows(texts.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id", masks)
    hits = windows.join(wanted, "hash").select("doc_id", "item_key", (F.col("place") - F.col("item_place")).alias("start"))
    compared = (
        _stretches(texts, hits.distinct(), items)
        .join(items.select("item_key", "item_id", F.col("words").alias("item")), "item_key")
        .select("doc_id", "item_key", "item_id", _best_agreement(F.col("words"), F.col("item"), F.col("start")).alias("agreeing"), F.size("item").alias("n"))
    )
    best = compared.groupBy("doc_id", "item_key", "item_id").agg(
        F.max("agreeing").alias("agreeing_words"), F.least(F.lit(COMPARED_WORDS), F.max("n")).alias("compared_words")
    )
    needed = F.when(F.col("compared_words") < WHOLE_BELOW, F.col("compared_words")).otherwise(AGREEMENT * F.col("compared_words"))
    return best.filter(F.col("agreeing_words") >= needed).drop("item_key")


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found."""
    # Written first, so that Spark sees how few they are and need not shuffle the texts.
    leaked = materialize(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti")
