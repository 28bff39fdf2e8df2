"""Removes lines that many documents share, such as menus, licences and disclaimers.

Lines are exploded, normalised and hashed; the distinct documents of each hash
are counted; the positions of lines over the threshold go back to their
documents, which are put together again without them.  Only 16-byte hashes are
grouped, and a text is shuffled once, to meet its list of positions.

Defined cases: a NULL or empty text is one empty line; a line repeated within
one document counts once; rows with equal ``doc_id`` and text are copies of one
document; a row without ``doc_id`` counts for no line and keeps all of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import SPACE_CHARACTERS, let, lower_ascii, whole_text
from ledgerlens.session import materialize


def _line_hashes(text: Column, min_length: int) -> Column:
    """Per line a 128-bit hash of its key, NULL for keys under ``min_length`` characters."""

    def hashed(key: Column) -> Column:
        pair = F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))
        return F.when(F.char_length(key) >= min_length, pair)

    def key(line: Column) -> Column:
        return lower_ascii(F.btrim(line, F.lit(SPACE_CHARACTERS)))

    return F.transform(F.split(text, "\n"), lambda line: let(key(line), hashed))


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them share.

    Of each shared line, the document with the largest ``doc_id`` keeps its
    copies.  ``text`` holds the remaining lines; ``n_lines`` and ``n_dropped``
    count the lines before and the lines removed.
    """
    text = whole_text(F.col("text"))
    lines = (
        docs.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64(text).alias("version"), F.posexplode(_line_hashes(text, min_length)).alias("position", "line"))
        .filter(F.col("line").isNotNull())
        .select("doc_id", "version", "position", "line.h1", "line.h2")
    )
    shared = (
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    # Written once, so that the join below can split the lines of a very common hash.
    shared = materialize(shared, "shared-lines")
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("__doc_id"), F.col("version").alias("__version"))
        .agg(F.collect_set("position").alias("__dropped"))
    )
    same_document = (F.col("doc_id") == F.col("__doc_id")) & (F.xxhash64(text) == F.col("__version"))
    all_lines = F.split(text, "\n")
    left_over = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("__dropped"))
    remaining = let(all_lines, lambda kept: F.array_join(F.transform(left_over, lambda i: F.get(kept, i)), "\n"))
    return (
        docs.join(dropped, same_document, "left")
        .withColumns(
            {
                "n_lines": F.size(all_lines).cast("long"),
                "n_dropped": F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("long"),
                "text": F.when(F.col("__dropped").isNull(), text).otherwise(remaining),
            }
        )
        .drop("__doc_id", "__version", "__dropped")
    )
