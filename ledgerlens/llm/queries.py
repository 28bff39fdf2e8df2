"""The corpus operators applied to the tables of one folder.

Every function takes the session and the folder and returns one row per
document, page or conversation with digests and counts of what its operator
made, so that two runs can be compared without keeping the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat,
    decontamination,
    language,
    line_dedup,
    minhash,
    phrases,
    quality_model,
    quality_rules,
    sentencepiece_codec,
    simhash,
    token_store,
    warc,
)
from ledgerlens.session import scratch_path

KEEP_FROM_SCORE = 0.3
# Stands between documents in the token files.
END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.measure_quality(docs).select(*columns, "base_failed", "kept", "failed_rules")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once lines shared by three or more documents are gone."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    left = line_dedup.drop_shared_lines(docs)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and digest of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_and_decode(_table(spark, tables_dir, "documents").select("doc_id", "text"), model_file)
    decimal_ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how many of its words agree."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of its learned text, both read back from the formatted text."""
    formatted = chat.format_conversations(conversations)
    read_back = formatted.select(
        "conv_id",
        "formatted",
        chat.parse_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_parts")).alias("learned"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def _held_out() -> Column:
    """A fifth of the documents, by checksum of their id; no model learns from their labels."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _held_out())
    model = language.learn_languages(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is good, and the verdict at the threshold for keeping it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    labels = _table(spark, tables_dir, "labels").filter(~_held_out()).select("doc_id", "quality")
    model = quality_model.learn_quality(docs, labels)
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", "held_out", "score").withColumn("predicted", (F.col("score") >= KEEP_FROM_SCORE).cast("int"))


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from the token files."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "token-store")
    store = token_store.write_token_store(_table(spark, tables_dir, "documents"), folder, tokenizer_file, END_ID)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return store.read(spark).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, size and digest of every page's record, read back from the WARC files."""
    archive = warc.write_archive(_table(spark, tables_dir, "pages"), scratch_path(spark, "warc"))
    return warc.read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of every document, linked where 85 of 100 shingles are common."""
    groups = minhash.near_duplicate_sets(_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of every language."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"), most=2000)
