"""Turns raw documents into token ids for training, in five stages.

Each stage takes the documents that the one before it kept and is written as a
Parquet table in the cluster's shared folder, so that a lost executor costs no
more than its own tasks.  All stages but the last keep the columns of the
documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, line_dedup, quality_rules, sentencepiece_codec, simhash
from ledgerlens.session import job_folder, materialize
from ledgerlens.sources.tables import read_table

# Executors still hold memory of the earlier stages when they encode, so the encoder gets a quarter of its usual share.
ENCODER_BYTES = 25 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that three or more documents share out of all but one of them."""
    left = line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontamination.drop_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_and_decode(docs, model_file, ENCODER_BYTES)
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder.

    All tables of a run, the one returned included, lie below one ``ledgerlens-corpus-pipeline-`` folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    with job_folder(spark, "corpus-pipeline"):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
