"""Streaming sources of raw invoice and line-item records (Parquet files as they land)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import RAW_INVOICE_SCHEMA, RAW_LINE_ITEM_SCHEMA


def invoice_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_INVOICE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def line_item_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_LINE_ITEM_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
