"""Parquet tables of one data folder: raw invoices, raw line items and spike tiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.validation import conform_invoices, conform_line_items


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class InputTables:
    """The raw tables of one folder and their validated forms (all lazy)."""

    raw_invoices: DataFrame
    raw_line_items: DataFrame
    tiers: DataFrame

    @property
    def invoices(self) -> DataFrame:
        return conform_invoices(self.raw_invoices)

    @property
    def line_items(self) -> DataFrame:
        return conform_line_items(self.raw_line_items)


def load_tables(spark: SparkSession, tables_dir: str) -> InputTables:
    return InputTables(
        raw_invoices=read_table(spark, tables_dir, "invoices"),
        raw_line_items=read_table(spark, tables_dir, "line_items"),
        tiers=read_table(spark, tables_dir, "spike_tiers"),
    )
