"""Every past state of each invoice, in a stored table that later records are merged into.

The table holds one version per invoice id and instant at which records came.
Versions that changed nothing are kept as well, since an older record may
still arrive and give them a meaning; the history leaves them out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.payables import CURRENT_ORDER
from ledgerlens.plans.incremental import DEFAULT_CUTOFF, merge_by_invoice, start_store_by_invoice
from ledgerlens.schema import INVOICE_SCHEMA, VENDOR
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import load_tables

STATE = [VENDOR, "invoice_date", "period_end_date", "total_amount"]
VERSION_SCHEMA = T.StructType([INVOICE_SCHEMA[name] for name in ("invoice_id", "received_at", *STATE)])


def versions(inv: DataFrame) -> DataFrame:
    """The record that counts for each invoice id and instant of arrival."""
    best = F.max(F.struct(*CURRENT_ORDER[1:])).alias("best")
    return inv.groupBy("invoice_id", "received_at").agg(best).select("invoice_id", "received_at", *[f"best.{name}" for name in STATE])


def start_history(inv: DataFrame, path: str) -> None:
    """Start a version table from valid invoice records."""
    start_store_by_invoice(versions(inv), path)


def merge_into_history(spark: SparkSession, path: str, later: DataFrame) -> DataFrame:
    """Merge further valid records, in any order and repeatedly, and return all versions."""
    return merge_by_invoice(spark, path, VERSION_SCHEMA, later, versions)


def invoice_states(stored: DataFrame) -> DataFrame:
    """One row per invoice id and stretch of time, from ``valid_from`` until before ``valid_to``, in which its state stays the same."""
    order = Window.partitionBy("invoice_id").orderBy("received_at")
    same = F.lag(F.struct(*STATE)).over(order).eqNullSafe(F.struct(*STATE))
    changes = stored.withColumn("same", same).filter("NOT same").withColumn("valid_to", F.lead("received_at").over(order))
    return changes.select("invoice_id", *STATE, F.col("received_at").alias("valid_from"), "valid_to")


def states_at(states: DataFrame, instant: dt.datetime) -> DataFrame:
    """The invoices as they stood at an instant."""
    return states.filter((F.col("valid_from") <= F.lit(instant)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant))))


def invoice_state_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store the versions received by ``cutoff``, merge those received since, and return the whole history."""
    inv = load_tables(spark, tables_dir).invoices
    path = scratch_path(spark, "invoice-history")
    late = F.col("received_at") > F.lit(cutoff)
    start_history(inv.filter(~late), path)
    return invoice_states(merge_into_history(spark, path, inv.filter(late)))
