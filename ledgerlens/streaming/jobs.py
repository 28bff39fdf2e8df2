"""Streaming jobs over arriving invoice and line-item records.

Every alert rule depends on history: a late invoice can withdraw alerts, move
the usual billing day or change a month's spend.  So no watermark can drop
state.  Instead the state is compact and kept by Spark's own streaming
aggregations, which reduce a micro-batch before they shuffle it:

* spend per vendor and month,
* the vendor-day table (``ledgerlens.operators.vendor_days``), from which all
  vendor-level rules follow,
* the latest period end per invoice id, vendor and day, from which accrual
  alerts follow.

Each micro-batch appends the keys it changed, with their new values, to a log;
the maintained table is the latest entry per key.  Alerts are computed from the
maintained table when they are read, so they always fit together: withdrawn
ones are absent and changed texts show their final values.  A replayed batch
replaces its own entries (``ledgerlens.streaming.store``), so a restart from
the checkpoint loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.calendar import month_start
from ledgerlens.operators.feed import render_accrual
from ledgerlens.operators.multiset import replicate_rows
from ledgerlens.operators.validation import conform_invoices, conform_line_items, rejected_invoice_rows
from ledgerlens.operators.vendor_days import VENDOR_DAY_SCHEMA, vendor_days
from ledgerlens.schema import (
    ALERT_COLUMNS,
    DEFAULT_HORIZON_DAYS,
    INVOICE_SCHEMA,
    MONEY_TOTAL,
    RAW_INVOICE_SCHEMA,
    VENDOR,
)
from ledgerlens.streaming.store import BATCH, KeyedLog, read_batches, write_batch

MONTHLY_SPEND = KeyedLog(
    T.StructType(
        [
            T.StructField(VENDOR, T.StringType()),
            T.StructField("month", T.DateType()),
            T.StructField("spend", MONEY_TOTAL),
            T.StructField("invoices", T.LongType()),
        ]
    ),
    (VENDOR, "month"),
)
VENDOR_DAYS = KeyedLog(VENDOR_DAY_SCHEMA, (VENDOR, "invoice_date"))
COVERAGE = KeyedLog(
    T.StructType(
        [
            T.StructField("invoice_id", T.StringType()),
            T.StructField(VENDOR, T.StringType()),
            T.StructField("invoice_date", T.DateType()),
            T.StructField("period_end", T.DateType()),
            T.StructField("copies", T.LongType()),
        ]
    ),
    ("invoice_id", VENDOR, "invoice_date"),
)


def _start(stream: DataFrame, process, checkpoint_dir: str, trigger: dict | None, output_mode: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _start_log(aggregated: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    """Append the groups that each micro-batch changes to the log in ``store_dir``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store_dir, batch_id)

    return _start(aggregated, process, checkpoint_dir, trigger, "update")


# -- validation ---------------------------------------------------------------

def start_invoice_validation(
    invoices: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Split arriving invoice records into a valid table and a quarantine with reasons."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(conform_invoices(batch), f"{store_dir}/valid", batch_id)
            write_batch(rejected_invoice_rows(batch), f"{store_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return _start(invoices, process, checkpoint_dir, trigger, "append")


def read_valid_invoices(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_batches(spark, f"{store_dir}/valid", INVOICE_SCHEMA).drop(BATCH)


def read_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    schema = T.StructType(RAW_INVOICE_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return read_batches(spark, f"{store_dir}/quarantine", schema).drop(BATCH)


# -- spend and vendor-days ------------------------------------------------------

def start_monthly_spend(
    invoices: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running spend per vendor and month; read it with ``MONTHLY_SPEND.latest``."""
    monthly = conform_invoices(invoices).groupBy(VENDOR, month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum("total_amount").cast(MONEY_TOTAL).alias("spend"), F.count(F.lit(1)).alias("invoices")
    )
    return _start_log(monthly, store_dir, checkpoint_dir, trigger)


def start_vendor_days(
    invoices: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the vendor-day table current; read it with ``VENDOR_DAYS.latest``.

    The dormant-vendor, spend-spike and missing-invoice rules over that table
    give the alerts as of the last micro-batch.
    """
    return _start_log(vendor_days(conform_invoices(invoices)), store_dir, checkpoint_dir, trigger)


# -- accrual: latest period end per invoice id, vendor and day ------------------

def start_invoice_coverage(
    invoices: DataFrame, line_items: DataFrame, store_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain, per invoice id and (vendor, invoice day), the latest period end and row count.

    Lines enter with NULL vendor and day; an invoice's coverage is the latest
    period end over its id's groups.
    """
    inv = conform_invoices(invoices).select(
        "invoice_id", VENDOR, "invoice_date", "period_end_date", F.lit(1).alias("_invoice")
    )
    li = conform_line_items(line_items).select(
        "invoice_id",
        F.lit(None).cast("string").alias(VENDOR),
        F.lit(None).cast("date").alias("invoice_date"),
        "period_end_date",
        F.lit(0).alias("_invoice"),
    )
    groups = inv.unionByName(li).groupBy("invoice_id", VENDOR, "invoice_date").agg(
        F.max("period_end_date").alias("period_end"), F.sum("_invoice").cast("long").alias("copies")
    )
    return _start_log(groups, store_dir, checkpoint_dir, trigger)


def read_accrual_alerts(spark: SparkSession, store_dir: str, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Accrual alerts (one per invoice row, copies repeated) from the maintained coverage."""
    per_id = Window.partitionBy("invoice_id")
    covered = COVERAGE.latest(spark, store_dir).withColumn("covered_through", F.max("period_end").over(per_id))
    ahead = covered.withColumn("days_ahead", F.datediff("covered_through", "invoice_date"))
    fired = ahead.filter(F.col("days_ahead") > F.lit(horizon_days))
    return replicate_rows(
        fired.select(VENDOR, "invoice_id", "invoice_date", "covered_through", "days_ahead", "copies"), "copies"
    )


def read_accrual_alert_rows(spark: SparkSession, store_dir: str, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Rendered accrual alerts (six alert columns) from the maintained coverage."""
    return render_accrual(read_accrual_alerts(spark, store_dir, horizon_days)).select(*ALERT_COLUMNS)
