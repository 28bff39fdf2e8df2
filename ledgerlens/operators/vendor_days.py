"""The vendor-day table: one row per vendor and invoice day.

It carries everything the vendor-level rules (dormant vendor, spend spike,
missing monthly and quarterly invoices) need: the day's lowest invoice id,
how many invoice rows fell on it and their exact spend.  Its size per vendor
is bounded by the calendar span, however many invoices the vendor sends, so
it is the compact state the streaming jobs keep per vendor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import MONEY_TOTAL, VENDOR
from ledgerlens.session import materialize

VENDOR_DAY_SCHEMA = T.StructType(
    [
        T.StructField(VENDOR, T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("spend", MONEY_TOTAL),
    ]
)


def vendor_day_columns() -> list[Column]:
    """Aggregates that make a vendor-day of its valid invoice rows."""
    return [
        F.min("invoice_id").alias("invoice_id"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("spend"),
    ]


def vendor_days(inv: DataFrame) -> DataFrame:
    """Aggregate valid invoice rows to the vendor-day table (partial aggregation absorbs hot vendors)."""
    return inv.groupBy(VENDOR, "invoice_date").agg(*vendor_day_columns())


def merge_vendor_days(days: DataFrame) -> DataFrame:
    """One vendor-day table from several that each cover some of the invoice rows."""
    return days.groupBy(VENDOR, "invoice_date").agg(
        F.min("invoice_id").alias("invoice_id"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
    )


def shared_vendor_days(inv: DataFrame) -> DataFrame:
    """The vendor-day table written once, for results that read it several times.

    Without this, Spark would read and parse the invoices anew for each use.
    """
    return materialize(vendor_days(inv), "vendor-days")
