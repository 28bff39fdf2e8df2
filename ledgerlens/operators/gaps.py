"""Gaps between a vendor's invoices and the dormant-vendor rule.

Within a vendor, invoices are ordered by ``invoice_date`` then ``invoice_id``;
an invoice's previous one is the one just before it.  Only the first invoice
of a vendor-day (lowest ``invoice_id``, one of its copies) can have a gap to an
earlier day; every other row of that day follows a same-day invoice and has a
gap of zero.  The window therefore runs over vendor-days, whose number per
vendor is bounded by the calendar span, never over raw invoice rows: a vendor
that holds a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_index
from ledgerlens.operators.multiset import replicate_rows
from ledgerlens.operators.validation import with_valid_inputs
from ledgerlens.schema import DEFAULT_GAP_DAYS, VENDOR

GAP_COLUMNS = [VENDOR, "invoice_id", "invoice_date", "prev_date", "gap_days", "gap_months"]


def _gap_columns(current: str, previous: str) -> list:
    return [
        F.datediff(F.col(current), F.col(previous)).alias("gap_days"),
        (month_index(F.col(current)) - month_index(F.col(previous))).cast("int").alias("gap_months"),
    ]


def gaps_over_days(days: DataFrame) -> DataFrame:
    """Gap of each vendor-day to the vendor's previous invoice day.

    ``days`` holds one row per vendor and ``invoice_date`` with the day's lowest
    ``invoice_id`` (as built by ``vendor_days``); the gap is NULL on the vendor's
    first day.
    """
    order = Window.partitionBy(VENDOR).orderBy("invoice_date")
    with_prev = days.select(VENDOR, "invoice_id", "invoice_date").withColumn(
        "prev_date", F.lag("invoice_date").over(order)
    )
    return with_prev.select(VENDOR, "invoice_id", "invoice_date", "prev_date", *_gap_columns("invoice_date", "prev_date"))


def vendor_day_gaps(inv: DataFrame) -> DataFrame:
    """One row per vendor and invoice day: the day's first invoice id and its gap
    to the vendor's previous invoice day (NULL on the vendor's first day)."""
    return gaps_over_days(inv.groupBy(VENDOR, "invoice_date").agg(F.min("invoice_id").alias("invoice_id")))


def dormant_over_days(days: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """The dormant-vendor rule over a vendor-day table (see ``vendor_days``)."""
    return gaps_over_days(days).filter(F.col("gap_days") > F.lit(gap_days)).select(*GAP_COLUMNS)


def dormant_vendor_alerts(inv: DataFrame, gap_days: int = DEFAULT_GAP_DAYS) -> DataFrame:
    """Invoices dated more than ``gap_days`` after the vendor's previous invoice.

    A vendor's first invoice never fires; among invoices of one vendor and day
    only the lowest ``invoice_id`` can fire (its copies follow it with gap 0).
    """
    return vendor_day_gaps(inv).filter(F.col("gap_days") > F.lit(gap_days)).select(*GAP_COLUMNS)


def invoice_gaps(inv: DataFrame) -> DataFrame:
    """Days and calendar months since the vendor's previous invoice, one row per invoice row.

    Both branches below start from the same counted and shuffled rows, which
    Spark computes once.
    """
    same_day = Window.partitionBy(VENDOR, "invoice_date")
    counted = inv.groupBy(VENDOR, "invoice_date", "invoice_id").agg(F.count(F.lit(1)).alias("rows"))
    counted = counted.repartition(VENDOR, "invoice_date").withColumn("first_id", F.min("invoice_id").over(same_day))
    is_first = F.col("invoice_id") == F.col("first_id")
    earlier = F.lag("invoice_date").over(Window.partitionBy(VENDOR).orderBy("invoice_date"))
    firsts = counted.filter(is_first).withColumn("earlier", earlier)
    others = counted.filter(~is_first).withColumn("earlier", F.col("invoice_date"))
    copies = replicate_rows(firsts.unionByName(others).drop("first_id"), "rows", index_col="copy")
    # All but the first row of a day follow a row of the same day.
    with_prev = copies.withColumn("prev_date", F.when(F.col("copy") == 0, F.col("earlier")).otherwise(F.col("invoice_date")))
    return with_prev.select(VENDOR, "invoice_id", "invoice_date", "prev_date", *_gap_columns("invoice_date", "prev_date"))


# DuckDB statement of both results, over one window on raw rows.
GAPS_CTES = """ordered AS (
  SELECT canonical_vendor_id, invoice_id, invoice_date,
         lag(invoice_date) OVER (PARTITION BY canonical_vendor_id
                                 ORDER BY invoice_date, invoice_id) AS prev_date
  FROM valid_invoices
),
gaps AS (
  SELECT canonical_vendor_id, invoice_id, invoice_date, prev_date,
         CAST(invoice_date - prev_date AS INTEGER) AS gap_days,
         CAST((year(invoice_date) * 12 + month(invoice_date))
              - (year(prev_date) * 12 + month(prev_date)) AS INTEGER) AS gap_months
  FROM ordered
)"""

INVOICE_GAPS_SQL = with_valid_inputs(GAPS_CTES, body="SELECT * FROM gaps")
DORMANT_VENDOR_ALERTS_SQL = with_valid_inputs(
    GAPS_CTES, body=f"SELECT * FROM gaps WHERE gap_days > {DEFAULT_GAP_DAYS}"
)
