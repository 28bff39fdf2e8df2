"""Service-period coverage of invoices and the accrual rule.

``covered_through`` of an invoice id is the latest period end over every valid
invoice row and valid line item with that id.  The maximum is aggregated
before it is joined back to invoice rows, so an invoice with a huge number of
lines is reduced map-side and never held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.validation import with_valid_inputs
from ledgerlens.schema import DEFAULT_HORIZON_DAYS, VENDOR
from ledgerlens.session import dealt_out


def period_ends(inv: DataFrame, li: DataFrame) -> DataFrame:
    """Every stated period end per invoice id, repeats kept, tagged by source."""
    return inv.select("invoice_id", "period_end_date", F.lit("invoice").alias("source")).unionByName(
        li.select("invoice_id", "period_end_date", F.lit("line").alias("source"))
    )


def latest_period_end(inv: DataFrame, li: DataFrame) -> DataFrame:
    """Latest period end per invoice id, over invoice rows and lines (orphans included)."""
    both = inv.select("invoice_id", "period_end_date").unionByName(li.select("invoice_id", "period_end_date"))
    return both.groupBy("invoice_id").agg(F.max("period_end_date").alias("covered_through"))


def invoice_coverage(inv: DataFrame, li: DataFrame) -> DataFrame:
    """Each valid invoice row with its ``covered_through`` and ``days_ahead``.

    Lines whose id has no valid invoice drop out in the inner join.
    """
    return _with_coverage(inv, latest_period_end(inv, li))


def _with_coverage(inv: DataFrame, covered: DataFrame) -> DataFrame:
    rows = dealt_out(inv.select(VENDOR, "invoice_id", "invoice_date"), "invoice_id")
    joined = rows.join(covered, "invoice_id", "inner")
    return joined.select(
        VENDOR,
        "invoice_id",
        "invoice_date",
        "covered_through",
        F.datediff("covered_through", "invoice_date").alias("days_ahead"),
    )


def ahead_of_horizon(inv: DataFrame, covered: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Invoice rows whose id is covered more than ``horizon_days`` past the invoice date."""
    return _with_coverage(inv, covered).filter(F.col("days_ahead") > F.lit(horizon_days))


def accrual_alerts(inv: DataFrame, li: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Invoice rows whose coverage reaches more than ``horizon_days`` past the invoice date."""
    return ahead_of_horizon(inv, latest_period_end(inv, li), horizon_days)


COVERAGE_CTES = """covered AS (
  SELECT invoice_id, max(period_end_date) AS covered_through
  FROM (SELECT invoice_id, period_end_date FROM valid_invoices
        UNION ALL SELECT invoice_id, period_end_date FROM valid_line_items)
  GROUP BY invoice_id
),
coverage AS (
  SELECT i.canonical_vendor_id, i.invoice_id, i.invoice_date, c.covered_through,
         CAST(c.covered_through - i.invoice_date AS INTEGER) AS days_ahead
  FROM valid_invoices i JOIN covered c USING (invoice_id)
)"""

PERIOD_ENDS_SQL = with_valid_inputs(
    body="""SELECT invoice_id, period_end_date, 'invoice' AS source FROM valid_invoices
UNION ALL SELECT invoice_id, period_end_date, 'line' AS source FROM valid_line_items"""
)
LATEST_PERIOD_END_SQL = with_valid_inputs(COVERAGE_CTES, body="SELECT * FROM covered")
INVOICE_COVERAGE_SQL = with_valid_inputs(COVERAGE_CTES, body="SELECT * FROM coverage")
ACCRUAL_ALERTS_SQL = with_valid_inputs(
    COVERAGE_CTES, body=f"SELECT * FROM coverage WHERE days_ahead > {DEFAULT_HORIZON_DAYS}"
)
