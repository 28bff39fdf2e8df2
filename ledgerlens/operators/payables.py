"""Checks on bills before they are paid, and the cost of bills that never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import round_ratio_half_away
from ledgerlens.functions.text import parse_amount
from ledgerlens.operators.cadence import CADENCE_CTES, before_missed, periods_over_days, start_of
from ledgerlens.operators.validation import duck_amount, with_valid_inputs
from ledgerlens.operators.vendor_days import vendor_days
from ledgerlens.schema import MONEY_TOTAL, VENDOR

DEFAULT_WINDOW_DAYS = 7
BASIS_DAYS = 365
# Later records win; the other columns settle ties.
CURRENT_ORDER = ("received_at", "period_end_date", "invoice_date", "total_amount", VENDOR)
CURRENT_COLUMNS = ["invoice_id", VENDOR, "invoice_date", "period_end_date", "total_amount", "received_at", "first_received_at"]


def suspected_duplicate_bills(inv: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Groups of bills of one vendor and amount under different ids, each dated at most
    ``window_days`` after the one before.

    Groups are formed over distinct days, so a vendor that bills the same
    amount all the time costs no more than its calendar span.
    """
    bill = [VENDOR, "total_amount"]
    bills = inv.filter("total_amount > 0").select(*bill, "invoice_date", "invoice_id").distinct()
    order = Window.partitionBy(*bill).orderBy("invoice_date")
    apart = F.datediff("invoice_date", F.lag("invoice_date").over(order))
    days = bills.select(*bill, "invoice_date").distinct().withColumn("_new", (F.coalesce(apart, F.lit(0)) > window_days).cast("int"))
    grouped = bills.join(days.withColumn("_group", F.sum("_new").over(order)).drop("_new"), [*bill, "invoice_date"])
    found = grouped.groupBy(*bill, "_group").agg(
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        F.count_distinct("invoice_id").alias("invoices"),
    )
    at_risk = (F.col("total_amount") * (F.col("invoices") - 1)).cast(MONEY_TOTAL)
    return found.filter("invoices > 1").drop("_group").withColumn("at_risk", at_risk)


def current_invoices(inv: DataFrame) -> DataFrame:
    """One row per invoice id: the record received last, and when the first one came.

    A result may be passed in again together with later records, since the
    latest of the latest is the latest.
    """
    first = F.col("first_received_at") if "first_received_at" in inv.columns else F.col("received_at")
    latest = F.max(F.struct(*CURRENT_ORDER)).alias("_latest")
    return inv.groupBy("invoice_id").agg(latest, F.min(first).alias("first_received_at")).select(
        "invoice_id", "_latest.*", "first_received_at"
    ).select(*CURRENT_COLUMNS)


def invoice_line_reconciliation(inv: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Each current invoice with the exact sum of its lines and what is missing from its total.

    ``raw_lines`` are the line items as delivered; repeated lines count once.
    """
    once = raw_lines.groupBy("invoice_id", "line_id").agg(F.min(parse_amount(F.col("amount"))).alias("amount"))
    sums = once.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unreadable_lines"),
        F.sum("amount").cast(MONEY_TOTAL).alias("line_total"),
    )
    joined = current_invoices(inv).select("invoice_id", VENDOR, "total_amount").join(sums, "invoice_id", "left")
    filled = joined.na.fill(0, ["lines", "unreadable_lines"]).withColumn(
        "line_total", F.coalesce("line_total", F.lit(0)).cast(MONEY_TOTAL)
    )
    return filled.withColumn("difference", (F.col("total_amount") - F.col("line_total")).cast(MONEY_TOTAL))


def missing_invoice_accruals(inv: DataFrame) -> DataFrame:
    """For every missed month and quarter the average spend of the year before it, and the next invoice date."""
    periods = periods_over_days(vendor_days(inv))
    order = Window.partitionBy(VENDOR, "grain").orderBy("period")
    # A year has at most twelve periods that can count.
    recent = F.collect_list(F.struct(start_of(F.col("period")).alias("start"), "spend")).over(order.rowsBetween(-12, 0))
    missed = periods.withColumns(
        {"_missed": before_missed(periods), "_recent": recent, "next_invoice_date": F.lead("first_invoice_date").over(order)}
    ).filter("_missed")
    missed = missed.withColumn("period_start", start_of(F.col("period") + 1))
    basis = F.filter("_recent", lambda p: F.datediff(F.col("period_start"), p["start"]) <= BASIS_DAYS)
    cents = F.aggregate("_basis", F.lit(0).cast("decimal(38,0)"), lambda total, p: (total + p["spend"] * 100).cast("decimal(38,0)"))
    estimate = round_ratio_half_away(cents, F.size("_basis") * 100).cast(MONEY_TOTAL)
    return missed.withColumn("_basis", basis).select(
        "grain", VENDOR, "period_start", F.size("_basis").alias("basis_periods"), estimate.alias("estimate"), "next_invoice_date"
    )


SUSPECTED_DUPLICATE_BILLS_SQL = with_valid_inputs(
    f"""bills AS (SELECT DISTINCT canonical_vendor_id, total_amount, invoice_date, invoice_id
  FROM valid_invoices WHERE total_amount > 0),
breaks AS (SELECT *, invoice_date - lag(invoice_date) OVER w > {DEFAULT_WINDOW_DAYS} AS breaks
  FROM bills WINDOW w AS (PARTITION BY canonical_vendor_id, total_amount ORDER BY invoice_date, invoice_id)),
grouped AS (SELECT *, count(*) FILTER (WHERE breaks) OVER (
    PARTITION BY canonical_vendor_id, total_amount ORDER BY invoice_date, invoice_id) AS g FROM breaks)""",
    body="""SELECT canonical_vendor_id, total_amount, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       count(DISTINCT invoice_id) AS invoices,
       CAST(total_amount * (count(DISTINCT invoice_id) - 1) AS DECIMAL(38,2)) AS at_risk
FROM grouped GROUP BY canonical_vendor_id, total_amount, g HAVING count(DISTINCT invoice_id) > 1""",
)
_CURRENT = f"""current AS (SELECT {", ".join(CURRENT_COLUMNS)} FROM (
  SELECT *, min(received_at) OVER (PARTITION BY invoice_id) AS first_received_at,
         row_number() OVER (PARTITION BY invoice_id ORDER BY {", ".join(f"{c} DESC" for c in CURRENT_ORDER)}) AS n
  FROM valid_invoices) WHERE n = 1)"""
CURRENT_INVOICES_SQL = with_valid_inputs(_CURRENT, body="SELECT * FROM current")
INVOICE_LINE_RECONCILIATION_SQL = with_valid_inputs(
    _CURRENT,
    f"""own_lines AS (SELECT DISTINCT invoice_id, line_id, {duck_amount("amount")} AS line_amount FROM line_items)""",
    body="""SELECT invoice_id, c.canonical_vendor_id, c.total_amount, count(line_id) AS lines,
       count(line_id) - count(line_amount) AS unreadable_lines,
       CAST(coalesce(sum(line_amount), 0) AS DECIMAL(38,2)) AS line_total,
       CAST(c.total_amount - coalesce(sum(line_amount), 0) AS DECIMAL(38,2)) AS difference
FROM current c LEFT JOIN own_lines USING (invoice_id)
GROUP BY invoice_id, c.canonical_vendor_id, c.total_amount""",
)
MISSING_INVOICE_ACCRUALS_SQL = with_valid_inputs(
    CADENCE_CTES,
    f"""spent AS (SELECT a.grain, a.canonical_vendor_id, a.period_start, CAST(sum(i.total_amount) * 100 AS HUGEINT) AS cents
  FROM active a JOIN valid_invoices i ON i.canonical_vendor_id = a.canonical_vendor_id
   AND date_trunc(a.grain, i.invoice_date) = a.period_start GROUP BY ALL),
basis AS (SELECT m.grain, m.canonical_vendor_id, m.period_start, count(*) AS n, sum(s.cents) AS cents
  FROM missed m JOIN spent s ON s.grain = m.grain AND s.canonical_vendor_id = m.canonical_vendor_id
   AND m.period_start - s.period_start BETWEEN 1 AND {BASIS_DAYS} GROUP BY ALL)""",
    body="""SELECT grain, b.canonical_vendor_id, period_start, CAST(n AS INTEGER) AS basis_periods,
       CAST(sign(cents) * ((2 * abs(CAST(cents AS HUGEINT)) + n) // (2 * n)) * 0.01 AS DECIMAL(38,2)) AS estimate,
       (SELECT min(invoice_date) FROM valid_invoices i
         WHERE i.canonical_vendor_id = b.canonical_vendor_id AND i.invoice_date > b.period_start) AS next_invoice_date
FROM basis b""",
)
