"""Data-quality views over the inputs: orphan lines, repeated ids, invoices without lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.validation import with_valid_inputs
from ledgerlens.schema import RAW_INVOICE_COLUMNS, VENDOR
from ledgerlens.session import materialize


def orphan_line_items(raw_inv: DataFrame, inv: DataFrame, li: DataFrame) -> DataFrame:
    """Valid lines whose ``invoice_id`` no valid invoice row carries.

    ``reason`` is ``no_invoice`` when no invoice row at all has the id, else
    ``invoice_invalid``.
    """
    known = raw_inv.select("invoice_id", F.lit(False).alias("valid")).unionByName(
        inv.select("invoice_id", F.lit(True).alias("valid"))
    )
    by_id = known.groupBy("invoice_id").agg(F.max("valid").alias("valid"))
    orphan_ids = li.select("invoice_id").distinct().join(by_id, "invoice_id", "left").filter("valid IS NOT TRUE")
    reason = F.when(F.col("valid").isNull(), F.lit("no_invoice")).otherwise(F.lit("invoice_invalid"))
    # Written once: with a plain table on this side, Spark can split the lines of a very large invoice.
    orphan_ids = materialize(orphan_ids.select("invoice_id", reason.alias("reason")), "orphan-ids")
    return li.join(orphan_ids, "invoice_id").select("line_id", "invoice_id", "period_end_date", "reason")


def duplicate_invoice_ids(inv: DataFrame) -> DataFrame:
    """Invoice ids on two or more valid rows, with how their rows differ.

    Identical rows are first counted per distinct row, so a large group of
    copies is reduced map-side before the per-id aggregation.
    """
    distinct_rows = inv.groupBy(*RAW_INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("invoice_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("period_end_date").alias("period_ends"),
        F.count_distinct(VENDOR).alias("vendors"),
    )
    return per_id.filter(F.col("rows") >= 2)


def vendor_id_variants(inv: DataFrame) -> DataFrame:
    """Vendor ids that equal another id once spaces are trimmed and case is ignored.

    One row per such vendor id with its valid invoice rows and how many
    distinct ids share its normalised form, so the vendor master can be
    cleaned.  The window runs over per-vendor rows grouped by normalised id,
    which hold only the few spellings of one vendor.
    """
    per_vendor = inv.groupBy(VENDOR).agg(F.count(F.lit(1)).alias("invoices"))
    normalised = per_vendor.withColumn("normalized_vendor_id", F.upper(F.trim(F.col(VENDOR))))
    spellings = Window.partitionBy("normalized_vendor_id")
    counted = normalised.withColumn("variants", F.count(F.lit(1)).over(spellings))
    return counted.filter(F.col("variants") >= 2).select("normalized_vendor_id", VENDOR, "invoices", "variants")


def invoices_without_lines(inv: DataFrame, li: DataFrame) -> DataFrame:
    """Distinct valid invoice ids that no valid line carries, with their row count."""
    per_id = inv.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("invoice_rows"))
    # Distinct line ids first: an invoice with a huge number of lines is
    # reduced map-side instead of sitting on the build side of the anti-join.
    line_ids = li.select("invoice_id").distinct()
    return per_id.join(line_ids, "invoice_id", "left_anti")


ORPHAN_LINE_ITEMS_SQL = with_valid_inputs(
    body="""SELECT l.line_id, l.invoice_id, l.period_end_date,
       CASE WHEN l.invoice_id IN (SELECT invoice_id FROM invoices) THEN 'invoice_invalid'
            ELSE 'no_invoice' END AS reason
FROM valid_line_items l
WHERE l.invoice_id NOT IN (SELECT invoice_id FROM valid_invoices)"""
)
DUPLICATE_INVOICE_IDS_SQL = with_valid_inputs(
    body="""SELECT invoice_id, count(*) AS rows,
       count(DISTINCT (invoice_id, canonical_vendor_id, invoice_date, period_end_date, total_amount, received_at))
         AS distinct_rows,
       count(DISTINCT period_end_date) AS period_ends, count(DISTINCT canonical_vendor_id) AS vendors
FROM valid_invoices GROUP BY invoice_id HAVING count(*) >= 2"""
)
INVOICES_WITHOUT_LINES_SQL = with_valid_inputs(
    body="""SELECT invoice_id, count(*) AS invoice_rows FROM valid_invoices
WHERE invoice_id NOT IN (SELECT invoice_id FROM valid_line_items) GROUP BY invoice_id"""
)
VENDOR_ID_VARIANTS_SQL = with_valid_inputs(
    body="""SELECT normalized_vendor_id, canonical_vendor_id, invoices, variants FROM (
  SELECT upper(trim(canonical_vendor_id)) AS normalized_vendor_id, canonical_vendor_id, count(*) AS invoices,
         count(*) OVER (PARTITION BY upper(trim(canonical_vendor_id))) AS variants
  FROM valid_invoices GROUP BY canonical_vendor_id)
WHERE variants >= 2"""
)
