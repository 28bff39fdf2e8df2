"""Batch queries over a folder holding ``invoices``, ``line_items`` and ``spike_tiers``.

Each function takes ``(spark, tables_dir)``, reads the whole tables and returns
a lazy DataFrame (the numbered feeds checkpoint once to fix their ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import backtest, cadence, coverage, evidence, feed, gaps, payables, quality, reports, services, spend, validation, vendor_history
from ledgerlens.schema import RULE_ACCRUAL, RULE_DORMANT, RULE_SPIKE
from ledgerlens.sources.tables import load_tables, read_table


# -- validation ---------------------------------------------------------------

def conform_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid invoice rows, typed."""
    return load_tables(spark, tables_dir).invoices


def conform_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid line items, period end typed."""
    return load_tables(spark, tables_dir).line_items


def drop_incomplete_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows with no NULL or empty field, untyped."""
    return validation.drop_incomplete_invoices(load_tables(spark, tables_dir).raw_invoices)


def drop_incomplete_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items with no NULL or empty field, untyped."""
    return validation.drop_incomplete_line_items(load_tables(spark, tables_dir).raw_line_items)


def rejected_invoice_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows left out by validation, with the first reason."""
    return validation.rejected_invoice_rows(load_tables(spark, tables_dir).raw_invoices)


def rejected_line_item_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items left out by validation, with the reason."""
    return validation.rejected_line_item_rows(load_tables(spark, tables_dir).raw_line_items)


# -- gaps and coverage --------------------------------------------------------

def invoice_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and calendar months since the vendor's previous invoice, per invoice row."""
    return gaps.invoice_gaps(load_tables(spark, tables_dir).invoices)


def dormant_vendor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices ending a vendor silence of more than 90 days."""
    return gaps.dormant_vendor_alerts(load_tables(spark, tables_dir).invoices)


def period_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stated period end per invoice id, from invoices and lines."""
    t = load_tables(spark, tables_dir)
    return coverage.period_ends(t.invoices, t.line_items)


def latest_period_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest period end per invoice id."""
    t = load_tables(spark, tables_dir)
    return coverage.latest_period_end(t.invoices, t.line_items)


def invoice_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid invoice row with how far its periods reach."""
    t = load_tables(spark, tables_dir)
    return coverage.invoice_coverage(t.invoices, t.line_items)


def accrual_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows covering periods more than 90 days past the invoice date."""
    t = load_tables(spark, tables_dir)
    return coverage.accrual_alerts(t.invoices, t.line_items)


# -- spend --------------------------------------------------------------------

def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact spend and invoice count per vendor and month."""
    return spend.monthly_spend(load_tables(spark, tables_dir).invoices)


def trailing_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend with the trailing-year frame total, month count and average."""
    return spend.trailing_spend(spend.monthly_spend(load_tables(spark, tables_dir).invoices))


def monthly_spend_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vendor-month with its excess over the average and first matching tier."""
    t = load_tables(spark, tables_dir)
    return spend.monthly_spend_tiers(t.invoices, t.tiers)


def spend_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-months meeting a spend-spike tier."""
    t = load_tables(spark, tables_dir)
    return spend.spend_spike_alerts(t.invoices, t.tiers)


def largest_spend_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 spend spikes with the largest excess."""
    t = load_tables(spark, tables_dir)
    return reports.largest_spend_spikes(spend.spend_spike_alerts(t.invoices, t.tiers))


def late_invoice_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and month, invoice rows received more than 30 days after their date."""
    return reports.late_invoice_arrivals(load_tables(spark, tables_dir).invoices)


def approx_monthly_spend_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, sketch-based p50, p90 and p99 of vendor spend."""
    return reports.approx_monthly_spend_percentiles(load_tables(spark, tables_dir).invoices)


def approx_active_vendors_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, exact invoice count and estimated distinct vendors."""
    return reports.approx_active_vendors_by_month(load_tables(spark, tables_dir).invoices)


# -- cadence ------------------------------------------------------------------

def billing_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice rows per vendor and day of month."""
    return cadence.billing_day_counts(load_tables(spark, tables_dir).invoices)


def usual_billing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's most frequent billing day."""
    return cadence.usual_billing_day(load_tables(spark, tables_dir).invoices)


def active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with invoices per vendor, with the first invoice date in each."""
    return cadence.active_months(load_tables(spark, tables_dir).invoices)


def active_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar quarters with invoices per vendor."""
    return cadence.active_quarters(load_tables(spark, tables_dir).invoices)


def prior_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vendor-months with how many of the three before were active."""
    return cadence.prior_active_months(load_tables(spark, tables_dir).invoices)


def billing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vendor-months with first date, prior activity and usual day."""
    return cadence.billing_profile(load_tables(spark, tables_dir).invoices)


def period_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's months and quarters of billing life, flagged received or not."""
    return cadence.period_calendar(load_tables(spark, tables_dir).invoices)


def missed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months and quarters skipped right after a streak."""
    return cadence.missed_periods(load_tables(spark, tables_dir).invoices)


def overdue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each overdue day of a missed month or quarter."""
    return cadence.overdue_days_for(load_tables(spark, tables_dir).invoices)


def missing_monthly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue days of skipped months."""
    return cadence.missing_monthly_alerts(load_tables(spark, tables_dir).invoices)


def missing_quarterly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue days of skipped quarters."""
    return cadence.missing_quarterly_alerts(load_tables(spark, tables_dir).invoices)


def vendor_cadence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: span, activity, usual day and missed periods."""
    return cadence.vendor_cadence_profile(load_tables(spark, tables_dir).invoices)


# -- data quality -------------------------------------------------------------

def orphan_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that no valid invoice row claims, with why."""
    t = load_tables(spark, tables_dir)
    return quality.orphan_line_items(t.raw_invoices, t.invoices, t.line_items)


def duplicate_invoice_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice ids on several valid rows, with how the rows differ."""
    return quality.duplicate_invoice_ids(load_tables(spark, tables_dir).invoices)


def vendor_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor ids equal to another after trimming and ignoring case."""
    return quality.vendor_id_variants(load_tables(spark, tables_dir).invoices)


def invoices_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid invoice ids that no valid line carries."""
    t = load_tables(spark, tables_dir)
    return quality.invoices_without_lines(t.invoices, t.line_items)


# -- payables -----------------------------------------------------------------

def suspected_duplicate_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills a vendor seems to have sent twice under different ids."""
    return payables.suspected_duplicate_bills(load_tables(spark, tables_dir).invoices)


def invoice_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current invoice with the sum of its lines and the difference."""
    t = load_tables(spark, tables_dir)
    return payables.invoice_line_reconciliation(t.invoices, read_table(spark, tables_dir, "line_items"))


def missing_invoice_accruals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated cost of each missed month and quarter, and when the vendor billed again."""
    return payables.missing_invoice_accruals(load_tables(spark, tables_dir).invoices)


def prepaid_expense_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and month what was billed, expensed and is still prepaid."""
    t = load_tables(spark, tables_dir)
    return services.prepaid_expense_schedule(t.invoices, t.line_items)


def overlapping_service_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a vendor billed the same service on several invoices."""
    t = load_tables(spark, tables_dir)
    return services.overlapping_service_periods(t.invoices, t.raw_line_items)


def vendor_id_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed periods whose invoice may have come under a mistyped vendor id."""
    return vendor_history.vendor_id_typos(load_tables(spark, tables_dir).invoices)


def spend_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from which a vendor's spend stays higher or lower."""
    return vendor_history.spend_level_shifts(load_tables(spark, tables_dir).invoices)


def irregular_billing_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors that bill every so many days, and when their next invoice is due."""
    return vendor_history.irregular_billing_cycles(load_tables(spark, tables_dir).invoices)


# -- alerts -------------------------------------------------------------------

def rendered_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows of the five rules with rule rank and typed sort date."""
    t = load_tables(spark, tables_dir)
    return feed.rendered_alerts(t.invoices, t.line_items, t.tiers)


def number_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered alerts numbered densely from 0 in feed order."""
    t = load_tables(spark, tables_dir)
    return feed.number_alerts(feed.rendered_alerts(t.invoices, t.line_items, t.tiers))


def alert_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered alert feed of all five rules."""
    t = load_tables(spark, tables_dir)
    return feed.alert_feed(t.invoices, t.line_items, t.tiers)


def alert_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoices and line items behind each alert of the feed."""
    t = load_tables(spark, tables_dir)
    return evidence.alert_evidence(t.invoices, t.line_items, t.tiers)


# The rule subset the registered per-rule feed runs: the three invoice-history
# rules that need no cadence (dormant vendor, accrual, spend spike).
DEFAULT_RULE_SUBSET = (RULE_DORMANT, RULE_ACCRUAL, RULE_SPIKE)


def alert_feed_for_rules(spark: SparkSession, tables_dir: str, rules=DEFAULT_RULE_SUBSET) -> DataFrame:
    """The numbered feed of a subset of rules (default: dormant, accrual, spike)."""
    t = load_tables(spark, tables_dir)
    return feed.alert_feed(t.invoices, t.line_items, t.tiers, rules=rules)


# The vendor the registered backfill runs for; the busiest carrier id is the
# largest single backfill the tables hold.
DEFAULT_BACKFILL_VENDOR = "V1"


def alert_feed_for_vendor(spark: SparkSession, tables_dir: str, vendor: str = DEFAULT_BACKFILL_VENDOR) -> DataFrame:
    """The numbered feed recomputed for one vendor, as a backfill."""
    t = load_tables(spark, tables_dir)
    return feed.alert_feed_for_vendor(t.invoices, t.line_items, vendor, t.tiers)


def alert_threshold_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and vendors that each rule would flag at other thresholds."""
    t = load_tables(spark, tables_dir)
    return backtest.alert_threshold_backtest(t.invoices, t.line_items, t.tiers)


def alert_counts_by_type_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts and alerted vendors per alert type and month."""
    return reports.alert_counts_by_type_month(rendered_alerts(spark, tables_dir))


def vendor_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor, alerts per rule and first and last alert dates."""
    return reports.vendor_alert_summary(rendered_alerts(spark, tables_dir))


def top_alert_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vendors with the most alerts."""
    return reports.top_alert_vendors(rendered_alerts(spark, tables_dir))

