"""Rendering rule findings as alerts, numbering them and assembling the feed.

Numbering is dense from 0 in the order ``rule_rank, sort_date,
canonical_vendor_id, invoice_id, alert_text``.  It never uses a global window:
identical alerts are counted, the distinct alerts are range-partitioned and
sorted on that key and written once as a Parquet table in the shared folder,
and a table holding one count per block of ``BLOCK_ROWS`` alerts (small enough
to broadcast) supplies each block's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import MONTH, QUARTER
from ledgerlens.operators.cadence import CADENCE_CTES, overdue_days_over_days
from ledgerlens.operators.coverage import COVERAGE_CTES, accrual_alerts, ahead_of_horizon, latest_period_end
from ledgerlens.operators.gaps import GAPS_CTES, dormant_over_days
from ledgerlens.operators.multiset import replicate_rows
from ledgerlens.operators.spend import SPEND_CTES, spend_spike_alerts_over_days
from ledgerlens.operators.validation import with_valid_inputs
from ledgerlens.operators.vendor_days import shared_vendor_days
from ledgerlens.schema import (
    ALERT_COLUMNS,
    ALERT_TYPES,
    ALL_RULES,
    DEFAULT_GAP_DAYS,
    DEFAULT_HORIZON_DAYS,
    DEFAULT_LOOKBACK_DAYS,
    DEFAULT_MONTH_STREAK,
    DEFAULT_QUARTER_STREAK,
    FEED_COLUMNS,
    RENDERED_COLUMNS,
    RULE_ACCRUAL,
    RULE_DORMANT,
    RULE_MISSING_MONTHLY,
    RULE_MISSING_QUARTERLY,
    RULE_SPIKE,
    VENDOR,
)
from ledgerlens.session import materialize

ORDER_KEYS = ["rule_rank", "sort_date", VENDOR, "invoice_id", "alert_text"]
VENDOR_RULES = (RULE_DORMANT, RULE_SPIKE, RULE_MISSING_MONTHLY, RULE_MISSING_QUARTERLY)
# Distinct alerts that are numbered together in one task.
BLOCK_ROWS = 50_000
LOCATION_INVOICE = "invoice"
LOCATION_VENDOR = "vendor"


def _alert(
    rule: int, date_text: Column, text: Column, invoice_id: Column | None, sort_date: Column
) -> list[Column]:
    return [
        date_text.alias("alert_date"),
        text.alias("alert_text"),
        F.lit(ALERT_TYPES[rule]).alias("alert_type"),
        F.lit(LOCATION_INVOICE if invoice_id is not None else LOCATION_VENDOR).alias("alert_location"),
        (invoice_id if invoice_id is not None else F.lit(None).cast("string")).alias("invoice_id"),
        F.col(VENDOR).alias(VENDOR),
        F.lit(rule).cast("int").alias("rule_rank"),
        sort_date.alias("sort_date"),
    ]


def render_dormant(findings: DataFrame) -> DataFrame:
    text = F.concat(
        F.lit("First new bill in "),
        F.col("gap_months").cast("string"),
        F.lit(" months from vendor "),
        F.col(VENDOR),
    )
    day = F.date_format("invoice_date", "yyyy-MM-dd")
    return findings.select(*_alert(RULE_DORMANT, day, text, F.col("invoice_id"), F.col("invoice_date")))


def render_accrual(findings: DataFrame) -> DataFrame:
    text = F.concat(
        F.lit("Line items from vendor "),
        F.col(VENDOR),
        F.lit(" in this invoice cover future periods (through "),
        F.date_format("covered_through", "yyyy-MM-dd"),
        F.lit(")"),
    )
    day = F.date_format("invoice_date", "yyyy-MM-dd")
    return findings.select(*_alert(RULE_ACCRUAL, day, text, F.col("invoice_id"), F.col("invoice_date")))


def render_spike(findings: DataFrame) -> DataFrame:
    text = F.concat(
        F.lit("Monthly spend with "),
        F.col(VENDOR),
        F.lit(" is $"),
        F.col("excess").cast("string"),
        F.lit(" ("),
        F.col("excess_pct").cast("string"),
        F.lit("%) higher than average"),
    )
    return findings.select(*_alert(RULE_SPIKE, F.date_format("month", "yyyy-M"), text, None, F.col("month")))


def render_missing(findings: DataFrame) -> DataFrame:
    """Overdue days of missed months and quarters; the rule follows from ``grain``."""
    day_text = F.date_format("overdue_date", "yyyy-M-d")
    text = F.concat(
        F.col(VENDOR),
        F.lit(" generally charges between on "),
        F.col("usual_day").cast("string"),
        F.lit(" day of each "),
        F.col("grain"),
        F.lit(" invoices are sent. On "),
        day_text,
        F.lit(", an invoice from "),
        F.col(VENDOR),
        F.lit(" has not been received"),
    )
    rule = F.when(F.col("grain") == MONTH, RULE_MISSING_MONTHLY).otherwise(RULE_MISSING_QUARTERLY).cast("int")
    rendered = findings.select(*_alert(RULE_MISSING_MONTHLY, day_text, text, None, F.col("overdue_date")), "grain")
    return rendered.withColumn("rule_rank", rule).select(*RENDERED_COLUMNS)


def render_alerts(findings: DataFrame, rule: int) -> DataFrame:
    """Alert rows (with ``rule_rank`` and ``sort_date``) from one rule's findings."""
    renderers = {
        RULE_DORMANT: render_dormant,
        RULE_ACCRUAL: render_accrual,
        RULE_SPIKE: render_spike,
        RULE_MISSING_MONTHLY: render_missing,
        RULE_MISSING_QUARTERLY: render_missing,
    }
    if rule not in renderers:
        raise ValueError(f"rule must be one of {ALL_RULES}")
    return renderers[rule](findings).select(*RENDERED_COLUMNS)


def rendered_alerts(
    inv: DataFrame,
    li: DataFrame,
    tiers=None,
    rules=ALL_RULES,
    gap_days: int = DEFAULT_GAP_DAYS,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    month_streak: int = DEFAULT_MONTH_STREAK,
    quarter_streak: int = DEFAULT_QUARTER_STREAK,
    days: DataFrame | None = None,
) -> DataFrame:
    """Alert rows of the chosen rules, with ``rule_rank`` and the typed ``sort_date``.

    ``days`` may pass the vendor-day table of ``inv`` when the caller already
    holds it; otherwise it is written once here.  The invoices are read three
    times in all: for that table and twice for their coverage.
    """
    chosen = set(rules)
    unknown = chosen - set(ALL_RULES)
    if not chosen or unknown:
        raise ValueError(f"rules must be a non-empty subset of {ALL_RULES}")
    parts = []
    if RULE_ACCRUAL in chosen:
        parts.append(render_accrual(accrual_alerts(inv, li, horizon_days)))
    vendor_rules = chosen & set(VENDOR_RULES)
    if vendor_rules:
        parts.append(
            rendered_vendor_alerts_over_days(
                shared_vendor_days(inv) if days is None else days,
                tiers,
                tuple(sorted(vendor_rules)),
                gap_days=gap_days,
                lookback_days=lookback_days,
                month_streak=month_streak,
                quarter_streak=quarter_streak,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RENDERED_COLUMNS)


def rendered_vendor_alerts_over_days(
    days: DataFrame,
    tiers=None,
    rules=VENDOR_RULES,
    gap_days: int = DEFAULT_GAP_DAYS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    month_streak: int = DEFAULT_MONTH_STREAK,
    quarter_streak: int = DEFAULT_QUARTER_STREAK,
) -> DataFrame:
    """Alert rows of the vendor-level rules computed from a vendor-day table."""
    chosen = set(rules)
    if not chosen or chosen - set(VENDOR_RULES):
        raise ValueError(f"rules must be a non-empty subset of {VENDOR_RULES}")
    parts = []
    if RULE_DORMANT in chosen:
        parts.append(render_dormant(dormant_over_days(days, gap_days)))
    if RULE_SPIKE in chosen:
        parts.append(render_spike(spend_spike_alerts_over_days(days, tiers, lookback_days)))
    streaks = {MONTH: month_streak, QUARTER: quarter_streak}
    grains = [g for g, rule in ((MONTH, RULE_MISSING_MONTHLY), (QUARTER, RULE_MISSING_QUARTERLY)) if rule in chosen]
    if grains:
        parts.append(render_missing(overdue_days_over_days(days, streaks, grains)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*RENDERED_COLUMNS)


def number_alerts(rendered: DataFrame, partitions: int | None = None) -> DataFrame:
    """The alerts with their ``alert_id``, without rule_rank and sort_date."""
    return number_rendered(rendered, partitions).select("alert_id", *ALERT_COLUMNS)


def number_rendered(rendered: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense, deterministic ``alert_id`` from 0 in feed order.

    Fully equal rows take consecutive ids.  Ids do not depend on input
    partitioning, row order or the session time zone.

    Identical rows are counted first (partial aggregation absorbs a huge group
    of copies), so the range partitioning sees distinct keys only and every
    step is deterministic: a task re-run after a lost executor reproduces the
    same rows and ids.  Each distinct row's first id is the copies in earlier
    blocks (one row per block, broadcast) plus the copies before it in its own
    block; the rows are then expanded to their copies with consecutive ids.
    """
    spark = rendered.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(k).asc_nulls_first() for k in ORDER_KEYS]
    counted = rendered.groupBy(*RENDERED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    ordered = counted.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # These numbers rise from row to row and from partition to partition, with gaps between partitions.
    tagged = materialize(ordered.withColumn("_pos", F.monotonically_increasing_id()), "alert-numbering")
    blocks = tagged.withColumn("_block", F.expr(f"_pos DIV {BLOCK_ROWS}"))
    per_block = blocks.groupBy("_block").agg(F.sum("_copies").alias("_rows"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    before = Window.partitionBy("_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    # Alerts take far more memory when sorted than when shuffled, so the number of tasks is given.
    dealt = blocks.repartition(n, "_block")
    firsts = dealt.withColumn("_before", F.coalesce(F.sum("_copies").over(before), F.lit(0))).join(
        F.broadcast(offsets), "_block", "inner"
    )
    starts = firsts.select(
        *RENDERED_COLUMNS, (F.col("_offset") + F.col("_before")).alias("_first_id"), "_copies"
    )
    copies = replicate_rows(starts, "_copies", index_col="_copy")
    return copies.select((F.col("_first_id") + F.col("_copy")).cast("long").alias("alert_id"), *RENDERED_COLUMNS)


def alert_feed(inv: DataFrame, li: DataFrame, tiers=None, rules=ALL_RULES, **params) -> DataFrame:
    """The numbered alerts of the chosen rules (all five by default).

    What is kept in between is small: the vendor-day table and the alerts
    themselves, each written once to the shared folder.
    """
    return number_alerts(rendered_alerts(inv, li, tiers, rules, **params)).select(*FEED_COLUMNS)


def alert_feed_for_vendor(inv: DataFrame, li: DataFrame, vendor: str, tiers=None, **params) -> DataFrame:
    """Recompute the numbered feed of one vendor (matched exactly) as a backfill.

    An invoice's coverage is taken over all rows and lines with its id, whoever
    they belong to.  Rows equal the vendor's rows of the full feed apart from
    ``alert_id``.  The latest period end is taken per invoice id before any
    join, so an invoice with very many lines is one row by then.
    """
    own = inv.filter(F.col(VENDOR) == F.lit(vendor))
    rendered = rendered_alerts(own, li, tiers, rules=VENDOR_RULES, **params)
    horizon = params.get("horizon_days", DEFAULT_HORIZON_DAYS)
    accrual = render_accrual(ahead_of_horizon(own, latest_period_end(inv, li), horizon))
    return number_alerts(rendered.unionByName(accrual.select(*RENDERED_COLUMNS))).select(*FEED_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB statement of the rendered alerts and the numbered feed, built on the
# statements of the five rules.


RENDERED_ALERTS_CTE = f"""rendered AS (
  SELECT strftime(invoice_date, '%Y-%m-%d') AS alert_date,
         'First new bill in ' || CAST(gap_months AS VARCHAR) || ' months from vendor ' || canonical_vendor_id AS alert_text,
         'vendor_not_seen_in_a_while' AS alert_type, 'invoice' AS alert_location,
         invoice_id, canonical_vendor_id, 1 AS rule_rank, invoice_date AS sort_date
  FROM gaps WHERE gap_days > {DEFAULT_GAP_DAYS}
  UNION ALL
  SELECT strftime(invoice_date, '%Y-%m-%d'),
         'Line items from vendor ' || canonical_vendor_id || ' in this invoice cover future periods (through '
           || strftime(covered_through, '%Y-%m-%d') || ')',
         'accrual_alert', 'invoice', invoice_id, canonical_vendor_id, 2, invoice_date
  FROM coverage WHERE days_ahead > {DEFAULT_HORIZON_DAYS}
  UNION ALL
  SELECT strftime(month, '%Y-%-m'),
         'Monthly spend with ' || canonical_vendor_id || ' is $' || CAST(CAST(excess_raw AS DECIMAL(38,2)) AS VARCHAR)
           || ' (' || CAST(CAST(pct_raw AS DECIMAL(38,2)) AS VARCHAR) || '%) higher than average',
         'large_month_increase_mtd', 'vendor', NULL, canonical_vendor_id, 3, month
  FROM tiered WHERE tier IS NOT NULL
  UNION ALL
  SELECT strftime(overdue_date, '%Y-%-m-%-d'),
         canonical_vendor_id || ' generally charges between on ' || CAST(usual_day AS VARCHAR) || ' day of each '
           || grain || ' invoices are sent. On ' || strftime(overdue_date, '%Y-%-m-%-d')
           || ', an invoice from ' || canonical_vendor_id || ' has not been received',
         'no_invoice_received', 'vendor', NULL, canonical_vendor_id,
         CASE grain WHEN 'month' THEN 4 ELSE 5 END, overdue_date
  FROM overdue
)"""

ALERT_CTES = (GAPS_CTES, COVERAGE_CTES, SPEND_CTES, CADENCE_CTES, RENDERED_ALERTS_CTE)


def numbered_feed_sql(where: str = "TRUE", invoices_source: str = "invoices") -> str:
    """DuckDB statement of the numbered feed over the rendered rows matching ``where``."""
    return with_valid_inputs(
        *ALERT_CTES,
        invoices_source=invoices_source,
        body=f"""SELECT CAST(row_number() OVER (ORDER BY rule_rank, sort_date, canonical_vendor_id,
                                           invoice_id NULLS FIRST, alert_text) - 1 AS BIGINT) AS alert_id,
       alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id
FROM rendered WHERE {where}""",
    )


RENDERED_ALERTS_SQL = with_valid_inputs(*ALERT_CTES, body="SELECT * FROM rendered")
RENDERED_ALERTS_ALERT_COLUMNS_SQL = with_valid_inputs(
    *ALERT_CTES,
    body="SELECT alert_date, alert_text, alert_type, alert_location, invoice_id, canonical_vendor_id FROM rendered",
)
ALERT_FEED_SQL = numbered_feed_sql()
