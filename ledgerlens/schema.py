"""Column names, schemas and default parameters shared by every job."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

VENDOR = "canonical_vendor_id"

# Raw invoice records as delivered: every business column is text.
RAW_INVOICE_COLUMNS = [
    "invoice_id",
    "canonical_vendor_id",
    "invoice_date",
    "period_end_date",
    "total_amount",
    "received_at",
]
RAW_LINE_ITEM_COLUMNS = ["line_id", "invoice_id", "description", "amount", "period_end_date"]

RAW_INVOICE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_INVOICE_COLUMNS[:-1]]
    + [T.StructField("received_at", T.TimestampType())]
)
RAW_LINE_ITEM_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_LINE_ITEM_COLUMNS])

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("canonical_vendor_id", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("period_end_date", T.DateType()),
        T.StructField("total_amount", MONEY),
        T.StructField("received_at", T.TimestampType()),
    ]
)
LINE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("period_end_date", T.DateType()),
    ]
)

TIER_SCHEMA = T.StructType(
    [
        T.StructField("tier", T.IntegerType()),
        T.StructField("min_spend", T.DecimalType(18, 2)),
        T.StructField("min_rate", T.DecimalType(9, 2)),
    ]
)

# Spend-spike tiers used when no tier table is given: (tier, spend above, rate above).
DEFAULT_TIERS = [
    (1, Decimal("10000.00"), Decimal("0.50")),
    (2, Decimal("1000.00"), Decimal("2.00")),
    (3, Decimal("100.00"), Decimal("5.00")),
]

# Rule parameters: days of silence, days of future coverage, trailing frame in
# days, and the streaks of active months and quarters before a missed period.
DEFAULT_GAP_DAYS = 90
DEFAULT_HORIZON_DAYS = 90
DEFAULT_LOOKBACK_DAYS = 365
DEFAULT_MONTH_STREAK = 4
DEFAULT_QUARTER_STREAK = 2

# The five alert rules in feed order.
RULE_DORMANT = 1
RULE_ACCRUAL = 2
RULE_SPIKE = 3
RULE_MISSING_MONTHLY = 4
RULE_MISSING_QUARTERLY = 5
ALL_RULES = (RULE_DORMANT, RULE_ACCRUAL, RULE_SPIKE, RULE_MISSING_MONTHLY, RULE_MISSING_QUARTERLY)

# Alert type names, one per rule (both missing-invoice rules share a type).
ALERT_TYPES = {
    RULE_DORMANT: "vendor_not_seen_in_a_while",
    RULE_ACCRUAL: "accrual_alert",
    RULE_SPIKE: "large_month_increase_mtd",
    RULE_MISSING_MONTHLY: "no_invoice_received",
    RULE_MISSING_QUARTERLY: "no_invoice_received",
}

ALERT_COLUMNS = [
    "alert_date",
    "alert_text",
    "alert_type",
    "alert_location",
    "invoice_id",
    "canonical_vendor_id",
]
RENDERED_COLUMNS = ALERT_COLUMNS + ["rule_rank", "sort_date"]
FEED_COLUMNS = ["alert_id"] + ALERT_COLUMNS

ALERT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ALERT_COLUMNS])
RENDERED_SCHEMA = T.StructType(
    ALERT_SCHEMA.fields
    + [T.StructField("rule_rank", T.IntegerType()), T.StructField("sort_date", T.DateType())]
)
FEED_SCHEMA = T.StructType([T.StructField("alert_id", T.LongType())] + ALERT_SCHEMA.fields)
