"""Monthly spend, the trailing-year average and the spend-spike rule.

Spend is summed exactly as decimals.  The trailing frame of a vendor-month
holds that vendor's months with invoices whose first day lies 0 to
``lookback_days`` days before this month's first day, so the window runs over
vendor-months (bounded by the calendar span per vendor) and never over raw
invoice rows.  Tier tests avoid division:
``t > 0 and s > min_spend and s * n > (1 + min_rate) * t``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import month_start
from ledgerlens.functions.money import round_ratio_half_away
from ledgerlens.operators.validation import with_valid_inputs
from ledgerlens.schema import DEFAULT_LOOKBACK_DAYS, DEFAULT_TIERS, MONEY_TOTAL, TIER_SCHEMA, VENDOR

_CENTS = T.DecimalType(38, 0)


def monthly_spend(inv: DataFrame) -> DataFrame:
    """Exact spend and invoice count per vendor and calendar month (month = first day)."""
    return inv.groupBy(VENDOR, month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum("total_amount").cast(MONEY_TOTAL).alias("spend"),
        F.count(F.lit(1)).alias("invoices"),
    )


def monthly_spend_over_days(days: DataFrame) -> DataFrame:
    """Monthly spend from a vendor-day table (see ``vendor_days``)."""
    return days.groupBy(VENDOR, month_start(F.col("invoice_date")).alias("month")).agg(
        F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
        F.sum("rows").cast("long").alias("invoices"),
    )


def spend_spike_alerts_over_days(days: DataFrame, tiers=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """The spend-spike rule over a vendor-day table."""
    tiered = spend_tiers(trailing_spend(monthly_spend_over_days(days), lookback_days), tiers)
    return tiered.filter(F.col("tier").isNotNull())


def trailing_spend(monthly: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Adds the frame total, month count and average of the trailing frame."""
    frame = Window.partitionBy(VENDOR).orderBy(F.unix_date("month")).rangeBetween(-lookback_days, 0)
    return monthly.select(
        VENDOR,
        "month",
        "spend",
        F.sum("spend").over(frame).cast(MONEY_TOTAL).alias("window_total"),
        F.count(F.lit(1)).over(frame).cast("int").alias("window_months"),
    ).withColumn("avg_spend", F.col("window_total").cast("double") / F.col("window_months"))


def tier_array(tiers: DataFrame | list | None) -> Column:
    """The tiers in order of their number, as one array column.

    A table of any length is gathered by a scalar subquery, a list becomes a literal.
    """
    if isinstance(tiers, DataFrame):
        row = F.struct(*(F.col(field.name).cast(field.dataType).alias(field.name) for field in TIER_SCHEMA))
        return tiers.agg(F.sort_array(F.collect_list(row))).scalar()
    rows = sorted(DEFAULT_TIERS if tiers is None else tiers)
    literals = [
        F.struct(*(F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, TIER_SCHEMA)))
        for row in rows
    ]
    return F.array(*literals).cast(T.ArrayType(TIER_SCHEMA))


def meets_tier(tier: Column, spend: Column, months: Column, total: Column) -> Column:
    """Whether a month's spend is above the tier's bounds, given its trailing frame."""
    above_average = spend * months > (F.lit(Decimal(1)) + tier["min_rate"]) * total
    return (total > 0) & (spend > tier["min_spend"]) & above_average


def _first_tier(tiers: Column, spend: Column, months: Column, total: Column) -> Column:
    return F.get(F.filter(tiers, lambda tier: meets_tier(tier, spend, months, total)), F.lit(0))["tier"]


def spend_tiers(trailing: DataFrame, tiers=None) -> DataFrame:
    """Every vendor-month with exact ``excess``, ``excess_pct`` and its first matching tier.

    ``excess = s - t/n`` and ``excess_pct = (s*n - t) * 100 / t`` are rounded to
    two decimals, halves away from zero; ``excess_pct`` is NULL when ``t = 0``.
    """
    s, t, n = F.col("spend"), F.col("window_total"), F.col("window_months")
    s_cents = (s * 100).cast(_CENTS)
    t_cents = (t * 100).cast(_CENTS)
    excess_cents_times_n = s_cents * n - t_cents
    # The tiers are a column of their own, as a subquery may not stand inside ``filter``.
    return trailing.withColumn("_tiers", tier_array(tiers)).select(
        VENDOR,
        "month",
        "spend",
        round_ratio_half_away(excess_cents_times_n, n * 100).cast(MONEY_TOTAL).alias("excess"),
        round_ratio_half_away(excess_cents_times_n * 100, t_cents).cast(MONEY_TOTAL).alias("excess_pct"),
        _first_tier(F.col("_tiers"), s, n, t).alias("tier"),
    )


def monthly_spend_tiers(inv: DataFrame, tiers=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return spend_tiers(trailing_spend(monthly_spend(inv), lookback_days), tiers)


def spend_spike_alerts(inv: DataFrame, tiers=None, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Vendor-months whose spend meets a tier against the trailing-year average."""
    return monthly_spend_tiers(inv, tiers, lookback_days).filter(F.col("tier").isNotNull())


# DuckDB statement on integer cents (HUGEINT), rounding halves away from zero.
SPEND_CTES = f"""monthly AS (
  SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS month,
         CAST(sum(total_amount) AS DECIMAL(38,2)) AS spend, count(*) AS invoices
  FROM valid_invoices GROUP BY 1, 2
),
trailing_frame AS (
  SELECT m.*,
    CAST(sum(spend) OVER w AS DECIMAL(38,2)) AS window_total,
    CAST(count(*) OVER w AS INTEGER) AS window_months
  FROM monthly m
  WINDOW w AS (PARTITION BY canonical_vendor_id ORDER BY month
               RANGE BETWEEN INTERVAL {DEFAULT_LOOKBACK_DAYS} DAYS PRECEDING AND CURRENT ROW)
),
cents AS (
  SELECT *, CAST(spend * 100 AS HUGEINT) AS sc, CAST(window_total * 100 AS HUGEINT) AS tc,
         CAST(window_months AS HUGEINT) AS n
  FROM trailing_frame
),
tiered AS (
  SELECT canonical_vendor_id, month, spend,
    CAST(sign(sc * n - tc) * ((2 * abs(sc * n - tc) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS excess_raw,
    CASE WHEN tc <> 0 THEN
      CAST(sign(sc * n - tc) * sign(tc) * ((20000 * abs(sc * n - tc) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(38,0)) * 0.01
    END AS pct_raw,
    (SELECT min(tier) FROM spike_tiers st
      WHERE window_total > 0 AND spend > st.min_spend
        AND spend * window_months > (1 + st.min_rate) * window_total) AS tier
  FROM cents
)"""

MONTHLY_SPEND_SQL = with_valid_inputs(SPEND_CTES, body="SELECT * FROM monthly")
TRAILING_SPEND_SQL = with_valid_inputs(
    SPEND_CTES,
    body="""SELECT canonical_vendor_id, month, spend, window_total, window_months,
       CAST(window_total AS DOUBLE) / window_months AS avg_spend FROM trailing_frame""",
)
_TIER_BODY = """SELECT canonical_vendor_id, month, spend,
       CAST(excess_raw AS DECIMAL(38,2)) AS excess, CAST(pct_raw AS DECIMAL(38,2)) AS excess_pct,
       CAST(tier AS INTEGER) AS tier FROM tiered"""
MONTHLY_SPEND_TIERS_SQL = with_valid_inputs(SPEND_CTES, body=_TIER_BODY)
SPEND_SPIKE_ALERTS_SQL = with_valid_inputs(
    SPEND_CTES, body=f"SELECT * FROM ({_TIER_BODY}) WHERE tier IS NOT NULL"
)
