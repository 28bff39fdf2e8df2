"""Reports over alerts and spend: counts, summaries, top-k and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_start
from ledgerlens.operators.feed import ALERT_CTES
from ledgerlens.operators.spend import SPEND_CTES, SPEND_SPIKE_ALERTS_SQL, monthly_spend
from ledgerlens.operators.validation import with_valid_inputs
from ledgerlens.schema import (
    MONEY_TOTAL,
    RULE_ACCRUAL,
    RULE_DORMANT,
    RULE_MISSING_MONTHLY,
    RULE_MISSING_QUARTERLY,
    RULE_SPIKE,
    VENDOR,
)

# Relative accuracy of the percentile sketch (rank error about 1/accuracy of N)
# and relative standard deviation of the distinct-count sketch.
PERCENTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def alert_counts_by_type_month(rendered: DataFrame) -> DataFrame:
    """Alerts and distinct alerted vendors per alert type and month of ``sort_date``."""
    return rendered.groupBy("alert_type", month_start(F.col("sort_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct(VENDOR).alias("vendors"),
    )


def vendor_alert_summary(rendered: DataFrame) -> DataFrame:
    """Per vendor: alerts per rule and the first and last alert dates."""
    def per_rule(rule: int, name: str):
        return F.count(F.when(F.col("rule_rank") == rule, 1)).alias(name)

    return rendered.groupBy(VENDOR).agg(
        per_rule(RULE_DORMANT, "dormant"),
        per_rule(RULE_ACCRUAL, "accrual"),
        per_rule(RULE_SPIKE, "spike"),
        per_rule(RULE_MISSING_MONTHLY, "missing_monthly"),
        per_rule(RULE_MISSING_QUARTERLY, "missing_quarterly"),
        F.min("sort_date").alias("first_alert"),
        F.max("sort_date").alias("last_alert"),
    )


def _ranked_top(df: DataFrame, k: int, order) -> DataFrame:
    """First ``k`` rows in ``order`` with a gapless ``rank`` from 1.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps k rows);
    the final window only ever sees those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_alert_vendors(rendered: DataFrame, k: int = 20) -> DataFrame:
    counts = rendered.groupBy(VENDOR).agg(F.count(F.lit(1)).alias("alerts"))
    ranked = _ranked_top(counts, k, [F.col("alerts").desc(), F.col(VENDOR).asc()])
    return ranked.select("rank", VENDOR, "alerts")


def largest_spend_spikes(spikes: DataFrame, k: int = 100) -> DataFrame:
    ranked = _ranked_top(spikes, k, [F.col("excess").desc(), F.col(VENDOR).asc(), F.col("month").asc()])
    return ranked.select("rank", VENDOR, "month", "spend", "excess", "excess_pct", "tier")


# Days after the invoice date from which an arrival counts as late.
DEFAULT_LATE_DAYS = 30


def late_invoice_arrivals(inv: DataFrame, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Per vendor and month of ``invoice_date``: valid invoice rows that arrived more than
    ``late_days`` days after their invoice date, their spend and the longest delay.

    Late arrivals are what withdraw missing-invoice alerts and change spikes after
    the fact.  Days late are whole days from UTC midnight of the invoice date to
    ``received_at``, independent of the session time zone.
    """
    days_late = F.floor(
        (F.unix_seconds("received_at") - F.unix_date("invoice_date").cast("long") * 86400) / 86400
    ).cast("int")
    late = inv.select(VENDOR, "invoice_date", "total_amount", days_late.alias("days_late")).filter(
        F.col("days_late") > F.lit(late_days)
    )
    return late.groupBy(VENDOR, month_start(F.col("invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("late_invoices"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("late_spend"),
        F.max("days_late").alias("max_days_late"),
    )


def approx_monthly_spend_percentiles(inv: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per month: exact vendor count and sketch-based p50, p90 and p99 of vendor spend."""
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    per_month = monthly_spend(inv).groupBy("month").agg(F.count(F.lit(1)).alias("vendors"), q.alias("_q"))
    return per_month.select(
        "month",
        "vendors",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_active_vendors_by_month(inv: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact invoice count and a HyperLogLog estimate of distinct vendors."""
    return inv.groupBy(month_start(F.col("invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.approx_count_distinct(VENDOR, rsd).alias("active_vendors"),
    )


# DuckDB statements of the reports, over the rendered alerts and spikes.

ALERT_COUNTS_BY_TYPE_MONTH_SQL = with_valid_inputs(
    *ALERT_CTES,
    body="""SELECT alert_type, date_trunc('month', sort_date)::DATE AS month, count(*) AS alerts,
       count(DISTINCT canonical_vendor_id) AS vendors
FROM rendered GROUP BY 1, 2""",
)
VENDOR_ALERT_SUMMARY_SQL = with_valid_inputs(
    *ALERT_CTES,
    body="""SELECT canonical_vendor_id,
       count(*) FILTER (WHERE rule_rank = 1) AS dormant, count(*) FILTER (WHERE rule_rank = 2) AS accrual,
       count(*) FILTER (WHERE rule_rank = 3) AS spike, count(*) FILTER (WHERE rule_rank = 4) AS missing_monthly,
       count(*) FILTER (WHERE rule_rank = 5) AS missing_quarterly,
       min(sort_date) AS first_alert, max(sort_date) AS last_alert
FROM rendered GROUP BY 1""",
)
TOP_ALERT_VENDORS_SQL = with_valid_inputs(
    *ALERT_CTES,
    body="""SELECT CAST(row_number() OVER (ORDER BY alerts DESC, canonical_vendor_id) AS INTEGER) AS rank,
       canonical_vendor_id, alerts
FROM (SELECT canonical_vendor_id, count(*) AS alerts FROM rendered GROUP BY 1)
QUALIFY rank <= 20""",
)
LARGEST_SPEND_SPIKES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY excess DESC, canonical_vendor_id, month) AS INTEGER) AS rank,
       canonical_vendor_id, month, spend, excess, excess_pct, tier
FROM ({SPEND_SPIKE_ALERTS_SQL})
QUALIFY rank <= 100"""
APPROX_ACTIVE_VENDORS_BY_MONTH_EXACT_SQL = with_valid_inputs(
    body="""SELECT date_trunc('month', invoice_date)::DATE AS month, count(*) AS invoices,
       count(DISTINCT canonical_vendor_id) AS active_vendors
FROM valid_invoices GROUP BY 1"""
)
APPROX_MONTHLY_SPEND_PERCENTILES_EXACT_SQL = with_valid_inputs(
    SPEND_CTES,
    body="""SELECT month, count(*) AS vendors,
       quantile_disc(spend, 0.5) AS p50, quantile_disc(spend, 0.9) AS p90, quantile_disc(spend, 0.99) AS p99
FROM monthly GROUP BY month""",
)
LATE_INVOICE_ARRIVALS_SQL = with_valid_inputs(
    body=f"""SELECT canonical_vendor_id, date_trunc('month', invoice_date)::DATE AS month,
       count(*) AS late_invoices, CAST(sum(total_amount) AS DECIMAL(38,2)) AS late_spend,
       CAST(max(days_late) AS INTEGER) AS max_days_late
FROM (SELECT *, CAST(floor((epoch(received_at) - (invoice_date - DATE '1970-01-01') * 86400) / 86400) AS INTEGER)
             AS days_late FROM valid_invoices)
WHERE days_late > {DEFAULT_LATE_DAYS}
GROUP BY 1, 2"""
)
