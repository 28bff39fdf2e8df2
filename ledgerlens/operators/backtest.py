"""How many alerts the rules would give at other thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import MONTH
from ledgerlens.operators.cadence import periods_over_days, start_of
from ledgerlens.operators.coverage import invoice_coverage
from ledgerlens.operators.gaps import gaps_over_days
from ledgerlens.operators.spend import meets_tier, monthly_spend_over_days, tier_array, trailing_spend
from ledgerlens.operators.vendor_days import shared_vendor_days
from ledgerlens.schema import (
    RULE_ACCRUAL,
    RULE_DORMANT,
    RULE_MISSING_MONTHLY,
    RULE_MISSING_QUARTERLY,
    RULE_SPIKE,
    VENDOR,
)

DAY_THRESHOLDS = (30, 60, 90, 120, 180, 365)
STREAKS = {RULE_MISSING_MONTHLY: (2, 3, 4, 5, 6), RULE_MISSING_QUARTERLY: (1, 2, 3, 4)}


def _findings(days: DataFrame, inv: DataFrame, li: DataFrame, tiers) -> DataFrame:
    """``(rule_rank, vendor, reach, rows)``: a finding of ``rows`` alerts fires up to the threshold ``reach``."""
    columns = ["rule_rank", VENDOR, "reach", "rows"]
    one = F.lit(1).alias("rows")
    # These two rules fire above their threshold, so up to one less than the value found.
    silent = gaps_over_days(days).select(F.lit(RULE_DORMANT).alias("rule_rank"), VENDOR, (F.col("gap_days") - 1).alias("reach"), one)
    ahead = invoice_coverage(inv, li).select(F.lit(RULE_ACCRUAL).alias("rule_rank"), VENDOR, (F.col("days_ahead") - 1).alias("reach"), one)
    months = trailing_spend(monthly_spend_over_days(days)).withColumn("tier", F.explode(tier_array(tiers)))
    met = meets_tier(F.col("tier"), F.col("spend"), F.col("window_months"), F.col("window_total"))
    spikes = months.filter(met).select(F.lit(RULE_SPIKE).alias("rule_rank"), VENDOR, F.col("tier.tier").alias("reach"), one)

    periods = periods_over_days(days)
    order = Window.partitionBy(VENDOR, "grain").orderBy("period")
    run = periods.withColumn("_run", F.col("period") - F.row_number().over(order))
    in_run = F.row_number().over(Window.partitionBy(VENDOR, "grain", "_run").orderBy("period"))
    ended = run.withColumn("reach", in_run).filter("next_period IS NULL OR next_period > period + 1")
    overdue = F.dayofmonth(F.last_day(start_of(F.col("period") + 1))) - F.col("usual_day") + 1
    rule = F.when(F.col("grain") == MONTH, RULE_MISSING_MONTHLY).otherwise(RULE_MISSING_QUARTERLY)
    missing = ended.select(rule.alias("rule_rank"), VENDOR, "reach", F.greatest(overdue, F.lit(0)).alias("rows")).filter("rows > 0")
    return silent.union(ahead).union(spikes).union(missing).toDF(*columns)


def alert_threshold_backtest(inv: DataFrame, li: DataFrame, tiers: DataFrame) -> DataFrame:
    """Alerts and alerted vendors per rule and threshold, zero where nothing fires.

    The thresholds are days of silence, days ahead, one spend tier alone, and
    months or quarters of a streak.  Every rule is worked out once; its findings
    are then counted at each threshold that they reach.
    """
    spark = inv.sparkSession
    fixed = [(rule, t) for rule in (RULE_DORMANT, RULE_ACCRUAL) for t in DAY_THRESHOLDS]
    fixed += [(rule, t) for rule, streaks in STREAKS.items() for t in streaks]
    thresholds = spark.createDataFrame(fixed, "rule_rank int, threshold int").union(
        tiers.select(F.lit(RULE_SPIKE), F.col("tier").cast("int"))
    )
    findings = _findings(shared_vendor_days(inv), inv, li, tiers).groupBy("rule_rank", VENDOR, "reach").agg(F.sum("rows").alias("rows"))
    # A spike finding belongs to its own tier only.
    fires = F.when(F.col("rule_rank") == RULE_SPIKE, F.col("reach") == F.col("threshold")).otherwise(F.col("reach") >= F.col("threshold"))
    # The thresholds are a few dozen; the findings grow with the vendors.
    per_vendor = findings.join(F.broadcast(thresholds), "rule_rank").filter(fires).groupBy("rule_rank", "threshold", VENDOR).agg(F.sum("rows").alias("rows"))
    counted = per_vendor.groupBy("rule_rank", "threshold").agg(F.sum("rows").alias("alerts"), F.count(F.lit(1)).alias("vendors"))
    return thresholds.join(counted, ["rule_rank", "threshold"], "left").na.fill(0, ["alerts", "vendors"])
