"""Billing cadence: usual billing day, active periods, calendars and missed periods.

A vendor's active months (quarters) are the calendar months (quarters starting
January, April, July, October) holding at least one of its invoice dates.
Periods are handled as integer indexes (see ``ledgerlens.functions.calendar``),
so "the period before" is subtraction and quarter arithmetic crosses year ends.
Every window here runs over a vendor's active periods, whose number is bounded
by the calendar span, not by how many invoices the vendor sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import (
    GRAINS,
    MONTH,
    QUARTER,
    period_index,
    period_start_from_index,
)
from ledgerlens.operators.validation import with_valid_inputs
from ledgerlens.operators.vendor_days import vendor_days
from ledgerlens.schema import DEFAULT_MONTH_STREAK, DEFAULT_QUARTER_STREAK, MONEY_TOTAL, VENDOR

DEFAULT_STREAKS = {MONTH: DEFAULT_MONTH_STREAK, QUARTER: DEFAULT_QUARTER_STREAK}


def billing_day_counts(inv: DataFrame) -> DataFrame:
    """Invoice rows per vendor and day of month of ``invoice_date``."""
    return inv.groupBy(VENDOR, F.dayofmonth("invoice_date").alias("day")).agg(F.count(F.lit(1)).alias("invoices"))


def usual_billing_day(inv: DataFrame) -> DataFrame:
    """Each vendor's most frequent day of month over its whole history; smallest on a tie."""
    counts = billing_day_counts(inv)
    best = F.min(F.struct((-F.col("invoices")).alias("neg_invoices"), F.col("day").alias("day")))
    return counts.groupBy(VENDOR).agg(best["day"].cast("int").alias("usual_day"))


def active_periods(inv: DataFrame, grain: str) -> DataFrame:
    """Distinct active periods per vendor: index, first day and first invoice date in it."""
    return inv.groupBy(VENDOR, period_index(F.col("invoice_date"), grain).alias("period")).agg(
        F.min("invoice_date").alias("first_invoice_date")
    ).withColumn("period_start", period_start_from_index(F.col("period"), grain))


def active_months(inv: DataFrame) -> DataFrame:
    return active_periods(inv, MONTH).select(VENDOR, "period_start", "first_invoice_date")


def active_quarters(inv: DataFrame) -> DataFrame:
    return active_periods(inv, QUARTER).select(VENDOR, "period_start")


def prior_active_months(inv: DataFrame, months: int = 3) -> DataFrame:
    """Each active vendor-month with how many of the ``months`` months before it were active."""
    active = active_periods(inv, MONTH)
    frame = Window.partitionBy(VENDOR).orderBy("period").rangeBetween(-months, -1)
    return active.select(
        VENDOR,
        "period_start",
        F.count(F.lit(1)).over(frame).cast("int").alias("prior_active"),
    )


def periods_over_days(days: DataFrame, grains=GRAINS) -> DataFrame:
    """Active periods of every grain from a vendor-day table, with the vendor's usual day.

    Each row also has the previous and next active period, the first and last
    invoice date in it, its number of invoices and its spend.  The vendor-days are dealt
    out by vendor once; every step after that works within a vendor.
    """
    # With a number given, Spark doesn't merge partitions: vendor-days are few bytes, but become many rows here.
    partitions = int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day = F.dayofmonth("invoice_date")
    on_day = F.sum("rows").over(Window.partitionBy(VENDOR, day))
    # The largest count and, of equal ones, the smallest day.
    busiest = F.max(F.struct("_on_day", -day)).over(Window.partitionBy(VENDOR))
    by_vendor = days.select(VENDOR, "invoice_date", "rows", "spend").repartition(partitions, VENDOR).withColumn("_on_day", on_day)
    with_usual = by_vendor.withColumn("usual_day", -busiest["col2"])
    period = F.array(*(F.struct(F.lit(g).alias("grain"), period_index(F.col("invoice_date"), g).alias("period")) for g in grains))
    active = with_usual.select(VENDOR, "usual_day", "invoice_date", "rows", "spend", F.inline(period)).groupBy(
        VENDOR, "usual_day", "grain", "period"
    )
    order = Window.partitionBy(VENDOR, "grain").orderBy("period")
    return active.agg(
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
        F.sum("rows").cast("long").alias("invoices"),
        F.sum("spend").cast(MONEY_TOTAL).alias("spend"),
    ).withColumns({"prev_period": F.lag("period").over(order), "next_period": F.lead("period").over(order)})


def start_of(period: Column) -> Column:
    """First day of a period, by the row's grain."""
    month = F.col("grain") == MONTH
    return F.when(month, period_start_from_index(period, MONTH)).otherwise(period_start_from_index(period, QUARTER))


def billing_profile(inv: DataFrame) -> DataFrame:
    """Active vendor-months with first invoice date, prior activity and the usual day."""
    frame = Window.partitionBy(VENDOR, "grain").orderBy("period").rangeBetween(-3, -1)
    return periods_over_days(vendor_days(inv), (MONTH,)).select(
        VENDOR,
        start_of(F.col("period")).alias("period_start"),
        "first_invoice_date",
        F.count(F.lit(1)).over(frame).cast("int").alias("prior_active"),
        "usual_day",
    )


def period_calendar(inv: DataFrame, grains=GRAINS) -> DataFrame:
    """Every period from the one after a vendor's first active period through the one
    after its last, flagged ``received`` when active.

    Built from each active period and the next one, without a join to a
    generated calendar: an active period brings itself (unless it is the first)
    and the periods without an invoice up to the next active one.
    """
    periods = periods_over_days(vendor_days(inv), grains)
    first = F.when(F.col("prev_period").isNull(), F.col("period") + 1).otherwise(F.col("period"))
    last = F.coalesce(F.col("next_period") - 1, F.col("period") + 1)
    covered = F.when(last >= first, F.sequence(first, last))
    return periods.select(VENDOR, "grain", "period", F.explode(covered).alias("_covered")).select(
        "grain", VENDOR, start_of(F.col("_covered")).alias("period_start"), (F.col("_covered") == F.col("period")).alias("received")
    )


def before_missed(periods: DataFrame, streaks: dict | None = None) -> Column:
    """True for an active period that ends a long enough streak and is followed by none."""
    order = Window.partitionBy(VENDOR, "grain").orderBy("period")
    in_streak = F.lit(False)
    for grain, length in {**DEFAULT_STREAKS, **(streaks or {})}.items():
        long_enough = F.lag("period", length - 1).over(order) == F.col("period") - (length - 1)
        in_streak = F.when(F.col("grain") == grain, long_enough).otherwise(in_streak)
    followed = F.coalesce(F.col("next_period") == F.col("period") + 1, F.lit(False))
    return F.coalesce(in_streak, F.lit(False)) & ~followed


def _missed_with_usual_day(days: DataFrame, streaks: dict | None, grains) -> DataFrame:
    periods = periods_over_days(days, grains)
    hits = periods.withColumn("_missed", before_missed(periods, streaks)).filter("_missed")
    return hits.select("grain", VENDOR, start_of(F.col("period") + 1).alias("period_start"), "usual_day")


def missed_periods(inv: DataFrame, streaks: dict | None = None, grains=GRAINS) -> DataFrame:
    """Periods with no invoice that directly follow ``streak`` consecutive active periods.

    The period after a vendor's last invoice counts; only the first period of
    a gap can be missed.
    """
    return _missed_with_usual_day(vendor_days(inv), streaks, grains).drop("usual_day")


def overdue_days_over_days(days: DataFrame, streaks: dict | None = None, grains=GRAINS) -> DataFrame:
    """One row per day from the usual day to the end of a missed period's first month,
    from a vendor-day table.

    A usual day past that month's length yields no rows.
    """
    month_days = F.dayofmonth(F.last_day("period_start"))
    missed = _missed_with_usual_day(days, streaks, grains).filter(F.col("usual_day") <= month_days)
    each = missed.withColumn("day", F.explode(F.sequence(F.col("usual_day"), month_days)))
    overdue = F.make_date(F.year("period_start"), F.month("period_start"), F.col("day"))
    return each.select("grain", VENDOR, "period_start", overdue.alias("overdue_date"), "usual_day")


def overdue_days_for(inv: DataFrame, streaks: dict | None = None, grains=GRAINS) -> DataFrame:
    """Overdue days of every missed period of the invoices."""
    return overdue_days_over_days(vendor_days(inv), streaks, grains)


def missing_monthly_alerts(inv: DataFrame, min_streak: int = DEFAULT_MONTH_STREAK) -> DataFrame:
    """Overdue days of months a regular monthly vendor skipped."""
    days = overdue_days_for(inv, {MONTH: min_streak}, grains=(MONTH,))
    return days.select(VENDOR, F.col("period_start").alias("missed_month"), "overdue_date", "usual_day")


def missing_quarterly_alerts(inv: DataFrame, min_streak: int = DEFAULT_QUARTER_STREAK) -> DataFrame:
    """Overdue days of quarters a regular quarterly vendor skipped."""
    days = overdue_days_for(inv, {QUARTER: min_streak}, grains=(QUARTER,))
    return days.select(VENDOR, F.col("period_start").alias("missed_quarter"), "overdue_date", "usual_day")


def vendor_cadence_profile(inv: DataFrame) -> DataFrame:
    """Per vendor: billing span, invoice count, active months and quarters, usual day
    and how many months and quarters it missed."""
    periods = periods_over_days(vendor_days(inv))
    flagged = periods.withColumn("_missed", before_missed(periods))
    month, quarter = F.col("grain") == MONTH, F.col("grain") == QUARTER

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    profile = flagged.groupBy(VENDOR, "usual_day").agg(
        F.min("first_invoice_date").alias("first_invoice_date"),
        F.max("last_invoice_date").alias("last_invoice_date"),
        F.sum(F.when(month, F.col("invoices"))).cast("long").alias("invoices"),
        count(month).alias("active_months"),
        count(quarter).alias("active_quarters"),
        count(month & F.col("_missed")).alias("missed_months"),
        count(quarter & F.col("_missed")).alias("missed_quarters"),
    )
    columns = ["first_invoice_date", "last_invoice_date", "invoices", "active_months", "active_quarters", "usual_day"]
    return profile.select(VENDOR, *columns, "missed_months", "missed_quarters")


# DuckDB statements.  Period keys are month and quarter indexes; the calendar
# is generated per vendor and left-joined to the active periods.
CADENCE_CTES = """day_counts AS (
  SELECT canonical_vendor_id, CAST(day(invoice_date) AS INTEGER) AS day, count(*) AS invoices
  FROM valid_invoices GROUP BY 1, 2
),
usual AS (
  SELECT canonical_vendor_id, CAST(arg_min(day, (-invoices, day)) AS INTEGER) AS usual_day
  FROM day_counts GROUP BY 1
),
periods AS (
  SELECT 'month' AS grain, canonical_vendor_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS p,
         invoice_date FROM valid_invoices
  UNION ALL
  SELECT 'quarter', canonical_vendor_id, (year(invoice_date) * 12 + month(invoice_date) - 1) // 3,
         invoice_date FROM valid_invoices
),
active AS (
  SELECT grain, canonical_vendor_id, p, min(invoice_date) AS first_invoice_date,
         make_date(CAST((p * CASE grain WHEN 'month' THEN 1 ELSE 3 END) // 12 AS INTEGER),
                   CAST((p * CASE grain WHEN 'month' THEN 1 ELSE 3 END) % 12 + 1 AS INTEGER), 1) AS period_start
  FROM periods GROUP BY 1, 2, 3
),
bounds AS (
  SELECT grain, canonical_vendor_id, min(p) AS lo, max(p) AS hi FROM active GROUP BY 1, 2
),
calendar AS (
  SELECT b.grain, b.canonical_vendor_id, s.p,
         make_date(CAST((s.p * CASE b.grain WHEN 'month' THEN 1 ELSE 3 END) // 12 AS INTEGER),
                   CAST((s.p * CASE b.grain WHEN 'month' THEN 1 ELSE 3 END) % 12 + 1 AS INTEGER), 1) AS period_start,
         a.p IS NOT NULL AS received
  FROM bounds b, LATERAL (SELECT unnest(range(b.lo + 1, b.hi + 2)) AS p) s
  LEFT JOIN active a ON a.grain = b.grain AND a.canonical_vendor_id = b.canonical_vendor_id AND a.p = s.p
),
missed AS (
  SELECT c.grain, c.canonical_vendor_id, c.period_start
  FROM calendar c
  WHERE NOT c.received
    AND (SELECT count(*) FROM active a
         WHERE a.grain = c.grain AND a.canonical_vendor_id = c.canonical_vendor_id
           AND a.p BETWEEN c.p - CASE c.grain WHEN 'month' THEN 4 ELSE 2 END AND c.p - 1)
        = CASE c.grain WHEN 'month' THEN 4 ELSE 2 END
),
overdue AS (
  SELECT m.grain, m.canonical_vendor_id, m.period_start,
         make_date(year(m.period_start), month(m.period_start), CAST(d.day AS INTEGER)) AS overdue_date,
         u.usual_day
  FROM missed m JOIN usual u USING (canonical_vendor_id),
       LATERAL (SELECT unnest(range(u.usual_day, day(last_day(m.period_start)) + 1)) AS day) d
)"""

BILLING_DAY_COUNTS_SQL = with_valid_inputs(CADENCE_CTES, body="SELECT * FROM day_counts")
USUAL_BILLING_DAY_SQL = with_valid_inputs(CADENCE_CTES, body="SELECT * FROM usual")
ACTIVE_MONTHS_SQL = with_valid_inputs(
    CADENCE_CTES,
    body="SELECT canonical_vendor_id, period_start, first_invoice_date FROM active WHERE grain = 'month'",
)
ACTIVE_QUARTERS_SQL = with_valid_inputs(
    CADENCE_CTES, body="SELECT canonical_vendor_id, period_start FROM active WHERE grain = 'quarter'"
)
_PRIOR_SQL = """SELECT a.canonical_vendor_id, a.period_start, a.first_invoice_date,
       CAST((SELECT count(*) FROM active b WHERE b.grain = 'month'
             AND b.canonical_vendor_id = a.canonical_vendor_id AND b.p BETWEEN a.p - 3 AND a.p - 1)
            AS INTEGER) AS prior_active
FROM active a WHERE a.grain = 'month'"""
PRIOR_ACTIVE_MONTHS_SQL = with_valid_inputs(
    CADENCE_CTES,
    body=f"SELECT canonical_vendor_id, period_start, prior_active FROM ({_PRIOR_SQL})",
)
BILLING_PROFILE_SQL = with_valid_inputs(
    CADENCE_CTES,
    body=f"SELECT pr.*, u.usual_day FROM ({_PRIOR_SQL}) pr JOIN usual u USING (canonical_vendor_id)",
)
PERIOD_CALENDAR_SQL = with_valid_inputs(
    CADENCE_CTES, body="SELECT grain, canonical_vendor_id, period_start, received FROM calendar"
)
MISSED_PERIODS_SQL = with_valid_inputs(CADENCE_CTES, body="SELECT * FROM missed")
OVERDUE_DAYS_SQL = with_valid_inputs(CADENCE_CTES, body="SELECT * FROM overdue")
MISSING_MONTHLY_ALERTS_SQL = with_valid_inputs(
    CADENCE_CTES,
    body="""SELECT canonical_vendor_id, period_start AS missed_month, overdue_date, usual_day
FROM overdue WHERE grain = 'month'""",
)
MISSING_QUARTERLY_ALERTS_SQL = with_valid_inputs(
    CADENCE_CTES,
    body="""SELECT canonical_vendor_id, period_start AS missed_quarter, overdue_date, usual_day
FROM overdue WHERE grain = 'quarter'""",
)
VENDOR_CADENCE_PROFILE_SQL = with_valid_inputs(
    CADENCE_CTES,
    body="""SELECT v.canonical_vendor_id, v.first_invoice_date, v.last_invoice_date, v.invoices,
       (SELECT count(*) FROM active a WHERE a.grain = 'month' AND a.canonical_vendor_id = v.canonical_vendor_id) AS active_months,
       (SELECT count(*) FROM active a WHERE a.grain = 'quarter' AND a.canonical_vendor_id = v.canonical_vendor_id) AS active_quarters,
       u.usual_day,
       (SELECT count(*) FROM missed m WHERE m.grain = 'month' AND m.canonical_vendor_id = v.canonical_vendor_id) AS missed_months,
       (SELECT count(*) FROM missed m WHERE m.grain = 'quarter' AND m.canonical_vendor_id = v.canonical_vendor_id) AS missed_quarters
FROM (SELECT canonical_vendor_id, min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
             count(*) AS invoices FROM valid_invoices GROUP BY 1) v
JOIN usual u USING (canonical_vendor_id)""",
)
