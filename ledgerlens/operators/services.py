"""Costs and days of the service periods that invoices cover.

Both results follow from what changes at the ends of periods, so their work
grows with the number of bills and months, not with the days that bills cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import month_start
from ledgerlens.functions.money import round_ratio_half_away
from ledgerlens.operators.coverage import latest_period_end
from ledgerlens.operators.payables import current_invoices
from ledgerlens.operators.validation import conform
from ledgerlens.schema import MONEY_TOTAL, VENDOR

DEFAULT_MIN_DAYS = 7
SERVICE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("period_end_date", T.DateType()),
    ]
)


def prepaid_expense_schedule(inv: DataFrame, li: DataFrame) -> DataFrame:
    """Per vendor and month what was billed, what became an expense and what is still prepaid.

    Every invoice row is spread evenly over the days from its date through the
    latest period end of its id, or falls on its date if that is later.  What has
    been expensed by a month's end is rounded for each row, so all of it is
    expensed in the end and the last balance is zero.
    """
    bills = inv.select(VENDOR, "invoice_id", "invoice_date", "total_amount").join(latest_period_end(inv, li), "invoice_id")
    last_day = F.greatest("covered_through", "invoice_date").alias("last_day")
    alike = bills.groupBy(VENDOR, "invoice_date", "total_amount", last_day).agg(F.count(F.lit(1)).alias("rows"))
    months = F.sequence(month_start(F.col("invoice_date")), month_start(F.col("last_day")), F.expr("INTERVAL 1 MONTH"))
    spread = alike.withColumn("month", F.explode(months))
    days = F.datediff("last_day", "invoice_date") + 1
    cents = (F.col("total_amount") * 100).cast("decimal(38,0)")

    def expensed_after(elapsed):
        return round_ratio_half_away(cents * elapsed, days * 100)

    by_end = expensed_after(F.least(F.datediff(F.last_day("month"), "invoice_date") + 1, days))
    before = expensed_after(F.greatest(F.datediff("month", "invoice_date"), F.lit(0)))
    billed = F.when(F.col("month") == month_start(F.col("invoice_date")), F.col("total_amount")).otherwise(0)
    moved = spread.groupBy(VENDOR, "month").agg(
        F.sum(billed * F.col("rows")).cast(MONEY_TOTAL).alias("billed"),
        F.sum((by_end - before) * F.col("rows")).cast(MONEY_TOTAL).alias("expensed"),
    )
    order = Window.partitionBy(VENDOR).orderBy("month")
    balance = F.sum(F.col("billed") - F.col("expensed")).over(order).cast(MONEY_TOTAL)
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.col("month"))
    filled = moved.withColumns({"prepaid_balance": balance, "until": until}).withColumn(
        "at", F.explode(F.sequence(F.col("month"), F.col("until"), F.expr("INTERVAL 1 MONTH")))
    )
    # Months without any invoice or expense only carry the balance on.
    own = F.col("at") == F.col("month")
    amounts = [F.when(own, F.col(name)).otherwise(0).cast(MONEY_TOTAL).alias(name) for name in ("billed", "expensed")]
    return filled.select(VENDOR, F.col("at").alias("month"), *amounts, "prepaid_balance")


def overlapping_service_periods(inv: DataFrame, raw_lines: DataFrame, min_days: int = DEFAULT_MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` days for which a vendor billed the same service on several invoices.

    ``raw_lines`` are the line items as delivered.  Only the days on which a bill
    starts or stops to cover a service are sorted, summed up per day: a service
    on very many bills costs no more than its calendar span.
    """
    bills = current_invoices(inv).select("invoice_id", VENDOR, "invoice_date")
    lines = conform(raw_lines, SERVICE_LINE_SCHEMA).withColumn("description", F.btrim("description", F.lit(" "))).filter("description != ''")
    # All lines of a bill start on its date, so the longest covers what the others do.
    longest = lines.groupBy("invoice_id", "description").agg(F.max("period_end_date").alias("last_day"))
    covered = longest.join(bills, "invoice_id").filter(F.col("last_day") >= F.col("invoice_date"))
    service = [VENDOR, "description"]
    ends = F.array(
        F.struct(F.col("invoice_date").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("stops")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("stops")),
    )
    turns = covered.select(*service, F.inline(ends)).groupBy(*service, "day").agg(F.sum("starts").alias("starts"), F.sum("stops").alias("stops"))
    order = Window.partitionBy(*service).orderBy("day")
    counted = turns.select(*service, "day", F.sum("starts").over(order).alias("started"), F.sum("stops").over(order).alias("stopped"))
    several = F.col("started") - F.col("stopped") > 1
    changes = several != F.coalesce(F.lag(several).over(order), F.lit(False))
    # Runs start and end in turn.  Bills that started by the last day and had not stopped before the first cover a day of it.
    runs = counted.withColumns({"several": several, "changes": changes, "ever": F.lag("started").over(order)}).filter("changes")
    following = {"last_day": F.date_sub(F.lead("day").over(order), 1), "invoices": F.lead("ever").over(order) - F.col("stopped")}
    found = runs.withColumns(following).filter("several").withColumnRenamed("day", "first_day")
    return found.filter(F.datediff("last_day", "first_day") + 1 >= min_days).select(*service, "first_day", "last_day", "invoices")
