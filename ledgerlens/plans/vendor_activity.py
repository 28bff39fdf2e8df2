"""How many vendors billed in any period, from stored daily summaries.

A summary is a sketch of the day's vendors: up to some 16 KB, however many
invoices there are.  Sketches of several days are merged without counting a
vendor twice.  The estimate is within 5% with near certainty (standard error 0.8%).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_start
from ledgerlens.plans.incremental import DEFAULT_CUTOFF
from ledgerlens.schema import VENDOR
from ledgerlens.session import materialize, scratch_path
from ledgerlens.sources.tables import load_tables

SKETCH_BITS = 14


def add_daily_summaries(inv: DataFrame, path: str) -> None:
    """Add the summaries of some valid invoices to the stored ones, which are not read again."""
    inv.groupBy("invoice_date").agg(F.hll_sketch_agg(VENDOR, F.lit(SKETCH_BITS)).alias("vendors")).write.mode("append").parquet(path)


def vendors_between(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> int:
    """Approximate number of vendors with an invoice dated from the first through the last day."""
    days = summaries.filter(F.col("invoice_date").between(F.lit(first_day), F.lit(last_day)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("vendors"))).first()[0] or 0


def vendors_by_month_range(summaries: DataFrame) -> DataFrame:
    """Approximate number of vendors for every range that starts and ends with a month with invoices."""
    months = materialize(summaries.groupBy(month_start(F.col("invoice_date")).alias("last_month")).agg(F.hll_union_agg("vendors").alias("vendors")), "monthly-vendors")
    # One row per calendar month, so one task and a short list hold them all.
    starts = F.collect_list("last_month").over(Window.orderBy("last_month"))
    ranges = months.withColumn("starts", starts).withColumn("first_month", F.explode("starts"))
    so_far = F.hll_union_agg("vendors").over(Window.partitionBy("first_month").orderBy("last_month"))
    return ranges.select("first_month", "last_month", F.hll_sketch_estimate(so_far).alias("vendors"))


def vendors_in_any_period(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Summarise the invoices received by ``cutoff``, add those received since, and count vendors for all ranges of months."""
    inv = load_tables(spark, tables_dir).invoices
    path = scratch_path(spark, "vendor-summaries")
    late = F.col("received_at") > F.lit(cutoff)
    add_daily_summaries(inv.filter(~late), path)
    add_daily_summaries(inv.filter(late), path)
    return vendors_by_month_range(spark.read.parquet(path))
