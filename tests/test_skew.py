"""A single group of copies holding most rows: results stay whole and exact."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.operators import coverage, feed, gaps
from ledgerlens.operators.cadence import periods_over_days
from ledgerlens.operators.coverage import ACCRUAL_ALERTS_SQL
from ledgerlens.operators.feed import ALERT_FEED_SQL
from ledgerlens.operators.gaps import INVOICE_GAPS_SQL
from ledgerlens.operators.validation import conform_invoices, conform_line_items
from ledgerlens.schema import RAW_INVOICE_COLUMNS
from tests.builders import raw_invoices, raw_line_items, tiers
from tests.compare import assert_same_rows
from tests.conftest import duck_views

COPIES = 150_000


def test_huge_group_of_copies(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "skewed")
    # Made-up rows: one invoice repeated COPIES times, plus a few ordinary ones.
    hot = raw_invoices(spark, [("hot", "V1", "2021-06-01", "2021-12-31", "10.00")])
    copies = hot.select(*RAW_INVOICE_COLUMNS, F.explode(F.sequence(F.lit(1), F.lit(COPIES))).alias("_n")).drop("_n")
    others = raw_invoices(
        spark,
        [
            ("a", "V1", "2021-01-01", "2021-01-31", "5.00"),
            ("b", "V1", "2021-06-01", "2021-06-30", "5.00"),
            ("c", "V2", "2021-02-01", "2021-02-28", "7.00"),
            ("d", "V2", "2021-09-01", "2021-09-30", "7.00"),
        ],
    )
    copies.unionByName(others).write.parquet(os.path.join(folder, "invoices.parquet"))
    raw_line_items(spark, [("l1", "hot", "2022-03-31"), ("l2", "c", "2021-02-28")]).write.parquet(
        os.path.join(folder, "line_items.parquet")
    )
    tiers(spark).write.parquet(os.path.join(folder, "spike_tiers.parquet"))

    raw_inv = spark.read.parquet(os.path.join(folder, "invoices.parquet"))
    raw_li = spark.read.parquet(os.path.join(folder, "line_items.parquet"))
    inv, li = conform_invoices(raw_inv), conform_line_items(raw_li)
    con = duck_views(folder)

    assert assert_same_rows(gaps.invoice_gaps(inv), con, INVOICE_GAPS_SQL, "gaps") == COPIES + 4
    assert assert_same_rows(coverage.accrual_alerts(inv, li), con, ACCRUAL_ALERTS_SQL, "accrual") == COPIES
    numbered = feed.alert_feed(inv, li, spark.read.parquet(os.path.join(folder, "spike_tiers.parquet")))
    assert assert_same_rows(numbered, con, ALERT_FEED_SQL, "feed") >= COPIES


def test_vendor_days_stay_dealt_out_when_they_are_few_bytes(spark):
    """Overdue days are many rows made of few bytes, so the vendors may not be merged into one task."""
    days = spark.range(400).selectExpr(
        "concat('V', id) AS canonical_vendor_id", "date'2021-01-05' AS invoice_date", "'i' AS invoice_id", "1L AS rows",
        "CAST(1 AS DECIMAL(38,2)) AS spend",
    )
    tasks = periods_over_days(days).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_invoices_stay_dealt_out_when_their_coverage_is_joined(spark):
    """Invoices are few bytes when shuffled, but not when sorted for the join, so they may not be merged into one task."""
    inv = spark.range(400).selectExpr(
        "concat('V', id) AS canonical_vendor_id", "concat('i', id) AS invoice_id", "date'2021-01-05' AS invoice_date",
        "date'2021-12-31' AS period_end_date",
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        tasks = coverage.accrual_alerts(inv, inv.limit(0)).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
