"""Physical plans: no Python evaluation, windows partitioned, filters and columns pushed to the scan."""

from __future__ import annotations

import re

import pytest
from ledgerlens.plans import batch
from tests.builders import raw_invoices

PLANNED = [
    "invoice_gaps",
    "dormant_vendor_alerts",
    "accrual_alerts",
    "spend_spike_alerts",
    "missing_monthly_alerts",
    "missing_quarterly_alerts",
    "period_calendar",
    "vendor_cadence_profile",
    "rendered_alerts",
    "duplicate_invoice_ids",
    "orphan_line_items",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_unpartitioned_window(spark, sf0001, name):
    plan = _plan(getattr(batch, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # The partition spec is printed after the window expressions: [exprs], [partition], [order]
            specs = re.findall(r"\], \[([^\]]*)\]", line)
            assert specs and specs[0].strip(), f"unpartitioned window in {name}: {line.strip()}"


def test_completeness_checks_reach_the_scan(spark, sf0001):
    plan = _plan(batch.latest_period_end(spark, sf0001))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert len(scans) == 2
    for scan in scans:
        pushed = scan.split("PushedFilters: [")[1].split("]")[0]
        assert "IsNotNull(invoice_id)" in pushed and "Not(EqualTo(invoice_id,))" in pushed


def test_vendor_backfill_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(batch.dormant_vendor_alerts(spark, sf0001).filter("canonical_vendor_id = 'V1'"))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "invoices" in l]
    assert scan and "PushedFilters: [" in scan[0] and "canonical_vendor_id" in scan[0].split("PushedFilters")[1]


def test_lines_of_a_very_large_invoice_are_split(spark, scratch_dir):
    """Most lines name one orphan id; the join that labels them is dealt to several tasks."""
    raw_invoices(spark, [("known", "V", "2021-01-01", "2021-01-31", "1.00")]).write.parquet(f"{scratch_dir}/invoices.parquet")
    lines = spark.range(200_000).selectExpr(
        "concat('l', id) AS line_id", "if(id % 10 = 0, concat('i', id), 'hot') AS invoice_id", "uuid() AS description",
        "'1.00' AS amount", "'2021-01-31' AS period_end_date",
    )
    lines.repartition(24).write.parquet(f"{scratch_dir}/line_items.parquet")
    raw_invoices(spark, []).limit(0).selectExpr("1 AS tier", "1 AS min_spend", "1 AS min_rate").write.parquet(
        f"{scratch_dir}/spike_tiers.parquet"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        orphans = batch.orphan_line_items(spark, scratch_dir)
        assert len(orphans.collect()) == 200_000
        assert "skew=true" in _plan(orphans)
    finally:
        for key in settings:
            spark.conf.unset(key)
