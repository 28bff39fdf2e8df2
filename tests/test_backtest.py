"""The back-test gives what each rule gives when it runs at that threshold."""

from __future__ import annotations

from ledgerlens.operators import backtest, cadence, coverage, gaps, spend
from ledgerlens.schema import VENDOR
from ledgerlens.sources.tables import load_tables


def test_equals_the_rules_run_one_by_one(spark, sf0001):
    t = load_tables(spark, sf0001)
    inv, li = t.invoices.cache(), t.line_items.cache()
    runs = {(1, d): gaps.dormant_vendor_alerts(inv, d) for d in backtest.DAY_THRESHOLDS}
    runs |= {(2, d): coverage.accrual_alerts(inv, li, d) for d in backtest.DAY_THRESHOLDS}
    runs |= {(3, row.tier): spend.spend_spike_alerts(inv, [tuple(row)]) for row in t.tiers.collect()}
    runs |= {(4, k): cadence.missing_monthly_alerts(inv, k) for k in backtest.STREAKS[4]}
    runs |= {(5, k): cadence.missing_quarterly_alerts(inv, k) for k in backtest.STREAKS[5]}
    expected = {key: (run.count(), run.select(VENDOR).distinct().count()) for key, run in runs.items()}
    found = backtest.alert_threshold_backtest(t.invoices, t.line_items, t.tiers).collect()
    assert {(r.rule_rank, r.threshold): (r.alerts, r.vendors) for r in found} == expected
    assert len(found) == len(expected)
    empty = backtest.alert_threshold_backtest(t.invoices.limit(0), t.line_items, t.tiers).collect()
    assert len(empty) == len(expected) and not any(r.alerts or r.vendors for r in empty)
