"""Approximate reports stay within their stated error bounds of the exact values."""

from __future__ import annotations

import math
from collections import defaultdict

from ledgerlens.operators import spend
from ledgerlens.plans import batch
from ledgerlens.sources.tables import load_tables


def test_percentiles_are_members_within_rank_error(spark, sf001):
    t = load_tables(spark, sf001)
    values = defaultdict(list)
    for r in spend.monthly_spend(t.invoices).collect():
        values[r["month"]].append(r["spend"])
    got = batch.approx_monthly_spend_percentiles(spark, sf001).collect()
    assert {r["month"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["month"]])
        n = len(xs)
        assert r["vendors"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in xs
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r["month"], col)


def test_active_vendor_estimates_within_five_percent(spark, sf001):
    t = load_tables(spark, sf001)
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in t.invoices.select("invoice_date", "canonical_vendor_id").collect():
        month = r["invoice_date"].replace(day=1)
        exact[month].add(r["canonical_vendor_id"])
        counts[month] += 1
    got = batch.approx_active_vendors_by_month(spark, sf001).collect()
    assert {r["month"] for r in got} == set(exact)
    for r in got:
        assert r["invoices"] == counts[r["month"]]
        assert abs(r["active_vendors"] - len(exact[r["month"]])) <= 0.05 * len(exact[r["month"]])
