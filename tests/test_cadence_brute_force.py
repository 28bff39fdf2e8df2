"""Missed periods agree with a plain-Python streak check on random billing histories."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlens.operators import cadence, validation
from tests.builders import raw_invoices


def _start(index: int, months_per_period: int) -> dt.date:
    m = index * months_per_period
    return dt.date(m // 12, m % 12 + 1, 1)


def _expected_missed(dates_by_vendor):
    out = set()
    for grain, width, streak in (("month", 1, 4), ("quarter", 3, 2)):
        for vendor, dates in dates_by_vendor.items():
            active = {(d.year * 12 + d.month - 1) // width for d in dates}
            for p in range(min(active) + 1, max(active) + 2):
                if p not in active and all(p - k in active for k in range(1, streak + 1)):
                    out.add((grain, vendor, _start(p, width)))
    return out


def test_missed_periods_match_brute_force(spark):
    rng = random.Random(11)
    dates_by_vendor = {}
    rows = []
    for v in range(40):
        vendor = f"C{v}"
        month0 = 2019 * 12 + rng.randint(0, 24)
        months = sorted({month0 + rng.randint(0, 40) for _ in range(rng.randint(1, 30))})
        dates = [dt.date(m // 12, m % 12 + 1, rng.randint(1, 28)) for m in months]
        dates_by_vendor[vendor] = dates
        rows += [(f"{vendor}-{i}", vendor, d.isoformat(), d.isoformat(), "1.00") for i, d in enumerate(dates)]
    inv = validation.conform_invoices(raw_invoices(spark, rows))
    got = {(r["grain"], r["canonical_vendor_id"], r["period_start"]) for r in cadence.missed_periods(inv).collect()}
    expected = _expected_missed(dates_by_vendor)
    assert len(expected) > 20
    assert got == expected
