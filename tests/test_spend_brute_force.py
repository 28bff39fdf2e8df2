"""Spend tiers agree with a plain-Python Decimal computation on random months."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from ledgerlens.operators import spend, validation
from ledgerlens.schema import DEFAULT_TIERS
from tests.builders import raw_invoices, tiers


def _expected(rows):
    monthly = {}
    for _, vendor, day, _, amount in rows:
        d = dt.date.fromisoformat(day)
        key = (vendor, d.replace(day=1))
        monthly[key] = monthly.get(key, Decimal(0)) + Decimal(amount)
    out = {}
    cent = Decimal("0.01")
    for (vendor, month), s in monthly.items():
        frame = [v for (w, m), v in monthly.items() if w == vendor and 0 <= (month - m).days <= 365]
        t, n = sum(frame, Decimal(0)), len(frame)
        exact_excess = (s * n - t) / n
        excess = (abs(exact_excess).quantize(cent, rounding=ROUND_HALF_UP)).copy_sign(exact_excess)
        pct = None
        if t != 0:
            exact_pct = (s * n - t) * 100 / t
            pct = abs(exact_pct).quantize(cent, rounding=ROUND_HALF_UP).copy_sign(exact_pct)
        tier = None
        if t > 0:
            for number, min_spend, min_rate in DEFAULT_TIERS:
                if s > min_spend and s * n > (1 + min_rate) * t:
                    tier = number
                    break
        out[(vendor, month)] = (s, excess, pct, tier)
    return out


def test_spend_tiers_match_decimal_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for v in range(30):
        vendor = f"R{v}"
        for i in range(rng.randint(1, 30)):
            day = dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 900))
            cents = rng.choice([0, 1, 5, 50, 333, 10001, 250000, 1999999, -4500, 12345678])
            amount = Decimal(cents) / 100 * rng.choice([1, 1, 1, 3, 7])
            rows.append((f"{vendor}-{i}", vendor, day.isoformat(), day.isoformat(), f"{amount:.2f}"))
    inv = validation.conform_invoices(raw_invoices(spark, rows))
    assert len(rows) > 200
    got = {
        (r["canonical_vendor_id"], r["month"]): (r["spend"], r["excess"], r["excess_pct"], r["tier"])
        for r in spend.monthly_spend_tiers(inv, tiers(spark)).collect()
    }
    assert got == _expected([(i, v, d, p, Decimal(a)) for i, v, d, p, a in rows])
