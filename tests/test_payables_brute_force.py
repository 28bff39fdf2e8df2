"""Checks on bills and accruals agree with plain Python on invented bills, repeated and odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from ledgerlens.operators import payables, validation
from ledgerlens.schema import RAW_LINE_ITEM_SCHEMA
from tests.builders import raw_invoices

CENT = Decimal("0.01")
FIRST_DAY = dt.date(2021, 1, 1)


def bills(rng: random.Random, vendors: int, most: int, days: int, amounts: list[str]) -> list[tuple]:
    """Typed rows ``(invoice_id, vendor, invoice_date, period_end, amount)``, some of them twice."""
    rows = []
    for vendor in range(vendors):
        for i in range(rng.randint(1, most)):
            day = FIRST_DAY + dt.timedelta(days=rng.randrange(days))
            rows.append((f"i{vendor}-{i}", f"V{vendor}", day, day, Decimal(rng.choice(amounts))))
    return rows + rng.sample(rows, len(rows) // 10)


def valid(spark, rows):
    return validation.conform_invoices(raw_invoices(spark, [(i, v, str(day), str(end), str(amount)) for i, v, day, end, amount in rows]))


def test_duplicate_bills_equal_a_walk_over_the_days(spark):
    rows = bills(random.Random(1), 40, 40, 200, ["10", "10.00", "25.5", "0", "-10"])
    # The same invoice on two days is one bill, however often it comes.
    rows += [("same", "W", FIRST_DAY, FIRST_DAY, Decimal(5)), ("same", "W", FIRST_DAY + dt.timedelta(days=3), FIRST_DAY, Decimal(5))]
    of_amount = defaultdict(set)
    for invoice, vendor, day, _, amount in rows:
        if amount > 0:
            of_amount[vendor, amount].add((day, invoice))
    expected = set()
    for (vendor, amount), found in of_amount.items():
        groups: list[list] = []
        for day, invoice in sorted(found):
            if not groups or (day - groups[-1][-1][0]).days > 7:
                groups.append([])
            groups[-1].append((day, invoice))
        for group in groups:
            ids = {invoice for _, invoice in group}
            if len(ids) > 1:
                expected.add((vendor, amount, group[0][0], group[-1][0], len(ids), amount * (len(ids) - 1)))
    assert len(expected) > 20
    assert {tuple(row) for row in payables.suspected_duplicate_bills(valid(spark, rows)).collect()} == expected


def test_reconciliation_equals_sums_by_hand(spark):
    rng = random.Random(2)
    rows = bills(rng, 10, 8, 100, ["10", "25.5", "-3", "0"])
    ids = sorted({row[0] for row in rows}) + ["unknown"]
    texts = {"1.25": Decimal("1.25"), "-7": Decimal(-7), "12.5": Decimal("12.5"), "1,250.00": None, "": None, None: None}
    lines = [(f"l{i}", rng.choice(ids), rng.choice([None, "Fee"]), rng.choice(list(texts)), None) for i in range(150)]
    of_invoice = defaultdict(list)
    for _, invoice, _, text, _ in lines:
        of_invoice[invoice].append(texts[text])
    expected = set()
    for invoice, vendor, _, _, amount in rows:
        own = of_invoice[invoice]
        total = sum((value for value in own if value is not None), Decimal(0))
        expected.add((invoice, vendor, amount, len(own), own.count(None), total, amount - total))
    repeated = spark.createDataFrame(lines + lines[:30], RAW_LINE_ITEM_SCHEMA)
    found = payables.invoice_line_reconciliation(valid(spark, rows), repeated).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def period(grain: str, day: dt.date) -> int:
    return (day.year * 12 + day.month - 1) // (1 if grain == "month" else 3)


def first_day(grain: str, number: int) -> dt.date:
    month = number * (1 if grain == "month" else 3)
    return dt.date(month // 12, month % 12 + 1, 1)


def test_accruals_equal_averages_by_hand(spark):
    rows = bills(random.Random(3), 25, 40, 1200, ["10", "99.99", "-250", "0.01"])
    expected = set()
    for grain, streak in (("month", 4), ("quarter", 2)):
        for vendor in {row[1] for row in rows}:
            own = [(day, amount) for _, name, day, _, amount in rows if name == vendor]
            active = {period(grain, day) for day, _ in own}
            for missed in {number + 1 for number in active} - active:
                if all(missed - back in active for back in range(1, streak + 1)):
                    start = first_day(grain, missed)
                    basis = {number for number in active if 1 <= (start - first_day(grain, number)).days <= 365}
                    total = sum(amount for day, amount in own if period(grain, day) in basis)
                    estimate = (total / len(basis)).quantize(CENT, ROUND_HALF_UP)
                    expected.add((grain, vendor, start, len(basis), estimate, min((day for day, _ in own if day > start), default=None)))
    assert {row[0] for row in expected} == {"month", "quarter"}
    assert {tuple(row) for row in payables.missing_invoice_accruals(valid(spark, rows)).collect()} == expected
