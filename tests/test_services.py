"""Prepaid balances and overlapping services against plain Python that goes day by day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from ledgerlens.operators import services, validation
from ledgerlens.schema import RAW_LINE_ITEM_SCHEMA
from tests.builders import raw_invoices, raw_line_items

DAY = dt.timedelta(1)


def test_prepaid_schedule_equals_day_by_day_sums(spark):
    rng = random.Random(3)
    rows, lines = [], []
    for i in range(60):
        start = dt.date(2021, 1, 1) + rng.randrange(900) * DAY
        rows.append((f"i{i}", f"P{i % 7}", start.isoformat(), (start + rng.randrange(-40, 500) * DAY).isoformat(), f"{rng.randrange(-5000, 90000) / 100:.2f}"))
        if i % 3 == 0:
            lines.append((f"l{i}", f"i{i}", (start + rng.randrange(-10, 900) * DAY).isoformat()))
    rows.append(rows[0])
    inv = validation.conform_invoices(raw_invoices(spark, rows))
    li = validation.conform_line_items(raw_line_items(spark, lines))
    month = lambda day: day.replace(day=1)
    after = lambda first: month(first + 31 * DAY)
    billed, expensed = defaultdict(Decimal), defaultdict(Decimal)
    line_ends = {invoice_id: dt.date.fromisoformat(end) for _, invoice_id, end in lines}
    for invoice_id, vendor, start, end, amount in rows:
        start, amount = dt.date.fromisoformat(start), Decimal(amount)
        last = max(start, dt.date.fromisoformat(end), line_ends.get(invoice_id, start))
        billed[vendor, month(start)] += amount
        at, done = month(start), Decimal(0)
        while at <= last:
            elapsed = (min(after(at) - DAY, last) - start).days + 1
            upto = (amount * elapsed / ((last - start).days + 1)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            expensed[vendor, at] += upto - done
            at, done = after(at), upto
    expected = []
    for vendor in {vendor for vendor, _ in billed}:
        months = [m for v, m in expensed if v == vendor]
        at, balance = min(months), Decimal(0)
        while at <= max(months):
            balance += billed[vendor, at] - expensed[vendor, at]
            expected.append((vendor, at, billed[vendor, at], expensed[vendor, at], balance))
            at = after(at)
        assert balance == 0
    got = [tuple(row) for row in services.prepaid_expense_schedule(inv, li).collect()]
    assert sorted(got) == sorted(expected)


def test_overlaps_equal_days_counted_one_by_one(spark):
    rng = random.Random(9)
    rows, lines = [], []
    for i in range(150):
        start = dt.date(2022, 1, 1) + rng.randrange(500) * DAY
        rows.append((f"i{i}", f"P{i % 4}", start.isoformat(), start.isoformat(), "1.00"))
        for k in range(rng.randrange(3)):
            service = rng.choice(["hosting", "Hosting", " hosting ", "phone", "  ", None])
            lines.append((f"l{i}-{k}", f"i{i}", service, "1", (start + rng.randrange(-5, 60) * DAY).isoformat()))
    lines += lines[:20] + [("orphan", "none", "hosting", "1", "2022-05-05")]
    starts = {invoice_id: (vendor, dt.date.fromisoformat(start)) for invoice_id, vendor, start, *_ in rows}
    covering = defaultdict(set)
    for _, invoice_id, service, _, end in lines:
        if invoice_id in starts and (service or "").strip(" "):
            vendor, day = starts[invoice_id]
            while day <= dt.date.fromisoformat(end):
                covering[vendor, service.strip(" "), day].add(invoice_id)
                day += DAY
    expected = set()
    for vendor, service, first in [key for key, bills in covering.items() if len(bills) > 1]:
        if len(covering.get((vendor, service, first - DAY), ())) > 1:
            continue
        last, bills = first, set()
        while len(own := covering.get((vendor, service, last), ())) > 1:
            bills |= own
            last += DAY
        if (last - first).days >= 7:
            expected.add((vendor, service, first, last - DAY, len(bills)))
    inv = validation.conform_invoices(raw_invoices(spark, rows + rows[:9]))
    got = [tuple(row) for row in services.overlapping_service_periods(inv, spark.createDataFrame(lines, RAW_LINE_ITEM_SCHEMA)).collect()]
    assert len(expected) > 10
    assert sorted(got) == sorted(expected)
