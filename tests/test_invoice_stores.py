"""Stored invoice tables: merges in any order, past states, and vendor counts from summaries."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

from ledgerlens.operators.payables import CURRENT_ORDER
from ledgerlens.plans import invoice_history, vendor_activity
from ledgerlens.schema import INVOICE_SCHEMA
from ledgerlens.sources.tables import load_tables

DAY = dt.timedelta(1)


def made_up_records(n: int) -> list[tuple]:
    rng = random.Random(n)
    start = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(n):
        day = dt.date(2022, 12, 1) + rng.randrange(2) * DAY
        rows.append((f"i{rng.randrange(n // 6)}", rng.choice(["P1", "P2"]), day, day, Decimal(rng.randrange(2)), start + rng.randrange(9) * DAY))
    return rows + rows[: n // 4]


def files(path: str) -> dict[str, int]:
    return {str(file): file.stat().st_mtime_ns for file in Path(path.removeprefix("file:")).rglob("*.parquet")}


def test_past_states_equal_a_run_at_that_instant(spark, scratch_dir):
    rows = made_up_records(240)
    random.Random(0).shuffle(rows)
    path = f"{scratch_dir}/history"
    invoice_history.start_history(spark.createDataFrame(rows[:90], INVOICE_SCHEMA), path)
    invoice_history.merge_into_history(spark, path, spark.createDataFrame(rows[80:200], INVOICE_SCHEMA))
    states = invoice_history.invoice_states(invoice_history.merge_into_history(spark, path, spark.createDataFrame(rows[150:], INVOICE_SCHEMA))).cache()
    place = {name: INVOICE_SCHEMA.names.index(name) for name in CURRENT_ORDER}
    for hours in range(-12, 24 * 9, 24):
        instant = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
        latest: dict[str, tuple] = {}
        for row in rows:
            key = tuple(row[place[name]] for name in CURRENT_ORDER)
            if row[5] <= instant:
                latest[row[0]] = max(latest.get(row[0], key), key)
        got = {r.invoice_id: (r.period_end_date, r.invoice_date, r.total_amount, r.canonical_vendor_id) for r in invoice_history.states_at(states, instant).collect()}
        assert got == {invoice_id: key[1:] for invoice_id, key in latest.items()}
    # No two stretches in a row have the same state.
    ordered = sorted(map(tuple, states.collect()), key=lambda row: (row[0], row[5]))
    assert all(a[0] != b[0] or a[1:5] != b[1:5] and a[6] == b[5] for a, b in zip(ordered, ordered[1:]))
    assert len(ordered) > len({row[0] for row in ordered})


def test_vendor_counts_of_all_ranges(spark, sf001, scratch_dir):
    inv = load_tables(spark, sf001).invoices
    billed = {(r.invoice_date, r.canonical_vendor_id) for r in inv.select("invoice_date", "canonical_vendor_id").distinct().collect()}
    months = sorted({day.replace(day=1) for day, _ in billed})
    of_month = {month: {vendor for day, vendor in billed if day.replace(day=1) == month} for month in months}
    got = {(r.first_month, r.last_month): r.vendors for r in vendor_activity.vendors_in_any_period(spark, sf001).collect()}
    assert len(got) == len(months) * (len(months) + 1) // 2
    for i, first in enumerate(months):
        vendors: set[str] = set()
        for last in months[i:]:
            vendors |= of_month[last]
            assert abs(got[first, last] - len(vendors)) <= max(1, 0.05 * len(vendors))
    path = f"{scratch_dir}/summaries"
    vendor_activity.add_daily_summaries(inv, path)
    vendor_activity.add_daily_summaries(inv, path)
    span = dt.date(2021, 3, 5), dt.date(2021, 3, 9)
    exact = len({vendor for day, vendor in billed if span[0] <= day <= span[1]})
    summaries = spark.read.parquet(path)
    assert abs(vendor_activity.vendors_between(summaries, *span) - exact) <= max(1, 0.05 * exact)
    assert vendor_activity.vendors_between(summaries, dt.date(1990, 1, 1), dt.date(1990, 1, 2)) == 0
