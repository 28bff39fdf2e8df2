"""Alarms equal a day-by-day simulation, whatever the batches, and survive a stop."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from ledgerlens.streaming import overdue
from ledgerlens.streaming.sources import invoice_stream
from tests.builders import raw_invoices

UTC_DAY = dt.timedelta(days=1)
MIDNIGHT = dt.time(tzinfo=dt.timezone.utc)


def midnight_of(*day: int) -> dt.datetime:
    return dt.datetime(*day, tzinfo=dt.timezone.utc)


def in_utc(instant: dt.datetime | None) -> dt.datetime | None:
    return instant and instant.astimezone(dt.timezone.utc)


def run(spark, folder: str, batches: list[list], ever_new_run: bool) -> dict:
    """Let the batches arrive, with a run of the job for each of them or one for all."""
    landing, store, checkpoint = (os.path.join(folder, name) for name in ("landing", "store", "checkpoint"))

    def work() -> None:
        stream = invoice_stream(spark, landing, files_per_trigger=1)
        overdue.start_overdue_alarms(stream, store, checkpoint, trigger={"availableNow": True}).awaitTermination()

    for batch in batches:
        raw_invoices(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        if ever_new_run:
            work()
    work()
    found = overdue.read_overdue_alarms(spark, store).collect()
    alarms = {(a.grain, a.canonical_vendor_id, a.period_start): (in_utc(a.raised_at), in_utc(a.cleared_at)) for a in found}
    assert len(alarms) == len(found)
    return alarms


def months_from(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def simulate(records: list) -> dict:
    """Judge every day by the records received before its end."""
    parsed = [(r[1], dt.date.fromisoformat(r[2]), r[5]) for r in records if r[2] != "n/a"]
    latest = max(r[5] for r in records)
    midnight = dt.datetime.combine(min(r[5] for r in records).date(), MIDNIGHT) + UTC_DAY
    alarms: dict = {}
    while midnight <= latest:
        judged = midnight.date() - UTC_DAY
        for vendor in {v for v, _, _ in parsed}:
            dates = [d for v, d, at in parsed if v == vendor and at < midnight]
            if not dates:
                continue
            counts = Counter(d.day for d in dates)
            usual = min(counts, key=lambda day: (-counts[day], day))
            for grain, length, streak in (("month", 1, 4), ("quarter", 3, 2)):
                start = judged.replace(day=1)
                if (start.month - 1) % length or judged.day < usual:
                    continue
                active = {months_from(d.replace(day=1), -((d.month - 1) % length)) for d in dates}
                before = all(months_from(start, -length * i) in active for i in range(1, streak + 1))
                if before and start not in active:
                    alarms.setdefault((grain, vendor, start), midnight)
        midnight += UTC_DAY
    return {
        key: (raised, min((at for v, d, at in parsed if v == key[1] and at >= raised and key[2] <= d < months_from(key[2], 1 if key[0] == "month" else 3)), default=None))
        for key, raised in alarms.items()
    }


def made_up_records(seed: int) -> list:
    """Vendors that bill monthly or quarterly, skip some periods and deliver some invoices late, early or twice."""
    rng = random.Random(seed)
    records = []
    for v in range(8):
        usual = rng.choice([1, 5, 14, 28, 31])
        for month in range(0, 16, 3 if v % 4 == 3 else 1):
            if rng.random() < 0.15:
                continue
            start = months_from(dt.date(2022, 11, 1), month)
            last = (months_from(start, 1) - UTC_DAY).day
            for _ in range(rng.choice([1, 1, 1, 2])):
                date = start.replace(day=min(last, max(1, usual + rng.choice([0, 0, 0, -2, 3]))))
                delay = dt.timedelta(days=rng.choice([0, 1, 3, 12, 45, -4]), hours=rng.choice([0, 0, 9, 23]))
                received = dt.datetime.combine(date, MIDNIGHT) + delay
                records.append((f"i{len(records)}", f"V{v}", date.isoformat(), date.isoformat(), "10.00", received))
    records.append(("bad", "V0", "n/a", "n/a", "10.00", midnight_of(2024, 4, 30)))
    return sorted(records + records[:3], key=lambda r: r[5])


@pytest.mark.parametrize(("seed", "batches", "ever_new_run"), [(1, 1, False), (1, 7, False), (2, 4, True)])
def test_alarms_equal_a_simulation(spark, scratch_dir, seed, batches, ever_new_run):
    records = made_up_records(seed)
    size = -(-len(records) // batches)
    want = simulate(records)
    assert {grain for grain, _, _ in want} == {"month", "quarter"}
    assert any(cleared for _, cleared in want.values())
    assert run(spark, scratch_dir, [records[i : i + size] for i in range(0, len(records), size)], ever_new_run) == want


def test_silent_vendor_gets_its_alarm_from_the_clock_alone(spark, scratch_dir):
    monthly = [(f"a{m}", "V1", f"2023-0{m}-10", f"2023-0{m}-10", "5.00", midnight_of(2023, m, 11)) for m in range(1, 5)]
    day = midnight_of(2023, 5, 11)
    before = ("b1", "V2", "2023-05-10", "2023-05-10", "5.00", day - dt.timedelta(seconds=1))
    invalid = ("b2", None, None, None, None, day)
    assert run(spark, scratch_dir, [monthly, [before]], True) == {}
    assert run(spark, scratch_dir, [[invalid]], True) == {("month", "V1", dt.date(2023, 5, 1)): (day, None)}


def test_no_records_raise_no_alarm(spark, scratch_dir):
    assert run(spark, scratch_dir, [[]], True) == {}
