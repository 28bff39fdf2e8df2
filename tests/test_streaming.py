"""Streaming jobs end with the batch result, survive a stop at any point and apply late rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlens.operators import cadence, coverage, feed, gaps, spend, validation
from ledgerlens.schema import ALERT_COLUMNS
from ledgerlens.streaming import jobs, store
from ledgerlens.streaming.sources import invoice_stream, line_item_stream
from tests.builders import monthly_invoices, raw_invoices, raw_line_items, tiers


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


class Arrivals:
    """Folders in which made-up records arrive, and the jobs that read them."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder = spark, folder
        self.all: list = []
        self.lines: list = []

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def land(self, records: list) -> None:
        self.all += records
        raw_invoices(self.spark, records).coalesce(1).write.mode("append").parquet(self.path("invoices"))

    def land_lines(self, records: list) -> None:
        self.lines += records
        raw_line_items(self.spark, records).coalesce(1).write.mode("append").parquet(self.path("lines"))

    def run(self, start, name: str, lines: bool = False, log: str | None = None) -> str:
        streams = [invoice_stream(self.spark, self.path("invoices"), files_per_trigger=1)]
        if lines:
            streams.append(line_item_stream(self.spark, self.path("lines"), files_per_trigger=1))
        out = log or self.path(name)
        start(*streams, out, self.path(f"{name}-checkpoint"), trigger={"availableNow": True}).awaitTermination()
        return out

    def days(self):
        return jobs.VENDOR_DAYS.latest(self.spark, self.run(jobs.start_vendor_days, "days"))

    def invoices(self):
        return validation.conform_invoices(raw_invoices(self.spark, self.all))


@pytest.fixture
def arrivals(spark, scratch_dir):
    return Arrivals(spark, scratch_dir)


def test_late_invoice_withdraws_dormant_alert(arrivals):
    arrivals.land([("b1", "G", "2021-01-01", "2021-01-31", "1.00"), ("b2", "G", "2021-06-01", "2021-06-30", "1.00")])
    assert {k[1] for k in rows(gaps.dormant_over_days(arrivals.days()))} == {"b2"}
    # Inside the silence, 73 and 78 days from either side.
    arrivals.land([("b0", "G", "2021-03-15", "2021-03-31", "1.00", dt.datetime(2021, 7, 1))])
    assert not rows(gaps.dormant_over_days(arrivals.days()))
    arrivals.land([("c1", "H", "2021-01-01", "2021-01-31", "1.00"), ("c2", "H", "2021-09-01", "2021-09-30", "1.00")])
    for _ in range(2):  # the second run finds nothing new
        assert rows(gaps.dormant_over_days(arrivals.days())) == rows(gaps.dormant_vendor_alerts(arrivals.invoices()))


def test_late_invoice_moves_missed_month_and_spike(arrivals):
    arrivals.land([(f"m{i}", "M1", f"2021-0{i}-25", f"2021-0{i}-28", "1.00") for i in range(1, 5)])
    arrivals.land(monthly_invoices("S1", ["1000", "20000"]))
    days = arrivals.days()
    assert {(k[0], k[2].isoformat()) for k in rows(cadence.overdue_days_over_days(days)) if k[1] == "M1"} == {
        ("month", "2021-05-01"),
        ("quarter", "2021-07-01"),
    }
    spikes = rows(spend.spend_spike_alerts_over_days(days, tiers(arrivals.spark)))
    assert {(k[1].isoformat(), k[3]) for k in spikes} == {("2021-02-01", Decimal("9500.00"))}
    arrivals.land([("m5", "M1", "2021-05-10", "2021-05-31", "1.00", dt.datetime(2021, 8, 1))])
    arrivals.land([("late-credit", "S1", "2021-01-20", "2021-01-31", "-500.00", dt.datetime(2021, 6, 1))])
    days = arrivals.days()
    assert rows(cadence.overdue_days_over_days(days)) == rows(cadence.overdue_days_for(arrivals.invoices()))
    spikes = rows(spend.spend_spike_alerts_over_days(days, tiers(arrivals.spark)))
    assert {(k[1].isoformat(), k[3]) for k in spikes} == {("2021-02-01", Decimal("9750.00"))}


def test_alert_feed_and_monthly_spend_follow_late_rows(arrivals):
    arrivals.land([("a1", "A", "2021-01-01", "2021-01-31", "1.00")] * 2 + monthly_invoices("B", ["100", "100", "100", "100", "9000"]))
    arrivals.land_lines([("l0", "zz", "2021-01-31")])
    for late in ([], [("l1", "a1", "2021-12-31")]):
        if late:
            arrivals.land_lines(late)
            arrivals.land([("b9", "B", "2021-06-30", "2021-06-30", "5.00", dt.datetime(2022, 1, 1))])
        accrual = jobs.read_accrual_alert_rows(arrivals.spark, arrivals.run(jobs.start_invoice_coverage, "coverage", lines=True))
        alerts = accrual.unionByName(feed.rendered_vendor_alerts_over_days(arrivals.days()).select(*ALERT_COLUMNS))
        lines = validation.conform_line_items(raw_line_items(arrivals.spark, arrivals.lines))
        assert rows(alerts) == rows(feed.rendered_alerts(arrivals.invoices(), lines).select(*ALERT_COLUMNS))
        assert len(rows(coverage.accrual_alerts(arrivals.invoices(), lines))) == len(late)
        monthly = jobs.MONTHLY_SPEND.latest(arrivals.spark, arrivals.run(jobs.start_monthly_spend, "monthly"))
        assert rows(monthly) == rows(spend.monthly_spend(arrivals.invoices()))


@pytest.mark.parametrize("written", [False, True])
def test_stop_in_the_middle_of_a_batch(arrivals, monkeypatch, written):
    """The job dies before or after a batch is written, but before Spark notes it as done."""
    arrivals.land([("a", "V", "2021-01-01", "2021-01-31", "1.00")])
    arrivals.days()
    arrivals.land([("b", "V", "2021-01-01", "2021-01-31", "2.00"), ("c", "V", "2021-05-01", "2021-05-31", "4.00")])

    def fail(*args):
        if written:
            store.write_batch(*args)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_batch", fail)
        with pytest.raises(Exception, match="stopped for the test"):
            arrivals.days()
    found = {(r.invoice_date.isoformat(), r.invoice_id, r.rows, r.spend) for r in arrivals.days().collect()}
    assert found == {("2021-01-01", "a", 2, Decimal("3.00")), ("2021-05-01", "c", 1, Decimal("4.00"))}


def test_job_goes_on_with_a_compacted_log(arrivals):
    for i in range(3):
        arrivals.land([(f"a{i}", "V", "2021-01-01", "2021-01-31", "1.00")])
    before = rows(arrivals.days())
    compacted = arrivals.path("compacted")
    jobs.VENDOR_DAYS.compact(arrivals.spark, arrivals.path("days"), compacted)
    assert arrivals.spark.read.parquet(compacted).count() == 1
    assert rows(jobs.VENDOR_DAYS.latest(arrivals.spark, compacted)) == before
    arrivals.land([("a9", "V", "2021-01-01", "2021-01-31", "1.00")])
    arrivals.run(jobs.start_vendor_days, "days", log=compacted)
    assert [r.rows for r in jobs.VENDOR_DAYS.latest(arrivals.spark, compacted).collect()] == [4]


def test_no_invoices_at_all(arrivals):
    raw_invoices(arrivals.spark, []).coalesce(1).write.parquet(arrivals.path("invoices"))
    assert not rows(arrivals.days())


def test_validation_splits_rows_once(arrivals):
    arrivals.land([("v1", "V", "2021-01-01", "2021-01-31", "1.00"), ("v2", "V", "n/a", "2021-01-31", "1.00")])
    arrivals.land([("v3", "V", "2021-02-01", "2021-02-28", "1,000.00")])
    for _ in range(2):
        out = arrivals.run(jobs.start_invoice_validation, "validation")
    assert [r["invoice_id"] for r in jobs.read_valid_invoices(arrivals.spark, out).collect()] == ["v1"]
    reasons = sorted((r["invoice_id"], r["reason"]) for r in jobs.read_quarantine(arrivals.spark, out).collect())
    assert reasons == [("v2", "bad_date"), ("v3", "bad_amount")]
