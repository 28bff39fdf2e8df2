"""Boundary cases of the five alert rules, on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import cadence, coverage, gaps, spend, validation
from tests.builders import monthly_invoices, raw_invoices, raw_line_items, tiers

D = dt.date.fromisoformat


def typed(spark, rows):
    return validation.conform_invoices(raw_invoices(spark, rows))


def test_dormant_vendor_boundaries(spark):
    inv = typed(
        spark,
        [
            ("g1a", "G1", "2021-01-01", "2021-01-31", "1.00"),
            ("g1b", "G1", "2021-04-01", "2021-04-30", "1.00"),
            ("g2a", "G2", "2021-01-01", "2021-01-31", "1.00"),
            ("g2b", "G2", "2021-04-02", "2021-04-30", "1.00"),
            ("g3a", "G3", "2021-07-01", "2021-07-31", "1.00"),
            ("g3b", "G3", "2021-09-30", "2021-09-30", "1.00"),
            ("g4a", "G4", "2021-01-01", "2021-01-31", "1.00"),
            ("g4c", "G4", "2021-06-15", "2021-06-30", "1.00"),
            ("g4b", "G4", "2021-06-15", "2021-06-30", "1.00"),
            ("g5a", "G5", "2021-01-01", "2021-01-31", "1.00"),
        ],
    )
    got = {(r["invoice_id"], r["gap_months"]) for r in gaps.dormant_vendor_alerts(inv).collect()}
    assert got == {("g2b", 3), ("g3b", 2), ("g4b", 5)}


def test_invoice_gaps_counts_every_copy(spark):
    rows = [
        ("x1", "G", "2021-01-01", "2021-01-31", "1.00"),
        ("x2", "G", "2021-03-01", "2021-03-31", "1.00"),
        ("x2", "G", "2021-03-01", "2021-03-31", "1.00"),
        ("x3", "G", "2021-03-01", "2021-03-31", "1.00"),
    ]
    got = sorted(
        (r["invoice_id"], r["gap_days"]) for r in gaps.invoice_gaps(typed(spark, rows)).collect()
    )
    assert got == [("x1", None), ("x2", 0), ("x2", 59), ("x3", 0)]


def test_accrual_boundaries(spark):
    inv = typed(
        spark,
        [
            ("a1", "A", "2021-01-01", "2021-04-01", "1.00"),
            ("a2", "A", "2021-01-01", "2021-04-02", "1.00"),
            ("a3", "A", "2021-01-01", "2021-01-31", "1.00"),
            ("a4", "A", "2021-01-01", "", "1.00"),
        ],
    )
    li = validation.conform_line_items(
        raw_line_items(
            spark,
            [("l1", "a3", "2021-02-28"), ("l2", "a3", "2021-12-31"), ("l3", "a4", "2021-12-31"), ("l4", "a9", "2021-12-31")],
        )
    )
    got = {(r["invoice_id"], r["covered_through"]) for r in coverage.accrual_alerts(inv, li).collect()}
    assert got == {("a2", D("2021-04-02")), ("a3", D("2021-12-31"))}


def test_repeated_invoice_ids_share_the_latest_period_end(spark):
    inv = typed(
        spark,
        [("d1", "A", "2021-01-01", "2021-01-31", "1.00"), ("d1", "A", "2021-01-01", "2021-12-31", "1.00")],
    )
    li = validation.conform_line_items(raw_line_items(spark, []))
    got = [r["covered_through"] for r in coverage.accrual_alerts(inv, li).collect()]
    assert got == [D("2021-12-31"), D("2021-12-31")]


def _spikes(spark, rows):
    found = spend.spend_spike_alerts(typed(spark, rows), tiers(spark)).collect()
    return {(r["canonical_vendor_id"], r["month"], r["excess"], r["excess_pct"], r["tier"]) for r in found}


def test_spend_spike_tiers_and_money(spark):
    rows = (
        monthly_invoices("S1", ["1000", "20000"])
        + monthly_invoices("S2", ["5000", "15000"])
        + monthly_invoices("S3", ["100", "100", "100", "2000"])
        + monthly_invoices("S4", ["10"] * 6 + ["500"])
        + monthly_invoices("S5", ["1000"], start=(2021, 3))
        + monthly_invoices("S5b", ["20000"], start=(2022, 3))
        + monthly_invoices("S6", ["1000"], start=(2019, 3))
        + monthly_invoices("S6b", ["20000"], start=(2020, 3))
        + monthly_invoices("S7", ["-20000", "20000"])
        + monthly_invoices("S8", ["1000", "10000"])
        + monthly_invoices("S9", ["1000", "20000.01"])
    )
    # S5 and S6 need both months under one vendor id.
    rows = [(i, v.rstrip("b"), d, p, a) for i, v, d, p, a in rows]
    assert _spikes(spark, rows) == {
        ("S1", D("2021-02-01"), Decimal("9500.00"), Decimal("90.48"), 1),
        ("S3", D("2021-04-01"), Decimal("1425.00"), Decimal("247.83"), 2),
        ("S4", D("2021-07-01"), Decimal("420.00"), Decimal("525.00"), 3),
        ("S5", D("2022-03-01"), Decimal("9500.00"), Decimal("90.48"), 1),
        ("S9", D("2021-02-01"), Decimal("9500.01"), Decimal("90.48"), 1),
    }


def test_spend_tiers_round_half_away_from_zero_below_average(spark):
    rows = monthly_invoices("N", ["100.01", "0.00"])
    found = {
        r["month"]: (r["excess"], r["excess_pct"], r["tier"])
        for r in spend.monthly_spend_tiers(typed(spark, rows), tiers(spark)).collect()
    }
    # second month: t = 100.01, n = 2, s = 0 -> excess = -50.005 -> -50.01; pct = -100.00
    assert found[D("2021-02-01")] == (Decimal("-50.01"), Decimal("-100.00"), None)
    assert found[D("2021-01-01")] == (Decimal("0.00"), Decimal("0.00"), None)


def _days(spark, vendor_dates):
    rows = [(f"{v}-{i}", v, d, d, "1.00") for v, dates in vendor_dates.items() for i, d in enumerate(dates)]
    inv = typed(spark, rows)
    monthly, quarterly = {}, {}
    for r in cadence.missing_monthly_alerts(inv).collect():
        monthly.setdefault(r["canonical_vendor_id"], []).append(r["overdue_date"])
    for r in cadence.missing_quarterly_alerts(inv).collect():
        quarterly.setdefault(r["canonical_vendor_id"], []).append(r["overdue_date"])
    return monthly, quarterly


def _span(a, b):
    start, end = D(a), D(b)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def test_missing_invoice_rules(spark):
    m1 = ["2021-01-25", "2021-02-25", "2021-03-25", "2021-04-25"]
    monthly, quarterly = _days(
        spark,
        {
            "M1": m1,
            "M2": ["2021-01-25", "2021-02-25", "2021-03-25"],
            "M3": ["2020-10-31", "2020-11-30", "2020-12-31", "2021-01-31"],
            "M4": ["2021-08-28", "2021-09-28", "2021-10-28", "2021-11-28"],
            "M5": ["2021-01-29", "2021-04-30"],
            "M6": ["2020-10-29", "2021-01-29"],
            "M7": m1 + ["2021-05-31"],
        },
    )
    assert sorted(monthly) == ["M1", "M4", "M7"]
    assert sorted(monthly["M1"]) == _span("2021-05-25", "2021-05-31")
    assert sorted(monthly["M4"]) == _span("2021-12-28", "2021-12-31")
    assert sorted(monthly["M7"]) == _span("2021-06-25", "2021-06-30")
    assert sorted(quarterly) == ["M1", "M4", "M5", "M6", "M7"]
    assert sorted(quarterly["M1"]) == _span("2021-07-25", "2021-07-31")
    assert sorted(quarterly["M4"]) == _span("2022-01-28", "2022-01-31")
    assert sorted(quarterly["M5"]) == _span("2021-07-29", "2021-07-31")
    assert sorted(quarterly["M6"]) == _span("2021-04-29", "2021-04-30")
    assert sorted(quarterly["M7"]) == _span("2021-07-25", "2021-07-31")


def test_period_calendar_of_single_period_vendor(spark):
    inv = typed(spark, [("p1", "P", "2021-05-10", "2021-05-31", "1.00")])
    got = {(r["grain"], r["period_start"], r["received"]) for r in cadence.period_calendar(inv).collect()}
    assert got == {("month", D("2021-06-01"), False), ("quarter", D("2021-07-01"), False)}


def test_render_alerts_dispatches_by_rule(spark):
    from ledgerlens.operators.feed import render_alerts

    inv = typed(spark, [("r1", "R", "2021-01-01", "2021-12-31", "1.00")])
    li = validation.conform_line_items(raw_line_items(spark, []))
    rows = render_alerts(coverage.accrual_alerts(inv, li), 2).collect()
    assert [(r["alert_type"], r["alert_date"], r["rule_rank"]) for r in rows] == [("accrual_alert", "2021-01-01", 2)]
    assert rows[0]["alert_text"] == "Line items from vendor R in this invoice cover future periods (through 2021-12-31)"


def test_alert_texts_and_dates(spark):
    from ledgerlens.operators.feed import rendered_alerts

    rows = (
        [("g2a", "G2", "2021-01-01", "2021-01-31", "1.00"), ("g2b", "G2", "2021-04-02", "2021-04-30", "1.00")]
        + monthly_invoices("S1", ["1000", "20000"], start=(2022, 1), day=3)
        + [(f"m{i}", "M1", f"2021-0{i}-25", f"2021-0{i}-28", "1.00") for i in range(1, 5)]
    )
    inv = typed(spark, rows)
    li = validation.conform_line_items(raw_line_items(spark, []))
    got = {(r["rule_rank"], r["canonical_vendor_id"], r["alert_date"]): r for r in rendered_alerts(inv, li, tiers(spark)).collect()}
    dormant = got[(1, "G2", "2021-04-02")]
    assert dormant["alert_text"] == "First new bill in 3 months from vendor G2"
    assert (dormant["alert_type"], dormant["alert_location"], dormant["invoice_id"]) == (
        "vendor_not_seen_in_a_while", "invoice", "g2b"
    )
    spike = got[(3, "S1", "2022-2")]
    assert spike["alert_text"] == "Monthly spend with S1 is $9500.00 (90.48%) higher than average"
    assert (spike["alert_type"], spike["alert_location"], spike["invoice_id"]) == (
        "large_month_increase_mtd", "vendor", None
    )
    monthly = got[(4, "M1", "2021-5-25")]
    assert monthly["alert_text"] == (
        "M1 generally charges between on 25 day of each month invoices are sent. "
        "On 2021-5-25, an invoice from M1 has not been received"
    )
    quarterly = got[(5, "M1", "2021-7-31")]
    assert quarterly["alert_text"] == (
        "M1 generally charges between on 25 day of each quarter invoices are sent. "
        "On 2021-7-31, an invoice from M1 has not been received"
    )
    assert quarterly["alert_type"] == "no_invoice_received" and quarterly["sort_date"] == D("2021-07-31")


def test_long_tier_tables_work(spark):
    from ledgerlens.schema import TIER_SCHEMA

    inv = validation.conform_invoices(raw_invoices(spark, monthly_invoices("S1", ["1000", "20000"])))
    # Only the last of the tiers is low enough to be met.
    many = [(i, Decimal("99999.00"), Decimal("0.10")) for i in range(1, 100)] + [(100, Decimal("100.00"), Decimal("0.10"))]
    table = spark.createDataFrame(many, TIER_SCHEMA).repartition(3)
    for given in (table, many):
        assert [r.tier for r in spend.spend_spike_alerts(inv, given).collect()] == [100]
    assert spend.spend_spike_alerts(inv, table.limit(0)).count() == 0


def test_texts_with_a_line_break_at_the_end_are_rejected(spark):
    # Made-up records: each value is fine but for the line break behind it.
    raw = raw_invoices(
        spark,
        [
            ("a", "V", "2021-03-05\n", "2021-03-31", "1.00"),
            ("b", "V", "2021-03-05", "2021-03-31\n", "1.00"),
            ("c", "V", "2021-03-05", "2021-03-31", "12.50\n"),
            ("d", "V", "2021-3-5 10:00:00", "2021-03-31", "12.50"),
        ],
    )
    assert [(r.invoice_id, r.invoice_date) for r in validation.conform_invoices(raw).collect()] == [("d", D("2021-03-05"))]
    reasons = {r.invoice_id: r.reason for r in validation.rejected_invoice_rows(raw).collect()}
    assert reasons == {"a": "bad_date", "b": "bad_date", "c": "bad_amount"}
