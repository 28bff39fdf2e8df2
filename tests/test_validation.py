"""Reading raw text: completeness, dates, amounts and the reasons rows are rejected."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import validation
from tests.builders import raw_invoices, raw_line_items


def test_date_and_amount_forms(spark):
    rows = [
        ("ok1", "V1", "2021-3-5", "2021-03-05 10:00:00", "12.5"),
        ("ok2", "V1", "2021-03-05", "2021-03-31", "-40"),
        ("bad1", "V1", "03/05/2021", "2021-03-31", "1.00"),
        ("bad2", "V1", "2022-02-30", "2022-03-31", "1.00"),
        ("bad3", "V1", "0000-00-00", "2021-03-31", "1.00"),
        ("bad4", "V1", "2021-03-05", "2021-03-31", "1,250.00"),
        ("bad5", "V1", "2021-03-05", "TBD", "1.00"),
        ("bad6", "V1", "2021-03-05", "2021-03-31", "1.005"),
        ("inc1", "V1", "", "2021-03-31", "1.00"),
        ("inc2", None, "2021-03-05", "2021-03-31", "1.00"),
        ("spc", " ", "2021-03-05", "2021-03-31", "1.00"),
    ]
    raw = raw_invoices(spark, rows)
    valid = {r["invoice_id"]: r for r in validation.conform_invoices(raw).collect()}
    assert sorted(valid) == ["ok1", "ok2", "spc"]
    assert valid["ok1"]["invoice_date"] == dt.date(2021, 3, 5)
    assert valid["ok1"]["period_end_date"] == dt.date(2021, 3, 5)
    assert valid["ok1"]["total_amount"] == Decimal("12.50")
    assert valid["ok2"]["total_amount"] == Decimal("-40.00")
    reasons = {r["invoice_id"]: r["reason"] for r in validation.rejected_invoice_rows(raw).collect()}
    assert reasons == {
        "bad1": "bad_date",
        "bad2": "bad_date",
        "bad3": "bad_date",
        "bad4": "bad_amount",
        "bad5": "bad_date",
        "bad6": "bad_amount",
        "inc1": "incomplete",
        "inc2": "incomplete",
    }
    assert raw.count() == len(valid) + len(reasons)


def test_drop_incomplete_subset(spark):
    raw = raw_invoices(spark, [("a", "V1", "", "2021-01-31", "1.00"), ("b", "V1", "x", "2021-01-31", "1.00")])
    assert [r["invoice_id"] for r in validation.drop_incomplete_invoices(raw).collect()] == ["b"]
    kept = validation.drop_incomplete_invoices(raw, subset=["invoice_id", "total_amount"]).collect()
    assert sorted(r["invoice_id"] for r in kept) == ["a", "b"]


def test_line_items_reasons(spark):
    raw = raw_line_items(spark, [("l1", "i1", "2021-01-31"), ("l2", "i1", "n/a"), ("l3", "i1", "")])
    assert [r["line_id"] for r in validation.conform_line_items(raw).collect()] == ["l1"]
    reasons = {r["line_id"]: r["reason"] for r in validation.rejected_line_item_rows(raw).collect()}
    assert reasons == {"l2": "bad_date", "l3": "incomplete"}


def test_generic_conform_equals_table_conform(spark, odd_dir):
    from ledgerlens.schema import INVOICE_SCHEMA, LINE_ITEM_SCHEMA
    from ledgerlens.sources.tables import load_tables

    t = load_tables(spark, odd_dir)
    for raw, schema, specific in (
        (t.raw_invoices, INVOICE_SCHEMA, validation.conform_invoices),
        (t.raw_line_items, LINE_ITEM_SCHEMA, validation.conform_line_items),
    ):
        generic = sorted(tuple(r) for r in validation.conform(raw, schema).collect())
        assert generic == sorted(tuple(r) for r in specific(raw).collect())
        assert len(generic) > 0
