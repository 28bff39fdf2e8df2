"""Small raw tables built by the tests themselves (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ledgerlens.schema import RAW_INVOICE_SCHEMA, RAW_LINE_ITEM_SCHEMA, TIER_SCHEMA, DEFAULT_TIERS

RECEIVED = dt.datetime(2024, 12, 31, 12, 0, 0)


def raw_invoices(spark, rows):
    """rows: (invoice_id, vendor, invoice_date, period_end_date, total_amount[, received_at])."""
    full = [tuple(r) + (RECEIVED,) if len(r) == 5 else tuple(r) for r in rows]
    return spark.createDataFrame(full, RAW_INVOICE_SCHEMA)


def raw_line_items(spark, rows):
    """rows: (line_id, invoice_id, period_end_date) with a filled description and amount."""
    return spark.createDataFrame([(lid, iid, "Service fee", "10.00", ped) for lid, iid, ped in rows], RAW_LINE_ITEM_SCHEMA)


def tiers(spark):
    return spark.createDataFrame(DEFAULT_TIERS, TIER_SCHEMA)


def monthly_invoices(vendor, amounts, start=(2021, 1), day=1):
    """One invoice per month from ``start``, with the given amounts."""
    year, month = start
    rows = []
    for i, amount in enumerate(amounts):
        m = month - 1 + i
        d = dt.date(year + m // 12, m % 12 + 1, day)
        rows.append((f"{vendor}-{i}", vendor, d.isoformat(), d.isoformat(), amount))
    return rows
