"""Properties of the feed: independent of row order, partitioning and time zone; vendors independent."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators.feed import alert_feed, rendered_alerts
from ledgerlens.operators.validation import conform_invoices, conform_line_items
from ledgerlens.sources.tables import load_tables
from tests.builders import monthly_invoices, raw_invoices


def _feed_rows(t, raw_inv, raw_li):
    return sorted(tuple(r) for r in alert_feed(conform_invoices(raw_inv), conform_line_items(raw_li), t.tiers).collect())


def test_feed_ignores_order_partitioning_and_time_zone(spark, sf0001):
    t = load_tables(spark, sf0001)
    base = _feed_rows(t, t.raw_invoices, t.raw_line_items)
    shuffled_inv = t.raw_invoices.repartition(7).orderBy(F.rand(seed=3))
    shuffled_li = t.raw_line_items.repartition(5).orderBy(F.rand(seed=5))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = _feed_rows(t, shuffled_inv, shuffled_li)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert base == other and len(base) > 0


def test_adding_a_vendor_leaves_other_vendors_alone(spark, sf0001):
    t = load_tables(spark, sf0001)
    before = Counter(tuple(r) for r in rendered_alerts(t.invoices, t.line_items, t.tiers).collect())
    extra = raw_invoices(spark, monthly_invoices("ZZ-new", ["100", "100", "100", "100", "90000"], day=7))
    extra = extra.select(*t.raw_invoices.columns)
    after_all = rendered_alerts(conform_invoices(t.raw_invoices.unionByName(extra)), t.line_items, t.tiers)
    after = Counter(tuple(r) for r in after_all.collect())
    others = Counter({k: v for k, v in after.items() if k[5] != "ZZ-new"})
    assert others == before
    assert any(k[5] == "ZZ-new" for k in after)
