"""Jobs that write: reruns and restarts give the same tables, and the load law holds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplytics.plans import ledger, reports, upserts
from shoplytics.plans.storage import VersionedTable
from shoplytics.sources import clean, load_tables
from shoplytics.streaming import live


def test_clean_load_accounts_for_every_row(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    stats = clean.load_shop_tables(spark, odd, scratch).collect()
    assert {r.table_name for r in stats} == set(clean.LOAD_ORDER)
    for r in stats:
        assert r.rows_read == r.duplicates_dropped + r.rows_quarantined + r.rows_written
    again = clean.load_shop_tables(spark, odd, scratch).collect()
    assert sorted(stats) == sorted(again)
    pv = spark.read.parquet(f"{scratch}/clean/website_pageviews")
    assert pv.count() == pv.select("website_pageview_id").distinct().count()


def test_report_rerun_overwrites(spark, sf001, scratch):
    first = sorted(reports.traffic_trend_report(spark, sf001, scratch).collect())
    second = sorted(reports.traffic_trend_report(spark, sf001, scratch).collect())
    assert first == second
    assert {r.result for r in first} == {
        "top_traffic_sources",
        "session_conversion_rate",
        "weekly_sessions",
        "conversion_by_device",
        "weekly_sessions_by_device",
    }


def test_daily_metrics_rerun_of_a_day_replaces_its_row(spark, sf001, scratch):
    whole = upserts.refresh_days(spark, sf001, [("2012-03-19", "2012-06-30")], scratch)
    before = sorted(whole.collect())
    after = sorted(upserts.refresh_days(spark, sf001, [("2012-04-01", "2012-04-01")], scratch).collect())
    assert before == after
    assert len(after) == 104
    t = load_tables(spark, sf001)
    n = t.sessions.filter(F.to_date("created_at") == F.lit("2012-04-02").cast("date")).count()
    row = [r for r in after if str(r.day) == "2012-04-02"][0]
    assert row.sessions == n


def test_refund_merge_ignores_replayed_refunds(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    first = sorted(upserts.merge_refunds(spark, t.refunds, t.items, scratch).collect())
    replay = sorted(upserts.merge_refunds(spark, t.refunds, t.items, scratch).collect())
    assert first == replay
    assert VersionedTable(spark, scratch).version() == 2
    assert sum(r.refund_count for r in first) == t.refunds.select("order_item_refund_id").distinct().count()


def test_refund_merge_in_two_batches_equals_one(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    one = sorted(upserts.merge_refunds(spark, t.refunds, t.items, f"{scratch}/one").collect())
    cut = "2014-01-01"
    upserts.merge_refunds(spark, t.refunds.filter(F.col("created_at") >= cut), t.items, f"{scratch}/two")
    two = sorted(upserts.merge_refunds(spark, t.refunds.filter(F.col("created_at") < cut), t.items, f"{scratch}/two").collect())
    assert one == two


def test_pageview_stream_restart_gives_distinct_rows(spark, sf001, scratch):
    first = live.pageview_stream_ingest(spark, sf001, scratch)
    n = first.count()
    again = live.pageview_stream_ingest(spark, sf001, scratch)
    distinct = load_tables(spark, sf001).pageviews.distinct().count()
    assert n == again.count() == distinct


def test_stream_daily_conversion_equals_batch(spark, sf001, scratch):
    got = {r.day: (r.sessions, r.orders, r.revenue_usd) for r in live.stream_daily_conversion(spark, sf001, scratch).collect()}
    t = load_tables(spark, sf001)
    batch = upserts.daily_metrics(t.sessions, t.orders, "2012-03-19", "2015-03-19").filter("sessions > 0").collect()
    want = {r.day: (r.sessions, r.orders, r.revenue_usd) for r in batch}
    assert got == want


def test_ledger_writes_its_exceptions(spark, sf001, scratch):
    rows = ledger.order_ledger_build(spark, sf001, scratch)
    assert rows.count() == load_tables(spark, sf001).orders.select("order_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/exceptions").count() == rows.filter("NOT items_agree OR NOT refunds_agree").count()
