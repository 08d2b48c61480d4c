"""Paths, order values, sales and refund risk, on rows made up for the tests and worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoplytics.operators import models, paths, products
from shoplytics.plans import jobs, reports
from shoplytics.sources.tables import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, REFUNDS_SCHEMA

T, USD = dt.datetime.fromisoformat, Decimal


def order(i, at, session, price):
    return i, T(at), session, session, 1, 1, USD(price), USD(1)


def test_common_paths_follow_view_ids_and_skip_sessions_without_orders(spark):
    views = [(3, 1, "/cart"), (1, 1, "/home"), (1, 1, "/home"), (2, 1, None), (4, 2, "/home"), (5, 2, None), (6, 2, "/cart"), (7, 3, "/cart"), (8, 4, "/home"), (9, 5, "/a")]
    views = spark.createDataFrame([(i, T("2013-01-01"), sid, url) for i, sid, url in views], PAGEVIEWS_SCHEMA)
    orders = spark.createDataFrame([order(1, "2013-01-01", 1, 5), order(2, "2013-01-01", 1, 5), order(3, "2013-01-01", 2, 5), order(4, "2013-01-01", 3, 5), order(5, "2013-01-01", 5, 5)], ORDERS_SCHEMA)
    got = [tuple(r) for r in paths.common_paths_before_purchase(views, orders, 2).collect()]
    assert sorted(got) == [(1, "/home >  > /cart", 2), (2, "/a", 1)]


def test_sales_summary_takes_an_item_refunded_twice_as_one(spark):
    items = [(1, T("2013-01-31 23:59"), 1, 1, 1, USD(50), USD(20)), (2, T("2013-02-01"), 2, 1, 1, USD(50), USD(20)), (3, T("2013-02-02"), 2, 1, 0, USD(40), USD(20))]
    refunds = [(1, T("2013-03-01"), 2, 2, USD(10)), (2, T("2013-03-02"), 2, 2, USD(15))]
    names = spark.createDataFrame([(1, "Fox")], "product_id int, product_name string")
    found = products.product_sales_summary(spark.createDataFrame(items, ORDER_ITEMS_SCHEMA), spark.createDataFrame(refunds, REFUNDS_SCHEMA), names)
    got = sorted((r.product_name, r.mo, r.items_sold, r.revenue_usd, r.margin_usd, r.refunded_items, r.refunded_usd or 0) for r in found.collect())
    assert got == [("Fox", 1, 1, 50, 30, 0, 0), ("Fox", 2, 2, 90, 50, 1, 25)]


def test_refund_risk_flags_only_the_bad_month(spark):
    # One item in 20 comes back, but every second one of product 2 sold in June 2013.
    months = [(year, month, product) for year in (2012, 2013) for month in range(1, 13) for product in (1, 2)]
    items, refunds = [], []
    for year, month, product in months:
        for n in range(200):
            i = len(items) + 1
            items.append((i, dt.datetime(year, month, 1 + n % 28), i, product, 1, USD(50), USD(20)))
            if n % (2 if (year, month, product) == (2013, 6, 2) else 20) == 0:
                refunds.append((i, dt.datetime(year + 1, month, 1), i, i, USD(50)))
    got = models.refund_risk_model(spark.createDataFrame(items, ORDER_ITEMS_SCHEMA), spark.createDataFrame(refunds, REFUNDS_SCHEMA)).collect()
    assert [(r.yr, r.mo, r.product_id) for r in got if r.flagged] == [(2013, 6, 2)]
    assert sum(r.refunded for r in got) == len(refunds) == pytest.approx(sum(r.expected_rate * r.items for r in got), rel=0.05)


@pytest.mark.parametrize("report", ["traffic_trend_report", "website_performance_report", "channel_seasonality_report", "product_sales_report"])
def test_reports_hold_what_each_analysis_returns(spark, data_root, scratch, report):
    folder = os.path.join(data_root, "sf0.001")
    written = getattr(reports, report)(spark, folder, scratch).collect()
    assert len(written) >= 5
    for result, n in written:
        rows = sorted(map(str, spark.read.parquet(f"{scratch}/{result}").collect()))
        assert len(rows) == n
        if hasattr(jobs, result):
            assert rows == sorted(map(str, getattr(jobs, result)(spark, folder).collect()))
