"""Refund survival, open visits, visitor profiles, paid halo, intervals and abandoned carts.

All rows are made up for the tests; expected values come from plain loops or were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.operators import capacity, channels, refunds, sessions, stats, visitors
from shoplytics.functions.exprs import TimeRange
from shoplytics.sources.tables import ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, REFUNDS_SCHEMA, SESSIONS_SCHEMA
from shoplytics.streaming import live

T = dt.datetime.fromisoformat
G = "https://www.gsearch.example"
USD = Decimal


def visit(sid, at, user, source=None, campaign=None, device="desktop", referer=None):
    return (sid, T(at), user, 0, source, campaign, None, device, referer)


def order(oid, at, sid, user, usd, items=1):
    return (oid, T(at), sid, user, 1, items, USD(usd), USD(1))


def item(iid, at, oid, product):
    return (iid, T(at), oid, product, 1, USD(50), USD(20))


def test_refund_survival_by_hand(spark):
    # Product 1: sold on day 0; refunds on days 1 and 3, one item followed for 2 days only and one for 10.
    items = [item(1, "2013-01-01 10:00", 1, 1), item(2, "2013-01-01 10:00", 1, 1), item(3, "2013-01-09 10:00", 2, 1), item(4, "2013-01-01 10:00", 3, 1), item(5, "2013-01-05", 4, 2)]
    back = [(1, T("2013-01-02 10:00"), 1, 1, USD(50)), (2, T("2013-01-05 09:59"), 1, 2, USD(25)), (3, T("2013-01-07 00:00"), 1, 2, USD(25)),
            (4, T("2013-01-04 00:00"), 4, 5, USD(5)), (5, T("2013-01-11 10:00"), 9, 99, USD(5))]
    got = refunds.refund_survival(spark.createDataFrame(items, ORDER_ITEMS_SCHEMA), spark.createDataFrame(back, REFUNDS_SCHEMA)).collect()
    assert sorted((r.product_id, r.day, r.at_risk, r.refunded, round(r.kept_share, 6)) for r in got) == [
        (1, 1, 4, 1, 0.75), (1, 3, 2, 1, 0.375), (2, 0, 1, 1, 0.0)
    ]


def test_open_visits_equal_a_plain_sweep(spark):
    rng, views, start = random.Random(4), [], T("2013-03-01 21:00")
    for sid in range(120):
        at = start + dt.timedelta(seconds=rng.randrange(5 * 3600))
        for _ in range(rng.randint(1, 4)):
            views.append((len(views), at, sid, "/home"))
            at += dt.timedelta(seconds=rng.choice([0, 1, 60, 900, 3600]))
    views += [(900, T("2013-03-01 22:00"), 500, "/a"), (901, T("2013-03-02 05:00"), 500, "/b"), (902, T("2013-03-03 01:00"), 501, "/c"), (900, T("2013-03-01 22:00"), 500, "/a")]
    seen = defaultdict(list)
    for _, at, sid, _ in views:
        seen[sid].append(at)
    spans, want, hour = [(min(v), max(v)) for v in seen.values()], set(), start
    while hour <= T("2013-03-03 02:00"):
        moments = [hour, *(a for a, _ in spans if hour <= a < hour + dt.timedelta(hours=1))]
        most, at = max(((sum(a <= m <= b for a, b in spans), m) for m in moments), key=lambda x: (x[0], -x[1].timestamp()))
        if most:
            want.add((hour.date(), hour.hour, most, at))
        hour += dt.timedelta(hours=1)
    df = spark.createDataFrame(views, PAGEVIEWS_SCHEMA)
    assert {tuple(r) for r in capacity.concurrent_sessions_peak(df).collect()} == want
    assert capacity.concurrent_sessions_peak(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def visits(spark):
    rows = [
        visit(1, "2013-01-01", 7, "gsearch", "nonbrand", referer=G), visit(2, "2013-01-05", 7), visit(3, "2013-02-01", 7),
        visit(4, "2013-01-02", 8), visit(5, "2013-01-03", 8, "bsearch", "brand"), visit(6, "2013-01-03", 8), visit(7, "2013-01-09", 9, referer=G),
    ]
    orders = [order(1, "2013-01-05 01:00", 2, 7, 50), order(1, "2013-01-05 01:00", 2, 7, 50), order(2, "2013-03-01", 3, 7, 60), order(3, "2013-01-02", 4, 8, 10), order(4, "2012-12-01", 99, 6, 5)]
    return spark.createDataFrame(rows, SESSIONS_SCHEMA), spark.createDataFrame(orders, ORDERS_SCHEMA)


def test_halo_by_hand(visits):
    got = sorted(tuple(r) for r in visitors.paid_traffic_halo(*visits).collect())
    assert got == [(2013, 1, 3, 2, 0.6667, USD("60.00"), USD("50.00")), (2013, 2, 1, 1, 1.0, USD("60.00"), USD("60.00"))]


def test_profiles_by_hand(spark, visits):
    items = spark.createDataFrame([item(1, "2013-01-05", 1, 2), item(2, "2013-01-05", 1, 1), item(3, "2013-03-01", 2, 2), item(4, "2013-03-01", 77, 4)], ORDER_ITEMS_SCHEMA)
    back = spark.createDataFrame([(1, T("2013-04-01"), 1, 1, USD(20)), (2, T("2013-04-02"), 1, 1, USD(5)), (3, T("2013-04-02"), 78, 9, USD(5))], REFUNDS_SCHEMA)
    got = {r.user_id: tuple(r)[1:] for r in visitors.visitor_profiles(*visits, items, back).collect()}
    assert got == {
        7: (T("2013-01-01"), T("2013-03-01"), "paid_nonbrand", 3, 2, T("2013-03-01"), USD("110.00"), USD("25.00"), [1, 2]),
        8: (T("2013-01-02"), T("2013-01-03"), "direct_type_in", 3, 1, T("2013-01-02"), USD("10.00"), USD("0.00"), []),
        9: (T("2013-01-09"), T("2013-01-09"), "organic_search", 1, 0, None, USD("0.00"), USD("0.00"), []),
        6: (T("2012-12-01"), T("2012-12-01"), None, 0, 1, T("2012-12-01"), USD("5.00"), USD("0.00"), []),
    }


def test_interval_equals_drawing_single_sessions(spark):
    rng = np.random.default_rng(3)
    usd = rng.choice([0, 0, 0, 0, 50, 60, 110], size=1500)
    rows = [visit(i, "2013-01-01", i) for i in range(1500)] + [visit(5000, "2013-01-01", 1, device="mobile")]
    orders = [order(i, "2013-01-02", i, i, int(u)) for i, u in enumerate(usd) if u]
    got = {r.device_type: r for r in stats.bootstrap_revenue_interval(spark.createDataFrame(rows, SESSIONS_SCHEMA), spark.createDataFrame(orders, ORDERS_SCHEMA)).collect()}
    low, high = np.quantile([rng.choice(usd, size=1500).mean() for _ in range(4000)], [0.025, 0.975])
    r = got["desktop"]
    assert (r.sessions, r.orders, r.revenue_per_session) == (1500, len(orders), round(usd.sum() / 1500, 6))
    assert abs(r.low - low) < 0.1 * (high - low) and abs(r.high - high) < 0.1 * (high - low)
    assert tuple(got["mobile"])[2:] == (1, 0, 0.0, 0.0, 0.0)


def test_abandoned_carts_over_restarts_and_late_orders(spark, scratch):
    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    def run():
        return {r.website_session_id: (r.user_id, r.cart_at) for r in live.abandoned_carts_stream(spark, scratch, f"{scratch}/out").collect()}

    add("website_sessions", [visit(1, "2013-01-01", 11), visit(2, "2013-01-01", 12)], SESSIONS_SCHEMA)
    add("website_pageviews", [(1, T("2013-01-01 23:30"), 1, "/cart"), (2, T("2013-01-01 23:40"), 2, "/cart"), (3, T("2013-01-01 23:50"), 3, "/cart"), (4, T("2013-01-02 00:40"), 4, "/home")], PAGEVIEWS_SCHEMA)
    add("shop_orders", [order(1, "2013-01-01 23:29", 1, 11, 50)], ORDERS_SCHEMA)  # before the cart view
    assert run() == {1: (11, T("2013-01-01 23:30")), 2: (12, T("2013-01-01 23:40"))}
    add("shop_orders", [order(2, "2013-01-02 00:30", 1, 11, 50), order(3, "2013-01-02 00:41", 2, 12, 50)], ORDERS_SCHEMA)  # the first in time, delivered late
    add("website_pageviews", [(2, T("2013-01-01 23:40"), 2, "/cart"), (5, T("2013-01-02 00:50"), 4, "/home")], PAGEVIEWS_SCHEMA)
    assert run() == {2: (12, T("2013-01-01 23:40")), 3: (None, T("2013-01-01 23:50"))}
    assert run() == {2: (12, T("2013-01-01 23:40")), 3: (None, T("2013-01-01 23:50"))}


def test_channel_portfolio_by_hand(spark):
    rows = [visit(i, "2012-11-05", i, "gsearch", "nonbrand") for i in range(3)] + [visit(3, "2012-11-10 23:59", 3, "bsearch", "nonbrand"), visit(4, "2012-11-04", 4, "bsearch", "nonbrand", "mobile"),
            visit(5, "2012-11-11", 5, "gsearch", "nonbrand", "mobile"), visit(6, "2012-11-12", 6, "gsearch", "nonbrand", "tablet"), visit(7, "2012-11-12", 7, "gsearch", "brand"), visit(8, "2012-12-22 00:00:01", 8, "gsearch", "nonbrand")]
    got = sorted(tuple(r) for r in channels.channel_portfolio_trend(spark.createDataFrame(rows, SESSIONS_SCHEMA)).collect())
    assert got == [(dt.date(2012, 11, 4), 5, 3, 1, 33.33, 0, 1, None), (dt.date(2012, 11, 11), 2, 0, 0, None, 1, 0, 0.0)]


@pytest.fixture(scope="module")
def cart_views(spark):
    rows = [(1, "2013-09-01", 1, "/cart"), (2, "2013-09-01 00:01", 1, "/shipping"), (2, "2013-09-01 00:01", 1, "/shipping"), (5, "2013-09-30", 1, "/cart"),
            (6, "2013-09-02", 2, "/cart"), (3, "2013-09-03", 2, "/home"), (7, "2013-10-01", 3, "/cart"), (8, "2013-12-01", 3, None), (9, "2013-09-01", 4, "/home")]
    views = spark.createDataFrame([(i, T(at), sid, url) for i, at, sid, url in rows], PAGEVIEWS_SCHEMA)
    orders = spark.createDataFrame([order(1, "2013-09-01", 1, 1, 50), order(2, "2014-01-01", 1, 1, 60, 2), order(2, "2014-01-01", 1, 1, 60, 2), order(3, "2013-09-01", 4, 1, 9)], ORDERS_SCHEMA)
    return sessions.period_pageviews(views), views, orders


A, B = "A_pre_cross_sell", "B_post_cross_sell"


def test_views_with_orders_by_hand(cart_views):
    anchors, _, orders = cart_views
    assert sorted(tuple(r) for r in sessions.page_session_orders(anchors, orders).collect()) == [
        (A, 1, 1, 1, USD("50.00"), 1), (A, 1, 1, 2, USD("60.00"), 2), (B, 1, 5, 1, USD("50.00"), 1), (B, 1, 5, 2, USD("60.00"), 2)
    ]


def test_next_views_and_outcomes_by_hand(cart_views):
    anchors, views, orders = cart_views
    assert sorted((tuple(r) for r in sessions.next_pageview(anchors, views).collect()), key=str) == [(A, 1, 2, "/shipping"), (A, 2, None, None), (B, 1, None, None), (B, 3, 8, None)]
    assert sorted((tuple(r) for r in sessions.page_session_outcomes(anchors, views, orders).collect()), key=str) == [
        (A, 1, 1, 1, 2, USD("110.00"), 3), (A, 2, 0, 0, 0, None, None), (B, 1, 0, 1, 2, USD("110.00"), 3), (B, 3, 1, 0, 0, None, None)
    ]
