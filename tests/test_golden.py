"""Eight hand-made sessions with known answers for the edge cases.

All rows below are made up for the test: sessions 1-8, pageviews 1-20
(one minute apart from their session's start), three orders (two in
session 1, a two-item order in session 5) and refunds of item 1 (twice)
and item 3.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplytics.functions.exprs import TimeRange
from shoplytics.operators import channels, models, products, sessions, stats, traffic, visitors, website
from shoplytics.plans import ledger
from shoplytics.sources.tables import ARRIVALS_SCHEMA, ORDER_ITEMS_SCHEMA, ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, REFUNDS_SCHEMA, SESSIONS_SCHEMA

G, B, X = "https://www.gsearch.example", "https://www.bsearch.example", "https://partner.example"
T = dt.datetime.fromisoformat

SESSIONS = [
    (1, "2012-12-30 09:00", "gsearch", "nonbrand", G, "desktop", ["/home", "/products", "/the-woolly-walrus", "/cart", "/billing"]),
    (2, "2012-12-31 09:30", "gsearch", "nonbrand", G, "mobile", ["/lander-1"]),
    (3, "2013-01-01 10:00", "gsearch", "nonbrand", G, "desktop", ["/lander-1", "/home", "/products"]),
    (4, "2013-01-05 23:00", "bsearch", "nonbrand", B, "desktop", ["/home"]),
    (5, "2013-01-06 00:00", "gsearch", "brand", G, "mobile", ["/home", "/products", "/the-cuddle-fox", "/cart", "/cart", "/billing-2"]),
    (6, "2013-01-06 09:10", None, None, G, "desktop", ["/home", "/cart"]),
    (7, "2013-01-06 09:20", None, None, None, "mobile", ["/home", "/billing-2"]),
    (8, "2013-01-07 12:00", "partner", "promo", X, "desktop", []),
]


@pytest.fixture(scope="module")
def shop(spark):
    sessions, pageviews = [], []
    pvid = 0
    for sid, start, src, camp, ref, dev, urls in SESSIONS:
        t0 = T(start)
        sessions.append((sid, t0, 100 + sid, 0, src, camp, None, dev, ref))
        for i, url in enumerate(urls):
            pvid += 1
            pageviews.append((pvid, t0 + dt.timedelta(minutes=i), sid, url))
    orders = [
        (1, T("2012-12-30 09:05"), 1, 101, 1, 1, Decimal("50.00"), Decimal("20.00")),
        (2, T("2012-12-30 09:06"), 1, 101, 1, 1, Decimal("50.00"), Decimal("20.00")),
        (3, T("2013-01-06 00:06"), 5, 105, 2, 2, Decimal("110.00"), Decimal("45.00")),
    ]
    items = [
        (1, T("2012-12-30 09:05"), 1, 1, 1, Decimal("50.00"), Decimal("20.00")),
        (2, T("2012-12-30 09:06"), 2, 1, 1, Decimal("50.00"), Decimal("20.00")),
        (3, T("2013-01-06 00:06"), 3, 2, 1, Decimal("60.00"), Decimal("25.00")),
        (4, T("2013-01-06 00:06"), 3, 1, 0, Decimal("50.00"), Decimal("20.00")),
    ]
    refunds = [
        (1, T("2013-01-10 10:00"), 1, 1, Decimal("50.00")),
        (2, T("2013-01-11 10:00"), 1, 1, Decimal("50.00")),
        (3, T("2013-01-20 10:00"), 3, 3, Decimal("60.00")),
    ]
    return {
        "s": spark.createDataFrame(sessions, SESSIONS_SCHEMA),
        "pv": spark.createDataFrame(pageviews, PAGEVIEWS_SCHEMA),
        "o": spark.createDataFrame(orders, ORDERS_SCHEMA),
        "oi": spark.createDataFrame(items, ORDER_ITEMS_SCHEMA),
        "r": spark.createDataFrame(refunds, REFUNDS_SCHEMA),
    }


ALL = TimeRange()
CUT = "2013-01-06"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_conversion_rate_counts_converting_sessions(shop):
    got = rows(traffic.session_conversion_rate(shop["s"], shop["o"], ALL))
    assert got == [(3, 1, 0.3333)]


def test_conversion_rate_of_an_empty_range_is_null(shop):
    got = rows(traffic.session_conversion_rate(shop["s"], shop["o"], TimeRange.before("2000-01-01")))
    assert got == [(0, 0, None)]


def test_conversion_by_device_counts_order_ids(shop):
    got = rows(traffic.conversion_by_device(shop["s"], shop["o"], ALL))
    assert got == [("desktop", 2, 2, 1.0), ("mobile", 1, 0, 0.0)]


def test_bounce_rate_by_landing_page(shop):
    got = rows(website.bounce_rate_by_landing_page(shop["s"], shop["pv"], ALL))
    assert got == [("/home", 5, 1, 0.2), ("/lander-1", 2, 1, 0.5)]


def test_landing_page_test_counts_a_session_in_both_arms(shop):
    got = rows(website.landing_page_test(shop["s"], shop["pv"], ALL))
    assert got == [("/home", 2, 0, 0.0), ("/lander-1", 2, 1, 0.5)]


def test_billing_test_from_the_first_new_page(shop):
    got = rows(website.billing_page_test(shop["s"], shop["pv"], shop["o"], ALL))
    assert got == [("/billing-2", 2, 1, 0.5)]


def test_free_channel_mix_keeps_months_of_unclassified_sessions(shop):
    got = rows(channels.free_channel_mix(shop["s"], ALL))
    assert got == [(1, 1, 2, 50.0, 1, 50.0, 1, 50.0), (12, 0, 2, 0.0, 0, 0.0, 0, 0.0)]


def test_sales_trend(shop):
    got = rows(products.sales_trend(shop["o"], ALL))
    assert got == [(2012, 12, 2, Decimal("100.00"), Decimal("60.00")), (2013, 1, 1, Decimal("110.00"), Decimal("65.00"))]


def test_product_pathing(shop):
    got = rows(products.product_pathing(shop["pv"], "/products", ALL, CUT, ("pre", "post"), ("/the-woolly-walrus", "/the-cuddle-fox")))
    assert got == [("post", 1, 1, 0, 0.0, 1, 1.0), ("pre", 2, 1, 1, 0.5, 0, 0.0)]


def test_cross_sell_counts_joined_rows_like_the_established_report(shop):
    got = rows(products.cross_sell_impact(shop["pv"], shop["o"], "/cart", ALL, CUT, ("pre", "post")))
    assert got == [
        ("post", 2, 4, 2.0, 4, 8, 2.0, Decimal("440.00"), 110.0, 220.0),
        ("pre", 1, 2, 2.0, 2, 2, 1.0, Decimal("100.00"), 50.0, 100.0),
    ]


def test_portfolio_expansion_has_null_sums_without_orders(shop):
    got = rows(products.portfolio_expansion(shop["s"], shop["o"], ALL, "2013-01-07", ("pre", "post")))
    assert got == [
        ("post", 1, 0, 0.0, None, None, None, None, None),
        ("pre", 7, 3, 0.4286, Decimal("210.00"), 4, 70.0, 1.3333, 30.0),
    ]


def test_refund_rates_count_an_item_once_in_its_sale_month(shop):
    got = rows(products.product_refund_rates(shop["oi"], shop["r"], ALL))
    assert got == [(2012, 12, 2, 0.5, 0, None), (2013, 1, 1, 0.0, 1, 1.0)]


def test_hour_weekday_pattern_rounds_half_up(shop):
    got = {r.hr: r for r in channels.hour_weekday_pattern(shop["s"], ALL).collect()}
    nine = got[9]
    assert (nine.monday, nine.sunday) == (1, 2)
    assert nine.tuesday is None


def facts(df):
    """Rows as a set, for results with nulls."""
    return {tuple(r) for r in df.collect()}


D = dt.date


def test_traffic_sources_keep_null_as_a_source_of_its_own(shop):
    assert facts(traffic.top_traffic_sources(shop["s"], ALL)) == {
        ("gsearch", "nonbrand", G, 3), ("bsearch", "nonbrand", B, 1), ("gsearch", "brand", G, 1),
        (None, None, G, 1), (None, None, None, 1), ("partner", "promo", X, 1),
    }


def test_weeks_start_on_sunday_and_break_at_new_year(shop):
    assert facts(traffic.weekly_sessions(shop["s"], ALL)) == {(D(2012, 12, 30), 2), (D(2013, 1, 1), 1)}
    assert facts(traffic.weekly_sessions_by_device(shop["s"], ALL)) == {(D(2012, 12, 30), 1, 1), (D(2013, 1, 1), 1, 0)}


def test_weekly_search_channels(shop):
    assert facts(channels.weekly_channel_sessions(shop["s"], ALL)) == {(D(2012, 12, 30), 2, 2, 0), (D(2013, 1, 1), 2, 1, 1)}


def test_mobile_share_of_search_channels(shop):
    assert facts(channels.channel_mobile_share(shop["s"], ALL)) == {("gsearch", 3, 1, 33.33), ("bsearch", 1, 0, 0.0)}


def test_channel_groups(shop):
    got = {r.website_session_id: r.channel_group for r in sessions.classify_channel(shop["s"]).collect()}
    assert len({got[i] for i in (1, 2, 3, 4)}) == 1
    assert len({got[i] for i in (1, 5, 6, 7, 8)}) == 5
    assert got[8] is None


def test_pages_count_each_session_once(shop):
    assert facts(website.top_pages(shop["pv"], ALL)) == {
        ("/home", 6), ("/products", 3), ("/cart", 3), ("/lander-1", 2), ("/billing-2", 2),
        ("/the-woolly-walrus", 1), ("/billing", 1), ("/the-cuddle-fox", 1),
    }


def test_first_view_of_a_page(shop):
    assert facts(website.page_first_seen(shop["pv"])) == {(T("2012-12-31 09:30"), 6)}
    assert facts(website.page_first_seen(shop["pv"], "/nowhere")) == {(None, None)}


def test_exposures_to_both_variants(shop):
    got = facts(sessions.variant_exposures(shop["s"], shop["pv"], ALL))
    assert got == {(1, "/home", 1), (2, "/lander-1", 6), (3, "/lander-1", 7), (3, "/home", 8)}


def test_sessions_per_hour(shop):
    assert facts(sessions.hourly_session_counts(shop["s"], None)) == {
        (D(2012, 12, 30), 6, 9, 1), (D(2012, 12, 31), 0, 9, 1), (D(2013, 1, 1), 1, 10, 1), (D(2013, 1, 5), 5, 23, 1),
        (D(2013, 1, 6), 6, 0, 1), (D(2013, 1, 6), 6, 9, 2), (D(2013, 1, 7), 0, 12, 1),
    }


@pytest.mark.parametrize(("home", "lander", "z"), [
    # 40 of 100 against 50 of 100: 0.1 / sqrt(0.45 * 0.55 * 0.02)
    ((100, 40), (100, 50), 1.421338), ((0, 0), (100, 50), None), ((0, 0), (0, 0), None),
    ((10, 0), (10, 0), None), ((10, 10), (10, 10), None),
])
def test_significance_is_null_where_it_is_undefined(spark, home, lander, z):
    test = spark.createDataFrame(
        [("/home", *home), ("/lander-1", *lander)], "landing_page string, total_session bigint, bounced_session bigint"
    )
    row = stats.ab_test_significance(test).first()
    if z is None:
        assert (row.z, row.p_value) == (None, None)
    else:
        assert row.z == pytest.approx(z, abs=1e-5)
        assert row.p_value == pytest.approx(0.155219, abs=1e-4)


def test_conversion_probability_of_a_slow_chain(spark):
    # From a, 1 journey in 1,000 orders, 1 in 1,000 ends, the others go on: one half orders in the end.
    edges = spark.createDataFrame(
        [(models.START, "a", 1.0), ("a", "a", 0.998), ("a", models.CONVERSION, 0.001), ("a", models.NULL_STATE, 0.001)],
        "src string, dst string, p double",
    )
    assert models._conversion_probability(edges, None) == pytest.approx(0.5, abs=1e-9)
    assert models._conversion_probability(edges, "a") == 0.0


def test_search_phrases_ignore_case_and_spaces(spark, shop):
    arrivals = spark.createDataFrame(
        [(1, " Soft  TOY\t", 900), (2, "soft toy", None), (3, " \n", 100), (5, None, 100), (99, "soft toy", 100)], ARRIVALS_SCHEMA
    )
    assert facts(visitors.search_phrase_performance(shop["s"], arrivals, shop["o"].unionAll(shop["o"]))) == {
        ("paid_nonbrand", "soft toy", 2, 2, Decimal("100.00"), 1.0, 50.0), ("paid_nonbrand", None, 2, 0, Decimal("0.00"), 0.0, 0.0),
        ("paid_brand", None, 1, 1, Decimal("110.00"), 1.0, 110.0), ("organic_search", None, 1, 0, Decimal("0.00"), 0.0, 0.0),
        ("direct_type_in", None, 1, 0, Decimal("0.00"), 0.0, 0.0), (None, None, 1, 0, Decimal("0.00"), 0.0, 0.0),
    }


def test_cohorts_follow_visitors_who_return(spark, shop):
    # Visitor 101 comes back two months later, by another channel, and orders.
    back = spark.createDataFrame([(9, T("2013-02-03 10:00"), 101, 1, "gsearch", "brand", None, "desktop", G)], SESSIONS_SCHEMA)
    order = spark.createDataFrame([(4, T("2013-03-01 00:01"), 9, 101, 1, 1, Decimal("33.00"), Decimal("9.00"))], ORDERS_SCHEMA)
    got = facts(visitors.visitor_cohort_value(shop["s"].unionAll(back), shop["o"].unionAll(order).unionAll(order), shop["r"]))
    december, january = D(2012, 12, 1), D(2013, 1, 1)
    assert {r for r in got if r[0] == december} == {
        (december, "paid_nonbrand", 0, 2, 2, 2, 2, Decimal("0.00"), 0.0),  # both refunds of order 1 come off
        (december, "paid_nonbrand", 1, 2, 0, 0, 0, Decimal("0.00"), 0.0),
        (december, "paid_nonbrand", 2, 2, 1, 1, 1, Decimal("33.00"), 16.5),
    }
    assert (january, "paid_brand", 1, 1, 0, 0, 0, Decimal("0.00"), 50.0) in got
    assert (january, None, 0, 1, 1, 1, 0, Decimal("0.00"), 0.0) in got
    assert len(got) == 3 + 2 * 5


def test_ledger_flags_orders_whose_books_disagree(spark, shop):
    lone = spark.createDataFrame([(4, T("2013-03-01 00:01"), 9, 101, 1, 1, Decimal("33.00"), Decimal("9.00"))], ORDERS_SCHEMA)
    stray = spark.createDataFrame([(4, T("2013-02-01 10:00"), 2, 77, Decimal("1.00"))], REFUNDS_SCHEMA)  # order 2 has no item 77
    rows = ledger.order_ledger(shop["o"].unionAll(shop["o"]).unionAll(lone), shop["oi"], shop["r"].unionAll(stray)).drop("created_at", "cogs_usd")
    assert facts(rows) == {
        (1, Decimal("50.00"), Decimal("100.00"), Decimal("-70.00"), True, False),
        (2, Decimal("50.00"), Decimal("1.00"), Decimal("29.00"), True, False),
        (3, Decimal("110.00"), Decimal("60.00"), Decimal("5.00"), True, True),
        (4, Decimal("33.00"), Decimal("0.00"), Decimal("24.00"), False, True),
    }
