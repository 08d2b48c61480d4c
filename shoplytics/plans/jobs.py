"""Runnable jobs: each reads the shop's tables under a folder and runs one analysis.

Every function takes `(spark, data_dir)`, loads the tables lazily from
`data_dir` and returns the analysis with its standard parameters as a lazy
DataFrame. Jobs that write tables (loads, reports, streams, upserts) live in
their own modules and return the rows they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import approx, audiences, capacity, models, paths, quality, refunds, stats, trends
from shoplytics.operators import channels as C
from shoplytics.operators import products as P
from shoplytics.operators import sessions as S
from shoplytics.operators import traffic as T
from shoplytics.operators import visitors
from shoplytics.operators import website as W
from shoplytics.sources.tables import load_tables


def top_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_traffic_sources(load_tables(spark, data_dir).sessions)


def session_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return T.session_conversion_rate(t.sessions, t.orders)


def weekly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.weekly_sessions(load_tables(spark, data_dir).sessions)


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return T.conversion_by_device(t.sessions, t.orders)


def weekly_sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.weekly_sessions_by_device(load_tables(spark, data_dir).sessions)


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_pages(load_tables(spark, data_dir).pageviews)


def top_entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_entry_pages(load_tables(spark, data_dir).pageviews)


def session_bounce_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return W.session_bounce_detail(t.sessions, t.pageviews)


def bounce_rate_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return W.bounce_rate_by_landing_page(t.sessions, t.pageviews)


def page_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.page_first_seen(load_tables(spark, data_dir).pageviews, "/lander-1")


def billing_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.page_first_seen(load_tables(spark, data_dir).pageviews, "/billing-2")


def landing_page_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return W.landing_page_test(t.sessions, t.pageviews)


def landing_page_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return W.landing_page_trend(t.sessions, t.pageviews)


def billing_page_test(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return W.billing_page_test(t.sessions, t.pageviews, t.orders)


def weekly_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.weekly_channel_sessions(load_tables(spark, data_dir).sessions)


def channel_mobile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.channel_mobile_share(load_tables(spark, data_dir).sessions)


def channel_device_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.channel_device_conversion(t.sessions, t.orders)


def channel_portfolio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.channel_portfolio_trend(load_tables(spark, data_dir).sessions)


def free_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.free_channel_mix(load_tables(spark, data_dir).sessions)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.monthly_seasonality(t.sessions, t.orders)


def weekly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.weekly_seasonality(t.sessions, t.orders)


def hour_weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hour_weekday_pattern(load_tables(spark, data_dir).sessions)


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return C.revenue_by_channel(t.sessions, t.orders)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sales_trend(load_tables(spark, data_dir).orders)


def product_launch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.product_launch_impact(t.sessions, t.orders)


def product_pathing(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_pathing(load_tables(spark, data_dir).pageviews)


def cross_sell_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.cross_sell_impact(t.pageviews, t.orders)


def portfolio_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.portfolio_expansion(t.sessions, t.orders)


def product_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.product_refund_rates(t.items, t.refunds)


def product_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_pair_counts(load_tables(spark, data_dir).items)


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.product_sales_summary(t.items, t.refunds, t.products)


def net_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.net_revenue_monthly(t.orders, t.refunds)


def session_first_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.session_first_pageview(t.pageviews, t.sessions)


def session_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.session_landing_page(t.pageviews, t.sessions)


def bounced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.bounced_sessions(t.pageviews, t.sessions)


def variant_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.variant_exposures(t.sessions, t.pageviews)


def classify_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.classify_channel(load_tables(spark, data_dir).sessions)


def hourly_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_session_counts(load_tables(spark, data_dir).sessions)


def period_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.period_pageviews(load_tables(spark, data_dir).pageviews)


def next_pageview(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = load_tables(spark, data_dir).pageviews
    return S.next_pageview(S.period_pageviews(pv), pv)


def click_through_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = load_tables(spark, data_dir).pageviews
    return S.click_through_sessions(S.next_pageview(S.period_pageviews(pv), pv))


def page_session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.page_session_orders(S.period_pageviews(t.pageviews), t.orders)


def page_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return S.page_session_outcomes(S.period_pageviews(t.pageviews), t.pageviews, t.orders)


def session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_orders(load_tables(spark, data_dir).orders)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return paths.conversion_funnel(t.sessions, t.pageviews)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.product_funnel(load_tables(spark, data_dir).pageviews)


def common_paths_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return paths.common_paths_before_purchase(t.pageviews, t.orders)


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return paths.crawler_sessions(t.pageviews, t.sessions)


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return paths.page_transition_matrix(t.pageviews, t.sessions)


def page_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return paths.page_steady_state(t.pageviews, t.sessions)


def utm_tags_from_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.utm_tags_from_urls(load_tables(spark, data_dir).pageviews)


def normalized_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalized_page_counts(load_tables(spark, data_dir).pageviews)


def input_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return quality.input_quality_checks(t.sessions, t.pageviews, t.orders, t.items, t.refunds)


def approx_daily_page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_page_sessions(load_tables(spark, data_dir).pageviews)


def approx_weekly_sessions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_weekly_sessions_by_source(load_tables(spark, data_dir).sessions)


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.order_value_quantiles(load_tables(spark, data_dir).orders)


def approx_top_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_landing_pages(load_tables(spark, data_dir).pageviews)


def ab_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return stats.ab_test_significance(W.landing_page_test(t.sessions, t.pageviews))


def conversion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return models.conversion_propensity_model(t.sessions, t.arrivals, t.pageviews, t.orders)


def weekly_sessions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.weekly_sessions_forecast(load_tables(spark, data_dir).sessions)


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return models.refund_risk_model(t.items, t.refunds)


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return models.markov_channel_attribution(t.sessions, t.orders)


def search_phrase_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return visitors.search_phrase_performance(t.sessions, t.arrivals, t.orders)


def visitor_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return visitors.visitor_cohort_value(t.sessions, t.orders, t.refunds)


def refund_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return refunds.refund_survival(t.items, t.refunds)


def concurrent_sessions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.concurrent_sessions_peak(load_tables(spark, data_dir).pageviews)


def paid_traffic_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return visitors.paid_traffic_halo(t.sessions, t.orders)


def bootstrap_revenue_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return stats.bootstrap_revenue_interval(t.sessions, t.orders)


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audiences.audience_overlap(load_tables(spark, data_dir).sessions)


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.frequent_page_sequences(load_tables(spark, data_dir).pageviews)


def traffic_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.traffic_change_points(load_tables(spark, data_dir).sessions)
