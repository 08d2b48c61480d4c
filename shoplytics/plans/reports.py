"""Report jobs: run a family of analyses with their standard parameters and
write each result to its own folder.

A report returns one row per written result with its row count, counted
from the written files, so the figures describe what readers will see. A
rerun overwrites every folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators import channels as C
from shoplytics.operators import products as P
from shoplytics.operators import traffic as T
from shoplytics.operators import website as W
from shoplytics.plans.storage import job_dir, write_result
from shoplytics.sources.tables import ShopTables, load_tables


def write_results(
    spark: SparkSession, out_dir: str, results: list[tuple[str, Callable[[], DataFrame]]]
) -> DataFrame:
    """Write each named result under `out_dir/<name>` -> result, row_count."""
    counts = []
    for name, build in results:
        path = f"{out_dir}/{name}"
        write_result(build(), path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "result string, row_count bigint")


def traffic_results(t: ShopTables) -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("top_traffic_sources", lambda: T.top_traffic_sources(t.sessions)),
        ("session_conversion_rate", lambda: T.session_conversion_rate(t.sessions, t.orders)),
        ("weekly_sessions", lambda: T.weekly_sessions(t.sessions)),
        ("conversion_by_device", lambda: T.conversion_by_device(t.sessions, t.orders)),
        ("weekly_sessions_by_device", lambda: T.weekly_sessions_by_device(t.sessions)),
    ]


def website_results(t: ShopTables) -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("top_pages", lambda: W.top_pages(t.pageviews)),
        ("top_entry_pages", lambda: W.top_entry_pages(t.pageviews)),
        ("session_bounce_detail", lambda: W.session_bounce_detail(t.sessions, t.pageviews)),
        ("bounce_rate_by_landing_page", lambda: W.bounce_rate_by_landing_page(t.sessions, t.pageviews)),
        ("lander_first_seen", lambda: W.page_first_seen(t.pageviews, "/lander-1")),
        ("landing_page_test", lambda: W.landing_page_test(t.sessions, t.pageviews)),
        ("landing_page_trend", lambda: W.landing_page_trend(t.sessions, t.pageviews)),
        ("billing_first_seen", lambda: W.page_first_seen(t.pageviews, "/billing-2")),
        # The threshold is billing_first_seen's first_pv_id, as a subquery.
        ("billing_page_test", lambda: W.billing_page_test(t.sessions, t.pageviews, t.orders)),
    ]


def channel_results(t: ShopTables) -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("weekly_channel_sessions", lambda: C.weekly_channel_sessions(t.sessions)),
        ("channel_mobile_share", lambda: C.channel_mobile_share(t.sessions)),
        ("channel_device_conversion", lambda: C.channel_device_conversion(t.sessions, t.orders)),
        ("channel_portfolio_trend", lambda: C.channel_portfolio_trend(t.sessions)),
        ("free_channel_mix", lambda: C.free_channel_mix(t.sessions)),
        ("monthly_seasonality", lambda: C.monthly_seasonality(t.sessions, t.orders)),
        ("weekly_seasonality", lambda: C.weekly_seasonality(t.sessions, t.orders)),
        ("hour_weekday_pattern", lambda: C.hour_weekday_pattern(t.sessions)),
    ]


def product_results(t: ShopTables) -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("sales_trend", lambda: P.sales_trend(t.orders)),
        ("product_launch_impact", lambda: P.product_launch_impact(t.sessions, t.orders)),
        ("product_pathing", lambda: P.product_pathing(t.pageviews)),
        ("cross_sell_impact", lambda: P.cross_sell_impact(t.pageviews, t.orders)),
        ("portfolio_expansion", lambda: P.portfolio_expansion(t.sessions, t.orders)),
        ("product_refund_rates", lambda: P.product_refund_rates(t.items, t.refunds)),
    ]


def traffic_trend_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five traffic analyses -> result, row_count."""
    out = out_dir or job_dir(spark, "reports", "traffic_trend", source=data_dir)
    return write_results(spark, out, traffic_results(load_tables(spark, data_dir)))


def website_performance_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the page, landing-page and billing-test analyses -> result, row_count."""
    out = out_dir or job_dir(spark, "reports", "website_performance", source=data_dir)
    return write_results(spark, out, website_results(load_tables(spark, data_dir)))


def channel_seasonality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the channel, mix and seasonality analyses -> result, row_count."""
    out = out_dir or job_dir(spark, "reports", "channel_seasonality", source=data_dir)
    return write_results(spark, out, channel_results(load_tables(spark, data_dir)))


def product_sales_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the product sales, launch, pathing, cross-sell, portfolio and refund analyses."""
    out = out_dir or job_dir(spark, "reports", "product_sales", source=data_dir)
    return write_results(spark, out, product_results(load_tables(spark, data_dir)))
