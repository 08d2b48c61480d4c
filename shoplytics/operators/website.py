"""Website analyses: top pages, entry pages, bounce rates and page A/B tests.

A session's landing page is the URL of its lowest pageview id; it bounced if
it has exactly one distinct pageview id in the whole table. Both come out of
one aggregate per session (`min_by` plus a distinct count), so pageviews are
read and shuffled once per result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.exprs import TimeRange, mysql_week, ratio
from shoplytics.operators.sessions import (
    PVID,
    SID,
    URL,
    chosen_sessions,
    session_landing_page,
    session_orders,
    session_bounces,
    variant_exposures,
)


def top_pages(pageviews: DataFrame, pageview_range: TimeRange = TimeRange.before("2012-06-09")) -> DataFrame:
    """Distinct sessions per page, most visited first -> pageview_url, sessions."""
    out = (
        pageviews.filter(pageview_range.cond())
        .groupBy(URL)
        .agg(F.count_distinct(SID).alias("sessions"))
    )
    return out.orderBy(F.desc("sessions"), F.asc_nulls_first(URL))


def top_entry_pages(
    pageviews: DataFrame, pageview_range: TimeRange = TimeRange.before("2012-06-12")
) -> DataFrame:
    """Sessions per entry page among views in the range.

    -> landing_page, session_hitting_this_landing_page
    """
    landing = session_landing_page(pageviews, pageview_range=pageview_range)
    return landing.groupBy("landing_page").agg(
        F.count(SID).alias("session_hitting_this_landing_page")
    )


def _session_bounces(sessions: DataFrame, pageviews: DataFrame, session_range: TimeRange) -> DataFrame:
    chosen = sessions.filter(session_range.cond()).select(SID)
    return session_bounces(pageviews).join(chosen, SID)


def session_bounce_detail(
    sessions: DataFrame,
    pageviews: DataFrame,
    session_range: TimeRange = TimeRange.closed("2014-01-01", "2014-02-01"),
) -> DataFrame:
    """Each session of the range with its landing page and, if it bounced, its id.

    -> website_session_id, landing_page, bounced_session_website_id; sorted by id.
    """
    summary = _session_bounces(sessions, pageviews, session_range)
    out = summary.select(
        SID,
        "landing_page",
        F.when(F.col("bounced"), F.col(SID)).alias("bounced_session_website_id"),
    )
    return out.orderBy(SID)


def bounce_rate_by_landing_page(
    sessions: DataFrame,
    pageviews: DataFrame,
    session_range: TimeRange = TimeRange.closed("2014-01-01", "2014-02-01"),
) -> DataFrame:
    """Bounce rate per landing page -> landing_page, sessions, bounced_session, bounce_rate."""
    summary = _session_bounces(sessions, pageviews, session_range)
    out = summary.groupBy("landing_page").agg(
        F.count(SID).alias("sessions"),
        F.count_if(F.col("bounced")).alias("bounced_session"),
    )
    return out.select(
        "landing_page", "sessions", "bounced_session", ratio("bounced_session", "sessions").alias("bounce_rate")
    )


def page_first_seen(pageviews: DataFrame, url: str = "/lander-1") -> DataFrame:
    """Earliest time and lowest id of a page's views, each on its own; one row.

    -> first_created, first_pv_id (both null when the page never appears)
    """
    return pageviews.filter(F.col(URL) == url).agg(
        F.min("created_at").alias("first_created"), F.min(PVID).alias("first_pv_id")
    )


def first_pageview_id(pageviews: DataFrame, url: str) -> Column:
    """The lowest pageview id of a page, as a scalar subquery usable in a filter."""
    return page_first_seen(pageviews, url).select("first_pv_id").scalar()


def landing_page_test(
    sessions: DataFrame,
    pageviews: DataFrame,
    session_range: TimeRange = TimeRange.closed("2012-06-19", "2012-07-28"),
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
    variants: Sequence[str] = ("/home", "/lander-1"),
) -> DataFrame:
    """Bounce rate per landing-page variant for one paid channel.

    -> landing_page, total_session, bounced_session, bounce_rate. A session is
    exposed to every variant it viewed at any time, so it may count in both.
    """
    chosen = chosen_sessions(sessions, session_range, utm_source, utm_campaign).select(SID)
    per_session = pageviews.groupBy(SID).agg(
        (F.min(PVID) == F.max(PVID)).alias("bounced"),
        # At most len(variants) values per session.
        F.collect_set(F.when(F.col(URL).isin(list(variants)), F.col(URL))).alias("seen"),
    )
    exposed = per_session.join(chosen, SID).select(SID, "bounced", F.explode("seen").alias("landing_page"))
    out = exposed.groupBy("landing_page").agg(
        F.count(SID).alias("total_session"),
        F.count_if(F.col("bounced")).alias("bounced_session"),
    )
    return out.select(
        "landing_page",
        "total_session",
        "bounced_session",
        ratio("bounced_session", "total_session").alias("bounce_rate"),
    )


def landing_page_trend(
    sessions: DataFrame,
    pageviews: DataFrame,
    session_range: TimeRange = TimeRange.closed("2012-06-01", "2012-08-31"),
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
    variants: tuple[str, str] = ("/home", "/lander-1"),
) -> DataFrame:
    """Weekly exposed sessions per variant and their pooled bounce rate.

    -> week_start, bounce_rate, home_sessions, lander_sessions. Weeks are
    Sunday-start week numbers of the pageview time, without the year.
    """
    chosen = chosen_sessions(sessions, session_range, utm_source, utm_campaign).select(SID)
    bounces = session_bounces(pageviews).join(chosen, SID).select(SID, F.col("bounced").alias("one_view"))
    home, lander = variants
    per_week_session = (
        pageviews.filter(F.col(URL).isin([home, lander]))
        .groupBy(mysql_week("created_at").alias("wk"), SID)
        .agg(
            F.min(F.to_date("created_at")).alias("first_day"),
            F.max((F.col(URL) == home).cast("int")).alias("saw_home"),
            F.max((F.col(URL) == lander).cast("int")).alias("saw_lander"),
        )
    )
    out = per_week_session.join(bounces, SID).groupBy("wk").agg(
        F.min("first_day").alias("week_start"),
        F.count(SID).alias("exposed"),
        F.count_if("one_view").alias("bounced"),
        F.count_if(F.col("saw_home") == 1).alias("home_sessions"),
        F.count_if(F.col("saw_lander") == 1).alias("lander_sessions"),
    )
    return out.select(
        "week_start", ratio("bounced", "exposed").alias("bounce_rate"), "home_sessions", "lander_sessions"
    )


def billing_page_test(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    session_range: TimeRange = TimeRange.before("2012-11-10"),
    versions: Sequence[str] = ("/billing", "/billing-2"),
    new_version: str = "/billing-2",
    min_pvid: int | Column | None = None,
) -> DataFrame:
    """Orders per session for each billing page, from the new page's first view on.

    -> billing_version, sessions, orders, session_to_order_rate. The threshold
    defaults to the lowest pageview id of `new_version`, computed as a scalar
    subquery rather than pasted in. A session that saw both pages credits its
    orders to both.
    """
    threshold = first_pageview_id(pageviews, new_version) if min_pvid is None else min_pvid
    exposures = variant_exposures(
        sessions, pageviews, session_range, None, None, versions, min_pvid=threshold
    )
    per_session = session_orders(orders).select(SID, "orders")
    out = exposures.join(per_session, SID, "left").groupBy(F.col("url").alias("billing_version")).agg(
        F.count(SID).alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
    )
    return out.select(
        "billing_version", "sessions", "orders", ratio("orders", "sessions").alias("session_to_order_rate")
    )
