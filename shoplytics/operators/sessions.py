"""Session-level building blocks shared by the analyses.

Input assumption: `website_sessions` holds one row per `website_session_id`, so
session counts over that table are plain (conditional) row counts. Pageviews
and orders may hold identical copies of a row; copies share their id, and
every count over them is a distinct count of ids.

Skew: one crawler session may own a large share of all pageviews. Per-session
work is therefore written as aggregates (partial aggregation folds the hot
session's rows before the shuffle) or as joins against one row per session
(which adaptive execution can split), never as a window over a session's
pageviews, which would put the whole hot session in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.exprs import TimeRange, ts

SID = "website_session_id"
PVID = "website_pageview_id"
URL = "pageview_url"

# The search engines' home pages, as the shop's tables record referers.
SEARCH_REFERERS = ("https://www.gsearch.example", "https://www.bsearch.example")


def chosen_sessions(
    sessions: DataFrame,
    session_range: TimeRange | None = None,
    utm_source: str | Sequence[str] | None = None,
    utm_campaign: str | None = None,
) -> DataFrame:
    """Sessions passing a time range and exact source and campaign filters."""
    cond = F.lit(True)
    if session_range is not None:
        cond = cond & session_range.cond("created_at")
    if utm_source is not None:
        if isinstance(utm_source, str):
            cond = cond & (F.col("utm_source") == utm_source)
        else:
            cond = cond & F.col("utm_source").isin(list(utm_source))
    if utm_campaign is not None:
        cond = cond & (F.col("utm_campaign") == utm_campaign)
    return sessions.filter(cond)


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (rows sharing an order id are identical copies)."""
    return orders.dropDuplicates(["order_id"])


def session_orders(orders: DataFrame) -> DataFrame:
    """Orders reduced to one row per session.

    -> website_session_id, orders, revenue_usd, cogs_usd, items, first_order_at

    The orders are hash-partitioned by session once; removing copies (grouping
    by session and order id) and the per-session sums both reuse that
    partitioning, so the whole reduction costs a single shuffle of orders.
    """
    one_per_order = (
        orders.select(SID, "order_id", "created_at", "price_usd", "cogs_usd", "items_purchased")
        .repartition(SID)
        .groupBy(SID, "order_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.max("price_usd").alias("price_usd"),
            F.max("cogs_usd").alias("cogs_usd"),
            F.max("items_purchased").alias("items_purchased"),
        )
    )
    return one_per_order.groupBy(SID).agg(
        F.count("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum("cogs_usd").alias("cogs_usd"),
        F.sum("items_purchased").cast("bigint").alias("items"),
        F.min("created_at").alias("first_order_at"),
    )


def sessions_with_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each session with its order count and sums (0 orders and null sums if none).

    Orders are reduced to one row per session before the join, so the join
    never multiplies session rows and every measure is a plain sum after it.
    """
    per_session = session_orders(orders)
    return sessions.join(per_session, SID, "left").withColumn(
        "orders", F.coalesce(F.col("orders"), F.lit(0).cast("bigint"))
    )


def _limit_pageviews(
    pageviews: DataFrame,
    sessions: DataFrame | None,
    pageview_range: TimeRange | None,
    session_range: TimeRange | None,
) -> DataFrame:
    pv = pageviews
    if pageview_range is not None:
        pv = pv.filter(pageview_range.cond("created_at"))
    if session_range is not None:
        if sessions is None:
            raise ValueError("a session range needs the sessions table")
        chosen = sessions.filter(session_range.cond("created_at")).select(SID)
        pv = pv.join(chosen, SID, "left_semi")
    return pv


def session_first_pageview(
    pageviews: DataFrame,
    sessions: DataFrame | None = None,
    pageview_range: TimeRange | None = None,
    session_range: TimeRange | None = None,
) -> DataFrame:
    """Lowest pageview id of each session -> website_session_id, first_pvid.

    The lowest id, not the earliest time, marks the first view.
    """
    pv = _limit_pageviews(pageviews, sessions, pageview_range, session_range)
    return pv.groupBy(SID).agg(F.min(PVID).alias("first_pvid"))


def session_landing_page(
    pageviews: DataFrame,
    sessions: DataFrame | None = None,
    pageview_range: TimeRange | None = None,
    session_range: TimeRange | None = None,
) -> DataFrame:
    """URL of each session's lowest-id pageview -> website_session_id, landing_page.

    `min_by` takes the URL in the same aggregate as the minimum, so there is
    no join back to the pageviews.
    """
    pv = _limit_pageviews(pageviews, sessions, pageview_range, session_range)
    return pv.groupBy(SID).agg(F.min_by(URL, PVID).alias("landing_page"))


def pageview_chunk(col: str = PVID) -> Column:
    """Splits a session's views into ranges of about a million ids, so a crawler's views spread over tasks."""
    return F.shiftright(F.col(col), 20)


def session_bounces(pageviews: DataFrame) -> DataFrame:
    """One row per session: landing_page, and bounced if it has one pageview id only.

    Lowest and highest id tell, without counting distinct ids. The views of a
    very long session are folded before the shuffle, so restrict the result to
    chosen sessions by an inner join, not the pageviews by a semi-join.
    """
    return pageviews.groupBy(SID).agg(
        F.min_by(URL, PVID).alias("landing_page"), (F.min(PVID) == F.max(PVID)).alias("bounced")
    )


def session_pageview_summary(pageviews: DataFrame) -> DataFrame:
    """One row per session: first_pvid, landing_page, pageviews, first_seen.

    All four come from a single aggregate over the pageviews.
    """
    return pageviews.groupBy(SID).agg(
        F.min(PVID).alias("first_pvid"),
        F.min_by(URL, PVID).alias("landing_page"),
        F.count_distinct(PVID).alias("pageviews"),
        F.min_by("created_at", PVID).alias("first_view_at"),
    )


def bounced_sessions(
    pageviews: DataFrame,
    sessions: DataFrame | None = None,
    pageview_range: TimeRange | None = None,
    session_range: TimeRange | None = None,
) -> DataFrame:
    """Sessions with exactly one distinct pageview id in the whole table.

    -> website_session_id, landing_page, count_of_page_viewed

    The landing page honours the limits; the bounce test always looks at all
    of the session's views.
    """
    bounces = session_bounces(pageviews).filter("bounced")
    if pageview_range is not None or session_range is not None:
        landing = session_landing_page(pageviews, sessions, pageview_range, session_range)
        bounces = bounces.drop("landing_page").join(landing, SID)
    return bounces.select(SID, "landing_page", F.lit(1).cast("bigint").alias("count_of_page_viewed"))


def variant_exposures(
    sessions: DataFrame,
    pageviews: DataFrame,
    session_range: TimeRange | None = TimeRange.closed("2012-06-19", "2012-07-28"),
    utm_source: str | Sequence[str] | None = "gsearch",
    utm_campaign: str | None = "nonbrand",
    urls: Sequence[str] = ("/home", "/lander-1"),
    min_pvid: int | Column | None = None,
) -> DataFrame:
    """The test variants each chosen session saw, at any time.

    -> website_session_id, url, first_pvid (lowest exposure id at or above `min_pvid`).
    Views are folded to one row per session and variant before the join.
    """
    chosen = chosen_sessions(sessions, session_range, utm_source, utm_campaign).select(SID)
    pv = pageviews.filter(F.col(URL).isin(list(urls)))
    if min_pvid is not None:
        pv = pv.filter(F.col(PVID) >= (min_pvid if isinstance(min_pvid, Column) else F.lit(min_pvid)))
    return pv.groupBy(SID, F.col(URL).alias("url")).agg(F.min(PVID).alias("first_pvid")).join(chosen, SID)


def channel_group(search_referers: Sequence[str] = SEARCH_REFERERS) -> Column:
    """The channel rule: first match wins, and other traffic gets null."""
    src, camp, ref = F.col("utm_source"), F.col("utm_campaign"), F.col("http_referer")
    return (
        F.when(src.isNull() & ref.isin(list(search_referers)), F.lit("organic_search"))
        .when(camp == "brand", F.lit("paid_brand"))
        .when(camp == "nonbrand", F.lit("paid_nonbrand"))
        .when(src.isNull() & ref.isNull(), F.lit("direct_type_in"))
    )


def classify_channel(
    sessions: DataFrame, search_referers: Sequence[str] = SEARCH_REFERERS
) -> DataFrame:
    """-> created_at, website_session_id, channel_group (null when no rule holds)."""
    return sessions.select(
        "created_at", SID, channel_group(search_referers).alias("channel_group")
    )


def hourly_session_counts(
    sessions: DataFrame,
    session_range: TimeRange | None = TimeRange.closed("2012-09-15", "2012-11-15"),
) -> DataFrame:
    """Sessions per calendar date and hour -> dt, wk (Monday 0), hr, sessions.

    Hours without sessions have no row.
    """
    s = sessions if session_range is None else sessions.filter(session_range.cond())
    out = s.groupBy(
        F.to_date("created_at").alias("dt"), F.hour("created_at").alias("hr")
    ).agg(F.count(SID).alias("sessions"))
    return out.select("dt", F.weekday("dt").alias("wk"), "hr", "sessions")


def period_label(cutover: str, labels: tuple[str, str], col: str = "created_at") -> Column:
    """The first label before the cutover, the second from it on."""
    return F.when(F.col(col) < ts(cutover), F.lit(labels[0])).otherwise(F.lit(labels[1]))


def period_pageviews(
    pageviews: DataFrame,
    anchor: str = "/cart",
    pageview_range: TimeRange = TimeRange.closed("2013-08-25", "2013-10-25"),
    cutover: str = "2013-09-25",
    labels: tuple[str, str] = ("A_pre_cross_sell", "B_post_cross_sell"),
) -> DataFrame:
    """Every distinct view of one page in a range, labelled before or after a cutover.

    -> website_session_id, website_pageview_id, created_at, time_period
    """
    pv = pageviews.filter((F.col(URL) == anchor) & pageview_range.cond("created_at"))
    pv = pv.select(SID, PVID, "created_at").dropDuplicates([PVID])
    return pv.withColumn("time_period", period_label(cutover, labels))


def next_pageview(anchors: DataFrame, pageviews: DataFrame) -> DataFrame:
    """The view after each session's first anchor view, per period.

    -> time_period, website_session_id, min_next_pageview_id, next_pageview_url

    The search covers the session's whole history (any time, any URL), but only
    views of sessions with an anchor are looked at. Views pass by a hash table of the
    anchors, so that no task has to sort its share of them, and are folded to one row
    per anchor and URL right there. Period and session are grouped as one key: the
    join's partitioning by session doesn't serve that, so adaptive execution may split
    a very long session over several tasks.
    """
    first_anchor = anchors.groupBy("time_period", SID).agg(F.min(PVID).alias("anchor_pvid"))
    # The anchor view itself is kept, so that sessions without a later view have a row too.
    views = pageviews.select(SID, PVID, URL).join(first_anchor.hint("shuffle_hash"), SID).filter(F.col(PVID) >= F.col("anchor_pvid"))
    later = F.col(PVID) > F.col("anchor_pvid")
    per_url = views.groupBy(F.struct("time_period", SID).alias("anchor"), F.when(later, F.col(URL)).alias(URL)).agg(F.min(F.when(later, F.col(PVID))).alias(PVID))
    found = per_url.groupBy("anchor").agg(F.min(F.when(F.col(PVID).isNotNull(), F.struct(PVID, URL))).alias("view"))
    return found.select("anchor.*", F.col(f"view.{PVID}").alias("min_next_pageview_id"), F.col(f"view.{URL}").alias("next_pageview_url"))


def click_through_sessions(next_views: DataFrame) -> DataFrame:
    """Sessions with any view after the anchor -> time_period, sid, pv_id_after_cart."""
    return next_views.filter(F.col("min_next_pageview_id").isNotNull()).select(
        "time_period", SID, F.col("min_next_pageview_id").alias("pv_id_after_cart")
    )


def page_session_orders(anchors: DataFrame, orders: DataFrame) -> DataFrame:
    """Each anchor view paired with each distinct order of the same session.

    -> time_period, website_session_id, website_pageview_id, order_id, price_usd, items_purchased
    """
    o = distinct_orders(orders).select(SID, "order_id", "price_usd", "items_purchased")
    return anchors.join(o, SID).select(
        "time_period", SID, PVID, "order_id", "price_usd", "items_purchased"
    )


def page_session_outcomes(anchors: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per period and anchor session with click and order outcomes.

    -> time_period, website_session_id, clicked_to_another_page, placed_order,
       orders, price_usd, items_purchased
    """
    per_period = anchors.select("time_period", SID).distinct()
    clicked = click_through_sessions(next_pageview(anchors, pageviews)).select(
        "time_period", SID, F.lit(1).alias("clicked")
    )
    so = session_orders(orders).select(SID, "orders", "revenue_usd", "items")
    out = per_period.join(clicked, ["time_period", SID], "left").join(so, SID, "left")
    return out.select(
        "time_period",
        SID,
        F.coalesce(F.col("clicked"), F.lit(0)).cast("int").alias("clicked_to_another_page"),
        F.col("orders").isNotNull().cast("int").alias("placed_order"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.col("revenue_usd").alias("price_usd"),
        F.col("items").alias("items_purchased"),
    )
