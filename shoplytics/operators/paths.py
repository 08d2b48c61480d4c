"""Click paths: funnels, common paths, page transitions and their long-run shares.

Per-session ordering never uses a plain window over a session: next-view
lookups go through `next_in_group`, which splits a long session into id
chunks, and funnel steps compare per-session maxima with the first view of
the step before, so every stage is an aggregate that folds hot sessions
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.exprs import TimeRange, ratio
from shoplytics.functions.sequences import next_in_group
from shoplytics.operators.products import PRODUCT_PAGES
from shoplytics.operators.quality import normalise_url
from shoplytics.operators.sessions import PVID, SID, URL, chosen_sessions, pageview_chunk

# Checkout steps after a product page, in funnel order.
CHECKOUT_STEPS = (
    ("to_cart", ("/cart",)),
    ("to_shipping", ("/shipping",)),
    ("to_billing", ("/billing", "/billing-2")),
    ("to_thankyou", ("/thank-you-for-your-order",)),
)

NULL_PAGE = "(null)"
EXIT = "(exit)"


def conversion_funnel(
    sessions: DataFrame,
    pageviews: DataFrame,
    session_range: TimeRange = TimeRange.half_open("2012-08-05", "2012-09-05"),
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
    product_pages: Sequence[str] = PRODUCT_PAGES,
) -> DataFrame:
    """Sessions reaching each step from landing to order, per landing page.

    -> landing_page, sessions, to_products, to_product_page, to_cart,
       to_shipping, to_billing, to_thankyou, products_rate, product_page_rate,
       cart_rate, shipping_rate, billing_rate, thankyou_rate
    A session reaches a step if it has any view of it, in any order.
    """
    chosen = chosen_sessions(sessions, session_range, utm_source, utm_campaign).select(SID)
    url = F.col(URL)
    steps = [
        ("to_products", url == "/products"),
        ("to_product_page", url.isin(list(product_pages))),
        *[(name, url.isin(list(urls))) for name, urls in CHECKOUT_STEPS],
    ]
    per_session = pageviews.groupBy(SID).agg(
        F.min_by(URL, PVID).alias("landing_page"),
        *[F.max(cond.cast("int")).alias(name) for name, cond in steps],
    ).join(chosen, SID)
    out = per_session.groupBy("landing_page").agg(
        F.count(SID).alias("sessions"), *[F.count_if(F.col(n) == 1).alias(n) for n, _ in steps]
    )
    names = ["sessions"] + [n for n, _ in steps]
    rate_names = ["products_rate", "product_page_rate", "cart_rate", "shipping_rate", "billing_rate", "thankyou_rate"]
    rates = [ratio(names[i + 1], names[i]).alias(rate_names[i]) for i in range(len(rate_names))]
    return out.select("landing_page", *names, *rates)


def product_funnel(
    pageviews: DataFrame,
    pageview_range: TimeRange = TimeRange.half_open("2013-01-06", "2013-04-10"),
    product_pages: Sequence[str] = PRODUCT_PAGES,
) -> DataFrame:
    """For each product page, sessions that continue to cart, shipping, billing and order.

    -> product_page, sessions, to_cart, to_shipping, to_billing, to_thankyou,
       cart_rate, shipping_rate, billing_rate, thankyou_rate
    A step counts if the session viewed it with a higher id than its first
    view of the product page, at any time. Instead of pairing views, each
    session's highest id per step is compared with that first view.
    """
    seen = (
        pageviews.filter(F.col(URL).isin(list(product_pages)) & pageview_range.cond())
        .groupBy(SID, F.col(URL).alias("product_page"))
        .agg(F.min(PVID).alias("first_pvid"))
    )
    step_urls = [u for _, urls in CHECKOUT_STEPS for u in urls]
    last_step = (
        pageviews.filter(F.col(URL).isin(step_urls))
        .groupBy(SID)
        .agg(
            *[
                F.max(F.when(F.col(URL).isin(list(urls)), F.col(PVID))).alias(f"last_{name}")
                for name, urls in CHECKOUT_STEPS
            ]
        )
    )
    joined = seen.join(last_step, SID, "left")
    out = joined.groupBy("product_page").agg(
        F.count(SID).alias("sessions"),
        *[F.count_if(F.col(f"last_{name}") > F.col("first_pvid")).alias(name) for name, _ in CHECKOUT_STEPS],
    )
    names = ["sessions"] + [n for n, _ in CHECKOUT_STEPS]
    rate_names = ["cart_rate", "shipping_rate", "billing_rate", "thankyou_rate"]
    rates = [ratio(names[i + 1], names[i]).alias(rate_names[i]) for i in range(len(rate_names))]
    return out.select("product_page", *names, *rates)


def common_paths_before_purchase(pageviews: DataFrame, orders: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent page sequences of sessions that ordered.

    -> rank, path, sessions. A path joins the session's URLs in id order
    with ' > ' (a null URL as the empty string). Only ordering sessions are
    assembled, and the top k is taken per partition before the final merge. The
    grouping key differs from the join's on purpose: adaptive execution can then
    split a crawler's views over tasks, which drop them.
    """
    buyers = orders.select(SID).distinct()
    views = pageviews.join(buyers, SID, "left_semi").select(
        SID, F.struct(F.col(PVID).alias("id"), F.coalesce(F.col(URL), F.lit("")).alias("url")).alias("v")
    )
    paths = views.groupBy(F.struct(SID).alias(SID)).agg(
        F.concat_ws(" > ", F.transform(F.array_sort(F.collect_set("v")), lambda x: x["url"])).alias("path")
    )
    counts = paths.groupBy("path").agg(F.count(SID).alias("sessions"))
    top = counts.orderBy(F.desc("sessions"), F.asc("path")).limit(k)
    # The window only sees the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("path"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "path", "sessions")


def frequent_page_sequences(pageviews: DataFrame, least_share: float = 0.02, longest: int = 6, crawler_views: int = 500) -> DataFrame:
    """Pages that many visits see in the same order, with or without others in between.

    -> pages (joined with ' > '), length, sessions, share (of all visits)

    Lists every sequence of two to `longest` pages found in at least `least_share`
    of the visits. Sessions with `crawler_views` views or more are no visits and
    don't count, so a visit's views always fit in one row. URLs are normalised.
    """
    crawlers = pageviews.groupBy(SID).agg(F.count_distinct(PVID).alias("n")).filter(F.col("n") >= crawler_views)
    page = F.coalesce(normalise_url(F.col(URL)), F.lit(NULL_PAGE))
    views = pageviews.join(crawlers, SID, "left_anti").groupBy(SID).agg(F.collect_set(F.struct(F.col(PVID).alias("id"), page.alias("page"))).alias("views"))
    visits = views.select(F.transform(F.array_sort("views"), lambda v: F.array(v["page"])).alias("sequence")).checkpoint()
    found = PrefixSpan(minSupport=least_share, maxPatternLength=longest).findFrequentSequentialPatterns(visits)
    n, length = visits.count(), F.size("sequence")
    return found.filter(length > 1).select(
        F.concat_ws(" > ", F.flatten("sequence")).alias("pages"), length.alias("length"), F.col("freq").alias("sessions"), ratio("freq", F.lit(n)).alias("share")
    )


def crawler_sessions(pageviews: DataFrame, sessions: DataFrame, min_views: int = 500) -> DataFrame:
    """Sessions with at least `min_views` distinct pageview ids.

    -> website_session_id, pageviews, first_seen, last_seen, distinct_urls, in_sessions
    Counted per (session, url) first, so a crawler's views spread over many
    tasks before the per-session totals.
    """
    per_url = pageviews.groupBy(SID, URL).agg(
        F.count_distinct(PVID).alias("n"), F.min("created_at").alias("lo"), F.max("created_at").alias("hi")
    )
    per_session = per_url.groupBy(SID).agg(
        F.sum("n").alias("pageviews"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
        F.count(URL).alias("distinct_urls"),
    )
    heavy = per_session.filter(F.col("pageviews") >= min_views)
    known = sessions.select(SID).withColumn("in_sessions", F.lit(True))
    out = heavy.join(known, SID, "left")
    return out.select(
        SID,
        F.col("pageviews").cast("bigint").alias("pageviews"),
        "first_seen",
        "last_seen",
        "distinct_urls",
        F.coalesce(F.col("in_sessions"), F.lit(False)).alias("in_sessions"),
    )


def page_transitions(pageviews: DataFrame, exclude_sessions: DataFrame | None) -> DataFrame:
    """Every view with the URL of the next view of its session, or '(exit)'.

    -> website_session_id, website_pageview_id, from_page, to_page
    """
    views = pageviews.select(SID, PVID, F.coalesce(F.col(URL), F.lit(NULL_PAGE)).alias("page"))
    if exclude_sessions is not None:
        views = views.join(exclude_sessions.select(SID), SID, "left_anti")
    # One shuffle by (session, id chunk) serves both the removal of copies
    # (copies share their session and chunk) and the chunked windows.
    views = (
        views.withColumn("_c", pageview_chunk())
        .repartition(SID, "_c")
        .groupBy(SID, "_c", PVID)
        .agg(F.min("page").alias("page"))
    )
    linked = next_in_group(views, SID, PVID, F.col("_c"), ["page"]).drop("_c")
    return linked.select(
        SID,
        PVID,
        F.col("page").alias("from_page"),
        F.coalesce(F.col("next_page"), F.lit(EXIT)).alias("to_page"),
    )


def page_transition_matrix(
    pageviews: DataFrame, sessions: DataFrame, exclude_sessions: DataFrame | None = None, min_views: int = 500
) -> DataFrame:
    """Probability of moving from each page to each next page, leaving included.

    -> from_page, to_page, transitions, probability. Sessions of
    `exclude_sessions` (default: `crawler_sessions`) are left out.
    """
    if exclude_sessions is None:
        exclude_sessions = crawler_sessions(pageviews, sessions, min_views)
    counts = page_transitions(pageviews, exclude_sessions).groupBy("from_page", "to_page").agg(
        F.count(PVID).alias("transitions")
    )
    totals = counts.groupBy("from_page").agg(F.sum("transitions").alias("out_total"))
    out = counts.join(totals, "from_page")
    return out.select(
        "from_page",
        "to_page",
        "transitions",
        (F.col("transitions") / F.col("out_total")).alias("probability"),
    )


def page_steady_state(
    pageviews: DataFrame, sessions: DataFrame, exclude_sessions: DataFrame | None = None, min_views: int = 500
) -> DataFrame:
    """Long-run share of views per page under the transition chain -> page, share.

    '(exit)' moves to each landing page with that page's share of landings.
    Every view is entered once (from a view or by a landing) and left once (to a
    view or the exit). In the long run each page therefore holds its views, and
    '(exit)' the sessions, as a share of views and sessions together. One count
    per page gives the result; the chain needs no iteration.
    """
    if exclude_sessions is None:
        exclude_sessions = crawler_sessions(pageviews, sessions, min_views)
    # One row per session holds its views by page, so long sessions fold before they are joined.
    per_session = pageviews.groupBy(SID, F.coalesce(URL, F.lit(NULL_PAGE)).alias("page")).agg(F.count_distinct(PVID).alias("views"))
    kept = per_session.join(exclude_sessions.select(F.col(SID).alias("_crawler")), F.col(SID) == F.col("_crawler"), "left")
    kept = kept.filter("_crawler IS NULL")
    pages = kept.groupBy("page").agg(F.sum("views").alias("n"))
    exits = kept.agg(F.count_distinct(SID).alias("n")).select(F.lit(EXIT).alias("page"), "n")
    states = pages.unionByName(exits)
    return states.filter("n > 0").select("page", (F.col("n") / states.agg(F.sum("n")).scalar()).alias("share"))
