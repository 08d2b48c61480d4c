"""Product analyses: sales trend, launches, pathing, cross-sell, refunds.

Orders are deduplicated by id, then reduced to one row per session before any
join with sessions or pageviews, so joins never multiply measures (except in
`cross_sell_impact`, which keeps the established cross-sell report's row
weighting on purpose and computes it arithmetically instead of materialising the rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplytics.functions.exprs import TimeRange, money_ratio, ratio
from shoplytics.operators.sessions import (
    PVID,
    SID,
    URL,
    click_through_sessions,
    distinct_orders,
    next_pageview,
    period_label,
    period_pageviews,
    session_orders,
    sessions_with_orders,
)

MONEY_SUM = DecimalType(22, 2)

# Product pages of the shop's catalogue, in product-id order (1 to 4).
PRODUCT_PAGES = ("/the-woolly-walrus", "/the-cuddle-fox", "/the-sleepy-koala", "/the-pocket-hedgehog")


def sales_trend(orders: DataFrame, order_range: TimeRange = TimeRange.before("2013-04-01")) -> DataFrame:
    """Orders, revenue and margin per calendar month of order.

    -> yr, mon, num_of_sales, revenue, total_margin (exact decimal sums)
    """
    o = distinct_orders(orders.filter(order_range.cond()))
    return o.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mon")).agg(
        F.count("order_id").alias("num_of_sales"),
        F.sum("price_usd").alias("revenue"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("total_margin"),
    )


def product_launch_impact(
    sessions: DataFrame,
    orders: DataFrame,
    session_range: TimeRange = TimeRange.open("2012-04-01", "2013-04-01"),
    products: tuple[int, int] = (1, 2),
) -> DataFrame:
    """Monthly sessions, conversion, revenue per session and orders per primary product.

    -> yr, mon, sessions, orders, cnvr_rate, revenue_per_session,
       product_one_order, product_two_order
    """
    p1, p2 = products
    per_session = (
        distinct_orders(orders)
        .groupBy(SID)
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("price_usd").alias("revenue"),
            F.count_if(F.col("primary_product_id") == p1).alias("p1"),
            F.count_if(F.col("primary_product_id") == p2).alias("p2"),
        )
    )
    s = sessions.filter(session_range.cond()).select(SID, "created_at")
    out = s.join(per_session, SID, "left").groupBy(
        F.year("created_at").alias("yr"), F.month("created_at").alias("mon")
    ).agg(
        F.count(SID).alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("p1"), F.lit(0)).cast("bigint").alias("product_one_order"),
        F.coalesce(F.sum("p2"), F.lit(0)).cast("bigint").alias("product_two_order"),
    )
    return out.select(
        "yr",
        "mon",
        "sessions",
        "orders",
        ratio("orders", "sessions").alias("cnvr_rate"),
        money_ratio("revenue", "sessions").alias("revenue_per_session"),
        "product_one_order",
        "product_two_order",
    )


def product_pathing(
    pageviews: DataFrame,
    anchor: str = "/products",
    pageview_range: TimeRange = TimeRange.open("2012-10-06", "2013-04-06"),
    cutover: str = "2013-01-06",
    labels: tuple[str, str] = ("A.Pre_product_2", "B.Post_product_2"),
    targets: tuple[str, str] = PRODUCT_PAGES[:2],
) -> DataFrame:
    """Where sessions go after their first anchor view, before and after a launch.

    -> time_period, sessions, w_next_page, to_product_1, pct_to_product_1,
       to_product_2, pct_to_product_2
    """
    anchors = period_pageviews(pageviews, anchor, pageview_range, cutover, labels)
    nxt = next_pageview(anchors, pageviews)
    url = F.col("next_pageview_url")
    out = nxt.groupBy("time_period").agg(
        F.count(SID).alias("sessions"),
        F.count_if(F.col("min_next_pageview_id").isNotNull() & url.isNotNull()).alias("w_next_page"),
        F.count_if(url == targets[0]).alias("to_product_1"),
        F.count_if(url == targets[1]).alias("to_product_2"),
    )
    return out.select(
        "time_period",
        "sessions",
        "w_next_page",
        "to_product_1",
        ratio("to_product_1", "sessions").alias("pct_to_product_1"),
        "to_product_2",
        ratio("to_product_2", "sessions").alias("pct_to_product_2"),
    )


def cross_sell_impact(
    pageviews: DataFrame,
    orders: DataFrame,
    anchor: str = "/cart",
    pageview_range: TimeRange = TimeRange.closed("2013-08-25", "2013-10-25"),
    cutover: str = "2013-09-25",
    labels: tuple[str, str] = ("A_pre_cross_sell", "B_post_cross_sell"),
) -> DataFrame:
    """Cart click-through, orders, basket size and revenue before and after cross-selling.

    -> time_period, cart_sessions, click_through, cart_ctr, orders_placed,
       product_purchased, prod_per_order, revenue, aov, rev_per_cart_session

    The established cross-sell report joins cart views, later views and
    orders on the session alone, so a session with `a` cart views in all, `n` of them in
    the period, click-throughs in `k` periods and `m` orders stands for
    n * max(k, 1) * max(a * m, 1) joined rows. Those weights are computed per
    session instead of materialising the rows, which keeps the work linear.
    """
    anchors = period_pageviews(pageviews, anchor, pageview_range, cutover, labels)
    per_period = anchors.groupBy("time_period", SID).agg(F.count(PVID).alias("n"))
    clicks = (
        click_through_sessions(next_pageview(anchors, pageviews))
        .groupBy(SID)
        .agg(F.count("time_period").alias("k"))
    )
    totals = per_period.groupBy(SID).agg(F.sum("n").alias("a"))
    so = session_orders(orders).select(
        SID, F.col("orders").alias("m"), F.col("items").alias("i"), F.col("revenue_usd").alias("r")
    )
    rows = (
        per_period.join(totals, SID)
        .join(clicks, SID, "left")
        .join(so, SID, "left")
        .select(
            "time_period",
            SID,
            "n",
            "a",
            F.coalesce("k", F.lit(0)).alias("k"),
            F.coalesce("m", F.lit(0)).alias("m"),
            "i",
            "r",
        )
    )
    base = F.col("n") * F.greatest(F.col("k"), F.lit(1))
    weight = base * F.greatest(F.col("a") * F.col("m"), F.lit(1))
    out = rows.groupBy("time_period").agg(
        F.count(SID).alias("cart_sessions"),
        F.coalesce(F.sum(F.when(F.col("k") > 0, weight)), F.lit(0)).cast("bigint").alias("click_through"),
        F.sum(base * F.col("a") * F.col("m")).cast("bigint").alias("orders_placed"),
        F.coalesce(F.sum(base * F.col("a") * F.col("i")), F.lit(0)).cast("bigint").alias("product_purchased"),
        F.sum(F.col("r") * base * F.col("a")).cast(MONEY_SUM).alias("revenue"),
    )
    return out.select(
        "time_period",
        "cart_sessions",
        "click_through",
        ratio("click_through", "cart_sessions").alias("cart_ctr"),
        "orders_placed",
        "product_purchased",
        ratio("product_purchased", "orders_placed").alias("prod_per_order"),
        "revenue",
        money_ratio("revenue", "orders_placed").alias("aov"),
        money_ratio("revenue", "cart_sessions").alias("rev_per_cart_session"),
    )


def portfolio_expansion(
    sessions: DataFrame,
    orders: DataFrame,
    session_range: TimeRange = TimeRange.closed("2013-11-12", "2014-01-12"),
    cutover: str = "2013-12-12",
    labels: tuple[str, str] = ("A_pre_bear", "B_post_bear"),
) -> DataFrame:
    """Conversion, order value, basket size and revenue per session around a launch.

    -> time_period, sessions, orders, conv_rate, total_revenue, total_prod_sold,
       av_order_value, prod_per_order, revenue_per_session
    """
    s = sessions.filter(session_range.cond()).select(SID, "created_at")
    out = sessions_with_orders(s, orders).groupBy(period_label(cutover, labels).alias("time_period")).agg(
        F.count(SID).alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_usd").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("items").cast("bigint").alias("total_prod_sold"),
    )
    return out.select(
        "time_period",
        "sessions",
        "orders",
        ratio("orders", "sessions").alias("conv_rate"),
        "total_revenue",
        "total_prod_sold",
        money_ratio("total_revenue", "orders").alias("av_order_value"),
        ratio("total_prod_sold", "orders").alias("prod_per_order"),
        money_ratio("total_revenue", "sessions").alias("revenue_per_session"),
    )


def refunded_items(refunds: DataFrame) -> DataFrame:
    """Refund totals per refunded item -> order_item_id, refund_count, refunded_usd."""
    return refunds.groupBy("order_item_id").agg(
        F.count_distinct("order_item_refund_id").alias("refund_count"),
        F.sum("refund_amount_usd").alias("refunded_usd"),
    )


def product_refund_rates(
    items: DataFrame,
    refunds: DataFrame,
    item_range: TimeRange = TimeRange.before("2014-10-15"),
    products: tuple[int, int] = (1, 2),
) -> DataFrame:
    """Items sold and the share refunded for two products, per month of sale.

    -> yr, mo, p1_orders, p1_refund_rate, p2_orders, p2_refund_rate. An item
    refunded twice counts once; refunds belong to the month of sale.
    """
    p1, p2 = products
    refunded = refunds.select("order_item_id").distinct().withColumn("refunded", F.lit(True))
    it = items.filter(item_range.cond()).select("order_item_id", "created_at", "product_id")
    joined = it.join(refunded, "order_item_id", "left")
    prod, ref = F.col("product_id"), F.col("refunded").isNotNull()
    out = joined.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("mo")).agg(
        F.count_if(prod == p1).alias("p1_orders"),
        F.count_if((prod == p1) & ref).alias("p1_refunds"),
        F.count_if(prod == p2).alias("p2_orders"),
        F.count_if((prod == p2) & ref).alias("p2_refunds"),
    )
    return out.select(
        "yr",
        "mo",
        "p1_orders",
        ratio("p1_refunds", "p1_orders").alias("p1_refund_rate"),
        "p2_orders",
        ratio("p2_refunds", "p2_orders").alias("p2_refund_rate"),
    )


def product_pair_counts(
    items: DataFrame,
    item_range: TimeRange = TimeRange.since("2014-12-05"),
    products: Sequence[int] = (1, 2, 3, 4),
) -> DataFrame:
    """Orders per primary product and each cross-sold product.

    -> primary_product_id, orders, x<product> for each product: distinct
    orders that also hold a non-primary item of that product.
    """
    it = items.filter(item_range.cond())
    primary = F.col("is_primary_item") == 1
    per_order = it.groupBy("order_id").agg(
        F.max(F.when(primary, F.col("product_id"))).alias("primary_product_id"),
        *[
            F.max(F.when(~primary & (F.col("product_id") == p), F.lit(1))).alias(f"x{p}")
            for p in products
        ],
    )
    out = per_order.filter(F.col("primary_product_id").isNotNull()).groupBy("primary_product_id").agg(
        F.count("order_id").alias("orders"),
        *[F.count_if(F.col(f"x{p}") == 1).alias(f"x{p}") for p in products],
    )
    return out


def product_sales_summary(items: DataFrame, refunds: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold, revenue, margin and refunds per product and month of sale.

    -> product_id, product_name, yr, mo, items_sold, revenue_usd, margin_usd,
       refunded_items, refunded_usd
    """
    per_item = refunded_items(refunds)
    joined = items.select("order_item_id", "created_at", "product_id", "price_usd", "cogs_usd").join(
        per_item, "order_item_id", "left"
    )
    out = joined.groupBy(
        "product_id", F.year("created_at").alias("yr"), F.month("created_at").alias("mo")
    ).agg(
        F.count_distinct("order_item_id").alias("items_sold"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
        F.count_if(F.col("refund_count") > 0).alias("refunded_items"),
        F.sum("refunded_usd").cast(MONEY_SUM).alias("refunded_usd"),
    )
    # The summary has one row per product and month, so this join is small.
    names = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    out = out.join(names, "product_id", "left")
    return out.select(
        "product_id",
        "product_name",
        "yr",
        "mo",
        "items_sold",
        "revenue_usd",
        "margin_usd",
        "refunded_items",
        F.coalesce("refunded_usd", F.lit(0).cast(MONEY_SUM)).alias("refunded_usd"),
    )


def net_revenue_monthly(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Monthly gross revenue, refunds dated by refund time, and net revenue.

    -> yr, mon, orders, gross_usd, refunds, refunds_usd, net_usd
    """
    month_keys = [F.year("created_at").alias("yr"), F.month("created_at").alias("mon")]
    gross = distinct_orders(orders).groupBy(*month_keys).agg(
        F.count("order_id").alias("orders"), F.sum("price_usd").alias("gross_usd")
    )
    refund = refunds.dropDuplicates(["order_item_refund_id"]).groupBy(*month_keys).agg(
        F.count("order_item_refund_id").alias("refunds"), F.sum("refund_amount_usd").alias("refunds_usd")
    )
    zero = F.lit(0).cast(MONEY_SUM)
    out = gross.join(refund, ["yr", "mon"], "full")
    g = F.coalesce("gross_usd", zero).cast(MONEY_SUM)
    r = F.coalesce("refunds_usd", zero).cast(MONEY_SUM)
    return out.select(
        "yr",
        "mon",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        g.alias("gross_usd"),
        F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        r.alias("refunds_usd"),
        (g - r).alias("net_usd"),
    )
