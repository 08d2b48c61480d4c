"""Visitors over time, what they buy, and the phrases and ads that brought them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplytics.functions.exprs import money_ratio, ratio
from shoplytics.operators.products import MONEY_SUM
from shoplytics.operators.sessions import SID, channel_group, distinct_orders, session_orders, sessions_with_orders

NET_SUM = DecimalType(23, 2)


def normalised_phrase(phrase: Column) -> Column:
    """A search phrase in lower case with single spaces; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(phrase), r"\s+", " ")), F.lit(""))


def search_phrase_performance(sessions: DataFrame, arrivals: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, conversion and revenue per channel group and search phrase.

    -> channel_group, search_phrase, sessions, orders, revenue_usd,
       conversion_rate, revenue_per_session

    Sessions without a channel, and those without a known phrase, are groups of
    their own (null), so the sessions of all rows add up to the session table.
    """
    phrases = arrivals.select(SID, normalised_phrase(F.col("search_phrase")).alias("search_phrase"))
    return (
        sessions_with_orders(sessions.select(SID, channel_group().alias("channel_group")), orders)
        .join(phrases, SID, "left")
        .groupBy("channel_group", "search_phrase")
        .agg(
            F.count(SID).alias("sessions"),
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"),
        )
        .withColumns({
            "conversion_rate": ratio("orders", "sessions"),
            "revenue_per_session": money_ratio("revenue_usd", "sessions"),
        })
    )


def visitor_cohort_value(sessions: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return visits, orders and net revenue of visitors, by month since their first visit.

    -> cohort_month, channel_group, months_since, visitors, active_visitors,
       sessions, orders, net_revenue_usd, value_per_visitor

    A cohort is all visitors (user ids) whose first session fell in one month and
    came through one channel group. Every cohort has a row for each month up to
    that of the latest session. Revenue is net of refunds and belongs to the
    month of the session that ordered; `value_per_visitor` adds it up so far.

    Sessions are folded to one row per visitor and month before visitors are
    looked at as a whole, so no task holds more than a visitor's months.
    """
    refunded = refunds.groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refunded"))
    net = (
        distinct_orders(orders.select("order_id", SID, "price_usd"))
        .join(refunded, "order_id", "left")
        .groupBy(SID)
        .agg(F.count("order_id").alias("orders"), F.sum(F.col("price_usd") - F.coalesce("refunded", F.lit(0))).alias("net"))
    )
    first = F.struct("created_at", SID, channel_group().alias("channel_group"))
    months = (
        sessions.select("user_id", SID, F.trunc("created_at", "month").alias("month"), first.alias("first"))
        .join(net, SID, "left")
        .groupBy("user_id", "month")
        .agg(F.min("first").alias("first"), F.count(SID).alias("sessions"), F.sum("orders").alias("orders"), F.sum("net").alias("net"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
    )
    cohort_month = F.trunc("first.created_at", "month")
    since = F.months_between("month", cohort_month).cast("int")
    found = months.groupBy(cohort_month.alias("cohort_month"), "first.channel_group", since.alias("months_since")).agg(
        F.count("*").alias("active_visitors"),
        F.sum("sessions").alias("sessions"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(NET_SUM).alias("net_revenue_usd"),
    )
    # From here on there are only cohorts and months: fill the months in which nobody came.
    measures = ("active_visitors", "sessions", "orders", "net_revenue_usd")
    last_month = sessions.agg(F.trunc(F.max("created_at"), "month")).scalar()
    by_month = F.map_from_entries(F.collect_list(F.struct("months_since", F.struct(*measures))))
    filled = (
        found.groupBy("cohort_month", "channel_group")
        .agg(by_month.alias("by_month"))
        .select(
            "cohort_month", "channel_group", "by_month",
            F.explode(F.sequence(F.lit(0), F.months_between(last_month, "cohort_month").cast("int"))).alias("months_since"),
        )
        .withColumn("found", F.try_element_at("by_month", "months_since"))
        .select("cohort_month", "channel_group", "months_since", F.try_element_at("by_month", F.lit(0))["active_visitors"].alias("visitors"),
                *[F.coalesce(F.col("found")[m], F.lit(0).cast(found.schema[m].dataType)).alias(m) for m in measures])
    )
    so_far = Window.partitionBy("cohort_month", "channel_group").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    value = F.sum("net_revenue_usd").over(so_far).cast(NET_SUM)
    return filled.withColumn("value_per_visitor", money_ratio(value, "visitors"))


def visitor_profiles(sessions: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per visitor seen in sessions or orders.

    -> user_id, first_seen_at, last_seen_at, first_channel_group, sessions, orders,
       last_order_at, revenue_usd, refunded_usd, product_ids

    Sessions and orders are each folded to one row per visitor before they meet.
    """
    first = F.struct("created_at", SID, channel_group().alias("channel_group"))
    visits = sessions.groupBy("user_id").agg(
        F.min(first).alias("first"), F.max("created_at").alias("last_visit_at"), F.count(SID).alias("sessions")
    )
    refunded = refunds.groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refunded"))
    products = items.groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    bought = (
        distinct_orders(orders.select("order_id", "user_id", "created_at", "price_usd"))
        .join(refunded, "order_id", "left").join(products, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("order_id").alias("orders"), F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
            F.sum("price_usd").alias("revenue"), F.sum("refunded").alias("refunded"), F.flatten(F.collect_set("products")).alias("products"),
        )
    )
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM)
    return visits.join(bought, "user_id", "full").select(
        "user_id",
        F.least("first.created_at", "first_order_at").alias("first_seen_at"),
        F.greatest("last_visit_at", "last_order_at").alias("last_seen_at"),
        F.col("first.channel_group").alias("first_channel_group"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "last_order_at",
        money("revenue").alias("revenue_usd"),
        money("refunded").alias("refunded_usd"),
        F.sort_array(F.array_distinct(F.coalesce("products", F.array().cast("array<bigint>")))).alias("product_ids"),
    )


def paid_traffic_halo(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Direct sessions per month, and those of visitors whom a paid ad had brought before.

    -> yr, mon, direct_sessions, after_paid_sessions, after_paid_share,
       direct_revenue_usd, after_paid_revenue_usd

    Only each visitor's first paid session matters, so sessions are never compared
    with each other.
    """
    when = F.struct("created_at", SID)
    paid = sessions.filter("utm_source IS NOT NULL").groupBy("user_id").agg(F.min(when).alias("first_paid"))
    direct = sessions.filter(channel_group() == "direct_type_in").select(SID, "user_id", "created_at")
    revenue = session_orders(orders).select(SID, "revenue_usd")
    after_paid = F.coalesce(F.col("first_paid") < when, F.lit(False))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    out = direct.join(paid, "user_id", "left").withColumn("after_paid", after_paid).join(revenue, SID, "left").groupBy(
        F.year("created_at").alias("yr"), F.month("created_at").alias("mon")
    ).agg(
        F.count(SID).alias("direct_sessions"),
        F.count_if("after_paid").alias("after_paid_sessions"),
        money("revenue_usd").alias("direct_revenue_usd"),
        money(F.when(F.col("after_paid"), F.col("revenue_usd"))).alias("after_paid_revenue_usd"),
    )
    share = ratio("after_paid_sessions", "direct_sessions").alias("after_paid_share")
    return out.select("yr", "mon", "direct_sessions", "after_paid_sessions", share, "direct_revenue_usd", "after_paid_revenue_usd")
