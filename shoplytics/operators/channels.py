"""Channel mix and seasonality: search engines, devices, free traffic, calendar.

Every result is a single grouped aggregate over `website_sessions` (one row
per id), so each count is a conditional row count (`count_if`), not a
distinct count; Spark plans those as one partial plus one final aggregate,
without the row copies that several distinct counts would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplytics.functions.exprs import TimeRange, money_ratio, mysql_week, pct, ratio
from shoplytics.operators.sessions import (
    SEARCH_REFERERS,
    SID,
    channel_group,
    chosen_sessions,
    hourly_session_counts,
    sessions_with_orders,
)

SEARCH_SOURCES = ("gsearch", "bsearch")
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def weekly_channel_sessions(
    sessions: DataFrame,
    session_range: TimeRange = TimeRange.closed("2012-08-22", "2012-11-29"),
    sources: Sequence[str] = SEARCH_SOURCES,
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Weekly sessions in total and per source (two sources).

    -> week_start_date, total_session, <source>_session for each source.
    Weeks are Sunday-start week numbers without the year.
    """
    s = chosen_sessions(sessions, session_range, list(sources), utm_campaign)
    per_source = [F.count_if(F.col("utm_source") == src).alias(f"{src}_session") for src in sources]
    out = s.groupBy(mysql_week().alias("wk")).agg(
        F.min(F.to_date("created_at")).alias("week_start_date"),
        F.count(SID).alias("total_session"),
        *per_source,
    )
    return out.drop("wk")


def channel_mobile_share(
    sessions: DataFrame,
    session_range: TimeRange = TimeRange.closed("2012-08-22", "2012-11-30"),
    sources: Sequence[str] = SEARCH_SOURCES,
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Mobile share per source -> utm_source, total_session, mobile_session, percentage_mobile_session."""
    s = chosen_sessions(sessions, session_range, list(sources), utm_campaign)
    out = s.groupBy("utm_source").agg(
        F.count(SID).alias("total_session"),
        F.count_if(F.col("device_type") == "mobile").alias("mobile_session"),
    )
    return out.select(
        "utm_source",
        "total_session",
        "mobile_session",
        pct("mobile_session", "total_session").alias("percentage_mobile_session"),
    )


def channel_device_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    session_range: TimeRange = TimeRange.closed("2012-08-22", "2012-09-18"),
    sources: Sequence[str] = SEARCH_SOURCES,
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Conversion per device and source -> device_type, utm_source, total_session, total_order, percentage_cvr."""
    s = chosen_sessions(sessions, session_range, list(sources), utm_campaign).select(
        SID, "device_type", "utm_source"
    )
    out = sessions_with_orders(s, orders).groupBy("device_type", "utm_source").agg(
        F.count(SID).alias("total_session"),
        F.sum("orders").cast("bigint").alias("total_order"),
    )
    return out.select(
        "device_type",
        "utm_source",
        "total_session",
        "total_order",
        pct("total_order", "total_session").alias("percentage_cvr"),
    )


def channel_portfolio_trend(
    sessions: DataFrame,
    session_range: TimeRange = TimeRange.closed("2012-11-04", "2012-12-22"),
    sources: tuple[str, str] = SEARCH_SOURCES,
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Weekly sessions of two sources by device, the second as a percentage of the first.

    -> week_start_date, total_session, gd_session, bd_session, percentage_gd_bd,
       gm_session, bm_session, percentage_gm_bm
    """
    first, second = sources
    s = chosen_sessions(sessions, session_range, list(sources), utm_campaign)
    src, dev = F.col("utm_source"), F.col("device_type")
    out = s.groupBy(mysql_week().alias("wk")).agg(
        F.min(F.to_date("created_at")).alias("week_start_date"),
        F.count(SID).alias("total_session"),
        F.count_if((src == first) & (dev == "desktop")).alias("gd_session"),
        F.count_if((src == second) & (dev == "desktop")).alias("bd_session"),
        F.count_if((src == first) & (dev == "mobile")).alias("gm_session"),
        F.count_if((src == second) & (dev == "mobile")).alias("bm_session"),
    )
    return out.select(
        "week_start_date",
        "total_session",
        "gd_session",
        "bd_session",
        pct("bd_session", "gd_session").alias("percentage_gd_bd"),
        "gm_session",
        "bm_session",
        pct("bm_session", "gm_session").alias("percentage_gm_bm"),
    )


def free_channel_mix(
    sessions: DataFrame,
    session_range: TimeRange = TimeRange.before("2012-12-23"),
    search_referers: Sequence[str] = SEARCH_REFERERS,
) -> DataFrame:
    """Monthly brand, organic and direct sessions as percentages of paid nonbrand.

    -> months, paid_brand, paid_nonbrand, percent_ratio_brand_nonbrand,
       organic_search, percent_ratio_organic_nonbrand, direct, percent_ratio_direct_nonbrand
    Months without year; sessions of no channel still give their month a row.
    """
    s = sessions.filter(session_range.cond()).select(
        "created_at", channel_group(search_referers).alias("channel_group")
    )
    ch = F.col("channel_group")
    out = s.groupBy(F.month("created_at").alias("months")).agg(
        F.count_if(ch == "paid_brand").alias("paid_brand"),
        F.count_if(ch == "paid_nonbrand").alias("paid_nonbrand"),
        F.count_if(ch == "organic_search").alias("organic_search"),
        F.count_if(ch == "direct_type_in").alias("direct"),
    )
    return out.select(
        "months",
        "paid_brand",
        "paid_nonbrand",
        pct("paid_brand", "paid_nonbrand").alias("percent_ratio_brand_nonbrand"),
        "organic_search",
        pct("organic_search", "paid_nonbrand").alias("percent_ratio_organic_nonbrand"),
        "direct",
        pct("direct", "paid_nonbrand").alias("percent_ratio_direct_nonbrand"),
    )


def _seasonality(sessions: DataFrame, orders: DataFrame, session_range: TimeRange, key: Column) -> DataFrame:
    s = sessions.filter(session_range.cond()).select(SID, "created_at")
    return sessions_with_orders(s, orders).groupBy(key).agg(
        F.min(F.to_date("created_at")).alias("week_start_date"),
        F.count(SID).alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def monthly_seasonality(
    sessions: DataFrame, orders: DataFrame, session_range: TimeRange = TimeRange.before("2013-01-01")
) -> DataFrame:
    """Sessions, orders and conversion percentage per month (no year) -> months, sessions, orders, cvr."""
    out = _seasonality(sessions, orders, session_range, F.month("created_at").alias("months"))
    return out.select("months", "sessions", "orders", pct("orders", "sessions").alias("cvr"))


def weekly_seasonality(
    sessions: DataFrame, orders: DataFrame, session_range: TimeRange = TimeRange.before("2013-01-01")
) -> DataFrame:
    """The same per Sunday-start week (no year) -> week_start_date, sessions, orders, cvr."""
    out = _seasonality(sessions, orders, session_range, mysql_week().alias("wk"))
    return out.select("week_start_date", "sessions", "orders", pct("orders", "sessions").alias("cvr"))


def _half_up_mean(total: Column, n: Column) -> Column:
    # round(total / n) half away from zero, exactly, for non-negative totals:
    # floor((2 * total + n) / (2 * n)).
    dec = DecimalType(38, 0)
    q = F.try_divide((total * 2 + n).cast(dec), (n * 2).cast(dec))
    return F.floor(q).cast("bigint")


def hour_weekday_pattern(
    sessions: DataFrame,
    session_range: TimeRange = TimeRange.closed("2012-09-15", "2012-11-15"),
) -> DataFrame:
    """Mean sessions per hour for each weekday, over hours that had sessions.

    -> hr, monday .. sunday; null where no date of that weekday had sessions
    in that hour. Sorted by hour.
    """
    hourly = hourly_session_counts(sessions, session_range)
    cells = []
    for day_no, name in enumerate(WEEKDAYS):
        on_day = F.col("wk") == day_no
        total = F.sum(F.when(on_day, F.col("sessions")))
        n = F.count(F.when(on_day, F.lit(1)))
        cells.append(_half_up_mean(total, n).alias(name))
    return hourly.groupBy("hr").agg(*cells).orderBy("hr")


def revenue_by_channel(
    sessions: DataFrame,
    orders: DataFrame,
    search_referers: Sequence[str] = SEARCH_REFERERS,
) -> DataFrame:
    """Sessions, conversion and revenue per channel group and month.

    -> channel_group, yr, mon, sessions, orders, revenue_usd, conversion_rate, revenue_per_session
    """
    s = sessions.select(SID, "created_at", channel_group(search_referers).alias("channel_group"))
    out = sessions_with_orders(s, orders).groupBy(
        "channel_group", F.year("created_at").alias("yr"), F.month("created_at").alias("mon")
    ).agg(
        F.count(SID).alias("sessions"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    revenue = F.coalesce(F.col("revenue_usd"), F.lit(0)).cast(DecimalType(22, 2))
    return out.select(
        "channel_group",
        "yr",
        "mon",
        "sessions",
        "orders",
        revenue.alias("revenue_usd"),
        ratio("orders", "sessions").alias("conversion_rate"),
        money_ratio(revenue, "sessions").alias("revenue_per_session"),
    )
