"""Traffic analyses: where sessions come from, how they convert, weekly volume.

Session counts are row counts over `website_sessions` (one row per id).
Orders are first reduced to one row per session, so joining them never
multiplies sessions, and conversion needs no distinct count after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.exprs import TimeRange, mysql_week, ratio
from shoplytics.operators.sessions import SID, chosen_sessions, sessions_with_orders


def top_traffic_sources(
    sessions: DataFrame, session_range: TimeRange = TimeRange.before("2012-04-12")
) -> DataFrame:
    """Sessions per (utm_source, utm_campaign, http_referer), largest first.

    -> utm_source, utm_campaign, http_referer, number_of_sessions. Null is a
    group of its own and text compares exactly.
    """
    keys = ["utm_source", "utm_campaign", "http_referer"]
    out = (
        sessions.filter(session_range.cond())
        .groupBy(*keys)
        .agg(F.count(SID).alias("number_of_sessions"))
    )
    return out.orderBy(F.desc("number_of_sessions"), *[F.asc_nulls_first(k) for k in keys])


def session_conversion_rate(
    sessions: DataFrame,
    orders: DataFrame,
    session_range: TimeRange = TimeRange.before("2012-04-12"),
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Share of chosen sessions with at least one order (whenever placed); one row.

    -> number_of_sessions, number_of_orders (converting sessions), conversion_rate
    """
    s = chosen_sessions(sessions, session_range, utm_source, utm_campaign).select(SID)
    joined = sessions_with_orders(s, orders)
    out = joined.agg(
        F.count(SID).alias("number_of_sessions"),
        F.count_if(F.col("orders") > 0).alias("number_of_orders"),
    )
    return out.select(
        "number_of_sessions",
        "number_of_orders",
        ratio("number_of_orders", "number_of_sessions").alias("conversion_rate"),
    )


def weekly_sessions(
    sessions: DataFrame,
    session_range: TimeRange = TimeRange.before("2012-05-10"),
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Sessions per year and Sunday-start week -> week_start_date, sessions.

    The label is the earliest session date observed in the week.
    """
    s = chosen_sessions(sessions, session_range, utm_source, utm_campaign)
    out = s.groupBy(F.year("created_at").alias("yr"), mysql_week().alias("wk")).agg(
        F.min(F.to_date("created_at")).alias("week_start_date"),
        F.count(SID).alias("sessions"),
    )
    return out.select("week_start_date", "sessions")


def conversion_by_device(
    sessions: DataFrame,
    orders: DataFrame,
    session_range: TimeRange = TimeRange.before("2012-04-14"),
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Orders per session for each device -> device_type, session, orders, session_to_order_cvr.

    Orders are distinct order ids of the chosen sessions, whenever placed.
    """
    s = chosen_sessions(sessions, session_range, utm_source, utm_campaign).select(SID, "device_type")
    out = sessions_with_orders(s, orders).groupBy("device_type").agg(
        F.count(SID).alias("session"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return out.select(
        "device_type", "session", "orders", ratio("orders", "session").alias("session_to_order_cvr")
    )


def weekly_sessions_by_device(
    sessions: DataFrame,
    session_range: TimeRange = TimeRange.open("2012-04-15", "2012-06-09"),
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Desktop and mobile sessions per year and week -> week_start, dtop_session, mob_session."""
    s = chosen_sessions(sessions, session_range, utm_source, utm_campaign)
    out = s.groupBy(F.year("created_at").alias("yr"), mysql_week().alias("wk")).agg(
        F.min(F.to_date("created_at")).alias("week_start"),
        F.count_if(F.col("device_type") == "desktop").alias("dtop_session"),
        F.count_if(F.col("device_type") == "mobile").alias("mob_session"),
    )
    return out.select("week_start", "dtop_session", "mob_session")
