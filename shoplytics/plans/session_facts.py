"""The shared session table: one row per session with channel, landing page,
pageview count, bounce flag, orders and revenue.

Pageviews and orders are each reduced to one row per session first (partial
aggregation folds even a crawler session's views before the shuffle), and
both reductions are joined to the sessions on the session id, so the build
costs one shuffle per input and no join ever multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators.sessions import (
    SEARCH_REFERERS,
    SID,
    channel_group,
    session_orders,
    session_pageview_summary,
)
from shoplytics.plans.storage import job_dir, write_result
from shoplytics.sources.tables import load_tables


def session_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """-> website_session_id, created_at, device_type, utm_source, utm_campaign,
    channel_group, landing_page, pageviews, bounced, orders, revenue_usd
    """
    views = session_pageview_summary(pageviews).select(SID, "landing_page", "pageviews")
    so = session_orders(orders).select(SID, "orders", "revenue_usd")
    s = sessions.select(
        SID,
        "created_at",
        "device_type",
        "utm_source",
        "utm_campaign",
        channel_group(SEARCH_REFERERS).alias("channel_group"),
    )
    joined = s.join(views, SID, "left").join(so, SID, "left")
    n = F.coalesce(F.col("pageviews"), F.lit(0)).cast("bigint")
    return joined.select(
        SID,
        "created_at",
        "device_type",
        "utm_source",
        "utm_campaign",
        "channel_group",
        "landing_page",
        n.alias("pageviews"),
        F.when(n == 0, F.lit(None).cast("boolean")).otherwise(n == 1).alias("bounced"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "revenue_usd",
    )


def session_fact_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the session table; returns the written table."""
    t = load_tables(spark, data_dir)
    path = out_dir or job_dir(spark, "session_facts", source=data_dir)
    write_result(session_facts(t.sessions, t.pageviews, t.orders), path)
    return spark.read.parquet(path)
