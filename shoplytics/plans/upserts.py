"""Restartable jobs that merge into keyed tables: daily metrics and refund status.

Both use `VersionedTable`: a merge writes a complete new snapshot and then
commits it, so rerunning a day or replaying a refund batch after a failure
gives the same table, and readers never see half a merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.exprs import TimeRange
from shoplytics.operators.products import MONEY_SUM
from shoplytics.operators.sessions import SID, session_orders
from shoplytics.plans.storage import VersionedTable, job_dir
from shoplytics.sources.tables import load_tables

FIRST_DAY = "2012-03-19"
LAST_DAY = "2015-03-19"


def daily_metrics(sessions: DataFrame, orders: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row per day in [first_day, last_day], including days without sessions.

    -> day, sessions, converting_sessions, orders, revenue_usd, cogs_usd.
    Orders are those of the day's sessions, whenever placed. The calendar is
    a generated date sequence; session rows are filtered by the day range in
    the scan.
    """
    end = (dt.date.fromisoformat(last_day) + dt.timedelta(days=1)).isoformat()
    s = sessions.filter(TimeRange.half_open(first_day, end).cond()).select(SID, "created_at")
    per_session = session_orders(orders).select(SID, "orders", "revenue_usd", "cogs_usd")
    zero = F.lit(0).cast(MONEY_SUM)
    per_day = (
        s.join(per_session, SID, "left")
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count(SID).alias("sessions"),
            F.count_if(F.col("orders") > 0).alias("converting_sessions"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("revenue_usd"), zero).cast(MONEY_SUM).alias("revenue_usd"),
            F.coalesce(F.sum("cogs_usd"), zero).cast(MONEY_SUM).alias("cogs_usd"),
        )
    )
    spark = sessions.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day")
    )
    out = calendar.join(per_day, "day", "left")
    return out.select(
        "day",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("converting_sessions", F.lit(0)).cast("bigint").alias("converting_sessions"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue_usd", zero).alias("revenue_usd"),
        F.coalesce("cogs_usd", zero).alias("cogs_usd"),
    )


def refresh_days(
    spark: SparkSession, data_dir: str, days: Iterable[tuple[str, str]], table_dir: str | None = None
) -> DataFrame:
    """Compute and upsert the metrics of each (first_day, last_day) batch of days.

    Each batch replaces the rows of its days in the daily metrics table. Session
    ids rise with time, so the range of a batch's ids tells the scan which parts of
    the orders to skip. Returns the table after the last batch.
    """
    t = load_tables(spark, data_dir)
    table = VersionedTable(spark, table_dir or job_dir(spark, "daily_metrics", source=data_dir))
    for first_day, last_day in days:
        end = (dt.date.fromisoformat(last_day) + dt.timedelta(days=1)).isoformat()
        low, high = t.sessions.filter(TimeRange.half_open(first_day, end).cond()).agg(F.min(SID), F.max(SID)).first()
        orders = t.orders.filter(F.col(SID).between(low, high))
        table.merge(daily_metrics(t.sessions, orders, first_day, last_day), ["day"])
    return table.snapshot()


def month_batches(first_day: str, last_day: str) -> list[tuple[str, str]]:
    """Calendar-month batches covering [first_day, last_day]."""
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    out = []
    cur = start
    while cur <= end:
        nxt = (cur.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        out.append((cur.isoformat(), min(end, nxt - dt.timedelta(days=1)).isoformat()))
        cur = nxt
    return out


def daily_metrics_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Refresh every day of the shop's history -> the metrics table.

    The span is refreshed as one batch of days (one scan and one merge);
    `refresh_days` with `month_batches` or single days gives the same table,
    and rerunning any day replaces only that day's row.
    """
    return refresh_days(spark, data_dir, [(FIRST_DAY, LAST_DAY)], table_dir)


def _refund_changes(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy("order_item_id").agg(
        F.max("order_id").alias("order_id"),
        F.count("order_item_refund_id").alias("refund_count"),
        F.min("created_at").alias("first_refund_at"),
        F.max("created_at").alias("last_refund_at"),
        F.sum("refund_amount_usd").cast(MONEY_SUM).alias("refunded_usd"),
    )


def merge_refunds(
    spark: SparkSession, refunds: DataFrame, items: DataFrame, table_dir: str
) -> DataFrame:
    """Merge a batch of refund rows into the refund status table keyed by order item.

    Refund ids already merged (recorded in the table's ledger) are ignored,
    so replays and any batch order give the same table. New refunds update
    their item's row incrementally: counts and sums add up, first and last
    times widen. Returns the table after the merge.
    """
    table = VersionedTable(spark, table_dir)
    batch = refunds.dropDuplicates(["order_item_refund_id"])
    seen = table.ledger()
    if seen is not None:
        batch = batch.join(seen.select("order_item_refund_id"), "order_item_refund_id", "left_anti")
    batch = batch.checkpoint(eager=True)
    changes = _refund_changes(batch)
    products = items.select("order_item_id", "product_id").dropDuplicates(["order_item_id"])
    changes = changes.join(products, "order_item_id", "left")

    def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
        cols = ["order_item_id", "order_id", "product_id", "refund_count", "first_refund_at", "last_refund_at", "refunded_usd"]
        if old is None:
            return new.select(*cols)
        o, n = old.alias("o"), new.alias("n")
        j = o.join(n, "order_item_id", "full")

        def pick(c: str):
            return F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c)

        return j.select(
            "order_item_id",
            pick("order_id"),
            pick("product_id"),
            (F.coalesce(F.col("o.refund_count"), F.lit(0)) + F.coalesce(F.col("n.refund_count"), F.lit(0)))
            .cast("bigint")
            .alias("refund_count"),
            F.least(F.col("o.first_refund_at"), F.col("n.first_refund_at")).alias("first_refund_at"),
            F.greatest(F.col("o.last_refund_at"), F.col("n.last_refund_at")).alias("last_refund_at"),
            (F.coalesce(F.col("o.refunded_usd"), F.lit(0)) + F.coalesce(F.col("n.refunded_usd"), F.lit(0)))
            .cast(MONEY_SUM)
            .alias("refunded_usd"),
        )

    ledger_rows = batch.select("order_item_refund_id", "order_item_id")
    table.merge(changes, ["order_item_id"], combine=combine, ledger_rows=ledger_rows)
    return table.snapshot()


def refund_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all refunds into the refund status table -> one row per refunded item.

    -> order_item_id, order_id, product_id, refund_count, first_refund_at,
       last_refund_at, refunded_usd
    """
    t = load_tables(spark, data_dir)
    return merge_refunds(spark, t.refunds, t.items, table_dir or job_dir(spark, "refund_status", source=data_dir))

