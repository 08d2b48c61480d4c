"""The order ledger: what each order earned, and whether its books agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplytics.operators.products import MONEY_SUM
from shoplytics.operators.sessions import distinct_orders
from shoplytics.plans.storage import job_dir, write_result
from shoplytics.sources.tables import load_tables


def order_ledger(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order with its margin after refunds and two checks.

    -> order_id, created_at, price_usd, cogs_usd, refunded_usd, net_margin_usd,
       items_agree, refunds_agree

    `items_agree`: the order's count, price and cost equal those of its items.
    `refunds_agree`: all refunds are for items of the order, and none of these got
    back more than its price. Items and refunds are stacked and summed per item,
    then per order, so neither is joined to the other.
    """
    none = F.lit(None).cast("decimal(12,2)")
    lines = items.select("order_id", "order_item_id", "price_usd", "cogs_usd", none.alias("refund_usd")).unionByName(
        refunds.select("order_id", "order_item_id", none.alias("price_usd"), none.alias("cogs_usd"), F.col("refund_amount_usd").alias("refund_usd"))
    )
    per_item = lines.groupBy("order_id", "order_item_id").agg(
        F.count("price_usd").alias("items"), F.sum("price_usd").alias("price"), F.sum("cogs_usd").alias("cogs"), F.sum("refund_usd").alias("refunded")
    )
    per_order = per_item.groupBy("order_id").agg(
        F.sum("items").alias("items"), F.sum("price").alias("items_price"), F.sum("cogs").alias("items_cogs"), F.sum("refunded").alias("refunded"),
        # An item that the order lacks has no price, so any refund of it is too much.
        F.coalesce(F.bool_or(F.col("refunded").isNotNull() & ((F.col("items") == 0) | (F.col("refunded") > F.col("price")))), F.lit(False)).alias("over"),
    )
    zero = F.lit(0)
    refunded = F.coalesce("refunded", zero).cast(MONEY_SUM)
    return distinct_orders(orders).join(per_order, "order_id", "left").select(
        "order_id", "created_at", "price_usd", "cogs_usd", refunded.alias("refunded_usd"),
        (F.col("price_usd") - F.col("cogs_usd") - refunded).cast(DecimalType(23, 2)).alias("net_margin_usd"),
        ((F.col("items_purchased") == F.coalesce("items", zero)) & (F.col("price_usd") == F.coalesce("items_price", zero))
         & (F.col("cogs_usd") == F.coalesce("items_cogs", zero))).alias("items_agree"),
        (~F.coalesce("over", F.lit(False))).alias("refunds_agree"),
    )


def order_ledger_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger, and the orders whose books disagree as `exceptions`; returns the written ledger."""
    t = load_tables(spark, data_dir)
    root = out_dir or job_dir(spark, "order_ledger", source=data_dir)
    write_result(order_ledger(t.orders, t.items, t.refunds), f"{root}/ledger")
    ledger = spark.read.parquet(f"{root}/ledger")
    write_result(ledger.filter("NOT (items_agree AND refunds_agree)"), f"{root}/exceptions")
    return ledger
