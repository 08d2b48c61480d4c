"""How long sold items stay with the customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def refund_survival(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Share of each product's items not yet refunded, by days since the sale (Kaplan-Meier).

    -> product_id, day, at_risk, refunded, kept_share; a row for each day on which
    items were refunded. An item without a refund is followed until the latest
    time in either table, so recent sales count only for the days they have seen.
    After one aggregation by product and day, only days are left to add up.
    """
    first = refunds.groupBy("order_item_id").agg(F.min("created_at").alias("refunded_at"))
    latest = items.select("created_at").unionByName(refunds.select("created_at")).agg(F.max("created_at")).scalar()
    days = F.timestamp_diff("DAY", F.col("created_at"), F.coalesce("refunded_at", latest))
    exits = (
        items.select("order_item_id", "product_id", "created_at").join(first, "order_item_id", "left")
        .groupBy("product_id", F.greatest(days, F.lit(0)).cast("int").alias("day"))
        .agg(F.count("*").alias("left"), F.count("refunded_at").alias("refunded"))
    )
    from_then_on = Window.partitionBy("product_id").orderBy(F.desc("day"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    return (
        exits.withColumn("at_risk", F.sum("left").over(from_then_on)).filter("refunded > 0")
        .withColumn("kept_share", F.product((F.col("at_risk") - F.col("refunded")) / F.col("at_risk")).over(so_far))
        .select("product_id", "day", "at_risk", "refunded", "kept_share")
    )
