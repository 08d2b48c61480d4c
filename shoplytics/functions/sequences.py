"""Ordered-sequence helpers that stay balanced when one group is huge.

A window partitioned by session (or visitor) sends the whole group to one
task, so a crawler session holding a large share of all pageviews would
stall the stage. These helpers split every group into chunks of its
ordering key (`chunk` must rise with the ordering key, for example the key
divided by a fixed width), compute within (group, chunk) windows, and then
stitch the chunk borders together through a table with one row per
(group, chunk). Results are exact for any chunk width; the width only sets
the balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_in_group(
    df: DataFrame,
    group: str,
    order: str,
    chunk: Column,
    payload: list[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add the next row's `order` and `payload` columns within each group.

    `order` must be unique within a group. Adds `<prefix><order>` and
    `<prefix><col>` for each payload column; null for a group's last row.
    """
    rows = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(group, "_chunk").orderBy(order)
    nxt_cols = [order, *payload]
    for c in nxt_cols:
        rows = rows.withColumn(f"{prefix}{c}", F.lead(c).over(in_chunk))

    # One row per (group, chunk): its first row, then the next chunk's first row.
    heads = rows.groupBy(group, "_chunk").agg(
        F.min(order).alias("_head_order"),
        *[F.min_by(c, order).alias(f"_head_{c}") for c in payload],
    )
    across = Window.partitionBy(group).orderBy("_chunk")
    borders = heads.select(
        group,
        "_chunk",
        F.lead("_head_order").over(across).alias("_border_order"),
        *[F.lead(f"_head_{c}").over(across).alias(f"_border_{c}") for c in payload],
    )
    out = rows.join(borders, [group, "_chunk"], "left").withColumn(
        "_last_in_chunk", F.col(f"{prefix}{order}").isNull()
    )
    is_last_in_chunk = F.col("_last_in_chunk")
    for c in nxt_cols:
        border = "_border_order" if c == order else f"_border_{c}"
        out = out.withColumn(
            f"{prefix}{c}", F.when(is_last_in_chunk, F.col(border)).otherwise(F.col(f"{prefix}{c}"))
        )
    return out.drop("_chunk", "_last_in_chunk", "_border_order", *[f"_border_{c}" for c in payload])


def later_minimum(df: DataFrame, group: str, order: str, chunk: Column, value: str, out: str) -> DataFrame:
    """Add `out`: the minimum of `value` over the group's rows with a higher `order`.

    Null when no later row exists. Computed per (group, chunk) and then
    across chunks, like `next_in_group`.
    """
    rows = df.withColumn("_chunk", chunk)
    after_in_chunk = (
        Window.partitionBy(group, "_chunk").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_local_min", F.min(value).over(after_in_chunk))
    chunk_min = rows.groupBy(group, "_chunk").agg(F.min(value).alias("_chunk_min"))
    later_chunks = Window.partitionBy(group).orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_min = chunk_min.select(group, "_chunk", F.min("_chunk_min").over(later_chunks).alias("_later_min"))
    res = rows.join(chunk_min, [group, "_chunk"], "left")
    res = res.withColumn(
        out,
        F.when(F.col("_local_min").isNull(), F.col("_later_min"))
        .when(F.col("_later_min").isNull(), F.col("_local_min"))
        .otherwise(F.least("_local_min", "_later_min")),
    )
    return res.drop("_chunk", "_local_min", "_later_min")
