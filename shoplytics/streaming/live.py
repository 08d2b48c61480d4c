"""Structured Streaming jobs: clean ingestion and live aggregates of the shop's tables.

Every job reads a table as a stream of Parquet files, keeps its progress in
a checkpoint under the shared work folder, and runs until the available
input is consumed (`availableNow`). Restarting with the same checkpoint
resumes where the last run stopped, and each job returns its final table.

Ingestion drops repeated ids with the stream's own deduplication state and
appends to a file sink, which commits each micro-batch exactly once. Live
aggregates that must count distinct ids or accept arbitrarily late rows
keep one row per id (or per session) in streaming state and roll that up to
the reported grain inside `foreachBatch`, overwriting the result each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shoplytics.functions.exprs import ratio, week_start_monday
from shoplytics.operators.sessions import PVID, SID, URL
from shoplytics.plans.storage import job_dir
from shoplytics.sources.tables import TABLES, read_table

MONEY_SUM = DecimalType(22, 2)
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Session setting: how many files a micro-batch reads at most, so that a backlog is worked off in steps.
FILES_PER_TRIGGER = "shoplytics.stream.filesPerTrigger"


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as a stream; `<name>.parquet` under `data_dir` may be a file or a folder of files."""
    schema, _ = TABLES[name]
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", spark.conf.get(FILES_PER_TRIGGER, "1000"))
    # A stream takes a single file only from a pattern.
    return reader.parquet(f"{data_dir}/{name}.parque[t]")


def _use_rocksdb(spark: SparkSession) -> None:
    # Deduplication state grows with the number of ids; RocksDB keeps it on
    # local disk of each executor instead of the JVM heap.
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(query_builder) -> None:
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()


def _dirs(spark: SparkSession, name: str, out_dir: str | None, data_dir: str) -> tuple[str, str]:
    root = out_dir or job_dir(spark, "streams", name, source=data_dir)
    return root, f"{root}/_checkpoints"


def pageview_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest pageviews into a clean table, one row per pageview id.

    -> website_pageview_id, created_at, website_session_id, pageview_url
    Copies are dropped across batches and restarts; late rows are kept.
    """
    _use_rocksdb(spark)
    root, ck = _dirs(spark, "pageview_ingest", out_dir, data_dir)
    pv = read_stream(spark, data_dir, "website_pageviews").dropDuplicates([PVID])
    _run(pv.writeStream.format("parquet").option("checkpointLocation", f"{ck}/pageviews").option(
        "path", f"{root}/pageviews"
    ))
    return spark.read.schema(TABLES["website_pageviews"][0]).parquet(f"{root}/pageviews")


def order_is_valid():
    cols = [F.col(c).isNotNull() for c in TABLES["shop_orders"][0].fieldNames()]
    ok = (F.col("items_purchased") >= 1) & (F.col("price_usd") >= 0) & (F.col("cogs_usd") >= 0)
    for c in cols:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def order_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest orders into a clean table, one row per order id; invalid orders go to rejects.

    -> the eight order columns. An order is invalid if items_purchased < 1,
    a price or cost is negative, or any column is null.
    """
    _use_rocksdb(spark)
    root, ck = _dirs(spark, "order_ingest", out_dir, data_dir)
    orders = read_stream(spark, data_dir, "shop_orders")
    valid = orders.filter(order_is_valid()).dropDuplicates(["order_id"])
    rejects = orders.filter(~order_is_valid())
    _run(valid.writeStream.format("parquet").option("checkpointLocation", f"{ck}/orders").option(
        "path", f"{root}/orders"
    ))
    _run(rejects.writeStream.format("parquet").option("checkpointLocation", f"{ck}/rejects").option(
        "path", f"{root}/rejects"
    ))
    return spark.read.schema(TABLES["shop_orders"][0]).parquet(f"{root}/orders")


def _overwrite_each_batch(path: str, rollup: Callable[[DataFrame], DataFrame]):
    """Write each batch's result beside the last one, so readers never find a half-written table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rollup(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The result of the last finished batch."""
    results = spark.read.parquet(path)
    return results.filter(F.col("batch") == results.agg(F.max("batch")).scalar()).drop("batch")


def stream_hourly_sessions_by_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live sessions per hour and source -> window_start, utm_source, sessions.

    Tumbling one-hour windows with no watermark, so sessions arriving late
    in any order still count in their own hour. Session ids are unique in
    the session table, so the count needs no deduplication state.
    """
    root, ck = _dirs(spark, "hourly_sessions_by_source", out_dir, data_dir)
    s = read_stream(spark, data_dir, "website_sessions")
    agg = s.groupBy(F.window("created_at", "1 hour").alias("w"), "utm_source").agg(F.count(SID).alias("sessions"))

    def rollup(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"), "utm_source", "sessions"
        )

    _run(agg.writeStream.outputMode("complete").option("checkpointLocation", ck).foreachBatch(
        _overwrite_each_batch(f"{root}/result", rollup)
    ))
    return _latest(spark, f"{root}/result")


def stream_hourly_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live hourly orders, items, revenue and margin -> window_start, orders, items, revenue_usd, margin_usd.

    Orders delivered again (in a later batch or after a restart) are dropped
    by the stream's deduplication state before they reach the window counts.
    """
    _use_rocksdb(spark)
    root, ck = _dirs(spark, "hourly_revenue", out_dir, data_dir)
    o = read_stream(spark, data_dir, "shop_orders").dropDuplicates(["order_id"])
    agg = o.groupBy(F.window("created_at", "1 hour").alias("w")).agg(
        F.count("order_id").alias("orders"),
        F.sum("items_purchased").cast("bigint").alias("items"),
        F.sum("price_usd").alias("revenue_usd"),
        F.sum(F.col("price_usd") - F.col("cogs_usd")).alias("margin_usd"),
    )

    def rollup(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            "orders",
            "items",
            F.col("revenue_usd").cast(MONEY_SUM).alias("revenue_usd"),
            F.col("margin_usd").cast(DecimalType(23, 2)).alias("margin_usd"),
        )

    _run(agg.writeStream.outputMode("complete").option("checkpointLocation", ck).foreachBatch(
        _overwrite_each_batch(f"{root}/result", rollup)
    ))
    return _latest(spark, f"{root}/result")


def stream_landing_bounce(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live daily bounce rate per landing page -> day, landing_page, sessions, bounced, bounce_rate.

    The stream keeps one row per session (lowest id, its URL and date, and the
    number of distinct views) after dropping repeated view ids; each batch
    rolls that table up to (day, landing page). Late views are applied
    whenever they arrive.
    """
    _use_rocksdb(spark)
    root, ck = _dirs(spark, "landing_bounce", out_dir, data_dir)
    pv = read_stream(spark, data_dir, "website_pageviews").dropDuplicates([PVID])
    per_session = pv.groupBy(SID).agg(
        F.min_by(URL, PVID).alias("landing_page"),
        F.min_by("created_at", PVID).alias("first_view_at"),
        F.count(PVID).alias("views"),
    )

    def rollup(batch: DataFrame) -> DataFrame:
        out = batch.groupBy(F.to_date("first_view_at").alias("day"), "landing_page").agg(
            F.count(SID).alias("sessions"), F.count_if(F.col("views") == 1).alias("bounced")
        )
        return out.select("day", "landing_page", "sessions", "bounced", ratio("bounced", "sessions").alias("bounce_rate"))

    _run(per_session.writeStream.outputMode("complete").option("checkpointLocation", ck).foreachBatch(
        _overwrite_each_batch(f"{root}/result", rollup)
    ))
    return _latest(spark, f"{root}/result")


def stream_daily_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live daily sessions, orders and revenue -> day, sessions, orders, revenue_usd.

    Session and order streams are mapped to one shape and unioned, repeated
    deliveries are dropped by id, and the stream keeps one row per session
    (its day once the session has arrived, its order count and revenue).
    Orders may arrive before or after their session; orders whose session
    never arrives have no day and are left out of the roll-up.
    """
    _use_rocksdb(spark)
    root, ck = _dirs(spark, "daily_conversion", out_dir, data_dir)
    s = read_stream(spark, data_dir, "website_sessions").select(
        F.lit("s").alias("kind"),
        F.col(SID).alias("id"),
        SID,
        F.to_date("created_at").alias("day"),
        F.lit(None).cast("decimal(12,2)").alias("price_usd"),
    )
    o = read_stream(spark, data_dir, "shop_orders").select(
        F.lit("o").alias("kind"),
        F.col("order_id").alias("id"),
        SID,
        F.lit(None).cast("date").alias("day"),
        "price_usd",
    )
    events = s.unionByName(o).dropDuplicates(["kind", "id"])
    per_session = events.groupBy(SID).agg(
        F.max("day").alias("day"),
        F.count_if(F.col("kind") == "o").alias("orders"),
        F.sum("price_usd").alias("revenue_usd"),
    )

    def rollup(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("day").isNotNull()).groupBy("day").agg(
            F.count(SID).alias("sessions"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue_usd"),
        )

    _run(per_session.writeStream.outputMode("complete").option("checkpointLocation", ck).foreachBatch(
        _overwrite_each_batch(f"{root}/result", rollup)
    ))
    return _latest(spark, f"{root}/result")


def stream_refund_watch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live weekly refunds per product -> product_id, week_start, refunded_items, refunded_usd.

    Refunds stream in and are joined with the static item table for their
    product (null for unknown items). Refund ids are deduplicated, the stream
    keeps one row per (product, Monday week, item), and each batch rolls that
    up to (product, week).
    """
    _use_rocksdb(spark)
    root, ck = _dirs(spark, "refund_watch", out_dir, data_dir)
    items = read_table(spark, data_dir, "order_items").select("order_item_id", "product_id")
    r = read_stream(spark, data_dir, "order_item_refunds").dropDuplicates(["order_item_refund_id"])
    per_item = (
        r.join(items, "order_item_id", "left")
        .groupBy("product_id", week_start_monday("created_at").alias("week_start"), "order_item_id")
        .agg(F.sum("refund_amount_usd").alias("usd"))
    )

    def rollup(batch: DataFrame) -> DataFrame:
        return batch.groupBy("product_id", "week_start").agg(
            F.count("order_item_id").alias("refunded_items"), F.sum("usd").cast(MONEY_SUM).alias("refunded_usd")
        )

    _run(per_item.writeStream.outputMode("complete").option("checkpointLocation", ck).foreachBatch(
        _overwrite_each_batch(f"{root}/result", rollup)
    ))
    return _latest(spark, f"{root}/result")


def abandoned_carts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, wait: timedelta = timedelta(hours=1)) -> DataFrame:
    """Live list of visits that left a cart without ordering -> website_session_id, user_id, cart_at.

    A cart view is abandoned if no order of its session follows within `wait`;
    until then it is open. Pageviews and orders may arrive in any order. State is
    kept per session and day, so a crawler's views don't gather in one row, and each
    batch writes only the rows that it changed. An order also goes to the day on which
    the views it may settle began.
    """
    _use_rocksdb(spark)
    root, ck = _dirs(spark, "abandoned_carts", out_dir, data_dir)
    span = F.expr(f"INTERVAL '{wait.total_seconds():.6f}' SECOND")
    none = F.lit(None).cast("timestamp_ntz")
    row = lambda sid, day, cart_at, order_at, seen_at: F.struct(sid.alias(SID), day.alias("day"), cart_at.alias("cart_at"), order_at.alias("order_at"), seen_at.alias("seen_at"))
    at = F.col("created_at")

    # Every view moves the clock, which is one row of its own.
    clock = row(F.lit(None).cast("bigint"), F.lit(None).cast("date"), none, none, at)
    in_cart = row(F.col(SID), F.to_date(at), at, none, none)
    views = read_stream(spark, data_dir, "website_pageviews").select(
        F.inline(F.when(F.col(URL) == "/cart", F.array(clock, in_cart)).otherwise(F.array(clock)))
    )
    days = F.sequence(F.to_date(at - span), F.to_date(at))
    orders = read_stream(spark, data_dir, "shop_orders").select(F.inline(F.transform(days, lambda day: row(F.col(SID), day, none, at, none))))
    state = views.unionByName(orders).groupBy(SID, "day").agg(
        F.collect_set("cart_at").alias("carts"), F.collect_set("order_at").alias("orders"), F.max("seen_at").alias("seen_at")
    )
    _run(state.writeStream.outputMode("update").option("checkpointLocation", ck).foreachBatch(
        _overwrite_each_batch(f"{root}/changes", lambda batch: batch)
    ))

    newest = F.max_by(F.struct("carts", "orders", "seen_at"), "batch").alias("state")
    current = spark.read.parquet(f"{root}/changes").groupBy(SID, "day").agg(newest).select(SID, "state.*")
    settled = lambda cart: F.exists("orders", lambda order: (order >= cart) & (order <= cart + span))
    left = F.array_min(F.filter("carts", lambda cart: (cart + span <= F.col("now")) & ~settled(cart)))
    now = current.agg(F.max("seen_at")).scalar()
    abandoned = current.withColumn("now", now).groupBy(SID).agg(F.min(left).alias("cart_at")).filter("cart_at IS NOT NULL")
    users = read_table(spark, data_dir, "website_sessions").select(SID, "user_id")
    return abandoned.join(users, SID, "left").select(SID, "user_id", "cart_at")
