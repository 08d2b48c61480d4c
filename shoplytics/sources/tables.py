"""The shop's six tables: declared schemas and a lazy loader.

Each table is read with its declared schema, so a file whose columns drift
fails at read time instead of producing quietly wrong results. Reading is
lazy: an analysis only scans the columns and row groups it needs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SESSIONS_SCHEMA = _schema(
    ("website_session_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("user_id", LongType()),
    ("is_repeat_session", IntegerType()),
    ("utm_source", StringType()),
    ("utm_campaign", StringType()),
    ("utm_content", StringType()),
    ("device_type", StringType()),
    ("http_referer", StringType()),
)

PAGEVIEWS_SCHEMA = _schema(
    ("website_pageview_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("website_session_id", LongType()),
    ("pageview_url", StringType()),
)

ORDERS_SCHEMA = _schema(
    ("order_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("website_session_id", LongType()),
    ("user_id", LongType()),
    ("primary_product_id", LongType()),
    ("items_purchased", IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEMS_SCHEMA = _schema(
    ("order_item_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("is_primary_item", IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

REFUNDS_SCHEMA = _schema(
    ("order_item_refund_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("order_id", LongType()),
    ("order_item_id", LongType()),
    ("refund_amount_usd", MONEY),
)

PRODUCTS_SCHEMA = _schema(
    ("product_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("product_name", StringType()),
)

ARRIVALS_SCHEMA = _schema(
    ("website_session_id", LongType()),
    ("search_phrase", StringType()),
    ("load_ms", IntegerType()),
)

# Table name -> (schema, key columns). The key identifies a row; rows of
# pageviews and orders that share a key are identical copies.
TABLES: dict[str, tuple[StructType, tuple[str, ...]]] = {
    "website_sessions": (SESSIONS_SCHEMA, ("website_session_id",)),
    "session_arrivals": (ARRIVALS_SCHEMA, ("website_session_id",)),
    "website_pageviews": (PAGEVIEWS_SCHEMA, ("website_pageview_id",)),
    "shop_orders": (ORDERS_SCHEMA, ("order_id",)),
    "order_items": (ORDER_ITEMS_SCHEMA, ("order_item_id",)),
    "order_item_refunds": (REFUNDS_SCHEMA, ("order_item_refund_id",)),
    "products": (PRODUCTS_SCHEMA, ("product_id",)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table (a Parquet file or folder named `<name>.parquet`)."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))


@dataclass
class ShopTables:
    """The shop's tables under one folder, each read lazily on first use."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.table("session_arrivals")

    @cached_property
    def pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")


def load_tables(spark: SparkSession, data_dir: str) -> ShopTables:
    """The bundle of shop tables stored under `data_dir`."""
    return ShopTables(spark, data_dir)
