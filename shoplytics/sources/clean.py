"""Load the raw shop tables into clean tables, quarantining bad rows.

Per table, in dependency order (a table is checked against the clean
versions of the tables it points to, so failures cascade):

1. read with the declared schema;
2. drop identical repeated rows, keeping one copy;
3. quarantine rows with a null key, rows whose key is shared by another,
   different row (all of them), and rows whose reference has no clean target;
4. write the clean rows, and the quarantined rows with table name and rule.

Each table is shuffled once by its key: removing copies and finding
conflicting keys both reuse that partitioning. Null-key rows are split off
first, because one null "key" could otherwise hold a large share of the rows
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.plans.storage import job_dir
from shoplytics.sources.tables import TABLES, read_table

# (table, column, target table, target key column, rule name), checked in order.
REFERENCES: dict[str, list[tuple[str, str, str, str]]] = {
    "products": [],
    "website_sessions": [],
    "website_pageviews": [("website_session_id", "website_sessions", "website_session_id", "missing_session")],
    "shop_orders": [
        ("website_session_id", "website_sessions", "website_session_id", "missing_session"),
        ("primary_product_id", "products", "product_id", "missing_product"),
    ],
    "order_items": [
        ("order_id", "shop_orders", "order_id", "missing_order"),
        ("product_id", "products", "product_id", "missing_product"),
    ],
    "order_item_refunds": [("order_item_id", "order_items", "order_item_id", "missing_item")],
}

LOAD_ORDER = list(REFERENCES)


def _classify(df: DataFrame, key: list[str], refs, clean_dir: str, spark: SparkSession) -> DataFrame:
    """The distinct rows of `df` with a `rule` column: null when clean."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    keyed = df.filter(~null_key)
    unkeyed = df.filter(null_key).dropDuplicates().withColumn("rule", F.lit("null_key"))

    by_key = Window.partitionBy(*key)
    distinct_rows = keyed.repartition(*key).dropDuplicates()
    rows = distinct_rows.withColumn(
        "rule", F.when(F.count(F.lit(1)).over(by_key) > 1, F.lit("conflicting_key"))
    )
    for col, target, target_key, rule in refs:
        targets = (
            spark.read.parquet(f"{clean_dir}/{target}")
            .select(F.col(target_key).alias("_target"))
            .withColumn("_found", F.lit(True))
        )
        rows = rows.join(targets, rows[col] == targets["_target"], "left")
        rows = rows.withColumn(
            "rule", F.coalesce(F.col("rule"), F.when(F.col("_found").isNull(), F.lit(rule)))
        ).drop("_target", "_found")
    return rows.unionByName(unkeyed)


def load_shop_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean all six tables into `out_dir` -> table_name, rows_read,
    duplicates_dropped, rows_quarantined, rows_written.

    Clean tables go to `out_dir/clean/<table>`, bad rows to
    `out_dir/quarantine/<table>` with `table_name`, `rule` and the row as
    JSON. A rerun replaces all outputs.
    """
    out = out_dir or job_dir(spark, "clean_load", source=data_dir)
    clean_dir = f"{out}/clean"
    stats = []
    for name in LOAD_ORDER:
        _, key = TABLES[name]
        raw = read_table(spark, data_dir, name)
        # Classified rows are written once and then re-read for the counts and
        # the two outputs, instead of recomputing the shuffles three times.
        classified_path = f"{out}/_classified/{name}"
        _classify(raw, list(key), REFERENCES[name], clean_dir, spark).write.mode("overwrite").parquet(
            classified_path
        )
        classified = spark.read.parquet(classified_path)
        clean = classified.filter(F.col("rule").isNull()).drop("rule")
        clean.write.mode("overwrite").parquet(f"{clean_dir}/{name}")
        bad = classified.filter(F.col("rule").isNotNull())
        bad.select(
            F.lit(name).alias("table_name"),
            "rule",
            F.to_json(F.struct(*[c for c in raw.columns])).alias("row_json"),
        ).write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        counts = classified.agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("rule").isNotNull()).alias("bad"),
        ).first()
        rows_read = raw.count()
        stats.append(
            (
                name,
                rows_read,
                rows_read - counts["distinct_rows"],
                counts["bad"],
                counts["distinct_rows"] - counts["bad"],
            )
        )
    return spark.createDataFrame(
        stats,
        "table_name string, rows_read bigint, duplicates_dropped bigint, rows_quarantined bigint, rows_written bigint",
    )


def shop_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean load into the shared work folder and return its statistics."""
    return load_shop_tables(spark, data_dir)
