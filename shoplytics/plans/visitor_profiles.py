"""The shared visitor table, for choosing whom to address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators.visitors import visitor_profiles
from shoplytics.plans.storage import job_dir, write_result
from shoplytics.sources.tables import load_tables


def visitor_profile_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write one row per visitor; returns the written table."""
    t = load_tables(spark, data_dir)
    path = out_dir or job_dir(spark, "visitor_profiles", source=data_dir)
    write_result(visitor_profiles(t.sessions, t.orders, t.items, t.refunds), path)
    return spark.read.parquet(path)
