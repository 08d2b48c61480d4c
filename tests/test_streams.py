"""Streams read a table kept as a folder of files in several batches, across restarts."""

from __future__ import annotations

import os

import pytest

from shoplytics.sources.tables import read_table
from shoplytics.streaming import live


@pytest.fixture()
def in_steps(spark):
    spark.conf.set(live.FILES_PER_TRIGGER, "1")
    yield
    spark.conf.unset(live.FILES_PER_TRIGGER)


def test_copies_in_later_files_are_dropped_after_a_restart(spark, data_root, scratch, in_steps):
    views = read_table(spark, os.path.join(data_root, "sf0.001"), "website_pageviews")
    folder = f"{scratch}/website_pageviews.parquet"
    views.repartition(3).write.parquet(folder)
    n = views.select("website_pageview_id").distinct().count()
    assert live.pageview_stream_ingest(spark, scratch, f"{scratch}/out").count() == n
    views.limit(20).write.mode("append").parquet(folder)
    assert live.pageview_stream_ingest(spark, scratch, f"{scratch}/out").count() == n


def test_live_counts_of_a_folder_equal_those_of_one_file(spark, data_root, scratch, in_steps):
    whole = os.path.join(data_root, "sf0.001")
    read_table(spark, whole, "website_sessions").repartition(3).write.parquet(f"{scratch}/website_sessions.parquet")
    got = live.stream_hourly_sessions_by_source(spark, scratch, f"{scratch}/a").collect()
    assert got and sorted(map(str, got)) == sorted(map(str, live.stream_hourly_sessions_by_source(spark, whole, f"{scratch}/b").collect()))
