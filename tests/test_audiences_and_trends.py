"""Shared audiences, frequent page sequences and breaks in traffic.

All rows are made up for the tests; expected values come from plain loops.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.operators import audiences, paths, trends
from shoplytics.operators.sessions import channel_group
from shoplytics.plans import upserts
from shoplytics.sources import load_tables
from shoplytics.sources.tables import PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA

MONDAY = dt.datetime(2013, 1, 7)


def exact_overlap(sessions):
    users = {}
    for r in sessions.select(F.coalesce(channel_group(), F.lit("other")).alias("c"), "user_id").distinct().collect():
        users.setdefault(r.c, set()).add(r.user_id)
    return {(a, b): (len(users[a]), len(users[b]), len(users[a] & users[b])) for a, b in combinations(sorted(users), 2)}


def test_shared_audiences_equal_sets_of_visitors(spark, sf001):
    sessions = load_tables(spark, sf001).sessions
    rows = audiences.audience_overlap(sessions).collect()
    assert {(r.channel, r.other_channel): (r.visitors, r.other_visitors, r.shared_visitors) for r in rows} == exact_overlap(sessions)
    assert len(rows) > 3 and any(r.shared_visitors for r in rows)


def test_large_audiences_are_estimated_within_the_stated_error(spark):
    # 60,000 visitors come directly and 60,000 by brand ads; 20,000 of them do both.
    made = spark.range(120_000).select(
        F.col("id").alias("user_id"), F.when(F.col("id") >= 60_000, "gsearch").alias("utm_source"), F.when(F.col("id") >= 60_000, "brand").alias("utm_campaign"), F.lit(None).cast("string").alias("http_referer")
    ).withColumn("user_id", F.when(F.col("user_id") >= 100_000, F.col("user_id") - 100_000).otherwise(F.col("user_id")))
    row = audiences.audience_overlap(made, size_bits=12).first()
    assert (row.channel, row.other_channel) == ("direct_type_in", "paid_brand")
    assert row.visitors == pytest.approx(60_000, rel=0.06)
    assert abs(row.shared_visitors - 20_000) < 4 * 100_000 / 2**6


def test_one_channel_or_none_has_no_overlap(spark):
    one = [(1, MONDAY, 1, 0, None, None, None, "desktop", None)]
    assert audiences.audience_overlap(spark.createDataFrame(one, SESSIONS_SCHEMA)).collect() == []
    assert audiences.audience_overlap(spark.createDataFrame([], SESSIONS_SCHEMA)).collect() == []


def test_page_sequences_equal_all_subsequences(spark):
    rng, rows, visits = random.Random(5), [], []
    for sid in range(60):
        pages = [rng.choice(["/home", "/products", "/cart", None]) for _ in range(rng.randint(1, 6))]
        visits.append(["(null)" if p is None else p for p in pages])
        rows += [(100 * sid + i, MONDAY, sid, p) for i, p in enumerate(pages)]
    rows += rows[:40]  # repeated deliveries
    rows += [(10_000 + i, MONDAY, 99, "/crawled") for i in range(500)]
    rng.shuffle(rows)
    seen = Counter(s for v in visits for s in {c for k in (2, 3) for c in combinations(v, k)})
    wanted = {" > ".join(s): n for s, n in seen.items() if n >= 6}
    got = paths.frequent_page_sequences(spark.createDataFrame(rows, PAGEVIEWS_SCHEMA), least_share=0.1, longest=3).collect()
    assert {r.pages: r.sessions for r in got} == wanted and len(got) == len(wanted)


def line_error(y):
    return float(((y - np.polyval(np.polyfit(np.arange(len(y)), y, 1), np.arange(len(y)))) ** 2).sum())


def test_breaks_have_the_least_cost_of_all_divisions():
    rng = np.random.default_rng(3)
    for _ in range(20):
        counts = rng.poisson(np.repeat(rng.integers(20, 400, 3), 5)).astype(float)
        y, n = np.log1p(counts), len(counts)
        noise = max((np.median(np.abs(np.diff(y, 2))) / 0.6745) ** 2 / 6, np.mean(1 / (counts + 1)))

        def cost(breaks):
            ends = [0, *breaks, n]
            return sum(line_error(y[a:b]) + 3 * np.log(n) * noise for a, b in zip(ends, ends[1:], strict=False))

        divisions = [c for k in range(4) for c in combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip(c, c[1:], strict=False))]
        assert cost(trends.course_breaks(counts, shortest=3, strictness=1.0)) == pytest.approx(min(map(cost, divisions)))


def test_planted_break_is_found_and_steady_growth_is_none(spark):
    rng = np.random.default_rng(1)
    steady = rng.poisson(np.linspace(100, 200, 50))
    broken = rng.poisson(np.r_[np.full(25, 100), np.full(25, 250)])
    weeks = [(MONDAY + dt.timedelta(weeks=i), source, int(n)) for source, series in ((None, steady), ("gsearch", broken)) for i, n in enumerate(series)]
    made = spark.createDataFrame(weeks, "created_at timestamp_ntz, utm_source string, n int").select(
        "created_at", "utm_source", F.when(F.col("utm_source").isNotNull(), "brand").alias("utm_campaign"), F.lit(None).cast("string").alias("http_referer"), F.explode(F.sequence(F.lit(1), "n")).alias("website_session_id")
    )
    rows = trends.traffic_change_points(made).collect()
    assert [(r.channel_group, r.week_start) for r in rows] == [("paid_brand", (MONDAY + dt.timedelta(weeks=25)).date())]
    assert rows[0].change_pct == pytest.approx(150, abs=20)


def test_single_days_give_the_same_metrics_as_one_batch(spark, sf001, scratch):
    days = [("2013-05-06", "2013-05-06"), ("2012-03-18", "2012-03-19")]
    table = upserts.refresh_days(spark, sf001, days, scratch)
    t = load_tables(spark, sf001)
    wanted = upserts.daily_metrics(t.sessions, t.orders, "2012-03-18", "2013-05-06").filter("day IN ('2013-05-06', '2012-03-18', '2012-03-19')")
    assert sorted(table.collect()) == sorted(wanted.collect())
