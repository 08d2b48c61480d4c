"""The chunked sequence helpers equal a plain per-group window, including
across chunk borders and for a group much larger than the others."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.functions.sequences import later_minimum, next_in_group


def _rows():
    rng = random.Random(7)
    rows = []
    oid = 0
    # One hot group with many rows, many small groups, and a one-row group.
    for g, n in [(1, 400)] + [(g, rng.randint(1, 6)) for g in range(2, 60)] + [(99, 1)]:
        for _ in range(n):
            oid += rng.randint(1, 9)
            rows.append((g, oid, f"p{rng.randint(0, 5)}", rng.randint(0, 1000)))
    return rows


def test_next_in_group_matches_lead(spark):
    df = spark.createDataFrame(_rows(), "g long, o long, page string, v int")
    got = next_in_group(df, "g", "o", F.floor(F.col("o") / 37), ["page"])
    w = Window.partitionBy("g").orderBy("o")
    want = df.select("g", "o", F.lead("o").over(w).alias("next_o"), F.lead("page").over(w).alias("next_page"))
    a = sorted(got.select("g", "o", "next_o", "next_page").collect())
    b = sorted(want.collect())
    assert a == b


def test_later_minimum_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, o long, page string, v int")
    got = {(r.g, r.o): r.m for r in later_minimum(df, "g", "o", F.floor(F.col("o") / 23), "v", "m").collect()}
    for g, o, _, _ in rows:
        later = [v for g2, o2, _, v in rows if g2 == g and o2 > o]
        assert got[(g, o)] == (min(later) if later else None)
