"""Importance resampling against a plain count of all words, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shoplytics.llm import resampling

SCHEMA = "doc_id long, text string, weight int, score string, rank string, part int"


def features(text, longest):
    words = [w for w in re.split(r"[^0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_count(spark, longest):
    rng = random.Random(longest)
    vocabulary = [f"{c}{i}" for c in ("w", "É", "Z", "7") for i in range(40)]
    docs = [(i * 2, rng.choice([" ", ", ", "\x00"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(200)]
    docs += [(1, None), (3, ""), (5, "  ,."), (7, " ".join(rng.choices(vocabulary, k=50_000))), (9, docs[0][1]), (None, "w1 " * 30)]
    target = [" ".join(rng.choices(vocabulary[:50], k=30)) for _ in range(20)] + [None]
    raw, wanted = Counter(), Counter()
    for _, text in docs:
        raw.update(features(text, longest))
    for text in target:
        wanted.update(features(text, longest))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (raw.total() + 500) / ((raw[b] + 1) * (wanted.total() + 500))))
    want, eligible = {}, []
    for doc_id, text in docs:
        found = features(text, longest)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[doc_id] = [len(found), weight, score, None]
        if len(features(text, 1)) >= 20:
            eligible.append((-score, doc_id is None, doc_id))
    for rank, (*_, doc_id) in enumerate(sorted(eligible)[: len(eligible) // 10], 1):
        want[doc_id][3] = rank
    df = spark.createDataFrame([(i, t, 1, "x", "y", 2) for i, t in docs], SCHEMA).repartition(5)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in resampling.resample(df, texts, longest=longest, buckets=500).collect()}
    assert got == want


def test_resampling_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same words " * 20, 1, "x", "y", 2)] * 20 + [(2, "other words " * 20, 1, "x", "y", 2)], SCHEMA)
    target = docs.filter("doc_id = 1").select("text")
    assert sorted(r.rank for r in resampling.resample(docs, target).collect() if r.rank) == [1, 2]
    assert [r.doc_id for r in resampling.drawn_documents(docs, target).collect()] == [1]
    assert resampling.drawn_documents(docs, target).columns == docs.columns
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == 21
