"""The trie of conversation beginnings against a dictionary of all prefixes, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplytics.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def brute_force(turns, extra=()):
    """(conv_id, depth) to the other columns, from all prefixes of all conversations."""
    told = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(told[c])) for c in {*told, *extra}}
    nodes = defaultdict(list)
    for conv in sorted(paths):
        for d in range(len(paths[conv]) + 1):
            nodes[paths[conv][:d]].append(conv)
    want = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        inner = {p[:-1] for p in nodes if p}
        ends = ",".join(str(c) for c in members if paths[c] == path)
        want[members[0], len(path)] = (
            nodes[path[:-1]][0] if path else None, len(members), sum(p[:-1] == path for p in nodes if p), sum(p not in inner for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return want


def found(df):
    rows = df.collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("shards", [1, 7])
def test_trie_equals_all_prefixes(spark, shards):
    rng = random.Random(shards)
    texts = ["", None, "one", "two  words", "a b c", "ü\n b"]
    turns = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 30 if conv < 3 else 4])):
            turns.append((conv * 3, turn or None, rng.choice(["user", None]) if conv % 4 else "user", rng.choice(texts) if conv % 3 else texts[turn % 6], 1, "x"))
    turns += [turns[5], turns[5], (None, 1, "user", "stray", 1, "x"), (7, 0, "user", "word " * 5000, 1, "x")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        df = spark.createDataFrame(turns, SCHEMA).repartition(3)
        silent = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
        assert found(prefix_trie.prefix_trie(df, silent)) == brute_force(turns, (1, 2, 3))
        assert found(prefix_trie.prefix_trie(df)) == brute_force(turns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_middles_come_first():
    order = list(prefix_trie.middles_first(100))
    assert order[:3] == [50, 25, 75] and sorted(order) == list(range(100))
    tree = prefix_trie.TernaryTree()
    for k in order:
        tree.insert([k, 5])
    steps, node = 0, tree.onward[0]
    while node:
        steps, node = steps + 1, tree.higher[node]
    assert steps <= 7
