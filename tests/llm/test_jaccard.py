"""Links between similar shingle sets against all pairs, on texts made up for the test."""

from __future__ import annotations

import os
import random
from urllib.parse import urlparse

import numpy as np
import pytest

from shoplytics.llm import groups, jaccard, tables

SCHEMA = "doc_id long, text string, node long, size int, id string, component int"


def brute_force(docs, percent=85):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [(i, shingles(t)) for i, t in docs]
    lowest = [i for i, _ in docs]
    changed = True
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a][1] and 100 * len(sets[a][1] & sets[b][1]) >= percent * len(sets[a][1] | sets[b][1])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= (lowest[a], lowest[b]) != (low, low)
            lowest[a] = lowest[b] = low
    return sorted((i, len(s), c) for (i, s), c in zip(sets, lowest, strict=True))


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("part", [4, 256])
def test_links_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(groups, "PART", part)
    monkeypatch.setattr(jaccard, "PART", part)
    monkeypatch.setattr(jaccard, "LARGE", part)
    rng = random.Random(part)
    vocabulary = [f"w{i}" for i in range(500)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for n in (3, 4, 5, 8, 20, 60, 200, 400):
        for _ in range(4):
            base = rng.choices(vocabulary, k=n)
            texts += [" ".join(base), " ".join(base).upper()] + [edited(rng, base, k) for k in (1, 1, 2, 3, n // 25 + 1, n // 18 + 1)]
            texts += [" ".join(base + rng.choices(vocabulary, k=n // 8)), " ".join(passage + base)]
    crowd = rng.choices(vocabulary, k=150)  # many near copies, linked through each other
    texts += [edited(rng, crowd, rng.randint(1, 6)) for _ in range(60)]
    texts += [None, "", " \n", "one", "one", "ONE", " ".join(rng.choices(vocabulary, k=20_000)), "a\x00b \xa0 c", "\x0b"]
    docs = [(i * 3, t) for i, t in enumerate(rng.sample(texts, len(texts)))]
    docs += [docs[0], (docs[1][0], "a text of its own under a repeated id")]
    df = spark.createDataFrame([(i, t, 1, 2, "x", 3) for i, t in docs], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in jaccard.linked_documents(df).collect())
    # White space is that of ASCII only.
    want = brute_force([(i, t.replace("\xa0", "nbsp").replace("\x00", "nul") if t else t) for i, t in docs])
    assert got == want


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g"), (4, "a b c d e f g"), (5, "other")], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.linked_documents(docs).collect()}
    assert got[None] == got[4] < 0 and got[5] == 5
    assert jaccard.linked_documents(docs.limit(0)).count() == 0


def test_members_of_large_groups_are_copied_few_times(spark):
    members = spark.range(6000).selectExpr("1L AS key", "0 AS band", "id AS node", "id AS component")
    assert groups.cut_groups(members, ["key", "band"], jaccard.PART).count() <= 3 * 6000


def test_tables_saved_on_the_way_are_deleted(spark):
    kept = []

    def build():
        inner = tables.save_last(lambda: tables.save(spark.range(5).toDF("n"), "first").filter("n > 1"), "second")
        kept.append(inner.inputFiles())
        return inner.filter("n > 2")

    last = tables.save_last(build, "last")
    assert sorted(r.n for r in last.collect()) == [3, 4]
    assert not any(os.path.exists(urlparse(f).path) for f in kept[0]) and kept[0]


@pytest.mark.parametrize("percent", [60, 70, 85, 95])
def test_linked_sets_share_enough_keys(percent):
    rng = np.random.default_rng(percent)
    frequency = rng.integers(0, 50, 1 << jaccard.SLOT_BITS)
    near = 0
    for _ in range(4000):
        n = int(rng.choice([rng.integers(1, 60), rng.integers(60, 1500)]))
        pool = np.unique(rng.integers(0, 1 << 64, 2 * n + 2, dtype="u8", endpoint=False))
        rng.shuffle(pool)
        apart = jaccard.most_apart(n, percent)
        lost = int(rng.integers(0, min(n - 1, apart) + 1))
        a, b = np.sort(pool[:n]), np.sort(pool[lost : max(n, n + apart - lost - int(rng.integers(0, 3)))])
        if not jaccard.linked(a, b, percent):
            continue
        near += 1
        (keys, least), (others, least_too) = (jaccard.set_keys(s, frequency, percent) for s in (a, b))
        assert len(np.intersect1d(keys, others)) >= max(least, least_too) >= 1
    assert near > 300


def saved_rows(monkeypatch, docs):
    """How many rows each step's table has while `docs` are linked, in the order of the steps."""
    rows = []

    def counted(save):
        def run(what, name):
            table = save(what, name)
            rows.append((name, table.count()))
            return table

        return run

    monkeypatch.setattr(jaccard, "save", counted(tables.save))
    monkeypatch.setattr(jaccard, "save_last", counted(tables.save_last))
    jaccard.linked_documents(docs).count()
    return rows


def test_texts_that_share_a_phrase_do_not_meet(spark, monkeypatch):
    rng = random.Random(1)
    text = [" ".join([*(f"w{rng.randrange(10**9)}" for _ in range(300)), f"phrase {i % 20} in a few texts", *(f"w{rng.randrange(10**9)}" for _ in range(100))]) for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(text)), "doc_id long, text string")
    assert dict(saved_rows(monkeypatch, docs))["members"] == 0


def test_near_copies_seek_a_partner_in_one_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "LARGE", 8)
    monkeypatch.setattr(jaccard, "WORTH_A_ROUND", 1)  # one round of each kind
    rng = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    docs = spark.createDataFrame([(i, edited(rng, base, 5)) for i in range(80)], "doc_id long, text string")
    tiles = [n for name, n in saved_rows(monkeypatch, docs) if name == "tiles"]
    assert 0 < tiles[0] <= 80
