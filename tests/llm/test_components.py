"""Connected components of links made up for the test."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from shoplytics.llm import components


def lowest_by_search(links):
    low = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= (low[a], low[b]) != (m, m)
            low[a] = low[b] = m
    return low


@pytest.mark.parametrize("at_once", [3, 1 << 20])
def test_components_are_named_by_their_lowest_node(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "AT_ONCE", at_once)
    rng = random.Random(7)
    chain = rng.sample(range(-100, 100), 60)
    links = list(pairwise(chain)) + [(500, n) for n in range(501, 560)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links = [(a, b) for a, b in links if a != b] + links[:5]
    df = spark.createDataFrame(rng.sample(links, len(links)), "a long, b long").repartition(6)
    got = components.connected_components(df).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == lowest_by_search(links)


def test_stars_are_settled_without_further_steps(spark, monkeypatch):
    saved, save = [], components.save
    monkeypatch.setattr(components, "save", lambda df, name: saved.append(name) or save(df, name))
    found = components.connected_components(spark.createDataFrame([(n % 5, n) for n in range(5, 400)], "a long, b long").repartition(6))
    assert found.count() == 400 and saved == ["edges"]
    assert components.connected_components(found.limit(0).toDF("a", "b")).count() == 0
