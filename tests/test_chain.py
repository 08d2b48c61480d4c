"""The page chain's steady state is left unchanged by a step of the chain itself."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from shoplytics.operators import paths
from shoplytics.operators.sessions import session_landing_page
from shoplytics.sources import load_tables


def test_a_step_of_the_chain_keeps_the_steady_state(spark, sf001):
    t = load_tables(spark, sf001)
    share = {r.page: r.share for r in paths.page_steady_state(t.pageviews, t.sessions).collect()}
    assert abs(sum(share.values()) - 1.0) < 1e-9
    crawlers = paths.crawler_sessions(t.pageviews, t.sessions).select("website_session_id")
    landings = session_landing_page(t.pageviews.join(crawlers, "website_session_id", "left_anti")).fillna({"landing_page": paths.NULL_PAGE})
    landed = {r.landing_page: r["count"] for r in landings.groupBy("landing_page").count().collect()}
    after = defaultdict(float)
    for r in paths.page_transition_matrix(t.pageviews, t.sessions).collect():
        after[r.to_page] += share[r.from_page] * r.probability
    for page, n in landed.items():
        after[page] += share[paths.EXIT] * n / sum(landed.values())
    assert set(after) == set(share)
    assert all(abs(after[page] - share[page]) <= 1e-6 * share[page] for page in share)


def test_transition_probabilities_sum_to_one(spark, sf001):
    t = load_tables(spark, sf001)
    m = paths.page_transition_matrix(t.pageviews, t.sessions)
    sums = m.groupBy("from_page").agg(F.sum("probability").alias("p")).collect()
    assert all(abs(r.p - 1.0) < 1e-9 for r in sums)
